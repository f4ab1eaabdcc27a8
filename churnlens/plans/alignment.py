"""Jobs that align the primary extract and the second HR system, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.numeric import composite_score
from churnlens.functions.text import prefixed_id, recode
from churnlens.operators import align
from churnlens.plans.common import hr_raw, second_source
from churnlens.session import work_dir
from churnlens.sources.tables import read_table

SQL_BUCKET = """CASE WHEN {c} IS NULL THEN NULL
  WHEN contains(lower({c}), 'research') OR contains(lower({c}), 'engineering') OR contains(lower({c}), 'it/is')
    OR contains(lower({c}), 'software') OR contains(lower({c}), 'production') THEN 'Technical'
  WHEN contains(lower({c}), 'sales') OR contains(lower({c}), 'admin') OR contains(lower({c}), 'hr')
    OR contains(lower({c}), 'human resources') THEN 'Sales_Admin'
  ELSE 'Support' END"""


def bucket_departments(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw department spelling of both sources with its department category."""
    def counted(df: DataFrame, source: str) -> DataFrame:
        g = df.groupBy(F.col("Department").alias("department")).agg(F.count(F.lit(1)).alias("n_rows"))
        return g.select(F.lit(source).alias("source"), "department", "n_rows",
                        align.department_category("department").alias("department_category"))
    return counted(hr_raw(spark, tables), "ibm").unionByName(
        counted(read_table(spark, tables, "hr_second_source"), "hrd"))


DEPARTMENT_BUCKETS_SQL = f"""
WITH d AS (SELECT 'ibm' AS source, Department AS department, count(*) AS n_rows FROM hr_snapshot GROUP BY 2
           UNION ALL
           SELECT 'hrd', Department, count(*) FROM hr_second_source GROUP BY 2)
SELECT source, department, n_rows, {SQL_BUCKET.format(c='department')} AS department_category FROM d
"""


def recode_primary_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Unified id, attrition and overtime flags and rating labels for every stored row."""
    raw = hr_raw(spark, tables)
    return raw.select(prefixed_id("ibm", "EmployeeNumber").alias("employee_id"),
                      recode("Attrition", align.YES_NO).cast("int").alias("attrition_label"),
                      recode("OverTime", align.YES_NO).cast("int").alias("overtime_flag"),
                      recode("PerformanceRating", align.PERFORMANCE_PRIMARY).alias("performance_rating"))


PRIMARY_CODES_SQL = """
SELECT 'ibm_' || CAST(EmployeeNumber AS VARCHAR) AS employee_id,
  CAST(CASE Attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS attrition_label,
  CAST(CASE OverTime WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS overtime_flag,
  CASE PerformanceRating WHEN 1 THEN 'Low' WHEN 2 THEN 'Good' WHEN 3 THEN 'Excellent'
    WHEN 4 THEN 'Outstanding' END AS performance_rating
FROM hr_snapshot
"""


def recode_second_source_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Unified id, gender, rating label and marital status per second-system employee."""
    src = second_source(spark, tables)
    return src.select(prefixed_id("hrd", "EmpID").alias("employee_id"),
                      align.second_gender("Sex").alias("gender"),
                      recode("PerformanceScore", align.PERFORMANCE_SECOND).alias("performance_rating"),
                      F.col("MaritalDesc").alias("marital_status"))


SQL_SECOND_GENDER = """CASE regexp_replace(Sex, '^\\s+|\\s+$', '', 'g') WHEN 'M' THEN 'Male'
  WHEN 'F' THEN 'Female' END"""

SECOND_CODES_SQL = f"""
SELECT DISTINCT 'hrd_' || CAST(EmpID AS VARCHAR) AS employee_id, {SQL_SECOND_GENDER} AS gender,
  CASE PerformanceScore WHEN 'PIP' THEN 'Low' WHEN 'Needs Improvement' THEN 'Low'
    WHEN 'Fully Meets' THEN 'Good' WHEN 'Exceeds' THEN 'Excellent' END AS performance_rating,
  MaritalDesc AS marital_status
FROM hr_second_source
"""


def satisfaction_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Composite 0-1 satisfaction for every row of both sources."""
    ibm = hr_raw(spark, tables).select(
        F.lit("ibm").alias("source"), prefixed_id("ibm", "EmployeeNumber").alias("employee_id"),
        composite_score(["EnvironmentSatisfaction", "JobSatisfaction", "RelationshipSatisfaction",
                         "WorkLifeBalance"], 1, 4).alias("satisfaction_score"))
    hrd = read_table(spark, tables, "hr_second_source").select(
        F.lit("hrd").alias("source"), prefixed_id("hrd", "EmpID").alias("employee_id"),
        composite_score(["EngagementSurvey", "EmpSatisfaction"], 1, 5).alias("satisfaction_score"))
    return ibm.unionByName(hrd)


SATISFACTION_SQL = """
SELECT 'ibm' AS source, 'ibm_' || CAST(EmployeeNumber AS VARCHAR) AS employee_id,
  ((coalesce(EnvironmentSatisfaction, 0) + coalesce(JobSatisfaction, 0) + coalesce(RelationshipSatisfaction, 0)
    + coalesce(WorkLifeBalance, 0))::DOUBLE
   / nullif((EnvironmentSatisfaction IS NOT NULL)::INT + (JobSatisfaction IS NOT NULL)::INT
    + (RelationshipSatisfaction IS NOT NULL)::INT + (WorkLifeBalance IS NOT NULL)::INT, 0) - 1) / 3
    AS satisfaction_score
FROM hr_snapshot
UNION ALL
SELECT 'hrd', 'hrd_' || CAST(EmpID AS VARCHAR),
  ((coalesce(EngagementSurvey, 0) + coalesce(EmpSatisfaction, 0))::DOUBLE
   / nullif((EngagementSurvey IS NOT NULL)::INT + (EmpSatisfaction IS NOT NULL)::INT, 0) - 1) / 4
FROM hr_second_source
"""


def second_source_age_tenure(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed birth and hire dates, age and tenure of each second-system employee."""
    return align.second_dates(second_source(spark, tables)).select(
        "EmpID", "birth_date", "hire_date", "age", "tenure_years")


def _sql_mdyy(c: str) -> str:
    p = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    yy = f"CAST(regexp_extract({c}, '{p}', 3) AS INTEGER)"
    y = f"(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END)"
    m = f"CAST(regexp_extract({c}, '{p}', 1) AS INTEGER)"
    d = f"CAST(regexp_extract({c}, '{p}', 2) AS INTEGER)"
    return f"CASE WHEN regexp_full_match({c}, '{p}') THEN try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END"


SECOND_DATES_SQL = f"""
WITH s AS (SELECT DISTINCT EmpID, DOB, DateofHire FROM hr_second_source),
d AS (SELECT EmpID, {_sql_mdyy('DOB')} AS birth_date, {_sql_mdyy('DateofHire')} AS hire_date FROM s)
SELECT EmpID, birth_date, hire_date,
  CAST(round_even((DATE '2019-01-01' - birth_date) / 365.25, 0) AS INTEGER) AS age,
  CAST(round_even((DATE '2019-01-01' - hire_date) / 365.25, 0) AS INTEGER) AS tenure_years
FROM d
"""


def implausible_ages(spark: SparkSession, tables: str) -> DataFrame:
    """Count of second-system ages outside 16-80, as a warning; the data is unchanged."""
    ages = second_source_age_tenure(spark, tables)
    return ages.agg(F.count(F.lit(1)).alias("n_employees"),
                    F.count_if(F.col("age").isNull()).alias("n_null_age"),
                    F.count_if((F.col("age") < 16) | (F.col("age") > 80)).alias("n_implausible"))


IMPLAUSIBLE_AGES_SQL = f"""
WITH a AS ({SECOND_DATES_SQL})
SELECT count(*) AS n_employees, count(*) FILTER (WHERE age IS NULL) AS n_null_age,
  count(*) FILTER (WHERE age < 16 OR age > 80) AS n_implausible FROM a
"""


def mask_involuntary_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Second-system exit label counting only voluntary exits."""
    src = second_source(spark, tables)
    inv = align.involuntary_reason("TermReason")
    return src.select("EmpID", F.when(~inv, F.col("Termd")).cast("int").alias("attrition_label"),
                      inv.alias("is_involuntary"))


MASKED_LABELS_SQL = """
WITH s AS (SELECT DISTINCT EmpID, Termd, TermReason FROM hr_second_source),
m AS (SELECT *, coalesce(regexp_matches(TermReason, '(?i)(layoff|downsizing)'), FALSE) AS inv FROM s)
SELECT EmpID, CAST(CASE WHEN NOT inv THEN Termd END AS INTEGER) AS attrition_label, inv AS is_involuntary FROM m
"""


def stack_unified_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Both sources projected to id, source and gender, stacked after a column-set check."""
    ibm = hr_raw(spark, tables).select(prefixed_id("ibm", "EmployeeNumber").alias("employee_id"),
                                       F.lit("ibm").alias("source_dataset"), F.col("Gender").alias("gender"))
    hrd = read_table(spark, tables, "hr_second_source").select(
        F.lit("hrd").alias("source_dataset"), align.second_gender("Sex").alias("gender"),
        prefixed_id("hrd", "EmpID").alias("employee_id"))
    stacked = align.union_checked(ibm, hrd)
    path = work_dir(spark, "stacked_sources")
    stacked.write.parquet(path)
    return spark.read.parquet(path)


STACKED_SOURCES_SQL = f"""
SELECT 'ibm_' || CAST(EmployeeNumber AS VARCHAR) AS employee_id, 'ibm' AS source_dataset, Gender AS gender
FROM hr_snapshot
UNION ALL
SELECT 'hrd_' || CAST(EmpID AS VARCHAR), 'hrd', {SQL_SECOND_GENDER} FROM hr_second_source
"""


def align_hr_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Both sources mapped to the 19-column unified schema, checked, stacked and written."""
    ibm = align.harmonize_primary(hr_raw(spark, tables))
    hrd = align.harmonize_second(read_table(spark, tables, "hr_second_source"))
    unified = align.union_checked(ibm, hrd)
    path = work_dir(spark, "unified_sources")
    unified.write.parquet(path)
    return spark.read.parquet(path)
