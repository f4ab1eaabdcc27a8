"""Cleaning jobs over the primary HR extract, with reference SQL for each.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, and returns a DataFrame.  The SQL constants state the same
results in DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import HIRE_DATE_FORMATS, parse_mixed_dates
from churnlens.functions.text import standardize_text
from churnlens.operators import clean as ops
from churnlens.operators import features as feats
from churnlens.plans.common import (KEY, SQL_FIRST_ROWS, hr_first, hr_raw, sql_parse_hire_date,
                                    sql_title)
from churnlens.sources.tables import ORDER_COLS


def dedup_keep_first(spark: SparkSession, tables: str) -> DataFrame:
    """One row per employee, the first copy in stored order, all columns unchanged."""
    return hr_first(spark, tables)


FIRST_ROW_PER_EMPLOYEE_SQL = f"WITH {SQL_FIRST_ROWS} SELECT * FROM hr_first"


def standardize_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Raw department, gender and overtime spellings with their standardised values."""
    raw = hr_raw(spark, tables)
    melted = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value"))
        for c in ("Department", "Gender", "OverTime")])))
    counted = (melted.where(F.col("raw_value").isNotNull())
               .groupBy("column", "raw_value").agg(F.count(F.lit(1)).alias("n_rows")))
    clean = (F.when(F.col("column") == "Department", ops.standardize_department("raw_value"))
              .when(F.col("column") == "Gender", standardize_text("raw_value"))
              .otherwise(ops.standardize_flag("raw_value")))
    return counted.select("column", "raw_value", clean.alias("clean_value"), "n_rows")


STANDARDIZED_SPELLINGS_SQL = f"""
WITH raw AS (
  SELECT 'Department' AS "column", Department AS raw_value FROM hr_snapshot
  UNION ALL SELECT 'Gender', Gender FROM hr_snapshot
  UNION ALL SELECT 'OverTime', OverTime FROM hr_snapshot),
counted AS (SELECT "column", raw_value, count(*) AS n_rows FROM raw
            WHERE raw_value IS NOT NULL GROUP BY ALL),
titled AS (SELECT *, {sql_title('raw_value')} AS t FROM counted)
SELECT "column", raw_value,
  CASE WHEN "column" = 'OverTime' THEN
         CASE raw_value WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE raw_value END
       WHEN "column" = 'Department' THEN
         CASE t WHEN 'R&D' THEN 'Research & Development'
                WHEN 'Research And Development' THEN 'Research & Development'
                WHEN 'Hr' THEN 'Human Resources' ELSE t END
       ELSE t END AS clean_value,
  n_rows
FROM titled
"""


def parse_hire_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw hire-date string with its parsed date (month first)."""
    raw = hr_raw(spark, tables).where(F.col("HireDate").isNotNull())
    counted = raw.groupBy("HireDate").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("HireDate", parse_mixed_dates("HireDate", HIRE_DATE_FORMATS).alias("hire_date"),
                          "n_rows")


PARSED_HIRE_DATES_SQL = f"""
SELECT HireDate, {sql_parse_hire_date('HireDate')} AS hire_date, count(*) AS n_rows
FROM hr_snapshot WHERE HireDate IS NOT NULL GROUP BY HireDate
"""


def _age_repaired(raw: DataFrame) -> DataFrame:
    return ops.repair_range(raw, "Age", 16, 80, "Age_clean")


def repair_age_range(spark: SparkSession, tables: str) -> DataFrame:
    """Ages outside 16-80 replaced, with every missing age, by the median of the rest."""
    return _age_repaired(hr_raw(spark, tables)).select(KEY, "Age", "Age_clean")


SQL_AGE_CLEAN = """
age_m AS (SELECT median(CAST(Age AS DOUBLE)) AS m FROM hr_snapshot WHERE Age BETWEEN 16 AND 80),
age_clean AS (
  SELECT h.*, CASE WHEN Age BETWEEN 16 AND 80 THEN CAST(Age AS DOUBLE) ELSE age_m.m END AS Age_clean
  FROM hr_snapshot h CROSS JOIN age_m)"""

REPAIRED_AGES_SQL = f"WITH {SQL_AGE_CLEAN} SELECT EmployeeNumber, Age, Age_clean FROM age_clean"


def _tenure_capped(raw: DataFrame) -> DataFrame:
    aged = _age_repaired(raw)
    return aged.withColumn("YearsAtCompany_clean", ops.cap_by_column("YearsAtCompany", "Age_clean", 16))


def cap_tenure_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Tenure that implies starting work before 16 capped at repaired age minus 16."""
    return _tenure_capped(hr_raw(spark, tables)).select(KEY, "YearsAtCompany", "YearsAtCompany_clean")


SQL_TENURE_CLEAN = SQL_AGE_CLEAN + """,
tenure_clean AS (
  SELECT *, CASE WHEN YearsAtCompany > Age_clean - 16 THEN greatest(Age_clean - 16, 0)
                 ELSE YearsAtCompany END AS YearsAtCompany_clean
  FROM age_clean)"""

CAPPED_TENURE_SQL = f"WITH {SQL_TENURE_CLEAN} SELECT EmployeeNumber, YearsAtCompany, YearsAtCompany_clean FROM tenure_clean"


def _income_repaired(raw: DataFrame) -> DataFrame:
    return ops.repair_units(raw, "MonthlyIncome", "JobLevel", "MonthlyIncome_clean")


def repair_income_units(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly incomes that are annual figures or outliers repaired against the level median."""
    return _income_repaired(hr_raw(spark, tables)).select(KEY, "JobLevel", "MonthlyIncome",
                                                          "MonthlyIncome_clean")


SQL_INCOME_CLEAN = """
inc_g AS (SELECT JobLevel, median(MonthlyIncome) AS gm FROM hr_snapshot
          WHERE JobLevel IS NOT NULL GROUP BY JobLevel),
inc_a AS (SELECT median(MonthlyIncome) AS am FROM hr_snapshot),
inc_m AS (SELECT h.*, coalesce(inc_g.gm, inc_a.am) AS _m FROM hr_snapshot h
          LEFT JOIN inc_g USING (JobLevel) CROSS JOIN inc_a),
income_clean AS (
  SELECT * EXCLUDE (_m), CASE WHEN MonthlyIncome IS NULL THEN NULL
    WHEN MonthlyIncome > 6 * _m THEN
      CASE WHEN MonthlyIncome / 12 BETWEEN 0.3 * _m AND 3 * _m THEN MonthlyIncome / 12 ELSE 3 * _m END
    ELSE MonthlyIncome END AS MonthlyIncome_clean
  FROM inc_m)"""

REPAIRED_INCOMES_SQL = f"""WITH {SQL_INCOME_CLEAN}
SELECT EmployeeNumber, JobLevel, MonthlyIncome, MonthlyIncome_clean FROM income_clean"""


def _medians_imputed(raw: DataFrame) -> DataFrame:
    staged = _income_repaired(raw)
    staged = ops.impute_median(staged, "DistanceFromHome", "DistanceFromHome_filled")
    return ops.impute_group_median(staged, "MonthlyIncome_clean", "JobLevel", "MonthlyIncome_filled")


def impute_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Distance filled with the global median; income with its level's median after repair."""
    return _medians_imputed(hr_raw(spark, tables)).select(KEY, "DistanceFromHome_filled",
                                                          "MonthlyIncome_filled")


SQL_MEDIANS_FILLED = SQL_INCOME_CLEAN + """,
dist_m AS (SELECT median(DistanceFromHome) AS dm FROM hr_snapshot),
inc_f AS (SELECT JobLevel, median(MonthlyIncome_clean) AS fm FROM income_clean
          WHERE JobLevel IS NOT NULL GROUP BY JobLevel),
medians_filled AS (
  SELECT c.*, coalesce(c.DistanceFromHome, dist_m.dm) AS DistanceFromHome_filled,
         coalesce(c.MonthlyIncome_clean, inc_f.fm) AS MonthlyIncome_filled
  FROM income_clean c CROSS JOIN dist_m LEFT JOIN inc_f USING (JobLevel))"""

IMPUTED_MEDIANS_SQL = f"""WITH {SQL_MEDIANS_FILLED}
SELECT EmployeeNumber, DistanceFromHome_filled, MonthlyIncome_filled FROM medians_filled"""


def _mode_imputed(raw: DataFrame) -> DataFrame:
    return ops.impute_mode(raw, "PerformanceRating", "PerformanceRating_filled",
                           flag="performance_rating_was_missing")


def impute_mode_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Missing performance ratings flagged, then filled with the most common rating."""
    return _mode_imputed(hr_raw(spark, tables)).select(KEY, "PerformanceRating_filled",
                                                       "performance_rating_was_missing")


SQL_MODE_FILLED = """
perf_mode AS (SELECT PerformanceRating AS pm FROM hr_snapshot WHERE PerformanceRating IS NOT NULL
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mode_filled AS (
  SELECT h.*, coalesce(h.PerformanceRating, perf_mode.pm) AS PerformanceRating_filled,
         CAST(h.PerformanceRating IS NULL AS INTEGER) AS performance_rating_was_missing
  FROM hr_snapshot h LEFT JOIN perf_mode ON TRUE)"""

IMPUTED_MODE_SQL = f"""WITH {SQL_MODE_FILLED}
SELECT EmployeeNumber, PerformanceRating_filled, performance_rating_was_missing FROM mode_filled"""


def count_cell_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Cells changed per repaired column between the first rows and their repaired values."""
    raw = hr_raw(spark, tables, ordered=True)
    staged = _tenure_capped(raw)
    staged = _medians_imputed(staged)
    staged = _mode_imputed(staged)
    repaired = ops.dedup_keep_first(
        staged.select(KEY, *ORDER_COLS, "Age_clean", "YearsAtCompany_clean", "MonthlyIncome_filled",
                      "DistanceFromHome_filled", "PerformanceRating_filled"), KEY)
    before = ops.dedup_keep_first(raw, KEY)
    return ops.count_changes(before, repaired, KEY, {
        "Age": "Age_clean", "YearsAtCompany": "YearsAtCompany_clean",
        "MonthlyIncome": "MonthlyIncome_filled", "DistanceFromHome": "DistanceFromHome_filled",
        "PerformanceRating": "PerformanceRating_filled"})


_CHAIN_ON_ORDERED = (SQL_TENURE_CLEAN + "," + SQL_MEDIANS_FILLED + "," + SQL_MODE_FILLED).replace(
    "hr_snapshot", "hr_ord")

CELL_CHANGES_SQL = f"""
WITH hr_ord AS (SELECT row_number() OVER () AS _rn, * FROM hr_snapshot), {_CHAIN_ON_ORDERED},
firsts AS (SELECT * FROM hr_ord
           QUALIFY row_number() OVER (PARTITION BY EmployeeNumber ORDER BY _rn) = 1),
t_ord AS (SELECT _rn, YearsAtCompany_clean, Age_clean FROM tenure_clean),
m_ord AS (SELECT _rn, MonthlyIncome_filled, DistanceFromHome_filled FROM medians_filled),
p_ord AS (SELECT _rn, PerformanceRating_filled FROM mode_filled),
j AS (SELECT f.Age, f.YearsAtCompany, f.MonthlyIncome, f.DistanceFromHome, f.PerformanceRating,
             t.Age_clean, t.YearsAtCompany_clean, m.MonthlyIncome_filled, m.DistanceFromHome_filled,
             p.PerformanceRating_filled
      FROM firsts f JOIN t_ord t USING (_rn) JOIN m_ord m USING (_rn) JOIN p_ord p USING (_rn))
SELECT 'Age' AS "column", count(*) FILTER (WHERE CAST(Age AS DOUBLE) IS DISTINCT FROM Age_clean) AS n_changed,
       count(*) FILTER (WHERE Age_clean IS NULL) AS n_null_after FROM j
UNION ALL SELECT 'YearsAtCompany', count(*) FILTER (WHERE YearsAtCompany IS DISTINCT FROM YearsAtCompany_clean),
       count(*) FILTER (WHERE YearsAtCompany_clean IS NULL) FROM j
UNION ALL SELECT 'MonthlyIncome', count(*) FILTER (WHERE MonthlyIncome IS DISTINCT FROM MonthlyIncome_filled),
       count(*) FILTER (WHERE MonthlyIncome_filled IS NULL) FROM j
UNION ALL SELECT 'DistanceFromHome', count(*) FILTER (WHERE DistanceFromHome IS DISTINCT FROM DistanceFromHome_filled),
       count(*) FILTER (WHERE DistanceFromHome_filled IS NULL) FROM j
UNION ALL SELECT 'PerformanceRating',
       count(*) FILTER (WHERE PerformanceRating IS DISTINCT FROM PerformanceRating_filled),
       count(*) FILTER (WHERE PerformanceRating_filled IS NULL) FROM j
"""


def derive_features(spark: SparkSession, tables: str) -> DataFrame:
    """Model features for every stored row, nulls propagating."""
    raw = hr_raw(spark, tables).withColumn("hire_date", parse_mixed_dates("HireDate"))
    cols = feats.feature_columns(hire_date="hire_date")
    return raw.select(KEY, *[cols[c].alias(c) for c in
                             ("tenure_bucket", "age_group", "is_new_hire", "income_per_experience_year",
                              "satisfaction_composite", "hire_day_of_week", "hired_on_weekend")])


SQL_SATISFACTION_IBM = """((coalesce(EnvironmentSatisfaction, 0) + coalesce(JobSatisfaction, 0)
   + coalesce(RelationshipSatisfaction, 0) + coalesce(WorkLifeBalance, 0))::DOUBLE
  / nullif((EnvironmentSatisfaction IS NOT NULL)::INT + (JobSatisfaction IS NOT NULL)::INT
   + (RelationshipSatisfaction IS NOT NULL)::INT + (WorkLifeBalance IS NOT NULL)::INT, 0) - 1) / 3"""

SQL_TENURE_BUCKET = """CASE WHEN YearsAtCompany > -1 AND YearsAtCompany <= 2 THEN '0-2 yrs'
  WHEN YearsAtCompany > 2 AND YearsAtCompany <= 5 THEN '3-5 yrs'
  WHEN YearsAtCompany > 5 AND YearsAtCompany <= 10 THEN '6-10 yrs'
  WHEN YearsAtCompany > 10 AND YearsAtCompany <= 100 THEN '10+ yrs' END"""

SQL_AGE_GROUP = """CASE WHEN Age > 0 AND Age <= 25 THEN '<=25' WHEN Age > 25 AND Age <= 35 THEN '26-35'
  WHEN Age > 35 AND Age <= 45 THEN '36-45' WHEN Age > 45 AND Age <= 55 THEN '46-55'
  WHEN Age > 55 AND Age <= 100 THEN '56+' END"""

DERIVED_FEATURES_SQL = f"""
WITH d AS (SELECT *, {sql_parse_hire_date('HireDate')} AS hire_date FROM hr_snapshot)
SELECT EmployeeNumber,
  {SQL_TENURE_BUCKET} AS tenure_bucket,
  {SQL_AGE_GROUP} AS age_group,
  CASE WHEN YearsAtCompany <= 1 THEN 1 ELSE 0 END AS is_new_hire,
  CASE WHEN TotalWorkingYears + 1 <> 0 THEN MonthlyIncome / (TotalWorkingYears + 1) END
    AS income_per_experience_year,
  {SQL_SATISFACTION_IBM} AS satisfaction_composite,
  dayname(hire_date) AS hire_day_of_week,
  CASE WHEN hire_date IS NOT NULL THEN CAST(isodow(hire_date) >= 6 AS INTEGER) END AS hired_on_weekend
FROM d
"""


def exit_type_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Active, voluntary or involuntary per stored row, and the voluntary-only label."""
    raw = feats.add_exit_labels(hr_raw(spark, tables))
    return raw.select(KEY, "termination_type", "attrition_label_voluntary_only")


SQL_TERMINATION_TYPE = """CASE WHEN Attrition = 'Yes' THEN
    CASE WHEN coalesce(regexp_matches(TerminationNotes, '(?i)(eliminated|downsizing|redundant)'), FALSE)
         THEN 'Involuntary' ELSE 'Voluntary' END
  ELSE 'Active' END"""

EXIT_LABELS_SQL = f"""
WITH t AS (SELECT EmployeeNumber, Attrition, {SQL_TERMINATION_TYPE} AS termination_type FROM hr_snapshot)
SELECT EmployeeNumber, termination_type,
  CAST(CASE WHEN termination_type = 'Voluntary' THEN 1 WHEN termination_type = 'Involuntary' THEN NULL
            WHEN Attrition = 'No' THEN 0 END AS INTEGER) AS attrition_label_voluntary_only
FROM t
"""


def clean_hr_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The raw extract cleaned end to end: one row per employee, repaired and imputed."""
    return ops.clean_employees(hr_raw(spark, tables, ordered=True), KEY)
