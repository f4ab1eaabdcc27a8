"""Sampling, enrichment and defect-injection jobs over the first copy of each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.hashing import uniform
from churnlens.functions.text import standardize_text
from churnlens.operators import clean
from churnlens.operators import inject as inj
from churnlens.plans.common import KEY, SQL_FIRST_ROWS, hr_first, hr_raw, second_source, sql_title, sql_u
from churnlens.session import checkpointed, work_dir


# What the log names as the column of a copied row.
WHOLE_ROW = "<row>"


def write_both(spark: SparkSession, name: str, folder: str | None, changed: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the changed table to ``<folder>/table`` and its log to ``<folder>/defect_log``; return both read back.

    Without ``folder`` they go to a fresh one in the shared work folder.
    """
    folder = folder or work_dir(spark, name)
    changed.write.parquet(f"{folder}/table")
    log.write.parquet(f"{folder}/defect_log")
    return spark.read.parquet(f"{folder}/table"), spark.read.parquet(f"{folder}/defect_log")


def sample_exact(spark: SparkSession, tables: str) -> DataFrame:
    """35% of employees with tenure of at most one year, chosen by hash rank."""
    first = hr_first(spark, tables, ["YearsAtCompany"])
    return inj.sample_exact(first, 0.35, "mar", F.col("YearsAtCompany") <= 1).select(KEY, "u")


SAMPLE_SQL = f"""WITH {SQL_FIRST_ROWS},
m AS (SELECT *, {sql_u('mar')} AS u FROM hr_first WHERE YearsAtCompany <= 1),
k AS (SELECT floor(0.35 * count(*)) AS k FROM m)
SELECT EmployeeNumber, u FROM m, k QUALIFY row_number() OVER (ORDER BY u, EmployeeNumber) <= k.k"""


def reconstruct_hire_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Hire date from tenure as of 2020-01-01 with a repeatable jitter of up to a year."""
    return hr_first(spark, tables, ["YearsAtCompany"]).select(KEY, inj.hire_dates().alias("hire_date"))


HIRE_DATES_SQL = f"""WITH {SQL_FIRST_ROWS}
SELECT EmployeeNumber, CAST(DATE '2020-01-01' - CAST(round_even(YearsAtCompany * 365.25, 0) AS INTEGER)
  + CAST(floor(365 * {sql_u('hire_jitter')}) AS INTEGER) AS DATE) AS hire_date FROM hr_first"""


def fill_termination_notes(spark: SparkSession, tables: str) -> DataFrame:
    """An exit note per leaver from the involuntary (a fifth) or voluntary pool; others empty."""
    return hr_first(spark, tables, ["Attrition"]).select(KEY, inj.termination_notes().alias("TerminationNotes"))


def _pool_sql(pool):
    return "[" + ", ".join("'" + p + "'" for p in pool) + "]"


NOTES_SQL = f"""WITH {SQL_FIRST_ROWS}
SELECT EmployeeNumber, CASE WHEN Attrition = 'Yes' THEN
  CASE WHEN {sql_u('involuntary')} < 0.20
       THEN {_pool_sql(inj.INVOLUNTARY_NOTES)}[CAST(floor(3 * {sql_u('note_pick')}) AS INTEGER) + 1]
       ELSE {_pool_sql(inj.VOLUNTARY_NOTES)}[CAST(floor(5 * {sql_u('note_pick')}) AS INTEGER) + 1] END
  ELSE '' END AS TerminationNotes FROM hr_first"""


def assign_managers(spark: SparkSession, tables: str) -> DataFrame:
    """A manager id per employee, about one manager per eight staff of the department."""
    first = hr_first(spark, tables, ["Department"]).withColumn("Department", clean.standardize_department("Department"))
    return inj.assign_within_group(first, "Department").select(KEY, "manager_id")


_DEPT_SQL = (f"CASE {sql_title('Department')} WHEN 'R&D' THEN 'Research & Development' "
             f"WHEN 'Research And Development' THEN 'Research & Development' WHEN 'Hr' THEN 'Human Resources' "
             f"ELSE {sql_title('Department')} END")

MANAGERS_SQL = f"""WITH {SQL_FIRST_ROWS},
d AS (SELECT EmployeeNumber, {_DEPT_SQL} AS dept FROM hr_first),
c AS (SELECT dept, count(*) AS c FROM d GROUP BY dept)
SELECT EmployeeNumber, 'MGR_' || coalesce(upper(d.dept[1:3]), 'NUL') || '_'
  || printf('%02d', CAST(1 + floor(greatest(2, floor(c.c / 8)) * {sql_u('manager')}) AS INTEGER)) AS manager_id
FROM d JOIN c ON d.dept IS NOT DISTINCT FROM c.dept"""


def enrich_from_donor(spark: SparkSession, tables: str) -> DataFrame:
    """A recruitment source per employee drawn at the second system's observed frequencies."""
    first = hr_first(spark, tables, [])
    donor = second_source(spark, tables).select("RecruitmentSource")
    out = inj.draw_from_distribution(first, donor, "RecruitmentSource", "recruitment_source", "recruitment_source")
    return out.select(KEY, "recruitment_source")


DONOR_SQL = f"""WITH {SQL_FIRST_ROWS},
donor AS (SELECT RecruitmentSource AS v, count(*) AS n FROM (SELECT DISTINCT EmpID, RecruitmentSource
          FROM hr_second_source) WHERE RecruitmentSource IS NOT NULL GROUP BY 1),
cum AS (SELECT v, (sum(n) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) - n) / sum(n) OVER () AS lo,
          sum(n) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS hi FROM donor),
e AS (SELECT EmployeeNumber, {sql_u('recruitment_source')} AS u FROM hr_first)
SELECT EmployeeNumber, v AS recruitment_source FROM e JOIN cum ON u >= lo AND u < hi"""


def _k(frac: float, n: int) -> int:
    return round(frac * n)


def _floor_share(frac: float):
    return lambda m: inj.floor_share(frac, m)


def missing_values(table: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """MCAR distance, MAR income among new hires, MNAR ratings among leavers.

    The three picks touch different columns and their pools do not depend on
    each other's changes, so all are flagged first and logged in one pass.
    """
    steps = [("DistanceFromHome", "missing_MCAR", "mcar", None, _k(0.04, n)),
             ("MonthlyIncome", "missing_MAR", "mar", F.col("YearsAtCompany") <= 1, _floor_share(0.35)),
             ("PerformanceRating", "missing_MNAR", "mnar", F.col("Attrition") == "Yes", _floor_share(0.25))]
    flags = {f"_p{i}": inj.smallest_k_flag(table, salt, k, where=where)
             for i, (_, _, salt, where, k) in enumerate(steps)}
    staged = table.withColumns(flags)
    log = inj.log_entries(staged, [(f"_p{i}", col, issue) for i, (col, issue, *_) in enumerate(steps)])
    nulled = staged.withColumns({col: F.when(~F.col(f"_p{i}"), F.col(col))
                                 for i, (col, *_) in enumerate(steps)}).drop(*flags)
    return nulled, log


def inject_missing_values(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Log of cells removed completely at random, by tenure, and by outcome; writes table and log."""
    first = checkpointed(hr_first(spark, tables))
    return write_both(spark, "missing_values", folder, *missing_values(first, first.count()))[1]


MISSING_LOG_SQL = f"""WITH {SQL_FIRST_ROWS},
a AS (SELECT EmployeeNumber, 'DistanceFromHome' AS "column", 'missing_MCAR' AS issue_type,
        CAST(DistanceFromHome AS VARCHAR) AS original_value FROM hr_first
      QUALIFY row_number() OVER (ORDER BY {sql_u('mcar')}, EmployeeNumber)
        <= (SELECT round_even(0.04 * count(*), 0) FROM hr_first)),
b AS (SELECT EmployeeNumber, 'MonthlyIncome', 'missing_MAR', CAST(MonthlyIncome AS VARCHAR) FROM hr_first
      WHERE YearsAtCompany <= 1 QUALIFY row_number() OVER (ORDER BY {sql_u('mar')}, EmployeeNumber)
        <= (SELECT floor(0.35 * count(*)) FROM hr_first WHERE YearsAtCompany <= 1)),
c AS (SELECT EmployeeNumber, 'PerformanceRating', 'missing_MNAR', CAST(PerformanceRating AS VARCHAR) FROM hr_first
      WHERE Attrition = 'Yes' QUALIFY row_number() OVER (ORDER BY {sql_u('mnar')}, EmployeeNumber)
        <= (SELECT floor(0.25 * count(*)) FROM hr_first WHERE Attrition = 'Yes'))
SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c"""


def spelling_variants(table: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Drifted department spellings, abbreviated overtime flags and padded gender values.

    Departments are expected in their standard spelling; a picked row takes a
    variant from its department's list and is logged only if the text changed.
    """
    flags = {"_pd": inj.smallest_k_flag(table, "dept", _k(0.15, n)),
             "_po": inj.smallest_k_flag(table, "overtime", _k(0.10, n)),
             "_pg": inj.smallest_k_flag(table, "gender", _k(0.08, n))}
    staged = table.withColumns(flags).withColumn(
        "_dept", inj.spelling_variant("Department", inj.DEPARTMENT_VARIANTS, uniform("dept_pick", KEY)))
    staged = staged.withColumn("_pd", F.col("_pd") & F.coalesce(F.col("_dept") != F.col("Department"), F.lit(False)))
    log = inj.log_entries(staged, [("_pd", "Department", "categorical_inconsistency"),
                                   ("_po", "OverTime", "categorical_inconsistency"),
                                   ("_pg", "Gender", "whitespace")])
    changed = staged.withColumns({
        "Department": F.when(F.col("_pd"), F.col("_dept")).otherwise(F.col("Department")),
        "OverTime": F.when(F.col("_po"), inj.abbreviate("OverTime")).otherwise(F.col("OverTime")),
        "Gender": F.when(F.col("_pg"), F.concat(F.col("Gender"), F.lit(" "))).otherwise(F.col("Gender")),
    }).drop("_pd", "_po", "_pg", "_dept")
    return changed, log


def _standard_categories(first: DataFrame) -> DataFrame:
    return first.withColumns({"Department": clean.standardize_department("Department"),
                              "Gender": standardize_text("Gender")})


def inject_spelling_variants(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Log of drifted department spellings, abbreviated overtime flags and padded gender values; writes table and log."""
    first = checkpointed(_standard_categories(hr_first(spark, tables)))
    return write_both(spark, "spelling_variants", folder, *spelling_variants(first, first.count()))[1]


def _variant_list_sql(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {_pool_sql(v)}" for k, v in inj.DEPARTMENT_VARIANTS.items())
    return f"CASE {c} {cases} END"


SPELLING_LOG_SQL = f"""WITH {SQL_FIRST_ROWS},
n AS (SELECT count(*) AS n FROM hr_first),
s AS (SELECT EmployeeNumber, {_DEPT_SQL} AS dept, {sql_title('Gender')} AS gender, OverTime,
        {sql_u('dept_pick')} AS up,
        row_number() OVER (ORDER BY {sql_u('dept')}, EmployeeNumber) <= (SELECT round_even(0.15 * n, 0) FROM n) AS pd,
        row_number() OVER (ORDER BY {sql_u('overtime')}, EmployeeNumber)
          <= (SELECT round_even(0.10 * n, 0) FROM n) AS po,
        row_number() OVER (ORDER BY {sql_u('gender')}, EmployeeNumber)
          <= (SELECT round_even(0.08 * n, 0) FROM n) AS pg
      FROM hr_first),
d AS (SELECT *, {_variant_list_sql('dept')} AS opts FROM s)
SELECT EmployeeNumber, 'Department' AS "column", 'categorical_inconsistency' AS issue_type, dept AS original_value
FROM d WHERE pd AND opts IS NOT NULL AND opts[CAST(floor(len(opts) * up) AS INTEGER) + 1] <> dept
UNION ALL SELECT EmployeeNumber, 'OverTime', 'categorical_inconsistency', OverTime FROM d WHERE po
UNION ALL SELECT EmployeeNumber, 'Gender', 'whitespace', gender FROM d WHERE pg"""


def date_formats(table: DataFrame, n: int, dates: str = "_hire_date") -> tuple[DataFrame, DataFrame]:
    """``HireDate`` as text in a mix of four formats, a hundredth replaced by an invalid placeholder.

    ``dates`` names the date column written out (dropped afterwards).  Only the
    placeholders are logged, with the ISO date as the original value; null
    dates stay null and are never logged.  Adds ``_date_logged``.
    """
    bad = inj.smallest_k_flag(table, "date_invalid", _k(0.01, n)) & F.col(dates).isNotNull()
    staged = table.withColumn("_date_logged", bad)
    text = inj.date_as_mixed_text(dates, uniform("date_format", KEY))
    log = inj.log_rows(staged, "_date_logged", "HireDate", "invalid_date", F.date_format(dates, "yyyy-MM-dd"))
    out = staged.withColumn("HireDate", F.when(F.col("_date_logged"), F.lit(inj.INVALID_DATE_TEXT))
                            .otherwise(text)).drop(dates)
    return out, log


def inject_date_formats(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Reconstructed hire dates written as mixed-format text, with logged invalid placeholders; writes table and log."""
    first = checkpointed(hr_first(spark, tables)).withColumn("_hire_date", inj.hire_dates())
    changed, log = date_formats(first, first.count())
    table, _ = write_both(spark, "date_formats", folder, changed.withColumnRenamed("_date_logged", "logged"), log)
    return table.select(KEY, "HireDate", "logged")


DATE_FORMATS_SQL = f"""WITH {SQL_FIRST_ROWS},
d AS (SELECT EmployeeNumber, CAST(DATE '2020-01-01' - CAST(round_even(YearsAtCompany * 365.25, 0) AS INTEGER)
          + CAST(floor(365 * {sql_u('hire_jitter')}) AS INTEGER) AS DATE) AS hd,
        {sql_u('date_format')} AS uf,
        row_number() OVER (ORDER BY {sql_u('date_invalid')}, EmployeeNumber)
          <= (SELECT round_even(0.01 * count(*), 0) FROM hr_first) AS pi
      FROM hr_first)
SELECT EmployeeNumber,
  CASE WHEN hd IS NULL THEN NULL WHEN pi THEN '00/00/0000'
       ELSE [strftime(hd, '%m/%d/%Y'), strftime(hd, '%d-%b-%Y'), strftime(hd, '%Y-%m-%d'),
             strftime(hd, '%d/%m/%y')][CAST(floor(4 * uf) AS INTEGER) + 1] END AS HireDate,
  coalesce(pi AND hd IS NOT NULL, false) AS logged
FROM d"""


def impossible_values(table: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Impossible ages, then tenures set to the (new) age plus five; logged in one pass."""
    k = _k(0.003, n)
    ages = F.array(*[F.lit(a) for a in inj.IMPOSSIBLE_AGES])
    staged = table.withColumns({"_pa": inj.smallest_k_flag(table, "age_impossible", k),
                                "_pt": inj.smallest_k_flag(table, "tenure_bad", k)})
    log = inj.log_entries(staged, [("_pa", "Age", "impossible_value"), ("_pt", "YearsAtCompany", "logical_inconsistency")])
    bad_age = F.element_at(ages, (F.floor(F.lit(4) * uniform("age_pick", KEY)) + 1).cast("int"))
    new_age = F.when(F.col("_pa"), bad_age.cast(table.schema["Age"].dataType)).otherwise(F.col("Age"))
    out = staged.withColumn("Age", new_age)
    out = out.withColumn("YearsAtCompany", F.when(F.col("_pt"), (F.col("Age") + 5).cast(
        table.schema["YearsAtCompany"].dataType)).otherwise(F.col("YearsAtCompany"))).drop("_pa", "_pt")
    return out, log


def inject_impossible_values(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Log of impossible ages and of tenures set to age plus five; writes table and log."""
    first = checkpointed(hr_first(spark, tables))
    return write_both(spark, "impossible_values", folder, *impossible_values(first, first.count()))[1]


IMPOSSIBLE_LOG_SQL = f"""WITH {SQL_FIRST_ROWS},
n AS (SELECT round_even(0.003 * count(*), 0) AS k FROM hr_first),
a AS (SELECT *, row_number() OVER (ORDER BY {sql_u('age_impossible')}, EmployeeNumber) <= (SELECT k FROM n) AS pa
      FROM hr_first),
a2 AS (SELECT *, CASE WHEN pa THEN [5, 12, 130, 145][CAST(floor(4 * {sql_u('age_pick')}) AS INTEGER) + 1]
         ELSE Age END AS age2 FROM a),
t AS (SELECT *, row_number() OVER (ORDER BY {sql_u('tenure_bad')}, EmployeeNumber) <= (SELECT k FROM n) AS pt FROM a2)
SELECT EmployeeNumber, 'Age' AS "column", 'impossible_value' AS issue_type, CAST(Age AS VARCHAR) AS original_value
FROM t WHERE pa
UNION ALL SELECT EmployeeNumber, 'YearsAtCompany', 'logical_inconsistency', CAST(YearsAtCompany AS VARCHAR)
FROM t WHERE pt"""


def scaled_values(table: DataFrame, n: int, outliers: bool = True,
                  unit_errors: bool = True) -> tuple[DataFrame, DataFrame]:
    """Income outliers (x15), then annual-instead-of-monthly errors (x12) on the current value.

    Both picks depend only on the key, so they are flagged first and logged
    in one pass; a unit error logs the value after any outlier change.
    """
    steps = [("_po", "income_outlier", 0.005, "outlier", 15)] if outliers else []
    steps += [("_pu", "unit_mismatch", 0.03, "unit_mismatch", 12)] if unit_errors else []
    staged = table.withColumns({flag: inj.smallest_k_flag(table, salt, _k(share, n))
                                for flag, salt, share, _, _ in steps})
    income, entries = F.col("MonthlyIncome"), []
    for flag, _, _, issue, factor in steps:
        entries.append((flag, "MonthlyIncome", issue, income))
        income = F.when(F.col(flag), income * factor).otherwise(income)
    log = inj.log_entries(staged, entries)
    out = staged.withColumn("MonthlyIncome", income).drop(*[s[0] for s in steps])
    return out, log


def inject_scaled_values(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Log of income outliers (x15) and annual-instead-of-monthly errors (x12); writes table and log."""
    first = checkpointed(hr_first(spark, tables))
    return write_both(spark, "scaled_values", folder, *scaled_values(first, first.count()))[1]


SCALED_LOG_SQL = f"""WITH {SQL_FIRST_ROWS},
n AS (SELECT count(*) AS n FROM hr_first),
a AS (SELECT *, row_number() OVER (ORDER BY {sql_u('income_outlier')}, EmployeeNumber)
        <= (SELECT round_even(0.005 * n, 0) FROM n) AS pa FROM hr_first),
b AS (SELECT *, CASE WHEN pa THEN MonthlyIncome * 15 ELSE MonthlyIncome END AS inc2,
        row_number() OVER (ORDER BY {sql_u('unit_mismatch')}, EmployeeNumber)
        <= (SELECT round_even(0.03 * n, 0) FROM n) AS pb FROM a)
SELECT EmployeeNumber, 'MonthlyIncome' AS "column", 'outlier' AS issue_type,
  CAST(MonthlyIncome AS VARCHAR) AS original_value FROM b WHERE pa
UNION ALL SELECT EmployeeNumber, 'MonthlyIncome', 'unit_mismatch', CAST(inc2 AS VARCHAR) FROM b WHERE pb"""


def duplicate_rows(table: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Copies to append (exact ones, and near ones with income jittered by up to 2%) and their log.

    The copies carry ``copy_kind``; an employee picked twice is copied twice.
    """
    k = _k(0.01, n)
    exact = table.where(inj.smallest_k_flag(table, "dup_exact", k)).withColumn("copy_kind", F.lit("exact"))
    picked_near = table.where(inj.smallest_k_flag(table, "dup_near", k))
    jitter = F.lit(0.98) + F.lit(0.04) * uniform("jitter", KEY)
    near = picked_near.withColumn("copy_kind", F.lit("near")).withColumn(
        "MonthlyIncome", F.bround(F.col("MonthlyIncome") * jitter, 0).cast(table.schema["MonthlyIncome"].dataType))
    copies = exact.unionByName(near)
    log = copies.select(KEY, F.lit(WHOLE_ROW).alias("column"), F.concat("copy_kind", F.lit("_duplicate")).alias("issue_type"),
                        F.lit(None).cast("string").alias("original_value"))
    return copies, log


def inject_duplicate_rows(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Appended copies: exact ones, and near ones with income jittered by up to 2%; writes originals, copies and log."""
    first = checkpointed(hr_first(spark, tables))
    copies, log = duplicate_rows(first, first.count())
    # Part files are numbered by partition, so the copies follow all originals.
    whole = first.withColumn("copy_kind", F.lit(None).cast("string")).unionByName(copies)
    table, _ = write_both(spark, "duplicate_rows", folder, whole, log)
    return table.where("copy_kind is not null").select(KEY, "copy_kind", "MonthlyIncome")


DUPLICATES_SQL = f"""WITH {SQL_FIRST_ROWS},
n AS (SELECT round_even(0.01 * count(*), 0) AS k FROM hr_first)
SELECT EmployeeNumber, 'exact' AS copy_kind, MonthlyIncome FROM hr_first
QUALIFY row_number() OVER (ORDER BY {sql_u('dup_exact')}, EmployeeNumber) <= (SELECT k FROM n)
UNION ALL
SELECT EmployeeNumber, 'near', round_even(MonthlyIncome * (0.98 + 0.04 * {sql_u('jitter')}), 0) FROM hr_first
QUALIFY row_number() OVER (ORDER BY {sql_u('dup_near')}, EmployeeNumber) <= (SELECT k FROM n)"""


# Columns the enrichment step draws afresh for the clean base.
ENRICHED_COLS = ["race_ethnicity", "recruitment_source", "manager_id"]


def enrich_employees(clean_table: DataFrame, donor: DataFrame) -> DataFrame:
    """Race and recruitment source drawn at the donor system's frequencies, managers by department."""
    base = clean_table.drop(*[c for c in ENRICHED_COLS if c in clean_table.columns])
    base = inj.draw_from_distribution(base, donor.select("RaceDesc"), "RaceDesc", "race_ethnicity", "race_ethnicity")
    base = inj.draw_from_distribution(base, donor.select("RecruitmentSource"), "RecruitmentSource",
                                      "recruitment_source", "recruitment_source")
    return inj.assign_within_group(base, "Department")


def corrupt_employees(clean_table: DataFrame, donor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enrich a clean employee table and inject the planned defects, in order.

    Steps: enrichment, missing values (MCAR, MAR, MNAR), spelling drift,
    mixed-format and invalid hire dates, income outliers, impossible ages and
    tenures, unit errors, exit notes, and last the appended exact and near
    copies.  Returns ``(raw, log)``: the raw table, originals first and copies
    after them, and one log row ``(EmployeeNumber, column, issue_type,
    original_value)`` per injected defect.  The enriched base is checkpointed
    so that every step's draws read one stable table.
    """
    drop = [c for c in ("HireDate", "TerminationNotes", "performance_rating_was_missing") if c in clean_table.columns]
    table = checkpointed(enrich_employees(clean_table.drop(*drop), donor))
    columns = table.columns
    n = table.count()
    table, log_missing = missing_values(table, n)
    table, log_spelling = spelling_variants(table, n)
    table, log_dates = date_formats(table.withColumn("_hire_date", inj.hire_dates()), n)
    table = table.drop("_date_logged")
    table, log_outliers = scaled_values(table, n, unit_errors=False)
    table, log_impossible = impossible_values(table, n)
    table, log_units = scaled_values(table, n, outliers=False)
    table = checkpointed(table.withColumn("TerminationNotes", inj.termination_notes()))
    copies, log_copies = duplicate_rows(table, n)
    ordered = columns + ["HireDate", "TerminationNotes"]
    # The union keeps the originals' partitions ahead of the copies', so written
    # part files list the originals first.
    raw = table.select(*ordered).unionByName(copies.select(*ordered))
    log = log_missing
    for part in (log_spelling, log_dates, log_outliers, log_impossible, log_units, log_copies):
        log = log.unionByName(part)
    return raw, log


def corrupt_hr_extract(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The cleaned extract, enriched and re-corrupted with logged defects, as a raw table.

    Writes the raw table and its defect log (see :func:`write_both`) and returns
    the table; the log is the answer key for testing cleaning jobs.
    """
    clean_table = clean.clean_employees(hr_raw(spark, tables, ordered=True), KEY)
    raw, log = corrupt_employees(clean_table, second_source(spark, tables))
    return write_both(spark, "corrupted_extract", folder, raw, log)[0]
