"""Profiling jobs over the raw extracts, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import profile as prof
from churnlens.plans.common import HR_NUMERIC, HR_SNAPSHOT_SCHEMA, HR_STRING, TRAINING_STRING, hr_raw
from churnlens.sources.tables import read_table

# Columns summarised by the histogram job.
HISTOGRAM_COLS = ["Age", "MonthlyIncome", "YearsAtCompany", "DistanceFromHome"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def profile_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Position, name, Spark type and role of every column of the raw extract."""
    return prof.profile_schema(hr_raw(spark, tables))


SCHEMA_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS "column",
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
    ELSE lower(data_type) END AS spark_type,
  CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'SMALLINT', 'TINYINT', 'FLOAT')
       THEN 'numeric' ELSE 'categorical' END AS role,
  (SELECT count(*) FROM hr_snapshot) AS n_rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'hr_snapshot') AS INTEGER)
    AS n_columns
FROM information_schema.columns WHERE table_name = 'hr_snapshot'
"""


def profile_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Columns with missing values, worst first, with percent of rows."""
    return prof.profile_missing(hr_raw(spark, tables))


def _missing_expr(c: str, t: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '')" if t == "string" else \
        f"count(*) FILTER (WHERE {c} IS NULL)"


MISSING_PROFILE_SQL = f"""
WITH m AS ({_union([f"SELECT '{c}' AS \"column\", {_missing_expr(c, t)} AS n_missing, count(*) AS n FROM hr_snapshot"
                    for c, t in HR_SNAPSHOT_SCHEMA])})
SELECT "column", n_missing, round_even(100.0 * n_missing / n, 2) AS pct_missing,
  CAST(row_number() OVER (ORDER BY n_missing DESC, "column") AS INTEGER) AS rank
FROM m WHERE n_missing > 0
"""


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric column of the raw extract."""
    return prof.describe_numeric(hr_raw(spark, tables))


NUMERIC_SUMMARY_SQL = _union([
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
  stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25,
  quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max
FROM hr_snapshot""" for c in HR_NUMERIC])


def describe_categorical(spark: SparkSession, tables: str) -> DataFrame:
    """Non-null count, distinct values, top value and its count for the course history's text."""
    return prof.describe_categorical(read_table(spark, tables, "training_records"), TRAINING_STRING)


CATEGORICAL_SUMMARY_SQL = f"""
WITH v AS ({_union([f"SELECT '{c}' AS \"column\", {c} AS value FROM training_records" for c in TRAINING_STRING])}),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT "column", sum(n)::BIGINT AS count, count(*) AS n_distinct,
        arg_min(value, (-n, value)) AS top, max(n) AS freq FROM c GROUP BY "column"),
names AS ({_union([f"SELECT '{c}' AS \"column\"" for c in TRAINING_STRING])})
SELECT names."column", coalesce(count, 0)::BIGINT AS count, coalesce(n_distinct, 0)::BIGINT AS n_distinct,
       top, freq::BIGINT AS freq
FROM names LEFT JOIN s USING ("column")
"""


def category_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct count per text column, with the sorted values when there are at most 15."""
    return prof.category_domains(hr_raw(spark, tables), limit=15)


CATEGORY_DOMAINS_SQL = _union([
    f"""SELECT '{c}' AS "column", count(DISTINCT {c}) AS n_distinct,
  CASE WHEN count(DISTINCT {c}) <= 15 THEN list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) END
    AS domain
FROM hr_snapshot""" for c in HR_STRING])


def iqr_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Tukey fences and counts outside them, for numeric columns that have outliers."""
    return prof.iqr_outliers(hr_raw(spark, tables))


IQR_OUTLIERS_SQL = f"""
WITH q AS ({_union([f"SELECT '{c}' AS \"column\", quantile_cont({c}::DOUBLE, 0.25) AS q1, "
                    f"quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM hr_snapshot" for c in HR_NUMERIC])}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
n AS ({_union([f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < lower OR {c} > upper) AS n_outliers "
               f"FROM hr_snapshot, f WHERE f.\"column\" = '{c}'" for c in HR_NUMERIC])})
SELECT f."column", q1, q3, lower, upper, n_outliers FROM f JOIN n USING ("column") WHERE n_outliers > 0
"""


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, pairwise complete."""
    return prof.correlation_matrix(hr_raw(spark, tables))


def _corr_sql(a: str, b: str) -> str:
    x, y = f"{a}::DOUBLE", f"{b}::DOUBLE"
    r = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
         f"THEN greatest(least(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 1.0), -1.0) END")
    if a == b:
        r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM hr_snapshot"


CORRELATIONS_SQL = _union([_corr_sql(a, b) for a in HR_NUMERIC for b in HR_NUMERIC])


def top_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """The ten strongest correlations between distinct numeric columns."""
    return prof.top_correlations(prof.correlation_matrix(hr_raw(spark, tables)), 10)


TOP_CORRELATIONS_SQL = f"""
WITH c AS ({CORRELATIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, r
FROM c WHERE col_a < col_b AND r IS NOT NULL
ORDER BY rank LIMIT 10
"""


def histogram_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Equal-width histogram counts for age, income, tenure and distance."""
    return prof.histogram(hr_raw(spark, tables), HISTOGRAM_COLS)


HISTOGRAM_SQL = f"""
WITH v AS ({_union([f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM hr_snapshot WHERE {c} IS NOT NULL"
                    for c in HISTOGRAM_COLS])}),
s AS (SELECT "column", count(*) AS n, min(value) AS mn, max(value) AS mx,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
w AS (SELECT *, mx - mn AS rng, (mx - mn) / (log2(n::DOUBLE) + 1) AS sturges,
        2.0 * (q3 - q1) * pow(n::DOUBLE, -1.0 / 3.0) AS fd FROM s),
b AS (SELECT "column", mn, rng,
        CAST(CASE WHEN rng > 0 THEN greatest(ceil(rng / CASE WHEN fd > 0 THEN least(fd, sturges) ELSE sturges END), 1)
             ELSE 1 END AS INTEGER) AS bins FROM w),
g AS (SELECT v."column", v.value, b.mn, b.rng, b.bins,
        CAST(coalesce(least(greatest(floor((v.value - b.mn) * b.bins / nullif(b.rng, 0)) + 1, 1), b.bins), 1)
             AS INTEGER) AS g0
      FROM v JOIN b USING ("column")),
g1 AS (SELECT *, CASE WHEN value < mn + (g0 - 1)::DOUBLE * rng / bins THEN g0 - 1 ELSE g0 END AS g FROM g),
placed AS (SELECT "column", CASE WHEN g < bins AND value >= mn + g::DOUBLE * rng / bins THEN g + 1 ELSE g END
             AS bin FROM g1),
counts AS (SELECT "column", bin, count(*) AS count FROM placed GROUP BY ALL),
grid AS (SELECT "column", mn, rng, bins, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin FROM b)
SELECT grid."column", grid.bin, mn + (bin - 1)::DOUBLE * rng / bins AS lo, mn + bin::DOUBLE * rng / bins AS hi,
       coalesce(count, 0)::BIGINT AS count
FROM grid LEFT JOIN counts USING ("column", bin)
"""


def kernel_density(spark: SparkSession, tables: str) -> DataFrame:
    """Gaussian kernel density of monthly income on a 200-point grid."""
    return prof.density(hr_raw(spark, tables), "MonthlyIncome", 200)


KERNEL_DENSITY_SQL = """
WITH v AS (SELECT MonthlyIncome AS v FROM hr_snapshot WHERE MonthlyIncome IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM v),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM s),
g AS (SELECT *, mn - 3 * h AS lo, (mx + 3 * h - (mn - 3 * h)) / 199.0 AS step FROM h),
pts AS (SELECT p, lo + p * step AS x, n, h FROM g, range(200) t(p))
SELECT CAST(p + 1 AS INTEGER) AS point, x,
       sum(exp(-pow((x - v.v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM pts, v GROUP BY p, x, n, h
"""


# Raw tables with a natural key, as (table, key column).
KEYED_TABLES = [("hr_snapshot", "EmployeeNumber"), ("hr_second_source", "EmpID"),
                ("training_records", "TrainingID"), ("scoring_requests", "request_id")]


def duplicate_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Surplus whole-row copies and surplus key repeats of each keyed raw table."""
    parts = [prof.duplicate_counts(read_table(spark, tables, t), k, t) for t, k in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_COUNTS_SQL = _union([
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, (SELECT count(*) FROM {t}) AS n_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS surplus_keys"""
    for t, k in KEYED_TABLES])


def value_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of each course name, most common first."""
    return prof.value_counts(read_table(spark, tables, "training_records"), "CourseName")


VALUE_SHARES_SQL = """
WITH c AS (SELECT CourseName, count(*) AS n FROM training_records WHERE CourseName IS NOT NULL GROUP BY 1)
SELECT CourseName, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, CourseName) AS INTEGER) AS rank
FROM c
"""


def profile_hr_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The full data-quality profile as one long table (section, column, metric, value).

    Sections: schema, missing, numeric, categorical, domains, outliers,
    correlations, histogram, duplicates.
    """
    raw = hr_raw(spark, tables)
    training = read_table(spark, tables, "training_records")

    def long(section: str, df: DataFrame, col: str, metrics: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                          for m in metrics])
        return df.select(F.lit(section).alias("section"), F.col(col).cast("string").alias("column"),
                         F.inline(pairs))

    parts = [
        long("schema", prof.profile_schema(raw), "column", ["position", "spark_type", "role", "n_rows"]),
        long("missing", prof.profile_missing(raw), "column", ["n_missing", "pct_missing", "rank"]),
        long("numeric", prof.describe_numeric(raw), "column",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long("categorical", prof.describe_categorical(training, TRAINING_STRING), "column",
             ["count", "n_distinct", "top", "freq"]),
        long("domains", prof.category_domains(raw).withColumn("domain", F.to_json("domain")), "column",
             ["n_distinct", "domain"]),
        long("outliers", prof.iqr_outliers(raw), "column", ["q1", "q3", "lower", "upper", "n_outliers"]),
        long("correlations", prof.top_correlations(prof.correlation_matrix(raw)).withColumn(
            "pair", F.concat_ws("~", "col_a", "col_b")), "pair", ["rank", "r"]),
        long("histogram", prof.histogram(raw, HISTOGRAM_COLS).withColumn(
            "metric_col", F.concat_ws("#", "column", F.col("bin").cast("string"))), "metric_col",
             ["lo", "hi", "count"]),
        long("duplicates", prof.duplicate_counts(raw, "EmployeeNumber", "hr_snapshot"), "table_name",
             ["n_rows", "surplus_rows", "surplus_keys"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
