"""Cleaning operators: keep-first de-duplication, text standardisation, range,
unit and tenure repairs, median and mode imputation, and change counts.

Statistics (medians, modes) are computed once and joined back: a one-row
global statistic through a broadcast cross join, group statistics through a
join that broadcasts them behind a size check and spreads hot groups beyond it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import HIRE_DATE_FORMATS, parse_mixed_dates
from churnlens.functions.text import replace_synonyms, standardize_text
from churnlens.operators.joins import join_small
from churnlens.operators.quantiles import exact_quantiles
from churnlens.session import stored
from churnlens.sources.tables import ORDER_COLS

# Department spellings folded onto the canonical names after title-casing.
DEPARTMENT_SYNONYMS = {
    "R&D": "Research & Development",
    "Research And Development": "Research & Development",
    "Hr": "Human Resources",
}
# Abbreviated yes/no flags.
FLAG_SYNONYMS = {"Y": "Yes", "N": "No"}


def dedup_keep_first(df: DataFrame, key: str, order: Sequence[str] = ORDER_COLS) -> DataFrame:
    """One row per ``key``: the first by ``order`` (stored file order by default).

    Written as ``min_by`` in a grouped aggregate, so each task collapses its
    copies before the shuffle; a key holding many copies costs one row per
    task, not one hot partition.
    """
    keep = [c for c in df.columns if c != key and c not in order]
    first = (df.groupBy(key)
               .agg(F.min_by(F.struct(*keep), F.struct(*order)).alias("_first")))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in keep])


def standardize_department(c) -> Column:
    return replace_synonyms(standardize_text(c), DEPARTMENT_SYNONYMS)


def standardize_flag(c) -> Column:
    return replace_synonyms(c, FLAG_SYNONYMS)


def _global_stat(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Attach a one-row statistic to every row (broadcast cross join of one row)."""
    return df.crossJoin(F.broadcast(df.agg(expr.alias(name))))


def with_medians(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Attach the exact median of each value over all rows to every row; all come from one pass."""
    medians = exact_quantiles(df, values, [0.5]).select(*[F.col(name)[0].alias(name) for name in values])
    return df.crossJoin(F.broadcast(medians))


def within(col: str, lo: float, hi: float) -> Column:
    """The value as a double, null outside [lo, hi]."""
    return F.when(F.col(col).between(lo, hi), F.col(col).cast("double"))


def _group_medians(df: DataFrame, col: str, by: str, name: str) -> DataFrame:
    """The exact median of each group; null without values there."""
    groups = exact_quantiles(df.where(F.col(by).isNotNull()), {name: F.col(col)}, [0.5], [by])
    return groups.select(by, F.col(name)[0].alias(name))


def repair_range(df: DataFrame, col: str, lo: float, hi: float, out: str, median: str | None = None) -> DataFrame:
    """Null values outside [lo, hi], then fill every null with the median of the rest.

    ``median`` names a column that already holds that median; it is dropped.
    """
    valid = within(col, lo, hi)
    staged = df if median else with_medians(df, {"_m": valid})
    return staged.withColumn(out, F.coalesce(valid, F.col(median or "_m"))).drop(median or "_m")


def cap_by_column(c, other, offset: float = 16) -> Column:
    """If ``c`` exceeds ``other - offset`` use ``max(other - offset, 0)``; nulls leave it."""
    c = F.col(c) if isinstance(c, str) else c
    other = F.col(other) if isinstance(other, str) else other
    limit = other - F.lit(offset)
    return F.when(c > limit, F.greatest(limit, F.lit(0)).cast("double")).otherwise(c.cast("double"))


def repair_units(df: DataFrame, col: str, by: str, out: str, factor: float = 6.0,
                 periods: float = 12.0, lo: float = 0.3, hi: float = 3.0, median: str | None = None) -> DataFrame:
    """Repair values that are annual figures or extreme outliers against a group median.

    With ``m`` the group median before any repair (the global median when the
    group is null or has no values): a value above ``factor*m`` becomes
    ``v/periods`` when that lies in ``[lo*m, hi*m]``, else ``hi*m``.
    ``median`` names a column that already holds the global median; it is dropped.
    """
    groups = _group_medians(df, col, by, "_gm")
    staged = df if median else with_medians(df, {"_all": F.col(col)})
    staged = join_small(staged, groups, [by], "left")
    m = F.coalesce(F.col("_gm"), F.col(median or "_all"))
    v = F.col(col).cast("double")
    per = v / F.lit(periods)
    fixed = F.when(v > F.lit(factor) * m,
                   F.when(per.between(F.lit(lo) * m, F.lit(hi) * m), per).otherwise(F.lit(hi) * m)
                   ).otherwise(v)
    return staged.withColumn(out, fixed).drop("_gm", median or "_all")


def impute_median(df: DataFrame, col: str, out: str, median: str | None = None) -> DataFrame:
    """Fill nulls with the global median, which the column ``median`` may already hold; it is dropped."""
    staged = df if median else with_medians(df, {"_m": F.col(col)})
    return staged.withColumn(out, F.coalesce(F.col(col).cast("double"), F.col(median or "_m"))).drop(median or "_m")


def impute_group_median(df: DataFrame, col: str, by: str, out: str) -> DataFrame:
    """Fill nulls with the median of the row's group; an all-null group stays null."""
    staged = join_small(df, _group_medians(df, col, by, "_gm"), [by], "left")
    return staged.withColumn(out, F.coalesce(F.col(col).cast("double"), F.col("_gm"))).drop("_gm")


def impute_mode(df: DataFrame, col: str, out: str, flag: str | None = None) -> DataFrame:
    """Optionally flag nulls (0/1), then fill them with the mode (ties take the smallest)."""
    if flag:
        df = df.withColumn(flag, F.col(col).isNull().cast("int"))
    staged = _global_stat(df, F.mode(F.col(col), True), "_mode")
    return staged.withColumn(out, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode")


def count_changes(before: DataFrame, after: DataFrame, key: str,
                  cols: Mapping[str, str]) -> DataFrame:
    """Per column: rows whose value changed (null-safe) and nulls remaining after.

    ``cols`` maps a column of ``before`` to its counterpart in ``after``;
    numeric values compare as numbers.
    """
    b = before.select(key, *[F.col(c).alias(f"_b_{i}") for i, c in enumerate(cols)])
    a = after.select(key, *[F.col(c).alias(f"_a_{i}") for i, c in enumerate(cols.values())])
    j = b.join(a, key)
    aggs = []
    types_b = dict(before.dtypes)
    for i, c in enumerate(cols):
        bv, av = F.col(f"_b_{i}"), F.col(f"_a_{i}")
        if types_b[c] != "string":
            bv, av = bv.cast("double"), av.cast("double")
        aggs.append(F.count_if(~bv.eqNullSafe(av)).alias(f"_c_{i}"))
        aggs.append(F.count_if(av.isNull()).alias(f"_n_{i}"))
    row = j.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_c_{i}").alias("n_changed"),
                              F.col(f"_n_{i}").alias("n_null_after")) for i, c in enumerate(cols)])
    return row.select(F.inline(rows))


def clean_employees(df: DataFrame, key: str = "EmployeeNumber") -> DataFrame:
    """The full employee cleaning preset, in order.

    Keep-first de-duplication; standardised department, gender and overtime;
    overtime flags written out; hire dates parsed month-first; ages outside 16-80 replaced by the median;
    tenure capped at age minus 16; incomes repaired against the job-level
    median; distance filled with the global median and income with the
    job-level median after the repair; performance rating flagged and filled
    with the mode.  ``Age`` becomes a double and ``HireDate`` a date.
    """
    if all(c in df.columns for c in ORDER_COLS):
        df = dedup_keep_first(df, key)
    df = df.withColumns({
        "Department": standardize_department("Department"),
        "Gender": standardize_text("Gender"),
        "OverTime": standardize_flag("OverTime"),
        "HireDate": parse_mixed_dates("HireDate", HIRE_DATE_FORMATS),
    })
    # Written once: each statistic below then reads only its own columns of the stored rows.
    df = stored(df, "first_copies")
    df = with_medians(df, {"_age_median": within("Age", 16, 80), "_income_median": F.col("MonthlyIncome"),
                           "_distance_median": F.col("DistanceFromHome")})
    df = repair_range(df, "Age", 16, 80, "_age", median="_age_median").drop("Age").withColumnRenamed("_age", "Age")
    df = df.withColumn("YearsAtCompany", cap_by_column("YearsAtCompany", "Age", 16))
    df = repair_units(df, "MonthlyIncome", "JobLevel", "_inc", median="_income_median")
    df = df.drop("MonthlyIncome").withColumnRenamed("_inc", "MonthlyIncome")
    df = impute_median(df, "DistanceFromHome", "_dist", median="_distance_median").drop("DistanceFromHome") \
        .withColumnRenamed("_dist", "DistanceFromHome")
    df = impute_group_median(df, "MonthlyIncome", "JobLevel", "_inc")
    df = df.drop("MonthlyIncome").withColumnRenamed("_inc", "MonthlyIncome")
    df = impute_mode(df, "PerformanceRating", "_perf", flag="performance_rating_was_missing")
    df = df.drop("PerformanceRating").withColumnRenamed("_perf", "PerformanceRating")
    return df
