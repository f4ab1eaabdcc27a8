"""Sampling, enrichment and logged defect injection for testing cleaning jobs.

Every random choice is a hash draw ``u(salt)`` of the row key, and every
"k rows" choice takes the k smallest ``(u, key)`` through a threshold search,
so a run is repeatable whatever the partitioning.  Injectors return the
changed table and log rows ``(key, column, issue_type, original_value)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import date_from_duration
from churnlens.functions.hashing import uniform
from churnlens.operators.joins import join_small

# Exit-note phrase pools: involuntary framings first, then voluntary ones.
INVOLUNTARY_NOTES = ["night shift eliminated", "part of the March downsizing list", "duplicate payroll desk made redundant"]
VOLUNTARY_NOTES = ["retired early", "opened a bakery", "commute took too long", "stays home with a newborn",
                   "no promotion in sight"]
IMPOSSIBLE_AGES = [5, 12, 130, 145]
SNAPSHOT_DATE = "2020-01-01"
# Drifted spellings of each standard department name; the standard form comes first.
DEPARTMENT_VARIANTS = {
    "Sales": ["Sales", "sales", "SALES", " Sales"],
    "Research & Development": ["Research & Development", "R&D", "research & development",
                               "Research and Development "],
    "Human Resources": ["Human Resources", "human resources", "HR", "Human Resources "],
}
# Abbreviated forms of the yes/no flags.
FLAG_ABBREVIATIONS = {"Yes": "Y", "No": "N"}
# Text formats a hire date is written back in (Java patterns, English month names),
# and the placeholder of an unreadable date.
DATE_TEXT_FORMATS = ["MM/dd/yyyy", "dd-MMM-yyyy", "yyyy-MM-dd", "dd/MM/yy"]
INVALID_DATE_TEXT = "00/00/0000"


# Hash buckets of the k-smallest threshold search: the bucket counts come to
# the driver (at most this many rows), the edge bucket holds about n / BUCKETS rows.
THRESHOLD_BUCKETS = 1 << 16


def smallest_k_threshold(df: DataFrame, salt: str, k: int, key: str = "EmployeeNumber",
                         where: Column | None = None):
    """The largest ``(u(salt), key)`` among the k smallest, or None when k < 1.

    ``k`` may be a function of the number of rows passing ``where``.

    Instead of sorting the table, one grouped count over hash buckets finds the
    bucket holding the k-th draw; only that bucket (about n / 65536 rows, since
    the draws are uniform and keys unique) is ordered to find the exact edge.
    Returns ``(u, key, take_all)``; ``take_all`` is true when k reaches every row.
    """
    if not callable(k) and k < 1:
        return None
    u = uniform(salt, key)
    if where is not None:
        df = df.where(where)
    staged = df.select(F.col(key).alias("_key"), u.alias("_u")).where(F.col("_u").isNotNull())
    staged = staged.withColumn("_b", F.floor(F.col("_u") * THRESHOLD_BUCKETS).cast("int"))
    counts = sorted((r["_b"], r["n"]) for r in staged.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    if callable(k):
        k = k(sum(n for _, n in counts))
        if k < 1:
            return None
    below = 0
    for bucket, n in counts:
        if below + n >= k:
            rest = k - below
            edge = (staged.where(F.col("_b") == bucket).orderBy("_u", "_key").limit(rest)
                    .agg(F.max(F.struct("_u", "_key")).alias("m")).first()["m"])
            return edge["_u"], edge["_key"], False
        below += n
    return None, None, True


def smallest_k(df: DataFrame, salt: str, k: int, key: str = "EmployeeNumber", flag: str = "_pick",
               where: Column | None = None) -> DataFrame:
    """Flag the k rows with the smallest (u(salt), key), among rows passing ``where``; keys must be unique."""
    return df.withColumn(flag, smallest_k_flag(df, salt, k, key, where))


def smallest_k_flag(df: DataFrame, salt: str, k: int, key: str = "EmployeeNumber",
                    where: Column | None = None) -> Column:
    """The flag of :func:`smallest_k` as a column expression (the threshold is found eagerly)."""
    edge = smallest_k_threshold(df, salt, k, key, where)
    if edge is None:
        return F.lit(False)
    u_max, key_max, take_all = edge
    u = uniform(salt, key)
    picked = u.isNotNull() if take_all else \
        (u < F.lit(u_max)) | ((u == F.lit(u_max)) & (F.col(key) <= F.lit(key_max)))
    if where is not None:
        picked = picked & where
    return F.coalesce(picked, F.lit(False))


def floor_share(frac: float, m: int) -> int:
    """``floor(frac*m)`` of the fraction as written: 0.35 of 180 is 63, though floats give 62.99."""
    return int(Decimal(str(frac)) * m)


def sample_exact(df: DataFrame, frac: float, salt: str, where: Column | None = None,
                 key: str = "EmployeeNumber") -> DataFrame:
    """``round(frac*n)`` rows of the table, or ``floor(frac*m)`` of the rows passing ``where``."""
    base = df if where is None else df.where(where)
    m = base.count()
    k = round(frac * m) if where is None else floor_share(frac, m)
    picked = smallest_k(base, salt, k, key)
    return picked.where("_pick").drop("_pick").withColumn("u", uniform(salt, key))


def hire_dates(tenure: str = "YearsAtCompany", as_of: str = SNAPSHOT_DATE,
               key: str = "EmployeeNumber") -> Column:
    """Hire date from tenure at ``as_of`` plus a repeatable 0-364 day jitter."""
    return date_from_duration(tenure, as_of, F.floor(F.lit(365) * uniform("hire_jitter", key)))


def termination_notes(left: str = "Attrition", key: str = "EmployeeNumber",
                      involuntary: Sequence[str] = INVOLUNTARY_NOTES, voluntary: Sequence[str] = VOLUNTARY_NOTES,
                      share: float = 0.20) -> Column:
    """Leavers draw a phrase from the involuntary pool (share) or the voluntary pool; others get ''."""
    pick = uniform("note_pick", key)
    inv = F.array(*[F.lit(p) for p in involuntary])
    vol = F.array(*[F.lit(p) for p in voluntary])
    idx_i = F.floor(F.lit(len(involuntary)) * pick).cast("int")
    idx_v = F.floor(F.lit(len(voluntary)) * pick).cast("int")
    note = F.when(uniform("involuntary", key) < share, F.element_at(inv, idx_i + 1)) \
        .otherwise(F.element_at(vol, idx_v + 1))
    return F.when(F.col(left) == "Yes", note).otherwise(F.lit(""))


def assign_within_group(df: DataFrame, by: str, span: int = 8, key: str = "EmployeeNumber",
                        out: str = "manager_id") -> DataFrame:
    """One of ``max(2, floor(c/span))`` ids per group of c rows: ``MGR_<ABC>_<nn>``."""
    # Text with a mark in front, so that a missing group joins like any other.
    group = F.coalesce(F.concat(F.lit("="), F.col(by)), F.lit(""))
    keyed = df.withColumn("_group", group)
    j = join_small(keyed, keyed.groupBy("_group").agg(F.count(F.lit(1)).alias("_c")), ["_group"]).drop("_group")
    k = F.greatest(F.lit(2), F.floor(F.col("_c") / span))
    prefix = F.coalesce(F.upper(F.substring(F.col(by), 1, 3)), F.lit("NUL"))
    num = (F.lit(1) + F.floor(k * uniform("manager", key))).cast("int")
    return j.withColumn(out, F.concat(F.lit("MGR_"), prefix, F.lit("_"), F.format_string("%02d", num))).drop("_c")


def draw_from_distribution(df: DataFrame, donor: DataFrame, value: str, salt: str, out: str,
                           key: str = "EmployeeNumber", buckets: int = 1024) -> DataFrame:
    """Draw a category per row at the donor's frequencies (categories in ascending order).

    Category i covers ``[lo_i, hi_i)`` of the unit interval.  The interval
    lookup is an equi-join on ``floor(u * buckets)`` against the intervals
    expanded to the buckets they touch, then a range filter, so it stays exact
    and never needs a nested-loop join whatever the number of categories.
    """
    from pyspark.sql import Window
    counts = donor.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(Window.partitionBy()))
    cum = cum.withColumn("_hi", F.col("_cum") / F.col("_tot")).withColumn(
        "_lo", (F.col("_cum") - F.col("_n")) / F.col("_tot"))
    cells = cum.select(value, "_lo", "_hi", F.explode(F.sequence(
        F.floor(F.col("_lo") * buckets).cast("int"),
        F.least(F.floor(F.col("_hi") * buckets).cast("int"), F.lit(buckets - 1)))).alias("_b"))
    staged = df.withColumn("_u", uniform(salt, key)).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    j = staged.join(cells, "_b").where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    return j.withColumnRenamed(value, out).drop("_b", "_u", "_lo", "_hi")


def log_entries(df: DataFrame, entries, key: str = "EmployeeNumber") -> DataFrame:
    """Log rows for several ``(flag, column, issue[, original])`` changes in one pass over ``df``.

    ``original`` is the logged prior value; by default the column's current value.
    """
    def item(flag, col, issue, original=None):
        value = F.col(col) if original is None else original
        return F.when(F.col(flag), F.struct(F.lit(col).alias("column"), F.lit(issue).alias("issue_type"),
                                            value.cast("string").alias("original_value")))
    items = F.array(*[item(*e) for e in entries])
    return df.select(key, F.inline(F.filter(items, lambda e: e.isNotNull())))


def log_rows(df: DataFrame, picked: str, column: str, issue: str, original: Column,
             key: str = "EmployeeNumber") -> DataFrame:
    return df.where(F.col(picked)).select(key, F.lit(column).alias("column"), F.lit(issue).alias("issue_type"),
                                          original.cast("string").alias("original_value"))


def _literal_map(mapping) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.array(*[F.lit(x) for x in v]) if isinstance(v, (list, tuple)) else F.lit(v)]
    return F.create_map(*pairs)


def spelling_variant(c: str, variants, draw: Column) -> Column:
    """A variant of the value from its list, chosen by ``draw``; null for values without a list."""
    options = _literal_map(variants)[F.col(c)]
    return F.element_at(options, (F.floor(F.size(options) * draw) + 1).cast("int"))


def abbreviate(c: str, mapping=FLAG_ABBREVIATIONS) -> Column:
    """The abbreviated form of a known value; other values unchanged."""
    return F.coalesce(_literal_map(mapping)[F.col(c)], F.col(c))


def date_as_mixed_text(c: str, draw: Column, formats=DATE_TEXT_FORMATS) -> Column:
    """The date written in one of ``formats`` chosen by ``draw``; null dates stay null."""
    pick = F.floor(F.lit(len(formats)) * draw).cast("int")
    out = None
    for i, fmt in enumerate(formats):
        text = F.date_format(F.col(c), fmt)
        out = F.when(pick == i, text) if out is None else out.when(pick == i, text)
    return out
