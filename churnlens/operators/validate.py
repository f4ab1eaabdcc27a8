"""Validation: named data checks in one shared scan, a JSON report that gates
the data write, and reconciliation of a checked table against a defect log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.reports import write_report_json


# Distinct values that a report spells out per column.
LISTED_VALUES = 1000


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    kind: str                      # not_null, unique, range, in_set
    lo: float | None = None
    hi: float | None = None
    allowed: tuple[str, ...] = ()


def not_null(col: str) -> Check:
    return Check("not_null", col, "not_null")


def unique(col: str) -> Check:
    return Check("unique", col, "unique")


def between(col: str, lo: float, hi: float, name: str | None = None) -> Check:
    return Check(name or f"value_range_{lo:g}_to_{hi:g}", col, "range", lo, hi)


def in_set(col: str, allowed: Sequence[str], name: str = "values_in_set") -> Check:
    return Check(name, col, "in_set", allowed=tuple(allowed))


def _aggs(i: int, c: Check) -> list[Column]:
    x = F.col(c.column)
    if c.kind == "not_null":
        return [(F.count_if(x.isNull()) == 0).alias(f"_p{i}"), F.lit(None).cast("string").alias(f"_d{i}")]
    if c.kind == "unique":
        return [(F.count_distinct(F.struct(x)) == F.count(F.lit(1))).alias(f"_p{i}"),
                F.lit(None).cast("string").alias(f"_d{i}")]
    if c.kind == "range":
        ok = F.coalesce(x.between(c.lo, c.hi), F.lit(False))
        details = F.concat(F.lit("min="), F.coalesce(F.min(x).cast("string"), F.lit("null")),
                           F.lit(", max="), F.coalesce(F.max(x).cast("string"), F.lit("null")))
        return [(F.count_if(~ok) == 0).alias(f"_p{i}"), details.alias(f"_d{i}")]
    ok = F.coalesce(x.isin(*c.allowed), F.lit(False))
    return [(F.count_if(~ok) == 0).alias(f"_p{i}"), F.lit(None).cast("string").alias(f"_d{i}")]


def found_values(df: DataFrame, columns: Sequence[str], listed: int = LISTED_VALUES) -> DataFrame:
    """Per column, ``found``: its distinct values in order; beyond ``listed`` of them, how many more there are."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in columns])))
    values = cells.where(F.col("value").isNotNull()).distinct()
    first = values.withColumn("_n", F.row_number().over(Window.partitionBy("column").orderBy("value")))
    lists = first.where(F.col("_n") <= listed).groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("values"))
    sizes = values.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    more = F.when(F.col("n") > listed, F.concat(F.lit(" and "), F.col("n") - listed, F.lit(" more"))).otherwise("")
    return lists.join(sizes, "column").select("column", F.concat(F.array_join("values", ", "), more).alias("found"))


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check``, ``column``, ``passed`` and ``details``.

    All checks share one aggregate; the values that set checks list come from
    a second pass over their columns.
    """
    aggs = [a for i, c in enumerate(checks) for a in _aggs(i, c)]
    results = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.lit(c.column).alias("column"),
                 F.col(f"_p{i}").alias("passed"), F.col(f"_d{i}").alias("details"), F.lit(c.kind).alias("_kind"))
        for i, c in enumerate(checks)])))
    listed = sorted({c.column for c in checks if c.kind == "in_set"})
    if not listed:
        return results.drop("_kind")
    # One row per checked column.
    results = results.join(F.broadcast(found_values(df, listed)), "column", "left")
    details = F.when(F.col("_kind") == "in_set", F.coalesce("found", F.lit(""))).otherwise(F.col("details"))
    return results.select("check", "column", "passed", details.alias("details"))


class ValidationFailed(RuntimeError):
    pass


def gate_write(df: DataFrame, checks: Sequence[Check], report_path: str, data_path: str | None) -> DataFrame:
    """Write the report first; write the data only when every check passed.

    Returns the report rows.  Raises ``ValidationFailed`` after writing the
    report when a check fails and a data path was given.
    """
    results = validate(df, checks).cache()
    doc = write_report_json(results, report_path, "passed", ("check", "column"))
    ok = doc.select("success").first()["success"]
    if data_path is not None:
        if not ok:
            raise ValidationFailed(f"data checks failed; see {report_path}")
        df.write.parquet(data_path)
    return results


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def reconcile_log(checked: DataFrame, log: DataFrame, key: str = "EmployeeNumber",
                  row_marker: str = "<row>") -> DataFrame:
    """Per logged (column, issue_type): defects logged, employees affected and restored.

    A whole-row copy is restored when the employee has exactly one row; a cell
    defect when the employee has rows and every row's value equals the logged
    original (numbers compare numerically).  Only the logged columns are
    unpivoted, so the checked table is read once.
    """
    types = {f.name: f.dataType for f in checked.schema.fields}
    cols = [r["column"] for r in log.where(F.col("column").isin(*types)).select("column").distinct().collect()]
    rows_per_key = checked.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    entries = log.select(key, "column", "issue_type", "original_value").distinct()
    pieces = []
    if cols:
        melted = checked.select(key, F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("_txt"),
                     (F.col(c).cast("double") if isinstance(types[c], NUMERIC) else F.lit(None).cast("double"))
                     .alias("_num"), F.lit(isinstance(types[c], NUMERIC)).alias("_isnum"))
            for c in cols])))
        cell = entries.where(F.col("column") != row_marker).join(melted, [key, "column"])
        match = F.when(F.col("_isnum"), F.col("_num") == F.col("original_value").try_cast("double")) \
                 .otherwise(F.col("_txt") == F.col("original_value"))
        per = cell.groupBy(key, "column", "issue_type", "original_value").agg(
            F.bool_and(F.coalesce(match, F.lit(False))).alias("_ok"))
        per = per.groupBy(key, "column", "issue_type").agg(F.bool_and("_ok").alias("_ok"))
        pieces.append(per)
    copies = (entries.where(F.col("column") == row_marker).select(key, "column", "issue_type").distinct()
              .join(rows_per_key, key).select(key, "column", "issue_type", (F.col("_n") == 1).alias("_ok")))
    pieces.append(copies)
    restored = pieces[0]
    for p in pieces[1:]:
        restored = restored.unionByName(p)
    logged = log.groupBy("column", "issue_type").agg(F.count(F.lit(1)).alias("n_logged"),
                                                     F.count_distinct(key).alias("n_employees"))
    ok = restored.groupBy("column", "issue_type").agg(F.count_if("_ok").alias("n_restored"))
    out = logged.join(ok, ["column", "issue_type"], "left")
    out = out.withColumn("n_restored", F.coalesce("n_restored", F.lit(0)).cast("long"))
    return out.withColumn("share_restored", F.col("n_restored") / F.col("n_employees"))
