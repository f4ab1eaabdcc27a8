"""JSON report sink: one document ``{success, results: [...]}`` per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report_json(results: DataFrame, path: str, passed_col: str = "passed",
                      order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Write the result rows as one JSON document and return it as a one-row table.

    ``success`` is true when every row passed.  Rows are kept in
    ``order_cols`` order inside ``results``.
    """
    fields = results.columns
    ordered = [c for c in order_cols] or fields
    doc = results.agg(
        F.coalesce(F.bool_and(F.col(passed_col)), F.lit(True)).alias("success"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ordered],
                                                 *[F.col(c).alias(f"_v_{c}") for c in fields]))),
            lambda r: F.struct(*[r[f"_v_{c}"].alias(c) for c in fields])).alias("results"))
    doc.coalesce(1).write.json(path)
    return doc


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back as one row per result, with the overall flag repeated."""
    doc = spark.read.json(path)
    return doc.select("success", F.inline("results"))
