"""Distributed global ranks and running totals.

A plain ``Window.orderBy`` without a partition moves every row into one task.
These helpers sort by range instead, total each sorted partition, turn the
small per-partition totals into offsets, and finish with a window inside each
partition, so the work stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_rank_pid"


def _sorted_with_pid(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-sorted rows tagged with their partition.

    Range bounds come from a sample whose rows depend on the order in which
    shuffle blocks arrive, so two executions of the same sort may cut the
    range differently.  The tagged rows are persisted so that the
    per-partition totals and the in-partition sums read one and the same
    partitioning; a lost block is rebuilt from the same fixed bounds.
    """
    return df.orderBy(*order).withColumn(_PID, F.spark_partition_id()).persist()


def running_totals(df: DataFrame, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums in ``order`` (a total order) for each named expression.

    ``sums`` maps output name to the expression summed, e.g. ``{"rn": F.lit(1)}``
    gives a 1-based row number.
    """
    base = _sorted_with_pid(df, order)
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr.cast("long") if name == "rn" else expr)
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(within))
    totals = base.groupBy(_PID).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    # One row per partition: a bounded table, so one task for the offsets is fine.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                    for n in sums])
    out = local.join(F.broadcast(offsets), _PID)
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_o_{name}"))
    drop = [_PID] + [f"_{k}_{n}" for n in sums for k in ("v", "l", "o")]
    return out.drop(*drop)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order``, computed without a single-task window."""
    out = running_totals(df, order, {"rn": F.lit(1)})
    return out.withColumn(name, F.col("rn")).drop("rn") if name != "rn" else out
