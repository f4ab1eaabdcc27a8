"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import join_large
from churnlens.session import checkpointed


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them.

    The large star moves neighbours above the node, the small star the node and
    its neighbours below it; applied in turn they flatten every component.
    """
    both = links if small else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = join_large(both, least, "a")
    if small:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has two long columns.  Each step leaves one link per node in the
    end, and its table is written to the shared folder, so plans stay short.
    """
    first, second = links.columns
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now, before = checkpointed(now.where("a != b").distinct()), None
    while True:
        now = checkpointed(_star(_star(now, small=False), small=True))
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
