"""Joins against small dimension tables, broadcast only behind a size check.

A lookup key such as a shared course pool or a job role can match a large
share of the rows, so a shuffle join on it would send that share into one
task.  Below a row limit the small side is broadcast; above it the small side
is replicated over salt values and the large side spreads each key over
those salts, so no key lands in a single task either way.

Tables that both grow with the input are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000
SALTS = 64


def join_large(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, by sorting.

    Spark guesses the size of a table from its files.  Few narrow columns or
    exploded rows can make that guess far too low, and the driver would then
    gather a table of any size to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def join_small(large: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, salts: int = SALTS) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``on`` columns without a hot key task."""
    on = list(on)
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salts)).cast("int")
    salted_large = large.withColumn("_salt", spread)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_small, on + ["_salt"], how).drop("_salt")
