"""Set tests and first occurrences over keys of which one may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import stored

FILTER_BITS = 27  # 16 MB, whatever the number of keys
PAGE = 1 << 13  # 64-bit words of the filter put together in one task
CROWD = 50_000  # rows of one key compared in one task


def key_filter(keys: DataFrame) -> Broadcast:
    """Broadcast a bit per hash range that one of the ``key`` values (64-bit hashes) falls into.

    The filter has a fixed size.  It never misses a key; the fuller it is, the
    more others it lets through, so what passes needs an exact test afterwards.
    """
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = keys.select(F.shiftright(slot, 6).cast("int").alias("word"), (slot % 64).cast("int").alias("bit"))
    words = bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))

    def page(words: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(PAGE, np.uint64)
        table[words["word"] % PAGE] = words["bits"].to_numpy("i8").view("u8")
        return pd.DataFrame({"page": words["word"].iloc[:1] // PAGE, "bits": [table.tobytes()]})

    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for number, content in words.groupBy(F.floor(F.col("word") / PAGE)).applyInPandas(page, "page int, bits binary").collect():
        table[number * PAGE:(number + 1) * PAGE] = np.frombuffer(content, np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def in_batches(work, columns: str, size: int = 200_000):
    """Make ``work``, which yields one array (or single value) per column, hand over frames of about ``size`` rows."""
    names = columns.split()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for arrays in work(batches):
            waiting.append(arrays)
            rows += len(arrays[0])
            if rows >= size:
                yield frame(waiting)
                waiting, rows = [], 0
        if waiting:
            yield frame(waiting)

    def frame(waiting: list[tuple]) -> pd.DataFrame:
        lengths = [len(arrays[0]) for arrays in waiting]
        return pd.DataFrame({name: np.concatenate(parts) if isinstance(parts[0], np.ndarray) else np.repeat(parts, lengths)
                             for name, parts in zip(names, zip(*waiting))})

    return gather


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key falls into a range of the filter."""
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def flag_repeats(rows: DataFrame, order: list[str], crowd: int = CROWD) -> DataFrame:
    """Add ``again``: whether an earlier row in ``order`` (unique per row) has the same ``key``.

    Rows of a frequent key are dealt to several tasks; only the first row of
    each of these is then compared across them.  ``rows`` is read several
    times and should be a stored table.
    """
    bucket = F.pmod("key", F.lit(1 << 16))
    full = rows.groupBy(bucket.alias("_bucket")).count().where(F.col("count") > crowd)
    # At most 65,536 rows, one per bucket.
    dealt = rows.withColumn("_bucket", bucket).join(F.broadcast(full), "_bucket", "left")
    parts = F.coalesce(F.ceil(F.col("count") / crowd), F.lit(1))
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(*order), parts))
    near = Window.partitionBy("key", "_part").orderBy(*order)
    local = dealt.withColumn("again", F.row_number().over(near) > 1)
    across = Window.partitionBy("key").orderBy(*order)
    leading = local.where(~F.col("again") & F.col("count").isNotNull())
    settled = local.where(F.col("again") | F.col("count").isNull())
    return settled.union(leading.withColumn("again", F.row_number().over(across) > 1)).drop("_bucket", "_part", "count")


def look_up(rows: DataFrame, table: DataFrame, key: str, crowd: int = CROWD) -> DataFrame:
    """Inner join on ``key``, unique in ``table``; keys with over ``crowd`` of ``rows`` are not sent to one task.

    ``crowd`` grows with the rows, so at most 1,000 keys are that frequent and
    their part of the table can be broadcast.
    """
    limit = max(crowd, rows.count() // 1000)
    frequent = stored(rows.groupBy(key).count().where(F.col("count") > limit).select(key), "frequent")
    hot = rows.join(F.broadcast(table.join(F.broadcast(frequent), key, "left_semi")), key)
    return hot.unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(table, key))
