"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import work_dir

# Longest memory of already seen words a Python worker keeps; it starts anew beyond that.
MEMO_LIMIT = 100_000
# Longer words are rare, or whole sentences of a script without spaces.
MEMO_WORD = 40


class Memo(dict):
    """Remembers ``compute(key)`` per short key, within a fixed number of entries."""

    def __init__(self, compute, limit: int = MEMO_LIMIT):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= MEMO_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    Later steps then start from files that survive a lost executor and do not
    repeat the work that led to them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def key_bucket(key: str, buckets: int) -> Column:
    """crc32 of the key written as text, modulo ``buckets``; null keys give null."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of the key, so a retry picks the same rows.

    Only for fitting models; everything else works on all rows.
    """
    total = rows.count()
    if total <= limit:
        return rows
    share = int(1_000_000 * limit / total)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, buckets: int, held_out: int, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most about ``limit`` labelled documents outside the held-out bucket."""
    usable = labels.where(F.col(label).isNotNull() & (key_bucket("doc_id", buckets) != held_out))
    # Bounded by ``limit``, hence safe to broadcast.
    chosen = bounded_sample(usable.select("doc_id", F.col(label).cast("int").alias("label")), limit)
    return docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
