"""Remove every passage of at least 20 words that already occurred earlier in the corpus.

Documents are parsed relative to the corpus itself.  Content alone cuts texts
into overlapping reference blocks: each window of 20 words picks one short
phrase inside it, and successive windows with the same pick form a block.  The
first occurrence of each block enters the index.  A document is factored into
the longest runs of blocks that the index holds; all of their words repeat.
Where such a factor ends, the block is new but some of its windows may not be,
so there the windows are compared one by one.

Texts are read in place, once per step; filters of fixed size tell the next
step which blocks are worth comparing, and only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import stored, text_or_empty
from churnlens.llm.skew import FILTER_BITS, flag_repeats, in_batches, key_filter, passes
from churnlens.llm.windows import sliding_minimum
from churnlens.llm.word_arrays import WHITE, Runs, hash_words, mixed, word_bounds

LENGTH = 20  # words of the shortest passage removed
ANCHOR = 8  # words of the phrase that a window picks
ORDER = ["age", "row", "start"]


class Blocks:
    """The reference blocks of one text: ``anchor`` and ``block`` hashes, first window ``low`` and last window ``high``."""

    def __init__(self, text: str, length: int):
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ends = word_bounds(data, WHITE)
        self.length, size = length, min(ANCHOR, length)
        if len(starts) < length:
            self.low = self.high = np.zeros(0, np.int64)
            self.anchor = self.block = np.zeros(0, np.uint64)
            return
        self.runs = Runs(hash_words(data, starts, ends))
        at = np.arange(len(starts) - size + 1)
        phrases = self.runs.hashes(at, at + size)
        # The smallest hash wins, the leftmost among equal ones.
        spare = np.uint64(len(at).bit_length())
        picked = sliding_minimum(phrases >> spare << spare | at.astype(np.uint64), length - size + 1)
        self.low = np.flatnonzero(np.diff(picked, prepend=~picked[:1]))
        self.high = np.append(self.low[1:], len(picked)) - 1
        # Mixed again, as picked hashes are small.
        self.anchor = mixed(phrases[(picked[self.low] & ((np.uint64(1) << spare) - np.uint64(1))).astype(np.int64)])
        self.block = self.runs.hashes(self.low, self.high + length)


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells stored rows apart, and ``age``, which orders them by doc_id."""
    return docs.withColumns({"row": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
                             "age": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))})


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``key`` of every anchor that blocks have in common."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *(Blocks(text, length).anchor for text in batch["text"])])
            keys, counts = np.unique(found, return_counts=True)
            yield pd.DataFrame({"key": keys.view("i8"), "n": counts})

    return texts.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).where("n > 1").select("key")


def shared_blocks(texts: DataFrame, anchors, length: int) -> DataFrame:
    """The blocks at repeated anchors, with the words they span."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, row, age in zip(batch["text"], batch["row"], batch["age"]):
                blocks = Blocks(text, length)
                chosen = np.flatnonzero(passes(anchors.value, blocks.anchor))
                if len(chosen):
                    anchor = (blocks.anchor[chosen] >> np.uint64(64 - FILTER_BITS)).astype("i4")
                    yield blocks.block[chosen].view("i8"), anchor, age, row, blocks.low[chosen], blocks.high[chosen] + length

    return texts.mapInPandas(in_batches(find, "key anchor age row start end"),
                             "key long, anchor int, age long, row long, start int, end int")


def edge_windows(texts: DataFrame, anchors, firsts, length: int) -> DataFrame:
    """Single windows of the indexed blocks whose anchor other blocks have too."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, row, age in zip(batch["text"], batch["row"], batch["age"]):
                blocks = Blocks(text, length)
                chosen = passes(anchors.value, blocks.anchor) & passes(firsts.value, blocks.block ^ np.int64(row).view("u8"))
                if chosen.any():
                    starts = np.flatnonzero(np.repeat(chosen, blocks.high - blocks.low + 1))
                    yield blocks.runs.hashes(starts, starts + length).view("i8"), age, row, starts

    return texts.mapInPandas(in_batches(find, "key age row start"), "key long, age long, row long, start int")


def without_factors(text: Column, starts: Column, ends: Column) -> Column:
    """``n_words``, ``n_removed`` and the ``kept`` words joined by one space."""

    @F.pandas_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, starts, ends):
            words = text.encode().split()
            kept = words
            if low is not None:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, high, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, starts, ends)


def remove_factors(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages, to stored rows of ``docs``.

    The first occurrence stays: by doc_id, then by place in the text.  Rows that
    share a doc_id follow each other in a fixed order, and rows without one
    come last.  A null text counts as empty, and texts under ``length`` words
    stay whole.  An empty table gives an empty result.  Columns of ``docs`` with
    the names of results are replaced.
    """
    placed = with_place(docs.select("doc_id", text_or_empty().alias("text"), "_metadata"))
    texts = placed.select("text", "row", "age")
    anchors = key_filter(repeated_anchors(texts, length))
    blocks = stored(shared_blocks(texts, anchors, length), "blocks")
    new = ~F.col("again")
    parsed = stored(flag_repeats(blocks, ORDER).select(
        "age", "row", "start", "end", "again", F.when(new, F.col("key")).alias("key"), F.when(new, F.col("anchor")).alias("anchor")), "parsed")

    indexed = parsed.where(new)
    shared = indexed.groupBy("anchor").count().where("count > 1")
    shared = key_filter(shared.select(F.shiftleft(F.col("anchor").cast("long"), 64 - FILTER_BITS).alias("key")))
    firsts = key_filter(indexed.select(F.col("key").bitwiseXOR(F.col("row")).alias("key")))
    edges = stored(edge_windows(texts, shared, firsts, length), "edges")

    found = flag_repeats(edges, ORDER).withColumn("end", F.col("start") + length)
    factors = parsed.where("again").select("age", "row", "start", "end").unionByName(
        found.where("again").select("age", "row", "start", "end"))
    spans = factors.groupBy("age", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    results = ("n_words", "n_removed", "kept")
    whole = docs.select(F.struct(*[c for c in docs.columns if c not in results]).alias("doc"), "doc_id", "text", "_metadata")
    whole = with_place(whole).select("doc", "row", "age").join(spans, ["age", "row"], "left")
    cut = without_factors(F.coalesce("doc.text", F.lit("")), F.col("spans.start"), F.col("spans.end"))
    return whole.select("doc", cut.alias("cut")).select("doc.*", "cut.*")
