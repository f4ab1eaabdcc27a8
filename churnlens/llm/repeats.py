"""Remove every passage of at least 100 bytes that already occurred earlier in the corpus.

Each window of 100 bytes picks one short string inside it, its anchor, by
content alone, so equal windows meet at equal anchors.  Where the surroundings
of an anchor are the same throughout, all but the first are repeats.  Where
they differ in part, the surroundings are sorted as suffixes: shards get their
own Burrows-Wheeler transforms, and the merge refines the order in which the
shards interleave, block by block, reading nothing but the transforms.  The
same passes yield the intervals of suffixes that share their first 100 bytes.
The surroundings of a frequent anchor are dealt to several tasks; the earliest
start of each interval there is then compared across them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import stored, text_or_empty
from churnlens.llm.windows import anchors, rolling_hashes

LENGTH = 100  # bytes of the shortest passage removed
ANCHOR = 32  # bytes of an anchor
BEFORE = LENGTH - ANCHOR  # bytes that a window can start before its anchor
STARTS = BEFORE + 1
AROUND = BEFORE + LENGTH
BLOCK = 25  # bytes that one symbol of a transform stands for
DEPTH = LENGTH // BLOCK
SHARD = 1_000  # surroundings per shard
BATCH = 3_000  # surroundings merged at a time, about


class Transform(NamedTuple):
    """The symbols before the sorted suffixes of a shard, deepest block first, and the final suffix order."""

    symbols: list[np.ndarray]
    order: np.ndarray


def transform(blocks: np.ndarray) -> Transform:
    """Sort the suffixes of one shard; ``blocks[d]`` has the symbol at depth ``d`` of each suffix."""
    order, symbols = np.arange(blocks.shape[1]), []
    for depth in reversed(range(len(blocks))):
        before = blocks[depth][order]
        symbols.append(before)
        order = order[np.argsort(before, kind="stable")]
    return Transform(symbols, order)


def merge_transforms(shards: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes (shards numbered on) and the number of each one's repeated interval.

    Starts from the shards one after the other.  Each pass reads the shards'
    next symbols in the current interleaving and moves each entry to the bucket
    of its symbol; neighbours stay in one interval while their symbols agree.
    """
    sizes = [len(s.order) for s in shards]
    source = np.repeat(np.arange(len(shards)), sizes)
    interval = np.zeros(len(source), np.int64)
    for step in range(len(shards[0].symbols)):
        symbol = np.empty(len(source), np.uint64)
        for number, shard in enumerate(shards):
            symbol[source == number] = shard.symbols[step]
        moved = np.argsort(symbol, kind="stable")
        source, symbol, interval = source[moved], symbol[moved], interval[moved]
        fresh = (np.diff(symbol, prepend=symbol[:1]) != 0) | (np.diff(interval, prepend=interval[:1]) != 0)
        interval = np.cumsum(fresh)
    order = np.empty(len(source), np.int64)
    for number, shard in enumerate(shards):
        order[source == number] = shard.order + sum(sizes[:number])
    return order, interval


def repeated_windows(around: np.ndarray, first: np.ndarray, last: np.ndarray, document: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the window starts of each surrounding also start earlier in another one.

    ``first`` and ``last`` bound the starts inside the document, ``document``
    ranks the documents and ``at`` is the place of start 0 there.
    """
    count = len(around)
    hashes = rolling_hashes(around.ravel(), BLOCK)
    starts = np.arange(STARTS)
    inside = (starts >= first[:, None]) & (starts <= last[:, None])
    shards, suffixes = [], []
    for low in range(0, count, SHARD):
        rows, columns = np.nonzero(inside[low:low + SHARD])
        places = (rows + low) * AROUND + columns
        shards.append(transform(np.stack([hashes[places + d * BLOCK] for d in range(DEPTH)])))
        suffixes.append((rows + low) * STARTS + columns)
    order, interval = merge_transforms(shards)
    where = np.concatenate(suffixes)[order]
    rows, columns = where // STARTS, where % STARTS
    age = (document[rows].astype(np.int64) << 40) + at[rows] + columns
    heads = np.flatnonzero(np.diff(interval, prepend=-1))
    oldest = np.minimum.reduceat(age, heads)
    found = np.zeros(count * STARTS, bool)
    found[where] = age != np.repeat(oldest, np.diff(np.append(heads, len(age))))
    return found.reshape(count, STARTS)


def find_anchors(table: DataFrame) -> DataFrame:
    """``anchor``, ``around`` (hash of the surroundings), ``age``, ``row`` and ``at`` for every anchor of every text."""

    @F.pandas_udf("struct<anchor: array<long>, around: array<long>, at: array<int>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            at, hashes = anchors(data, LENGTH, ANCHOR)
            wide = np.pad(data, (BEFORE, LENGTH)) if len(at) else data
            around = rolling_hashes(wide, AROUND)[at]
            # The ends of a text are part of the surroundings.
            cut = np.maximum(BEFORE - at, 0) + (np.maximum(at + LENGTH - len(data), 0) << 16)
            around = around ^ (cut.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            rows.append((hashes.view("i8"), around.view("i8"), at.astype("i4")))
        return pd.DataFrame(rows, columns=["anchor", "around", "at"])

    found = table.select("row", "age", find("_text").alias("found"))
    one = F.explode(F.arrays_zip("found.anchor", "found.around", "found.at"))
    return found.select("row", "age", one.alias("one")).select("row", "age", "one.*")


def deal_anchors(rows: DataFrame) -> DataFrame:
    """Add ``part``, which splits the surroundings of one anchor evenly over its number of ``parts``."""
    return rows.withColumn("part", F.pmod(F.xxhash64("row", "at"), F.col("parts")))


def compare_surroundings(rows: DataFrame) -> DataFrame:
    """Spans (``row``, ``start``, ``end``) that occurred before, from surroundings with their anchor and its ``parts``."""

    def merge(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        around = np.frombuffer(b"".join(part["bytes"]), np.uint8).reshape(-1, AROUND)
        at, size = part["at"].to_numpy("i8") - BEFORE, part["size"].to_numpy("i8")
        row, age = part["row"].to_numpy(), part["age"].to_numpy()
        ages = pd.MultiIndex.from_frame(part[["age", "row"]])
        document = ages.factorize(sort=True)[0]
        first, last = np.maximum(-at, 0), np.minimum(size - LENGTH - at, BEFORE)
        found = repeated_windows(around, first, last, document, at)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype("i1"), axis=1)
        index, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        yield pd.DataFrame({"row": row[index], "start": at[index] + low, "end": at[index] + high + LENGTH,
                            "age": age[index], "whole": 0, "blocks": 0, "repeated": True})
        # Of an anchor in several parts, the earliest start of each window is still to be compared.
        starts = np.arange(STARTS)
        open_ones = ~found & (starts >= first[:, None]) & (starts <= last[:, None]) & (part["parts"].to_numpy() > 1)[:, None]
        index, low = np.nonzero(open_ones)
        if len(index):
            places = index * AROUND + low
            hashes, blocks = rolling_hashes(around.ravel(), BLOCK), np.zeros(len(places), np.uint64)
            for depth in range(DEPTH):
                blocks = blocks * np.uint64(0x9E3779B97F4A7C15) + hashes[places + depth * BLOCK]
            whole = rolling_hashes(around.ravel(), LENGTH)[places]
            yield pd.DataFrame({"row": row[index], "start": at[index] + low, "end": at[index] + low + LENGTH,
                                "age": age[index], "whole": whole.view("i8"), "blocks": blocks.view("i8"), "repeated": False})

    def merge_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            group = waiting[["anchor", "part"]].to_numpy()
            ends = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1  # the last group may go on
            done = 0
            while len(ends) and ends[-1] - done >= BATCH:
                upto = ends[np.searchsorted(ends, done + BATCH)]
                yield from merge(waiting.iloc[done:upto])
                done = upto
            waiting = waiting.iloc[done:]
        if len(waiting):
            yield from merge(waiting)

    grouped = deal_anchors(rows).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    merged = stored(grouped.mapInPandas(
        merge_all, "row long, start long, end long, age long, whole long, blocks long, repeated boolean"), "merged")
    earliest = Window.partitionBy("whole", "blocks").orderBy("age", "row", "start")
    across = merged.where("not repeated").withColumn("place", F.rank().over(earliest)).where("place > 1")
    return merged.where("repeated").select("row", "start", "end").union(across.select("row", "start", "end"))


def remove_spans(text: str, spans: np.ndarray) -> tuple[bytes, int]:
    """Bytes outside all spans, and how many separate runs were removed."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(spans):
        return data.tobytes(), 0
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, np.clip(spans[:, 0], 0, len(data)), 1)
    np.add.at(depth, np.clip(spans[:, 1], 0, len(data)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    return data[~gone].tobytes(), int((np.diff(gone, prepend=False) & gone).sum())


def surroundings(texts: pd.Series, places: pd.Series) -> pd.Series:
    rows = []
    for text, at in zip(texts, places):
        wide = bytes(BEFORE) + text.encode() + bytes(LENGTH)
        rows.append([wide[p:p + AROUND] for p in at])
    return pd.Series(rows)


def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = [remove_spans(text, np.stack([a, b], axis=1) if a is not None else np.zeros((0, 2)))
            for text, a, b in zip(texts, starts, ends)]
    return pd.DataFrame(rows, columns=["kept", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``kept`` (the remaining bytes) and ``spans`` (number of removed runs).

    The first occurrence stays, by doc_id, then by place in the table; rows
    without doc_id come last.  A null text counts as empty, and texts under 100
    bytes stay whole.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept in buckets by row, so that both later joins leave the texts where they are.
    name = f"texts_{uuid.uuid4().hex}"
    table = docs.drop("kept", "spans").withColumns({
        "_row": F.monotonically_increasing_id(), "_text": text_or_empty(),
        "_age": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))}).drop("text")
    table.repartition(parts, "_row").write.bucketBy(parts, "_row").format("parquet").option(
        "compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    texts = table.select(F.col("_row").alias("row"), F.col("_age").alias("age"), "_text")

    same = Window.partitionBy("anchor").orderBy("around", "age", "row", "at")
    group = Window.partitionBy("anchor")
    places = find_anchors(texts).withColumns({
        "again": F.coalesce(F.lag("around").over(same) == F.col("around"), F.lit(False)),
        "mixed": F.min("around").over(group) != F.max("around").over(group)})
    places = places.withColumn("parts", F.ceil(F.count_if(~F.col("again")).over(group) / BATCH))
    places = stored(places.where("again or mixed").select("row", "at", "anchor", "again", "parts"), "places")

    differing = places.where("not again").groupBy("row").agg(F.collect_list(F.struct("at", "anchor", "parts")).alias("places"))
    cut = texts.join(differing, "row").select(
        "row", "age", F.octet_length("_text").alias("size"),
        F.explode(F.arrays_zip("places", F.pandas_udf(surroundings, "array<binary>")("_text", "places.at").alias("bytes"))).alias("one"))
    merged = compare_surroundings(cut.select("row", "age", "size", "one.places.*", "one.bytes"))

    alike = places.where("again").select("row", (F.col("at") - BEFORE).cast("long"), (F.col("at") + LENGTH).cast("long"))
    spans = merged.union(alike).groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    cut_out = F.pandas_udf(without, "struct<kept: binary, spans: long>")
    done = table.join(spans, "_row", "left").withColumn("_done", cut_out("_text", "_spans.start", "_spans.end"))
    return done.select(*[c for c in table.columns if c not in ("_row", "_age", "_text")], "_done.*")


def kept_text(kept: pd.Series) -> pd.Series:
    """The remaining bytes as text; characters that a cut has split are left out."""
    return kept.map(lambda data: data.decode(errors="ignore"))
