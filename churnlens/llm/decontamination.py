"""Find benchmark items inside training documents, also where they were edited.

Word triples of the test items are counted in the documents.  One rare triple is
seed enough to compare a document with an item; common ones must come together,
as many as a copy keeps that is still similar enough.  Around the seeds,
Smith-Waterman alignment of words scores how much of the item the document
repeats in order, with changed, dropped and added words allowed.  Numbers and
operators are words too, and so is each character of a script without spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import Memo, stored, text_or_empty
from churnlens.llm.language_id import letters

FILTER_BITS = 24
MATCH, MISMATCH, GAP = 2, -1, -1
LEAKED = 0.6  # share of the best possible alignment score
SEED = 3  # words of a seed; shorter items are one seed as a whole
RARE = 0.001  # occurrences per document up to which a seed counts as rare
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e01-\u0e4e\u0e81-\u0ece\u0f40-\u0fbc\u1000-\u103f\u1780-\u17d3\u3005-\u3007"
                      "\u3041-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
FORMULA = re.compile(r"[\d+=]|^[-*/^%<>−×÷]$")
PARTS = re.compile(r"(\d+(?:[.,]\d+)*)|([-+*/^%=<>−×÷]+)|([^-+*/^%=<>−×÷\d]+)")


def word_hashes(word: str) -> bytes:
    """Four bytes for the letters of a word, or for each part of a formula; only numbers are odd."""
    if word.isalpha() or UNSPACED.match(word):
        parts = [word.lower()]
    elif FORMULA.search(word):
        parts = [number or operator or letters(other) for number, operator, other in PARTS.findall(word)]
    else:
        parts = [letters(word)]
    return b"".join((crc32(part.encode()) & ~1 | part[0].isdigit()).to_bytes(4, "little") for part in parts if part)


class Words:
    """Texts as hashed words, without case and punctuation."""

    def __init__(self):
        self.memo = Memo(word_hashes)

    def of(self, text: str) -> np.ndarray:
        if not text.isascii():
            text = UNSPACED.sub(r" \g<0> ", normalize("NFKC", text))
        return np.frombuffer(b"".join(map(self.memo.__getitem__, text.split())), "<u4")


def seeds_of(words: np.ndarray, size: int = SEED) -> np.ndarray:
    """A 64-bit hash of each ``size`` successive words."""
    mixed = np.full(max(len(words) - size + 1, 0), size, "u8")
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)).view("i8")


def slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds.view("u8") >> np.uint64(64 - FILTER_BITS)).astype("i8")


def best_alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences, as a share of a full match of the item."""
    if not len(item) or not len(passage):
        return 0.0
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        now = np.maximum(row + GAP, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(now - slope) + slope  # gaps within the row
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


def keeps_numbers(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the copy of an item in a passage is the same exercise, not one with other numbers.

    Aligns the whole item; each number exchanged for another outweighs one that
    stayed, two that stayed outweigh it.
    """
    places = np.arange(len(passage) + 1)
    row, balance = np.zeros(len(places)), np.zeros(len(places))
    for word in item:
        same = passage == word
        exchanged = ~same & (passage & word & 1 == 1)
        paired = row[:-1] + np.where(same, MATCH, np.where(exchanged, MISMATCH / 2, MISMATCH))
        now, kept = row + GAP, balance.copy()
        better = paired >= now[1:]
        now[1:][better] = paired[better]
        kept[1:][better] = (balance[:-1] + same * (word & 1) - 2.0 * exchanged)[better]
        level = now - GAP * places
        row = np.maximum.accumulate(level)
        balance = kept[np.maximum.accumulate(np.where(level == row, places, 0))]
        row = row + GAP * places
    return bool(balance[row.argmax()] >= 0)


def seed_hits(table: DataFrame, known: np.ndarray, sizes: list[int]) -> DataFrame:
    """``seed`` and word position ``at`` wherever a text may hold one of the ``known`` filter slots."""
    # A bit per slot, whatever the size of the benchmark.
    shared = table.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("struct<seeds: array<long>, places: array<int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, present = Words(), np.unpackbits(shared.value).view(bool)
        for batch in batches:
            rows = []
            for text in batch:
                whole, seeds, places = words.of(text), [], []
                for size in sizes:
                    found = seeds_of(whole, size)
                    at = np.flatnonzero(present[slots(found)])
                    if size < SEED:  # a whole item, which counts once
                        at = at[np.unique(found[at], return_index=True)[1]]
                    seeds.append(found[at])
                    places.append(at.astype("i4"))
                rows.append((np.concatenate(seeds), np.concatenate(places)))
            yield pd.DataFrame(rows, columns=["seeds", "places"])

    hits = table.withColumn("_hits", find(text_or_empty()))
    return hits.select("file", "row", F.explode(F.arrays_zip("_hits.seeds", "_hits.places")).alias("hit")).select(
        "file", "row", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``seed``, ``place`` and the item's ``words`` for every seed of every item."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            items = [words.of(text) for text in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "words": [w.tobytes() for w in items],
                                "seeds": [seeds_of(w, min(len(w), SEED)) if len(w) else [] for w in items]})

    items = benchmark.select("item_id", text_or_empty().alias("text")).mapInPandas(
        cut, "item_id long, words binary, seeds array<long>")
    return items.select("item_id", "words", F.posexplode("seeds").alias("place", "seed"))


def seeds_kept(size: Column, least: float) -> Column:
    """Seeds at one place that a copy of ``size`` words keeps if changed words leave it a score of ``least``.

    A changed word costs a match and a mismatch and spoils up to three seeds.
    Added and dropped words can shift half of the seeds to the next place.
    """
    changed = size * (1 - least) * MATCH / (MATCH - MISMATCH)
    return (size - SEED + 1 - SEED * changed) / 2


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAKED) -> DataFrame:
    """One row per stored row of ``docs`` and leaked item: ``file``, ``row``, ``doc_id``, ``item_id``, ``score``.

    Items under three words are found where they occur unchanged; null texts
    hold nothing.  A copy with other numbers is another exercise and no leak.
    Repeated documents and repeated items are reported each.
    """
    table = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    items = stored(benchmark_seeds(benchmark), "items")
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    used = items.select(slot.alias("slot")).distinct().groupBy(F.shiftright("slot", 3).alias("byte")).agg(
        F.sum(F.expr("1 << (7 - int(slot & 7))")).alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 3), "u1")
    known[used["byte"].to_numpy("i8")] = used["bits"].to_numpy("i8")

    sizes = items.select(F.least(F.octet_length("words") / 4, F.lit(SEED)).cast("int").alias("size")).distinct().toPandas()
    hits = stored(seed_hits(table, known, sorted(sizes["size"]) or [SEED]), "seed-hits")
    size = F.octet_length("words") / 4
    seen = hits.groupBy("seed").agg((F.count("*") <= 1 + RARE * table.count()).alias("rare"))
    # Stored, so that Spark knows its size: a small table is broadcast, a frequent seed of a large one is split.
    weighed = stored(items.join(seen, "seed"), "weighed-items")
    # Seeds of one copy start the item at about the same word of the document.
    starts = hits.join(weighed, "seed").groupBy(
        "file", "row", "item_id", "words", F.floor((F.col("at") - F.col("place")) / size).cast("int").alias("part")).agg(
        F.count("*").alias("shared"), F.max("rare").alias("rare"))
    starts = starts.where(F.col("rare") | (F.col("shared") >= seeds_kept(size, least)))
    found = starts.groupBy("file", "row").agg(F.collect_list(F.struct("item_id", "words", "part")).alias("found"))

    @F.pandas_udf("array<double>")
    def align(texts: pd.Series, found: pd.Series) -> pd.Series:
        words, scores = Words(), []
        for text, places in zip(texts, found):
            whole, own = words.of(text), []
            for place in places:
                item = np.frombuffer(place["words"], "<u4")
                start = place["part"] * len(item)
                passage = whole[max(0, start - len(item) // 2):start + 5 * len(item) // 2]
                # The share of its words that occur at all bounds the score and spares most idioms the alignment.
                reachable = sum(map(set(passage.tolist()).__contains__, item.tolist())) >= least * len(item)
                score = best_alignment(item, passage) if reachable else 0.0
                exercise = score >= least and (item & 1).any()
                own.append(0.0 if exercise and not keeps_numbers(item, passage) else score)
            scores.append(own)
        return pd.Series(scores)

    scored = table.join(found, ["file", "row"]).withColumn("scores", align(text_or_empty(), "found"))
    each = scored.select("file", "row", "doc_id", F.explode(F.arrays_zip("found", "scores")).alias("one"))
    each = each.where(F.col("one.scores") >= least)
    return each.groupBy("file", "row", "doc_id", F.col("one.found.item_id").alias("item_id")).agg(
        F.max("one.scores").alias("score"))
