"""Word pairs, triples and quadruples that stay together: collocations, mined per language.

The corpus is dealt to a fixed number of shards.  Each shard is mined
completely, with a support lowered to its share of the language's words: a
phrase that is frequent overall is then frequent in at least one shard.  Longer
phrases are tried only where both of their shorter parts were frequent in the
shard.  The phrases found in any shard are then counted exactly over all of it.

Phrases travel as 64-bit hashes, sorted and packed by range; each counted
phrase also names one text that holds it, from which a last pass reads its
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import stored, text_or_empty
from churnlens.llm.skew import FILTER_BITS, key_filter, look_up, passes
from churnlens.llm.word_arrays import byte_class, hash_words, mixed, word_bounds
from churnlens.operators.joins import join_small

LONGEST = 4  # words of a phrase
SHARDS = 4
SHARD_ROWS = 4096  # successive rows of a file that go to the same shard
SUPPORT = 30
ABSORBED = 80  # percent of its occurrences that a phrase may have inside one longer phrase
SCALE = 2_000_000
BETWEEN = byte_class(b" \t.,;:!?\n\v\f\r")
STOPS = byte_class(b".,;:!?\n\v\f\r")
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32  # A to Z
AT_A_TIME = 4_000_000  # characters read together within a task
PART_WORDS = 500_000  # words whose phrases are added up together, about


def language_code(lang: str) -> np.uint64:
    return np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


class Phrases:
    """The phrases of several texts of a language; words that a stop or the end of a text parts are not in one phrase."""

    def __init__(self, texts: pd.Series, lang: str):
        texts = [text.encode() for text in texts]
        self.data = SMALL[np.frombuffer(b"\n".join(texts), np.uint8)]
        self.starts, self.ends = word_bounds(self.data, BETWEEN)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        words = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.source = np.repeat(np.arange(len(texts)), words)  # the text of each word
        self.keys = {1: mixed(hash_words(self.data, self.starts, self.ends) ^ language_code(lang))}
        stops = np.cumsum(STOPS[self.data], dtype=np.int32)[self.starts]
        self.apart = stops[1:] != stops[:-1]

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every phrase of ``size`` words."""
        if size == 1:
            return self.keys[1], np.arange(len(self.starts))
        count = max(len(self.starts) - size + 1, 0)
        within = np.ones(count, bool)
        for i in range(size - 1):
            within &= ~self.apart[i:i + count]
        return self.all(size)[within], np.flatnonzero(within)

    def all(self, size: int) -> np.ndarray:
        """Hash of every ``size`` successive words, across stops too."""
        if size not in self.keys:
            shorter = self.all(size - 1)
            last = self.keys[1][size - 1:]
            self.keys[size] = mixed(shorter[:len(last)] * np.uint64(0x9E3779B97F4A7C15) + last)
        return self.keys[size]

    def text(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(first, first + size)).decode()


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Phrases]]:
    """Texts of about ``AT_A_TIME`` characters of one language and shard, with their phrases."""
    for batch in batches:
        for (lang, _), group in batch.groupby(["lang", "shard"], sort=False):
            upto = group["text"].str.len().cumsum() // AT_A_TIME
            for _, some in group.groupby(upto, sort=False):
                yield some, Phrases(some["text"], lang)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def blocks(parts: int, **columns: np.ndarray) -> pd.DataFrame:
    """Cut columns of 64-bit numbers, sorted by ``keys``, into one row of bytes for each of ``parts`` ranges of keys.

    A shuffle moves a few such rows much faster than a row for each key.
    """
    part = ((columns["keys"] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = run_starts(part)
    ends = np.append(cuts[1:], len(part))
    return pd.DataFrame({"part": part[cuts].astype("i8")} | {
        name: [values[start:end].tobytes() for start, end in zip(cuts, ends)] for name, values in columns.items()})


def unpacked(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def dealt(docs: DataFrame) -> DataFrame:
    """``text``, ``lang``, ``shard`` and ``place`` (a number that tells the rows apart) of stored rows."""
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return docs.select(text_or_empty().alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.pmod(F.xxhash64(name, F.floor(row / SHARD_ROWS)), F.lit(SHARDS)).cast("int").alias("shard"),
                       F.xxhash64(name, row).alias("place"))


def in_shard(keys: np.ndarray, shard: int) -> np.ndarray:
    """Keys that differ between shards."""
    return keys ^ (np.uint64(shard) << np.uint64(62))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``shard`` and the ``words`` there."""

    @F.pandas_udf("long")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(word_bounds(np.frombuffer(text.encode(), np.uint8), BETWEEN)[0]))

    return texts.groupBy("lang", "shard").agg(F.sum(words("text")).alias("words"))


def mine_shards(texts: DataFrame, size: int, shorter: Broadcast | None, parts: int) -> DataFrame:
    """``key`` and ``shard`` of the phrases of ``size`` words that reach their shard's support."""

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, phrases in portions(batches):
            shard, support = some["shard"].iloc[0], some["support"].iloc[0]
            found, first = phrases.of(size)
            if shorter is not None:
                frequent = passes(shorter.value, in_shard(phrases.all(size - 1), shard))
                found = found[frequent[first] & frequent[first + 1]]
            found = np.sort(in_shard(found, shard))
            new = run_starts(found)
            yield blocks(parts, keys=found[new], n=np.diff(new, append=len(found))).assign(shard=shard, support=support)

    def frequent(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, shard, support = group
        keys, n = unpacked(rows["keys"], "u8"), unpacked(rows["n"], "i8")
        order = np.argsort(keys)
        new = run_starts(keys[order])
        enough = np.add.reduceat(n[order], new) >= support
        return pd.DataFrame({"key": keys[order[new[enough]]].view("i8"), "shard": shard})

    # Languages with the same support share groups; their keys differ.
    found = texts.mapInPandas(mine, "part long, keys binary, n binary, shard int, support long")
    return found.groupBy("part", "shard", "support").applyInPandas(frequent, "key long, shard int")


def count_phrases(texts: DataFrame, candidates: Broadcast, support: int, parts: int) -> DataFrame:
    """``key``, number of occurrences ``n`` and one ``place`` of all words and candidate phrases that reach ``support``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, phrases in portions(batches):
            found, firsts = zip(phrases.of(1), *(phrases.of(size) for size in range(2, LONGEST + 1)))
            chosen = [np.ones(len(found[0]), bool), *(passes(candidates.value, f) for f in found[1:])]
            found = np.concatenate([f[c] for f, c in zip(found, chosen)])
            first = np.concatenate([f[c] for f, c in zip(firsts, chosen)])
            order = np.argsort(found)
            new = run_starts(found[order])
            at = order[new]
            yield blocks(parts, keys=found[at], n=np.diff(new, append=len(found)),
                         places=some["place"].to_numpy("i8")[phrases.source[first[at]]])

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n, places = unpacked(rows["keys"], "u8"), unpacked(rows["n"], "i8"), unpacked(rows["places"], "i8")
        order = np.argsort(keys)
        new = run_starts(keys[order])
        counts = pd.DataFrame({"key": keys[order[new]].view("i8"), "n": np.add.reduceat(n[order], new),
                               "place": np.minimum.reduceat(places[order], new)})
        return counts[counts["n"] >= support]

    found = texts.mapInPandas(count, "part long, keys binary, n binary, places binary")
    return found.groupBy("part").applyInPandas(frequent, "key long, n long, place long")


def read_phrases(texts: DataFrame, named: Broadcast) -> DataFrame:
    """The words of the frequent phrases, from the text that each of them names.

    ``cuts`` has the keys of both sides of every cut, ``inner`` those of the
    phrases inside.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, phrases in portions(batches):
            places, lang, rows = some["place"].to_numpy(), some["lang"].iloc[0], []
            for size in range(2, LONGEST + 1):
                found, first = phrases.of(size)
                tags = found ^ places.view("u8")[phrases.source[first]]
                chosen = np.flatnonzero(passes(named.value, tags) & passes(named.value, tags << np.uint64(FILTER_BITS)))
                for i in chosen[np.unique(tags[chosen], return_index=True)[1]]:
                    at = first[i]

                    def key(start: int, length: int) -> int:
                        return int(phrases.all(length)[at + start].view("i8"))

                    source = phrases.source[at]
                    rows.append((key(0, size), places[source], lang, phrases.text(at, size),
                                 [(cut, key(0, cut), key(cut, size - cut)) for cut in range(1, size)],
                                 [key(i, n) for n in range(2, size) for i in range(size - n + 1)]))
            yield pd.DataFrame(rows, columns=["key", "place", "lang", "phrase", "cuts", "inner"])

    return texts.mapInPandas(read, "key long, place long, lang string, phrase string, "
                             "cuts array<struct<cut: int, first: long, rest: long>>, inner array<long>")


def exact(n: str | Column) -> Column:
    """A count as a decimal, whose products cannot overflow."""
    return F.col(n).cast("decimal(20,0)") if isinstance(n, str) else n.cast("decimal(20,0)")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the lowest-scoring cut of each phrase: its ``score`` and the counts ``l`` and ``r`` of its sides."""
    cuts = phrases.select("key", "a", F.inline("cuts"))
    sides = look_up(cuts, counts.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    sides = look_up(stored(sides, "cuts"), counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = sides.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    return phrases.join(lowest, "key").withColumns({c: F.col(f"lowest.{c}") for c in ("score", "l", "r")}).drop("lowest")


def mine_phrases(docs: DataFrame, top: int, support: int = SUPPORT) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has two to four words and occurs ``a >= support`` times.  It is
    scored at its weakest cut, whose sides occur ``l`` and ``r`` times, and left
    out where one longer frequent phrase holds most of its occurrences; ``n``
    counts the words of the language.  ``docs`` are stored rows; a null text
    counts as empty, a null language as ``und``, and repeated rows count each.
    An empty table gives an empty result.
    """
    texts = dealt(docs)
    words = stored(count_words(texts), "words")
    whole = Window.partitionBy("lang")
    # Rounded up, in whole numbers.
    share = F.expr(f"cast((cast(words as decimal(20,0)) * {support} + total - 1) div total as bigint)")
    shares = words.withColumn("total", F.greatest(F.sum("words").over(whole), F.lit(1))).select(
        "lang", "shard", share.alias("support"))
    supported = join_small(texts, shares, ["lang", "shard"])
    most, total = words.agg(F.max("words"), F.sum("words")).first()
    mined_parts, counted_parts = (1 + (n or 0) // PART_WORDS for n in (most, total))
    shorter, candidates = None, None
    for size in range(2, LONGEST + 1):
        found = stored(mine_shards(supported, size, shorter, mined_parts), "frequent")
        shorter = key_filter(found)
        phrases = found.select(F.expr("key ^ shiftleft(cast(shard as bigint), 62)").alias("key"))
        candidates = phrases if candidates is None else candidates.union(phrases)
    counts = stored(count_phrases(texts, key_filter(candidates), support, counted_parts), "counts")

    # Two bits per phrase, as every occurrence is tested.
    tag = F.col("key").bitwiseXOR(F.col("place"))
    named = key_filter(counts.select(F.explode(F.array(tag, F.shiftleft(tag, FILTER_BITS))).alias("key")))
    read = stored(read_phrases(texts, named), "phrases")
    phrases = stored(read.join(counts.withColumnRenamed("n", "a"), ["key", "place"]), "frequent-phrases")
    longer = phrases.select(F.explode("inner").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "key", "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * ABSORBED)).select("key", "lang", "phrase", "a", "cuts")
    scored = stored(score_phrases(stored(kept, "kept"), counts), "scored")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod("key", F.lit(64))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("words").alias("n"))
    return join_small(ranked, totals, ["lang"]).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
