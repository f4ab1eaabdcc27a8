"""Language identification by whole words, with a fall-back to shorter and shorter letter sequences.

Known words score by their log frequency per language.  A word never seen in
training scores by those of its letter 4-grams that are known, else by its
3-grams, and so on down to single letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from struct import Struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import Memo, bounded_sample, text_or_empty

FIT_DOCUMENTS = 20_000  # documents a model learns from at most
KNOWN_WORDS = 50_000  # most frequent words a model keeps
LONGEST_GRAM = 4
UNKNOWN = "und"


def letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def grams(word: str, size: int) -> list[str]:
    if size == 1:
        return list(word)
    edged = f" {word} "
    return [edged[i:i + size] for i in range(len(edged) - size + 1)]


def log_frequencies(counts: dict[str, np.ndarray], smoothing: float = 0.5) -> dict[str, tuple[float, ...]]:
    """Log frequency per language, relative to the mean over the languages."""
    if not counts:
        return {}
    table = np.array(list(counts.values())) + smoothing
    scores = np.log(table / table.sum(axis=0))
    return dict(zip(counts, map(tuple, (scores - scores.mean(axis=1, keepdims=True)).tolist())))


def fit_languages(docs: DataFrame, most: int = FIT_DOCUMENTS, words: int = KNOWN_WORDS) -> dict:
    """Learn from the ``text`` and non-null ``lang`` of at most about ``most`` documents."""
    sample = bounded_sample(docs.where("lang is not null").select("doc_id", "lang", text_or_empty().alias("text")), most)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(map(letters, text.split()))
            yield pd.DataFrame([(lang, w, n) for lang, c in found.items() for w, n in c.items() if w],
                               columns=["lang", "word", "n"])

    seen = sample.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    seen = seen.groupBy("word", "lang").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    top = seen.orderBy(F.desc("total"), "word").limit(words).collect()
    languages = sorted({lang for row in top for lang in row["by"]})
    known = {row["word"]: np.array([row["by"].get(lang, 0) for lang in languages], float) for row in top}
    tables = {}
    for size in range(1, LONGEST_GRAM + 1):
        counts: dict[str, np.ndarray] = {}
        for word, row in known.items():
            for gram in grams(word, size):
                counts[gram] = counts.get(gram, 0) + row
        tables[size] = log_frequencies({g: c for g, c in counts.items() if c.sum() > 1})
    return {"languages": languages, "words": log_frequencies(known), "grams": tables}


class LanguageScorer:
    def __init__(self, model: dict):
        self.model, self.none = model, (0.0,) * len(model["languages"])
        row = Struct(f"{len(self.none)}f")
        self.words = Memo(lambda word: row.pack(*self.evidence(letters(word))))

    def evidence(self, word: str) -> tuple[float, ...]:
        """Log score of one word per language; nothing known about it scores zero."""
        if not word or (row := self.model["words"].get(word)):
            return row if word else self.none
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            table = self.model["grams"][size]
            if found := [table[g] for g in grams(word, size) if g in table]:
                return tuple(sum(scores) / len(found) for scores in zip(*found))
        return self.none

    def predict(self, text: str) -> tuple[str, float]:
        pieces = text.split()
        if not self.model["languages"] or not any(any(map(str.isalpha, p)) for p in pieces):
            return UNKNOWN, 0.0
        table = np.frombuffer(b"".join(map(self.words.__getitem__, pieces)), "f4").reshape(len(pieces), -1)
        total = table.sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.model["languages"][best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (share of the likeliest language, 0 to 1) to every document.

    A text that is null or has no letter gives ``und`` and 0, and so does
    everything under a model fitted on an empty table.
    """
    # At most KNOWN_WORDS words and their letter sequences.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            yield pd.DataFrame(map(scorer.predict, batch), columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(text_or_empty()))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score")}).drop("_found")
