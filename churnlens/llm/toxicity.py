"""Toxicity scores from a sparse logistic regression over hashed word sequences.

Features are the hashed words, adjacent word pairs and pairs that skip one word
of a text.  Training is FTRL-proximal: each weight has its own learning rate
and an L1 penalty keeps most weights at zero, so the model is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import Memo, text_or_empty
from churnlens.llm.language_id import letters

BITS = 20
FIT_DOCUMENTS = 20_000  # labelled documents a model learns from at most
RATE, SMOOTH, L1, L2, EPOCHS = 1.0, 1.0, 5.0, 0.0, 5


def word_hash(word: str) -> bytes:
    plain = letters(word)
    return crc32(plain.encode()).to_bytes(4, "little") if plain else b""


class Features:
    def __init__(self, bits: int = BITS):
        self.shift, self.words = np.uint32(32 - bits), Memo(word_hash)

    def slots(self, text: str) -> np.ndarray:
        """Hashed features of a text, repeats included."""
        words = np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), "<u4")
        pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:]
        skips = words[:-2] * np.uint32(0x85EBCA77) + words[2:] * np.uint32(3)
        return (np.concatenate([words, pairs, skips]) * np.uint32(0xC2B2AE3D)) >> self.shift


def follow_gradient(examples: list[np.ndarray], labels: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, float]:
    """FTRL-proximal weights and the bias; each example lists its distinct features."""
    total, squares = np.zeros(1 << bits), np.zeros(1 << bits)
    bias, order = 0.0, np.random.default_rng(7)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((SMOOTH + np.sqrt(n)) / RATE + L2))

    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at = examples[i]
            z, n = total[at], squares[at]
            w = weights(z, n)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            total[at] = z + error - (np.sqrt(n + error * error) - np.sqrt(n)) / RATE * w
            squares[at] = n + error * error
            bias -= 0.02 * error
    return weights(total, squares), bias


def fit_toxicity(sample: DataFrame) -> dict:
    """Train on a bounded table of ``text`` and ``label`` (0 or 1); returns the non-zero weights."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, examples, labels = Features(), [], []
        for batch in batches:
            examples += [np.unique(features.slots(text)) for text in batch["text"]]
            labels += batch["label"].tolist()
        weights, bias = follow_gradient(examples, np.array(labels, float))
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": np.append(kept, -1), "weight": np.append(weights[kept], bias)})

    rows = sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    table = rows.mapInPandas(train, "slot long, weight double").toPandas()
    kept = table[table["slot"] >= 0]
    return {"slots": kept["slot"].to_numpy("u4"), "weights": kept["weight"].to_numpy(),
            "bias": float(table["weight"][table["slot"] < 0].sum())}


def score_toxicity(docs: DataFrame, model: dict, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document.

    A null or empty text has no features and scores the bias alone.
    """
    # Never more than 2**BITS weights.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, weights = Features(), np.zeros(1 << BITS, "f4")
        weights[shared.value["slots"]] = shared.value["weights"]
        used = weights != 0

        def one(text: str) -> float:
            slots = features.slots(text)
            evidence = weights[np.unique(slots[used[slots]])].sum(dtype=float) + shared.value["bias"]
            return float(1 / (1 + np.exp(-np.clip(evidence, -30, 30))))

        for batch in batches:
            yield batch.map(one).astype(float)

    return docs.withColumn("score", score(text_or_empty())).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
