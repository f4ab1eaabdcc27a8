"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad from its
own features and those of its neighbours.  The forward-backward marginals of
"good", weighted by line length, average to the quality of the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import text_or_empty

FIT_DOCUMENTS = 3_000  # labelled documents a model learns from at most
FIT_LINES = 300  # documents with more lines are left out of training
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"


def line_features(line: str) -> tuple[float, ...]:
    """Shares between 0 and 1 that tell running text from shouting, markup, lists and stuttering."""
    raw = line.encode()
    size, words = len(raw) or 1, raw.split()
    number = len(words) or 1
    return (
        1.0, min(number, 50) / 50,
        (size - len(raw.translate(None, UPPER))) / size,
        (size - len(raw.translate(None, DIGITS))) / size,
        (size - len(raw.translate(None, SYMBOLS))) / size,
        raw.count(b"|") / number, min(1.0, raw.count(b"!") / number),
        sum(map(eq, words, words[1:])) / number,
        1 - len(set(words)) / number if number > 1 else 0.0,
    )


WIDTH = len(line_features(""))


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row per line (its own, the previous and the next line's features), and the line lengths."""
    lines = text.split("\n")
    own = np.array([line_features(line) for line in lines], "f4")
    empty = np.zeros((1, WIDTH), "f4")
    rows = np.hstack([own, np.vstack([empty, own[:-1]]), np.vstack([own[1:], empty])])
    return rows, np.array([len(line) + 1 for line in lines], float)


def chain_marginals(good: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``good`` (chains x lines) is the log odds of "good" from a line alone,
    ``moves`` the 2 x 2 log weights between neighbours.  Returns the marginals
    of "good" and the expected number of each move per chain.
    """
    chains, longest = good.shape
    own = np.stack([np.zeros_like(good), good], axis=2)
    own = np.exp(own - own.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty((chains, longest, 2)), np.full((chains, longest, 2), 0.5)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        now = (forward[:, t - 1] @ step) * own[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    used = np.zeros((chains, 2, 2))
    for t in range(longest - 2, -1, -1):
        ahead = own[:, t + 1] * backward[:, t + 1]
        inside = t + 1 < sizes
        both = forward[:, t, :, None] * step * ahead[:, None, :]
        used += np.where(inside[:, None, None], both / both.sum(axis=(1, 2), keepdims=True), 0)
        now = ahead @ step.T
        backward[:, t] = np.where(inside[:, None], now / now.sum(axis=1, keepdims=True), 0.5)
    both = forward * backward
    return both[:, :, 1] / both.sum(axis=2), used


def padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(d) for d in documents])
    table = np.zeros((len(documents), sizes.max(), documents[0].shape[1]), "f4")
    for row, document in zip(table, documents):
        row[:len(document)] = document
    return table, sizes


def train_chain(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 200, penalty: float = 1e-5) -> dict:
    """Maximise the conditional likelihood of lines that share their document's label (Adam, L2 penalty)."""
    order = np.argsort([len(d) for d in documents], kind="stable")
    groups = []
    for part in np.array_split(order, max(1, len(order) // 500)):
        table, sizes = padded([documents[i] for i in part])
        groups.append((table, sizes, labels[part], np.arange(table.shape[1]) < sizes[:, None]))
    size = documents[0].shape[1]
    values, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for r in range(1, rounds + 1):
        slope = -penalty * values
        for table, sizes, label, inside in groups:
            marginal, moves = chain_marginals(table @ values[:size], sizes, values[size:].reshape(2, 2))
            # Every document weighs the same, however many lines it has.
            error = np.where(inside, label[:, None] - marginal, 0) / sizes[:, None]
            slope[:size] += np.einsum("nt,ntf->f", error, table) / len(documents)
            seen = np.zeros((len(label), 2, 2))
            seen[np.arange(len(label)), label, label] = sizes - 1
            slope[size:] += ((seen - moves) / sizes[:, None, None]).sum(axis=0).ravel() / len(documents)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += 0.2 * (mean / (1 - 0.9 ** r)) / (np.sqrt(spread / (1 - 0.99 ** r)) + 1e-8)
    return {"lines": values[:size], "moves": values[size:].reshape(2, 2)}


def fit_quality(sample: DataFrame) -> dict:
    """Train on a bounded table of ``text`` and ``label`` (1 good, 0 bad)."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: document_features(text)[0].tobytes())

    short = sample.where(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < FIT_LINES)
    rows = short.select("label", features("text").alias("rows"), F.xxhash64("text").alias("at")).toPandas()
    rows = rows.sort_values(["at", "label"])
    if rows.empty:
        return {"lines": np.zeros(3 * WIDTH), "moves": np.zeros((2, 2))}
    documents = [np.frombuffer(r, "f4").reshape(-1, 3 * WIDTH) for r in rows["rows"]]
    return train_chain(documents, rows["label"].to_numpy(int))


def document_quality(texts: list[str], model: dict) -> np.ndarray:
    """Length-weighted mean of the lines' marginals, for texts of any number of lines."""
    result, groups = np.zeros(len(texts)), defaultdict(list)
    for i, text in enumerate(texts):
        rows, lengths = document_features(text)
        groups[len(rows).bit_length()].append((i, (rows @ model["lines"])[:, None], lengths))
    for group in groups.values():
        good, sizes = padded([g for _, g, _ in group])
        marginal, _ = chain_marginals(good[:, :, 0].astype(float), sizes, model["moves"])
        for (i, _, lengths), row in zip(group, marginal):
            result[i] = row[:len(lengths)] @ lengths / lengths.sum()
    return result


def score_quality(docs: DataFrame, model: dict, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, high is good) and ``predicted`` (1 from ``threshold`` on) to every document.

    A null text counts as empty, which is one empty line.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [document_quality(texts.iloc[i:i + 500].tolist(), model) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(text_or_empty())).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
