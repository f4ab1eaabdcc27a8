"""Removal of repeated word passages against a plain loop; all texts are made up for the tests."""

import random

import pytest

from churnlens.llm import skew
from churnlens.llm.common import stored
from churnlens.llm.reference_parsing import remove_factors

RANDOM = random.Random(8)
WORDS = [f"w{i}" for i in range(400)]


def run_of(count):
    return RANDOM.choices(WORDS, k=count)


def corpus():
    """Copies, passages shared in part, periodic texts, short and odd texts."""
    shared = run_of(60)
    texts = [None, "", " \n\t ", "one", " ".join(["same"] * 70), " ".join(run_of(19))]
    for _ in range(60):
        low = RANDOM.randint(0, 35)
        part = shared[low:low + RANDOM.randint(15, 60)]
        texts.append("  ".join(run_of(RANDOM.randint(0, 30)) + part + run_of(RANDOM.randint(0, 30))))
    texts += [texts[7], texts[7], "\u00e9t\u00e9\u00a0x " * 25, " ".join(["a", "b", "c"] * 20), " ".join(run_of(3000) * 2)]
    return texts


def plain_loop(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        results[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return results


@pytest.mark.parametrize("length,crowd", [(20, 50_000), (20, 3), (5, 3)])
def test_equals_a_plain_loop(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(skew.flag_repeats, "__defaults__", (crowd,))
    texts = corpus()
    rows = list(zip(RANDOM.sample(range(1000), len(texts)), texts, range(len(texts)), ["x"] * len(texts)))
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, row int, kept string").repartition(5), "docs")
    found = remove_factors(docs, length)
    assert found.columns == ["doc_id", "text", "row", "n_words", "n_removed", "kept"]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found.collect()} == plain_loop([r[:2] for r in rows], length)


def test_rows_without_or_with_equal_ids(spark):
    """Of rows that share a doc_id, one stays; a row without doc_id counts as the last."""
    text = " ".join(run_of(40))
    docs = stored(spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string"), "docs")
    removed = sorted((r["doc_id"] or 99, r["n_removed"]) for r in remove_factors(docs).collect())
    assert removed == [(4, 0), (4, 40), (9, 40), (99, 40)]


def test_empty_table(spark):
    assert remove_factors(stored(spark.createDataFrame([], "doc_id long, text string"), "docs")).count() == 0
