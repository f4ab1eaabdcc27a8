"""Alignment against plain loops, and how many edited copies of test items are found."""

import random

import numpy as np
import pytest

from churnlens.llm import decontamination as dc
from churnlens.llm.common import stored

COMMON = "the a of to and in that it is was for on with as at by be this had not are but from or have an they which one you".split()


def plain_alignment(item, passage):
    rows = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (dc.MATCH if a == b else dc.MISMATCH),
                             rows[i - 1][j] + dc.GAP, rows[i][j - 1] + dc.GAP)
    return max(map(max, rows)) / (dc.MATCH * len(item))


def test_alignment_equals_plain_loops():
    chance = random.Random(4)
    for _ in range(200):
        item, passage = ([chance.randrange(5) for _ in range(chance.randint(1, 14))] for _ in range(2))
        assert dc.best_alignment(np.array(item, "u4"), np.array(passage, "u4")) == pytest.approx(plain_alignment(item, passage))


def test_edited_copies_are_found_among_common_words(spark):
    """Items and documents share nearly all word triples; every fifth word of a copy is changed, dropped or doubled."""
    chance = random.Random(5)

    def prose(size):
        return [chance.choice(COMMON[:12]) if chance.random() < 0.8 else f"w{chance.choice('abcdefgh')}" for _ in range(size)]

    items = [prose(chance.randint(15, 60)) for _ in range(60)]
    rows = []
    for i, item in enumerate(items):
        copy = []
        for at, word in enumerate(item):
            edit = chance.choice(["new", "drop", "double"]) if at % 5 == i % 5 else "keep"
            copy += {"new": ["other"], "drop": [], "double": [word, word], "keep": [word]}[edit]
        rows.append((i, " ".join(prose(80) + copy + prose(80))))
    rows += [(1000 + i, " ".join(prose(200))) for i in range(200)] + [(None, None), (2000, "")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "docs")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark).collect()}
    assert sum((i, i) in found for i in range(len(items))) >= 0.9 * len(items)
