"""Collocations against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from churnlens.llm import phrase_mining
from churnlens.llm.common import stored

RANDOM = random.Random(5)


def plain_count(rows, top, support):
    found = {}
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = [w for w in re.split("[ \t]+", piece) if w]
            counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = Counter()
        for p, a in frequent.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        result += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("top,support,crowd", [(50, 5, 10_000), (2000, 2, 20)])
def test_equals_plain_counting(spark, monkeypatch, top, support, crowd):
    monkeypatch.setattr(phrase_mining, "SHARD_ROWS", 16)
    monkeypatch.setattr(phrase_mining.look_up, "__defaults__", (crowd,))
    words = ["the", "The", "of", "Été", "été", "york", "new", "x y", *(f"w{i}" for i in range(30))]
    texts = [None, "", " .,\n", "a a a a a a", "new york " * 30]
    texts += ["".join(RANDOM.choice(words[:RANDOM.choice([6, 38])]) + RANDOM.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n"])
                      for _ in range(RANDOM.randint(1, 60))) for _ in range(300)]
    rows = [(text, RANDOM.choice(["en", "de", None])) for text in texts + texts[-9:]]
    docs = stored(spark.createDataFrame(rows, "text string, lang string").repartition(4), "docs")
    found = sorted(map(tuple, phrase_mining.mine_phrases(docs, top, support).collect()))
    assert found == plain_count(rows, top, support)


def test_empty_table(spark):
    assert phrase_mining.mine_phrases(stored(spark.createDataFrame([], "text string, lang string"), "docs"), 10).count() == 0
