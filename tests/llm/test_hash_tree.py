"""Digest trees against a plain recursion; all rows are made up for the tests."""

import hashlib
import random
from zlib import crc32

import pytest

from churnlens.llm import hash_tree, jobs

RANDOM = random.Random(4)


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def build(nodes):
    """All levels of a tree, lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels, place, digest):
    """Siblings on the way up, and the top with ``digest`` in place of the node."""
    siblings = []
    for nodes in levels[:-1]:
        run = nodes[place // 8 * 8:place // 8 * 8 + 8]
        at = place % 8
        siblings += run[:at] + run[at + 1:]
        digest = sha(*run[:at], digest, *run[at + 1:])
        place //= 8
    return siblings, digest


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: build([leaf(row) for row in groups[name]]) for name in names}
    top = build([trees[name][-1][0] for name in names])
    result = {}
    for number, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            text = row[4]
            if crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            low, digest = climb(trees[name], place, leaf((*row[:4], text)))
            high, digest = climb(top, number, digest)
            result[row[0]] = (leaf(row), trees[name][-1][0], top[-1][0], sha(*low, *high), digest, digest == top[-1][0])
    return result


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_a_plain_recursion(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(hash_tree.check_rows, "__defaults__", (height,))
    langs = [None, "en", "de", "z", "", "\u00e9", *(f"x{i}" for i in range(6))]
    texts = [None, "", "ABC \u00c4\u00d6", "lower only", "Mixed Case " * 50]
    rows = [(i, RANDOM.choice(["a", None]), "en" if i % 3 else RANDOM.choice(langs), RANDOM.choice([None, i]), RANDOM.choice(texts))
            for i in RANDOM.sample(range(10_000), 700)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in jobs.manifest_checks(spark, str(tmp_path)).collect()}
    assert found == plain_manifest(rows)


@pytest.mark.parametrize("rows", [[], [(7, "q", "en", 1, "Text")]])
def test_small_tables(spark, tmp_path, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in jobs.manifest_checks(spark, str(tmp_path)).collect()}
    assert found == plain_manifest(rows) if rows else not found


def test_repeated_and_missing_keys(spark):
    """Every row is checked, also where keys are null or equal."""
    rows = [("a", None, sha("1"), sha("1")), ("a", 3, sha("2"), sha("2")), ("a", 3, sha("2"), sha("2")), ("a", 3, sha("4"), sha("5"))]
    found = hash_tree.check_rows(spark.createDataFrame(rows, "group string, key long, digest string, changed string")).collect()
    top = sha(sha("1"), *sorted([sha("2"), sha("2"), sha("4")]))
    assert {r["root"] for r in found} == {top}
    assert sorted(r["folded_root"] == top for r in found) == [False, True, True, True]
