"""The whole pipeline on a small table whose columns could clash with its own; all texts are made up for the test."""

import random

import corpus_pipeline

RANDOM = random.Random(12)
SYLLABLES = "an the er ion st re hou ble wh ti ed ing mo lu ka".split()


def sentence():
    words = ["".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 3))) for _ in range(RANDOM.randint(6, 14))]
    return " ".join(words).capitalize() + "."


def prose(sentences=12):
    return " ".join(sentence() for _ in range(sentences))


def test_pipeline_keeps_one_copy_and_no_benchmark_item(spark, tmp_path):
    item, copied, ordinary = prose(3), prose(), [prose() for _ in range(40)]
    texts = [*ordinary, copied, copied, prose(5) + " " + item + " " + prose(5), "### $$$ ||| " * 30, None]
    rows = [(i, text, "en", "web", len(text or ""), "f", i) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, file string, row long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(41))
    assert all(r["length"] > 0 for r in pieces)
