"""Named jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    decontamination, hash_tree, html_text, language_id, line_quality, packing, phrase_mining, quality_rules, reference_parsing,
    repeats, simhash, token_counts, toxicity,
)
from churnlens.llm.common import key_bucket, labelled_sample, stored
from churnlens.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a 2048-token context."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json")).drop("text")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the 2048-token training sequences, with a checksum of its ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, vocabulary("byte_bpe_50k.json"))
    digest = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.assign_windows(stored(digest, "pieces"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _held_out(buckets: int, bucket: int):
    """Whether a row is kept from training; a row without key is never learnt from."""
    return F.coalesce(key_bucket("doc_id", buckets) == bucket, F.lit(True))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language per document, learnt from two thirds of the labelled documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _held_out(3, 1))
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score per document, learnt from three quarters of the labelled documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, tables, "labels"), "toxic", 4, 2, toxicity.FIT_DOCUMENTS)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score per document, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, tables, "labels"), "quality", 5, 0, line_quality.FIT_DOCUMENTS)
    scored = line_quality.score_quality(docs, line_quality.fit_quality(sample))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Article text per web page."""
    pages = html_text.extract_pages(read_table(spark, tables, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per document and whether the weighed rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = stored(quality_rules.count_signals(docs).drop("text"), "signals")
    return quality_rules.judge(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint per document and the smallest doc_id that near-duplicate links reach."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    table = stored(simhash.add_fingerprints(docs, shingle=3).drop("text"), "fingerprints")
    groups = simhash.near_duplicates(table, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, word for word or edited, with the share of it they repeat."""
    leaks = decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return leaks.select("doc_id", "item_id", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes or more that occurred before."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return repeats.remove_repeats(sized).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document without passages of 20 words or more that occurred before."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return reference_parsing.remove_factors(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle digests of every document, and whether its text still matches the root after a third were altered.

    Each language is a tree; the alteration writes capital letters small.
    """
    docs = read_table(spark, tables, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = hash_tree.row_digest([*columns, F.col("text")])
    altered = hash_tree.row_digest([*columns, F.translate("text", capitals, capitals.lower())])
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), digest.alias("digest"),
                       F.when(key_bucket("doc_id", 3) == 0, altered).otherwise(digest).alias("changed"))
    return hash_tree.check_rows(rows).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrase_mining.mine_phrases(read_table(spark, tables, "documents").select("text", "lang"), top=2000)
