"""Raw documents to packed training sequences, one operator after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, packing, quality_rules, repeats, simhash
from churnlens.llm.common import stored
from churnlens.llm.jobs import vocabulary
from churnlens.sources.tables import read_table


# Names that no column of the documents has.
PLACE = ["_stored_file", "_stored_row"]


# Rows that Spark hands to a Python worker at once; documents can be long.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Set ``BATCH_ROWS`` for the session: a stage runs when its result is written, after its function has returned."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``PLACE``, which tells rows of a stored table apart, whatever their doc_id."""
    return docs.select("*", F.col("_metadata.file_name").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    texts = with_place(docs).select("text", *PLACE)
    counted = stored(quality_rules.count_signals(texts).drop("text"), "signals")
    good = quality_rules.judge(counted).where("kept").select(*PLACE)
    return with_place(docs).join(good, PLACE, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    small_batches(spark)
    texts = with_place(docs).select("doc_id", "text", *PLACE)
    table = stored(simhash.add_fingerprints(texts, shingle=3).drop("text"), "fingerprints")
    first = simhash.near_duplicates(table, distance=2).where("is_first").select(*PLACE)
    return with_place(docs).join(first, PLACE, "left_semi").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; a text can end up empty."""
    small_batches(spark)
    text = F.pandas_udf(repeats.kept_text, "string")("kept")
    cut = repeats.remove_repeats(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    small_batches(spark)
    leaks = decontamination.find_leaks(docs, read_table(spark, tables, "benchmark")).select(
        F.col("file").alias(PLACE[0]), F.col("row").alias(PLACE[1])).distinct()
    return with_place(docs).join(leaks, PLACE, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents into pieces and place them in 2048-token sequences."""
    small_batches(spark)
    return packing.pack_documents(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages in order; each starts from the table that the one before it wrote."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
