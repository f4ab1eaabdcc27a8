"""Table sources and sinks: Parquet and CSV, with an explicit stored-order column.

Row position has meaning in HR extracts (a copy follows its original), so the
reader can attach the file name and row index inside the file from Spark's
hidden ``_metadata`` column.  That order survives any split or partition
layout, unlike ``monotonically_increasing_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLS = ("_src_file", "_src_row")

# Texts that stand for a missing value in CSV files; compared exactly.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null"]

# Quotes are doubled and white space is kept, so that any text comes back unchanged, with its line breaks and backslashes.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_ROWS = 500_000  # rows per file, as a text with line breaks keeps a file in one task

STREAM_BYTES = 1 << 30  # of files in a micro-batch

# Types tried on a CSV column, narrowest first; a column that fits none stays text.
INFERRED_TYPES = ["int", "bigint", "double", "boolean"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; ``ordered`` adds the stored-order columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    if ordered:
        # Longer names come later, as part-100000 does after part-99999.
        name_in_order = F.concat(F.lpad(F.length("_metadata.file_name").cast("string"), 5, "0"), F.lit(" "),
                                 F.col("_metadata.file_name"))
        df = df.select("*", name_in_order.alias(ORDER_COLS[0]),
                       F.col("_metadata.row_index").alias(ORDER_COLS[1]))
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a stream, in micro-batches of about ``STREAM_BYTES``.

    Every micro-batch costs planning and a pass over the query's state, so its
    size follows the data and not the number of files; ``files_per_trigger``
    sets a number of files instead.

    A table stored as a folder of files streams from the folder.  The file
    stream source only lists folders, so a table stored as one file is named
    by a glob that matches just that file.
    """
    path = table_path(base_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(jpath).isDirectory() else path[:-1] + "[" + path[-1] + "]"
    schema = spark.read.parquet(path).schema
    size = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": STREAM_BYTES}
    return spark.readStream.schema(schema).options(**size).parquet(source)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header.  Without a schema types are inferred; null tokens become null."""
    reader = spark.read.options(**CSV_FORMAT, multiLine=True)
    if schema is not None:
        raw = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])).csv(path)
        cols = []
        for f in schema.fields:
            s = F.col(f.name)
            s = F.when(~s.isin(NULL_TOKENS), s)
            cols.append((s if isinstance(f.dataType, T.StringType) else s.try_cast(f.dataType)).alias(f.name))
        return raw.select(*cols)
    # Types are inferred from the text without its null tokens, so "1, NA, 3" is a number column.
    text = reader.csv(path)
    text = text.select(*[F.when(~F.col(c).isin(NULL_TOKENS), F.col(c)).alias(c) for c in text.columns])
    kinds = text.agg(*[F.struct(*[F.count_if(F.col(c).isNotNull() & F.trim(c).try_cast(t).isNull()).alias(t)
                                  for t in INFERRED_TYPES], F.count(c).alias("n")).alias(c) for c in text.columns]).first()

    def kind(c):
        return next((t for t in INFERRED_TYPES if kinds[c]["n"] and not kinds[c][t]), "string")

    return text.select(*[(F.col(c) if kind(c) == "string" else F.trim(c).try_cast(kind(c))).alias(c) for c in text.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header in a new folder; missing values are empty fields."""
    df.write.options(**CSV_FORMAT, maxRecordsPerFile=CSV_ROWS).csv(path)
