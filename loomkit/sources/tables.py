"""Readers for the raw inputs.

Every input is one Parquet file (or folder of files) under a base directory.
Text files are kept as lines: a single ``value string`` column, one row per line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LINES_SCHEMA = "value string"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read a table of text lines.

    With ``with_position`` the result also carries ``file_name`` and
    ``line_no`` (0-based row index inside that file), taken from the Parquet
    scan's metadata columns. That is the file order of every line without a
    global sort or a single-task numbering pass.
    """
    df = spark.read.schema(LINES_SCHEMA).parquet(table_path(base_dir, name))
    if not with_position:
        return df
    return df.select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("line_no"),
    )


def scan_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text file (or folder of them) as one ``value`` row per line."""
    return spark.read.text(path)


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` below ``path`` as catalogue table ``name``, dealt by ``key`` and sorted by it, and return the table.

    Tables with the same key and number of buckets are joined and grouped by that key
    without a shuffle, as often as they are read. Each bucket is one file.
    """
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
