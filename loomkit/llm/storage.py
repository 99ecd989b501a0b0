"""Intermediate tables of the text operators.

Steps that are read more than once, or that end a long chain of shuffles, are
written to the session's shared folder and read back. A lost executor then
costs the tasks it was running and nothing before the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.session import run_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_IN_A_BATCH = 1000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back."""
    path = run_dir(df.sparkSession, job) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_text_batches() -> None:
    """Hand texts to Python in small batches from now on in this session.

    Spark ends a batch at 10,000 rows or 64 MB. Python objects made of 10,000 texts
    take several times their size, in every worker of an executor.
    """
    spark = SparkSession.active()
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_IN_A_BATCH:
        spark.conf.set(BATCH_SETTING, TEXTS_IN_A_BATCH)
