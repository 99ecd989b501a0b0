"""Ordering helpers: global positions and top-k without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort ``df`` globally and number its rows 1..n in that order.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the sort range-partitions the rows, each row's place
    inside its partition comes from ``monotonically_increasing_id`` (partition
    index in the upper bits, record number in the lower 33), and the per
    partition row counts (one small row per partition) give each partition's
    starting offset, joined back by broadcast.

    The sorted, tagged rows are checkpointed to the session's shared
    checkpoint folder once, so the count and the numbering read the same
    stored partitions instead of sorting twice, and a lost executor does not
    re-run the sort.

    ``order`` must break all ties between distinct rows, otherwise equal rows
    get their positions in an arbitrary but consistent order.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_in_part", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_in_part") + 1).cast("bigint"))
        .drop("_pid", "_in_part", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a bounded per-partition heap
    (TakeOrderedAndProject), so only ``k`` rows per task travel; the position
    is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
