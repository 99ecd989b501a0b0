"""Seeded and time-based splits that do not depend on partitioning.

``DataFrame.randomSplit`` draws per partition, so the same seed puts
different rows in each part when the input is partitioned differently.
These splits hash a stable row key with the seed instead: a row's part
depends only on its key, so every run over the same input agrees, and no
shuffle or sort is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def unit_hash(seed: int, keys: Sequence[Column | str]) -> Column:
    """A uniform number in [0, 1) from the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def assign_parts(
    df: DataFrame,
    keys: Sequence[Column | str],
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int = 0,
    column: str = "part",
) -> DataFrame:
    """Add ``column`` naming each row's part; shares follow the normalised weights."""
    total = float(sum(weights))
    u = unit_hash(seed, keys)
    bound = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def assign_folds(df: DataFrame, keys: Sequence[Column | str], k: int, seed: int, column: str = "fold") -> DataFrame:
    """Add an integer fold 0..k-1 drawn from the seed and the key columns."""
    return df.withColumn(column, F.floor(unit_hash(seed, keys) * k).cast("int"))


def time_cut(df: DataFrame, share: float = 0.8, ts: str = "ts"):
    """The smallest ``ts`` with at least ``share`` of rows at or before it.

    Found in two passes over small aggregates: counts per day locate the day
    holding the cut (one row per day, however many ratings), then counts per
    second inside that day locate the second. Returns None for no rows.
    """
    secs = F.col(ts).cast("long")
    day = F.floor(secs / 86400).alias("_day")
    per_day = df.groupBy(day).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = per_day.withColumn("_upto", F.sum("_n").over(upto))
    total_row = per_day.agg(F.sum("_n").alias("t")).first()
    total = total_row["t"] if total_row and total_row["t"] else 0
    if total == 0:
        return None
    need = math.ceil(total * share - 1e-9)
    hit = days.where(F.col("_upto") >= need).orderBy("_day").select("_day", (F.col("_upto") - F.col("_n")).alias("_before")).first()
    in_day = df.where(F.floor(secs / 86400) == hit["_day"]).groupBy(secs.alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    per_sec = in_day.withColumn("_upto", F.sum("_n").over(Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)))
    cut = per_sec.where(F.col("_upto") + hit["_before"] >= need).select(F.min("_s")).first()[0]
    return datetime.fromtimestamp(cut, tz=timezone.utc)


def split_by_time(df: DataFrame, share: float = 0.8, ts: str = "ts", column: str = "part") -> DataFrame:
    """Mark rows at or before the time cut as 'train', later ones as 'test'."""
    cut = time_cut(df, share, ts)
    if cut is None:
        return df.withColumn(column, F.lit("test"))
    secs = int(cut.timestamp())
    return df.withColumn(column, F.when(F.col(ts).cast("long") <= secs, F.lit("train")).otherwise(F.lit("test")))
