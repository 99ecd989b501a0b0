"""Keyed Parquet tables kept current by merging batches into them.

A keyed table is a Parquet folder partitioned by ``batch``, a number. Merging a
batch writes that batch's rows, already reduced to one row per key, into its own
partition with dynamic partition overwrite, so:

* the names of the merged batches stand in a small table of their own, written
  after a batch's data, so finding them reads no data;
* merging the same batch again replaces its partition instead of adding to
  it, and a run stopped in the middle of a write leaves only an uncommitted
  staging folder that readers ignore, so a resumed run never counts a row
  twice;
* the current table is one aggregation per key. With an associative and
  commutative merge rule (sums, greatest by an ordering) the result does not
  depend on the order the batches came in;
* every ``COMPACT_EVERY`` batches, all rows so far are reduced to a snapshot, so
  a read touches the newest snapshot and the few batches after it. A snapshot
  counts once its name is recorded, which is the last step; one that was stopped
  before is never read, and nothing is deleted.

Two merge rules are provided: ``combine`` reduces every version with given
aggregate expressions, and ``latest`` keeps the version from the highest
batch number, for sinks that receive each key's full current value (as a
streaming aggregation in update mode emits it).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch"
COMPACT_EVERY = 50


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Replace partition ``batch`` of the table at ``path`` with ``rows``."""
    (
        rows.withColumn(BATCH, F.lit(batch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merged_batches(spark: SparkSession, path: str) -> set[str]:
    """Names of the batches merged into the table so far."""
    return {r[0] for r in _read(spark, f"{path}_merged", f"{BATCH} string").collect()}


def combined(keys: Sequence[str], aggs: Sequence[Column]) -> Callable[[DataFrame], DataFrame]:
    """Reduce every key's versions with ``aggs``, which keep the stored columns' names."""
    return lambda versions: versions.groupBy(*keys).agg(*aggs, F.max(BATCH).alias(BATCH))


def latest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keep every key's version from the highest numbered batch."""

    def reduce(versions: DataFrame) -> DataFrame:
        values = [c for c in versions.columns if c not in (*keys, BATCH)]
        newest = F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v")
        return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in (*values, BATCH)])

    return reduce


def _stored(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows of all batches after the newest snapshot, and that snapshot's rows if there is one."""
    schema = f"{schema}, {BATCH} bigint"
    rows = _read(spark, path, schema)
    newest = _read(spark, f"{path}_snapshots", "upto bigint, name string").agg(F.max(F.struct("upto", "name")).alias("s")).first()["s"]
    if newest is None:
        return rows, None
    return rows.where(F.col(BATCH) > newest["upto"]), spark.read.schema(schema).parquet(f"{path}_{newest['name']}")


def _versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest snapshot and of all batches after it."""
    rows, snapshot = _stored(spark, path, schema)
    return rows if snapshot is None else rows.unionByName(snapshot)


def compact(spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame], upto: int) -> None:
    """Write a snapshot of all batches up to ``upto``, sorted by the first column, and record it."""
    name = f"snapshot_{uuid.uuid4().hex}"
    current = reduce(_versions(spark, path, schema).where(F.col(BATCH) <= upto))
    first = current.columns[0]
    current.repartitionByRange(first).sortWithinPartitions(first).write.parquet(f"{path}_{name}")
    spark.createDataFrame([(upto, name)], "upto bigint, name string").coalesce(1).write.mode("append").parquet(f"{path}_snapshots")


def write_and_compact(rows: DataFrame, path: str, batch: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch; each ``COMPACT_EVERY``-th one is followed by a snapshot."""
    write_batch(rows, path, batch)
    if batch % COMPACT_EVERY == COMPACT_EVERY - 1:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        compact(rows.sparkSession, path, schema, reduce, batch)


def merge_batch(rows: DataFrame, path: str, batch: str | int, reduce: Callable[[DataFrame], DataFrame]) -> bool:
    """Merge one named batch unless it is merged already; True when it was written.

    Batches are numbered in the order they are merged. One that was stopped before its
    name was recorded leaves its number, and with it its partition, to the next.
    """
    spark = rows.sparkSession
    merged = merged_batches(spark, path)
    if str(batch) in merged:
        return False
    write_and_compact(rows, path, len(merged), reduce)
    spark.createDataFrame([(str(batch),)], f"{BATCH} string").coalesce(1).write.mode("append").parquet(f"{path}_merged")
    return True


def read_current(spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table, one row per key. ``schema`` declares the stored columns.

    A table that holds its first batch only has one row per key as it is stored, so it is
    not merged. Looking for a later batch reads one row at most.
    """
    rows, snapshot = _stored(spark, path, schema)
    if snapshot is not None:
        rows = rows.unionByName(snapshot)
    elif rows.where(F.col(BATCH) > 0).isEmpty():
        return rows.drop(BATCH)
    return reduce(rows).drop(BATCH)


def latest_batch_writer(path: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that writes each micro-batch to its own partition.

    A micro-batch replayed after a restart carries the same id and the same
    rows, so it overwrites its own partition and nothing is counted twice.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        write_and_compact(rows, path, batch_id, latest(keys))

    return write
