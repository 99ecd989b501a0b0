"""Jobs that write the current-state tables of the rating domain and keep them current.

Each job writes its table below the session's shared checkpoint folder
(see :mod:`loomkit.session`) and returns the table as read back, so later
steps start from stored data rather than re-running the parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import current
from loomkit.operators import ratings as rating_ops
from loomkit.operators.splits import assign_parts, split_by_time
from loomkit.operators.words import word_count as count_words
from loomkit.plans import rating_jobs
from loomkit.plans.line_sql import PARSED_RATINGS_CTE, with_ctes
from loomkit.session import run_dir
from loomkit.sources import keyed_tables as kt
from loomkit.sources import rating_files as rf
from loomkit.sources.tables import read_lines

# Ratings before 2025-01-01 00:00 UTC (as epoch seconds) form the base load
# of the upsert job; later ones arrive as one batch per calendar month (UTC).
UPSERT_BASE_BEFORE = 1735689600


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def timed_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Valid ratings whose fourth field is whole epoch seconds, with ``ts``."""
    return rf.ratings_with_time(read_lines(spark, base, "rating_lines"))


def positioned_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Valid ratings with the file name and row index of their line, a stable row key."""
    lines = read_lines(spark, base, "rating_lines", with_position=True)
    return rf.valid(rf.parse_ratings(lines), [*rf.RATING_COLUMNS, "file_name", "line_no"])


def latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the current-ratings table, one row per (user_id, movie_id)."""
    table = current.latest_ratings(timed_ratings(spark, base))
    return write_table(table, os.path.join(run_dir(spark, "latest_ratings"), "ratings"))


def rating_upsert_merge(spark: SparkSession, base: str, months: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Build the current-ratings table by a base load plus monthly upserts.

    The incoming ratings are staged once, partitioned by month, so every
    batch is read by partition pruning rather than by a scan of all lines.
    The base load and each month are merged as mergeable per-pair summaries
    into a keyed table (:mod:`loomkit.sources.keyed_tables`): a month merged
    before is skipped, and an interrupted merge is redone in place. ``months``
    fixes the order the batches are merged in; by default it is calendar order.
    With ``root``, the table lives in that folder, and a job that was stopped
    carries on where it was.
    """
    run = run_dir(spark, "rating_upsert_merge")
    root = root or run
    month = F.when(F.col("ts") < F.timestamp_seconds(F.lit(UPSERT_BASE_BEFORE)), F.lit("base")).otherwise(
        F.date_format(F.to_utc_timestamp("ts", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM")
    )
    staged_path = os.path.join(run, "incoming")
    timed_ratings(spark, base).withColumn("month", month).write.partitionBy("month").parquet(staged_path)
    staged = spark.read.schema("user_id int, movie_id int, rating double, ts timestamp, month string").parquet(staged_path)
    found = sorted(r[0] for r in staged.select("month").distinct().collect() if r[0] != "base")
    table = os.path.join(root, "current")
    rule = kt.combined(["user_id", "movie_id"], current.latest_merge())
    kt.merge_batch(current.latest_partial(staged.where(F.col("month") == "base")), table, "base", rule)
    for m in months if months is not None else found:
        kt.merge_batch(current.latest_partial(staged.where(F.col("month") == m)), table, m, rule)
    return current.from_latest_partial(kt.read_current(spark, table, current.PARTIAL_SCHEMA, rule))


def movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the movie catalogue, one row per movie_id."""
    table = current.movie_catalog(rating_jobs.movies_table(spark, base))
    return write_table(table, os.path.join(run_dir(spark, "movie_catalog"), "movies"))


def positioned_users(spark: SparkSession, base: str) -> DataFrame:
    lines = read_lines(spark, base, "user_lines", with_position=True)
    return rf.valid(rf.parse_users(lines), [*rf.USER_COLUMNS, "file_name", "line_no"])


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the user profile table, one row per user_id."""
    table = current.user_profiles(positioned_users(spark, base))
    return write_table(table, os.path.join(run_dir(spark, "user_profiles"), "users"))


def rating_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the wide ratings table built from the three current tables."""
    wide = current.rating_enrichment(
        latest_ratings(spark, base), movie_catalog(spark, base), user_profiles(spark, base)
    )
    return write_table(wide, os.path.join(run_dir(spark, "rating_enrichment"), "wide"))


def split_ratings(spark: SparkSession, base: str, weights=(0.8, 0.2), seed: int = 0) -> DataFrame:
    """Ratings with ``part`` 'train' or 'test', drawn from the seed and each line's position."""
    return assign_parts(positioned_ratings(spark, base), ["file_name", "line_no"], weights, ("train", "test"), seed)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of the ratings, the same for every partitioning of the input."""
    return split_ratings(spark, base).select(*rf.RATING_COLUMNS, "part")


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the rating set and of its 80/20 parts, in one aggregation."""
    parts = split_ratings(spark, base)
    return parts.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    )


def time_based_split(spark: SparkSession, base: str) -> DataFrame:
    """Ratings with ts, the earlier 80% by time marked 'train' and the rest 'test'."""
    timed = write_table(timed_ratings(spark, base), os.path.join(run_dir(spark, "time_based_split"), "ratings"))
    return split_by_time(timed, 0.8).select(*rf.RATING_COLUMNS, "ts", "part")


def staged_batches(rows: DataFrame, columns: list[str], n_batches: int, path: str) -> DataFrame:
    """Deal rows to ``n_batches`` disjoint batches by their position in the file; written once, partitioned by ``part``."""
    cut = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(n_batches)).cast("int")
    dealt = rows.select(*columns, cut.alias("part"))
    dealt.write.partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(dealt.schema).parquet(path)


def rating_profile_merge(
    spark: SparkSession, base: str, n_batches: int = 4, order: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Keep the numbers of ratings, rated movies and rating users current, exactly, without reading old ratings again.

    Each batch is reduced to bitmaps of its ids, which are merged into a keyed table.
    With ``root``, the table lives in that folder, and a job that was stopped carries
    on where it was.
    """
    run = run_dir(spark, "rating_profile_merge")
    staged = staged_batches(positioned_ratings(spark, base), rf.RATING_COLUMNS, n_batches, os.path.join(run, "incoming"))
    table = os.path.join(root or run, "ids")
    rule = kt.combined(["kind", "bucket"], rating_ops.bitmap_merge())
    for b in order if order is not None else range(n_batches):
        kt.merge_batch(rating_ops.id_bitmaps(staged.where(F.col("part") == b)), table, f"ratings{b}", rule)
    return rating_ops.counts_from_bitmaps(kt.read_current(spark, table, rating_ops.BITMAP_SCHEMA, rule))


def word_count_merge(
    spark: SparkSession, base: str, n_batches: int = 4, order: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Keep corpus word counts current by adding each batch's counts to a stored table.

    The corpus lines are cut into ``n_batches`` disjoint batches by their
    position in the file and staged once, partitioned by batch. Each batch's
    counts are merged into a keyed table; the stored counts are their sums.
    With ``root``, the table lives in that folder, and a job that was stopped
    carries on where it was.
    """
    run = run_dir(spark, "word_count_merge")
    root = root or run
    lines = read_lines(spark, base, "corpus_lines", with_position=True)
    staged = staged_batches(lines, ["value"], n_batches, os.path.join(run, "incoming"))
    table = os.path.join(root, "counts")
    rule = kt.combined(["word"], [F.sum("n").cast("bigint").alias("n")])
    for b in order if order is not None else range(n_batches):
        kt.merge_batch(count_words(staged.where(F.col("part") == b)), table, f"lines{b}", rule)
    return kt.read_current(spark, table, "word string, n bigint", rule)


# The same results stated as SQL (DuckDB dialect) over ``rating_lines``.

LATEST_RATINGS_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT user_id, movie_id, rating, ts, n_versions FROM (
    SELECT user_id, movie_id, rating, ts,
           COUNT(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
           ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM timed_ratings)
WHERE rn = 1"""

TIME_SPLIT_SQL = with_ctes(PARSED_RATINGS_CTE) + """,
per_ts AS (SELECT ts, COUNT(*) AS n FROM timed_ratings GROUP BY ts),
cut AS (
    SELECT MIN(ts) AS cut FROM (
        SELECT ts, SUM(n) OVER (ORDER BY ts) AS upto, SUM(n) OVER () AS total FROM per_ts)
    WHERE upto * 5 >= total * 4)
SELECT user_id, movie_id, rating, ts, CASE WHEN ts <= cut THEN 'train' ELSE 'test' END AS part
FROM timed_ratings, cut"""
