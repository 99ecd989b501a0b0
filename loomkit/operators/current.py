"""Current-state tables: one row per key out of files that repeat and revise keys.

Every table here is one ``groupBy`` on its key. The row that wins for a key
is picked with ``max`` over a struct whose leading fields are the ordering
(time, then rating; or file position), so the values that travel together
come from one line, and Spark aggregates partially inside each task before
the shuffle: a key that repeats a million times sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the mergeable summaries that latest_partial makes.
PARTIAL_SCHEMA = "user_id int, movie_id int, v struct<ts:timestamp,rating:double>, n_versions bigint"
LATEST_COLUMNS = ["user_id", "movie_id", "rating", "ts", "n_versions"]


def latest_ratings(timed: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the rating with the greatest ts, ties to the greater rating.

    ``timed`` holds user_id, movie_id, rating and ts. ``n_versions`` counts
    the pair's rows, exact repeats included. Line order plays no part.
    """
    return (
        timed.groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("_v"), F.count(F.lit(1)).alias("n_versions"))
        .select("user_id", "movie_id", F.col("_v.rating").alias("rating"), F.col("_v.ts").alias("ts"), "n_versions")
    )


def latest_partial(timed: DataFrame) -> DataFrame:
    """The mergeable summary of a batch: per pair its winning (ts, rating) and row count."""
    return timed.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "rating")).alias("v"), F.count(F.lit(1)).alias("n_versions")
    )


# Merging summaries: the later (ts, rating) wins and the row counts add up,
# which is associative and commutative, so batch order cannot matter.
def latest_merge() -> list:
    """Aggregates that merge stored latest rows with a new batch of them."""
    return [F.max("v").alias("v"), F.sum("n_versions").alias("n_versions")]


def from_latest_partial(merged: DataFrame) -> DataFrame:
    return merged.select(
        "user_id", "movie_id", F.col("v.rating").alias("rating"), F.col("v.ts").alias("ts"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def movie_catalog(movies: DataFrame) -> DataFrame:
    """One row per movie_id with title and genres of one of its lines, its line count and distinct titles.

    The kept line is the smallest (title, genres), so the choice is the same
    on every run.
    """
    return movies.groupBy("movie_id").agg(
        F.min(F.struct("title", "genres")).alias("_v"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("title").alias("n_titles"),
    ).select("movie_id", F.col("_v.title").alias("title"), F.col("_v.genres").alias("genres"), "n_lines", "n_titles")


def user_profiles(users: DataFrame) -> DataFrame:
    """One row per user_id with the values of its last valid line in file order.

    ``users`` carries file_name and line_no next to the typed columns; the
    greatest (file_name, line_no) is the last line.
    """
    last = F.max(F.struct("file_name", "line_no", "gender", "age", "occupation", "zip")).alias("_v")
    return users.groupBy("user_id").agg(last, F.count(F.lit(1)).alias("n_lines")).select(
        "user_id",
        *[F.col(f"_v.{c}").alias(c) for c in ("gender", "age", "occupation", "zip")],
        "n_lines",
    )


def rating_enrichment(latest: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every current rating with its movie's title and genres and its user's profile.

    Both lookups are left joins on a key that is unique on the right, so no
    rating is dropped or repeated. The planner broadcasts a lookup table when
    its measured size is under the broadcast threshold and otherwise
    sort-merge joins; adaptive execution splits the partitions of a user who
    holds a large share of all ratings.
    """
    return (
        latest.join(catalog.select("movie_id", "title", "genres"), "movie_id", "left")
        .join(profiles.select("user_id", "gender", "age", "occupation"), "user_id", "left")
        .select("user_id", "movie_id", "rating", "ts", "title", "genres", "gender", "age", "occupation")
    )
