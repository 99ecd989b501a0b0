"""Rating statistics and reports over typed ``ratings`` and ``movies`` tables.

``ratings``: user_id int, movie_id int, rating double.
``movies``: movie_id int, title string, genres array<string>.

All aggregations are declared with the DataFrame API so Spark plans partial
(map-side) aggregation before each shuffle; per-movie and per-user statistics
are computed before any join, so joins only see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.ordering import top_k, with_position


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Highest and lowest rating and exact distinct raters per rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.max("rating").alias("rmax"),
        F.min("rating").alias("rmin"),
        F.count_distinct("user_id").alias("ucnt"),
    )


def _report_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    stats = item_rating_stats(ratings)
    return stats.join(movies.select("movie_id", "title"), "movie_id", "inner").select(
        "movie_id", "title", "rmax", "rmin", "ucnt"
    )


def report_order() -> list:
    """Most widely rated first; ties by movie id, then title."""
    return [F.desc("ucnt"), F.asc("movie_id"), F.asc("title")]


REPORT_COLUMNS = ["pos", "movie_id", "title", "rmax", "rmin", "ucnt"]


def item_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie statistics joined to titles, most widely rated first, numbered by ``pos``.

    Statistics are aggregated before the join, so the join sees one row per
    rated movie; a movie with several catalogue lines gives one row per line.
    """
    return with_position(_report_rows(ratings, movies), report_order()).select(*REPORT_COLUMNS)


def head_rows(ratings: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the rating report, computed with a bounded top-k."""
    return top_k(_report_rows(ratings, movies), report_order(), n).select(*REPORT_COLUMNS)


def sort_by_popularity(ratings: DataFrame) -> DataFrame:
    """All rated movies ranked by distinct raters (ties by movie_id)."""
    stats = item_rating_stats(ratings).select("movie_id", "ucnt")
    return with_position(stats, [F.desc("ucnt"), F.asc("movie_id")]).select("pos", "movie_id", "ucnt")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Rating rows per user (rows, not distinct movies)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))


def top_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rating rows, ties by smaller user_id."""
    ranked = top_k(user_activity(ratings), [F.desc("cnt"), F.asc("user_id")], k)
    return ranked.select(F.col("pos").cast("int").alias("pos"), "user_id", "cnt")


def most_active_user(ratings: DataFrame) -> DataFrame:
    """One-row table holding the user with the most ratings (ties: smaller id)."""
    return top_k(user_activity(ratings), [F.desc("cnt"), F.asc("user_id")], 1).select("user_id")


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Total ratings and exact distinct movies and users, in one aggregation."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("user_id").alias("n_users"),
    )


# Columns of the mergeable summaries that id_bitmaps makes.
BITMAP_SCHEMA = "kind string, bucket bigint, bits binary, n bigint"


def id_bitmaps(ratings: DataFrame) -> DataFrame:
    """A batch's user and movie ids as bitmaps of 32,768 ids each, with the number of ratings behind them.

    Ids are 32-bit integers, so there are at most 131,072 bitmaps of 4 KB of either
    kind, however many ratings there are; each task sends one row per bitmap it touches.
    """
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("user", "movie")])
    return ratings.select(F.inline(ids)).groupBy("kind", F.expr("bitmap_bucket_number(id)").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"), F.count(F.lit(1)).alias("n")
    )


def bitmap_merge() -> list:
    """Aggregates that merge stored bitmaps with those of a new batch."""
    return [F.bitmap_or_agg("bits").alias("bits"), F.sum("n").alias("n")]


def counts_from_bitmaps(merged: DataFrame) -> DataFrame:
    """The columns of :func:`distinct_counts` from merged bitmaps."""
    is_user = F.col("kind") == "user"
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")
    ids = F.bitmap_count("bits")
    return merged.agg(
        total(is_user, F.col("n")).alias("n_ratings"), total(~is_user, ids).alias("n_movies"), total(is_user, ids).alias("n_users")
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Total ratings and HyperLogLog++ estimates of distinct movies and users.

    Each task keeps a fixed-size sketch and only sketches are merged, so
    memory does not grow with the number of distinct ids.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
    )


def approx_item_rating_stats(ratings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per-movie rating range with an estimated number of distinct raters.

    Unlike the exact count, this needs no (movie, user) shuffle: one sketch
    per movie is built map-side and merged after a single shuffle by movie. The
    sketch of a movie with few raters is a short list.
    """
    return ratings.groupBy("movie_id").agg(
        F.max("rating").alias("rmax"),
        F.min("rating").alias("rmin"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("ucnt"),
    )


def filter_ratings(ratings: DataFrame, users: DataFrame, bound: float = 4.0) -> DataFrame:
    """Ratings strictly above ``bound`` by the users in ``users``."""
    return ratings.join(users.select("user_id"), "user_id").where(F.col("rating") > bound).select(
        "user_id", "movie_id", "rating"
    )


def user_favorites(ratings: DataFrame, movies: DataFrame, users: DataFrame, bound: float = 4.0) -> DataFrame:
    """Distinct (title, rating) pairs that the given users rated above ``bound``."""
    picked = filter_ratings(ratings, users, bound)
    return picked.join(movies.select("movie_id", "title"), "movie_id").select("title", "rating").distinct()


def distinct_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct (title, rating) pairs over all ratings joined to titles.

    Ratings are first reduced to distinct (movie_id, rating) pairs, which
    collapses the bulk of the table map-side before the join.
    """
    pairs = ratings.select("movie_id", "rating").distinct()
    return pairs.join(movies.select("movie_id", "title"), "movie_id").select("title", "rating").distinct()


def project_columns(ratings: DataFrame, columns: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Keep the given columns; duplicates stay."""
    return ratings.select(*columns)


def genre_rating_stats(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Rating volume, distinct raters and range per genre text.

    ``genres`` holds one row per (movie line, genre entry). Ratings are first
    reduced per (movie_id, user_id), keeping row count, max and min, so the
    join with genres multiplies pre-aggregated rows rather than raw ratings.
    """
    per_pair = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("rating").alias("_max"), F.min("rating").alias("_min")
    )
    joined = per_pair.join(genres.select("movie_id", "genre"), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        F.count_distinct("user_id").alias("ucnt"),
        F.max("_max").alias("rmax"),
        F.min("_min").alias("rmin"),
    )
