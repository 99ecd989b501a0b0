"""Jobs that relate movies to each other: ids that stand for the same film, and movies that the same users like."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import links
from loomkit.plans import rating_jobs, table_jobs
from loomkit.plans.line_sql import PARSED_RATINGS_CTE, with_ctes
from loomkit.session import run_dir

LIKED_ABOVE = 4


def duplicate_movie_groups(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids linked by equal titles, with their group's size and distinct raters, so that ratings can be pooled.

    Titles are compared in lower case with white space evened out. The table from movie id
    to group is written; ids that stand alone are left out.
    """
    root = run_dir(spark, "duplicate_movie_groups")
    title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " ")).alias("title")
    titles = rating_jobs.movies_table(spark, base).select("movie_id", title).where("title <> ''")
    groups = links.smallest_linked(titles, "movie_id", "title", root)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_ids")).where("n_ids > 1")
    table = table_jobs.write_table(groups.join(sizes, "group_id").select("movie_id", "group_id", "n_ids"), os.path.join(root, "groups"))
    rated = rating_jobs.ratings_table(spark, base).join(table, "movie_id")
    users = rated.groupBy("group_id").agg(F.count_distinct("user_id").alias("n_users"))
    return table.join(users, "group_id", "left").select("movie_id", "group_id", "n_ids", F.coalesce("n_users", F.lit(0)).alias("n_users"))


def liked_together_movies(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of movies that at least a thousandth of the users like both of, with how far that is from chance."""
    liked = table_jobs.latest_ratings(spark, base).where(F.col("rating") > LIKED_ABOVE).select("user_id", "movie_id")
    return links.items_in_common(liked, "user_id", "movie_id").withColumnsRenamed({"a": "movie_a", "b": "movie_b"})


# The pairs stated as SQL (DuckDB dialect) over ``rating_lines``.
LIKED_TOGETHER_SQL = with_ctes(PARSED_RATINGS_CTE) + f""",
liked AS (
    SELECT user_id, movie_id FROM timed_ratings GROUP BY user_id, movie_id
    HAVING MAX(struct_pack(ts := ts, rating := rating)).rating > {LIKED_ABOVE}),
users AS (SELECT COUNT(DISTINCT user_id) AS n FROM liked),
movies AS (SELECT movie_id, COUNT(*) AS n FROM liked GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS n_both
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_a, movie_b, n_both, a.n AS n_a, b.n AS n_b, n_both * users.n / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN movies a ON a.movie_id = movie_a JOIN movies b ON b.movie_id = movie_b, users
WHERE n_both * 1000 >= users.n"""
