"""Rating-domain jobs: each takes a session and the folder holding the raw tables.

The raw inputs are ``rating_lines``, ``user_lines`` and ``movie_lines`` (one
text line per row). Every job parses them with the same validation rules, so
all reports agree on which lines count.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.lines import field, split_dropping_trailing_empty
from loomkit.operators import ratings as ops
from loomkit.plans.line_sql import PARSED_MOVIES_CTE, PARSED_RATINGS_CTE, PARSED_USERS_CTE, split_sql, with_ctes
from loomkit.session import run_dir
from loomkit.sources import rating_files as rf
from loomkit.sources.tables import read_lines, write_bucketed


def ratings_table(spark: SparkSession, base: str) -> DataFrame:
    return rf.ingest_ratings(read_lines(spark, base, "rating_lines"))


def movies_table(spark: SparkSession, base: str) -> DataFrame:
    return rf.ingest_movies(read_lines(spark, base, "movie_lines"))


def users_table(spark: SparkSession, base: str) -> DataFrame:
    return rf.ingest_users(read_lines(spark, base, "user_lines"))


def _ingest(spark: SparkSession, base: str, name: str, parse, columns: list[str]) -> DataFrame:
    """Parse ``name`` once, write typed rows and quarantined lines, return the typed table as stored."""
    out = os.path.join(run_dir(spark, f"ingest_{name}"), "parsed")
    rf.write_ingested(parse(read_lines(spark, base, name)), columns, out)
    return spark.read.parquet(out).where(F.col("status") == "valid").select(*columns)


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed ratings of all valid rating lines and the quarantine of the others."""
    return _ingest(spark, base, "rating_lines", rf.parse_ratings, rf.RATING_COLUMNS)


def ingest_users(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed users of all valid user lines and the quarantine of the others."""
    return _ingest(spark, base, "user_lines", rf.parse_users, rf.USER_COLUMNS)


def ingest_movies(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed movies of all valid movie lines and the quarantine of the others."""
    return _ingest(spark, base, "movie_lines", rf.parse_movies, rf.MOVIE_COLUMNS)


_PARSERS = {
    "rating_lines": rf.parse_ratings,
    "user_lines": rf.parse_users,
    "movie_lines": rf.parse_movies,
}
_EXPECTED_FIELDS = {"rating_lines": rf.RATING_FIELDS, "user_lines": rf.USER_FIELDS, "movie_lines": rf.MOVIE_FIELDS}


def _parsed_union(spark: SparkSession, base: str) -> DataFrame:
    parts = [
        parse(read_lines(spark, base, name)).select(F.lit(name).alias("source"), "n_fields", "reason")
        for name, parse in _PARSERS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines of the three files counted by source and reason."""
    parsed = _parsed_union(spark, base)
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def validate_arity(spark: SparkSession, base: str) -> DataFrame:
    """Field-count profile of the three files and whether each count is the expected one."""
    parsed = _parsed_union(spark, base)
    expected = F.create_map(*[x for k, v in _EXPECTED_FIELDS.items() for x in (F.lit(k), F.lit(v))])
    return (
        parsed.groupBy("source", "n_fields")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("source", "n_fields", (F.col("n_fields") == expected[F.col("source")]).alias("ok"), "n_lines")
    )


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    """User lines split into their first five '::' fields, untyped."""
    lines = read_lines(spark, base, "user_lines")
    f = split_dropping_trailing_empty(F.col("value"), rf.DELIMITER)
    return lines.withColumn("_f", f).select(
        "value",
        F.size("_f").cast("int").alias("n_fields"),
        *[field(F.col("_f"), i).alias(f"f{i}") for i in range(1, 6)],
    )


def cast_fields(spark: SparkSession, base: str) -> DataFrame:
    """Four-field rating lines with typed fields and an ``ok`` flag."""
    parsed = rf.parse_ratings(read_lines(spark, base, "rating_lines"))
    return parsed.where(F.col("n_fields") == rf.RATING_FIELDS).select(
        "value", "user_id", "movie_id", "rating", F.col("reason").isNull().alias("ok")
    )


def scan_text(spark: SparkSession, base: str) -> DataFrame:
    """The corpus as stored: one row per line, unchanged."""
    return read_lines(spark, base, "corpus_lines")


def genre_rows(movies: DataFrame) -> DataFrame:
    """One row per movie line and genre entry, with its 1-based position."""
    return movies.select("movie_id", F.posexplode("genres").alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("pos"), "genre"
    )


def split_genres(spark: SparkSession, base: str) -> DataFrame:
    """Each valid movie line's genres, one row per genre and position."""
    return genre_rows(movies_table(spark, base))


def item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.item_rating_stats(ratings_table(spark, base))


def item_rating_report(spark: SparkSession, base: str) -> DataFrame:
    """The per-movie report, answered as SQL over published ``ratings`` and ``movies`` views."""
    ratings = ratings_table(spark, base)
    movies = movies_table(spark, base)
    ratings.createOrReplaceTempView("ratings")
    movies.createOrReplaceTempView("movies")
    return ops.item_rating_report(spark.table("ratings"), spark.table("movies"))


def tables_by_movie(spark: SparkSession, base: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and movies, stored once in buckets by movie id for reports that are run again and again."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root, run = run_dir(spark, "tables_by_movie"), uuid.uuid4().hex
    tables = {"ratings": ratings_table(spark, base), "movies": movies_table(spark, base)}
    ratings, movies = (write_bucketed(t, f"{name}_{run}", os.path.join(root, name), "movie_id", buckets) for name, t in tables.items())
    return ratings, movies


def stored_rating_report(spark: SparkSession, base: str) -> DataFrame:
    """The per-movie report from tables stored by movie id, whose grouping and join need no shuffle."""
    return ops.item_rating_report(*tables_by_movie(spark, base))


def head_rows(spark: SparkSession, base: str) -> DataFrame:
    return ops.head_rows(ratings_table(spark, base), movies_table(spark, base), 20)


def sort_by_popularity(spark: SparkSession, base: str) -> DataFrame:
    return ops.sort_by_popularity(ratings_table(spark, base))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    return ops.user_activity(ratings_table(spark, base))


def top_active_users(spark: SparkSession, base: str) -> DataFrame:
    return ops.top_active_users(ratings_table(spark, base), 10)


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_counts(ratings_table(spark, base))


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_distinct_counts(ratings_table(spark, base))


def approx_item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_item_rating_stats(ratings_table(spark, base))


def filter_ratings(spark: SparkSession, base: str) -> DataFrame:
    ratings = ratings_table(spark, base)
    return ops.filter_ratings(ratings, ops.most_active_user(ratings), 4.0)


def user_favorites(spark: SparkSession, base: str) -> DataFrame:
    ratings = ratings_table(spark, base)
    return ops.user_favorites(ratings, movies_table(spark, base), ops.most_active_user(ratings), 4.0)


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_rows(ratings_table(spark, base), movies_table(spark, base))


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    return ops.project_columns(ratings_table(spark, base))


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.genre_rating_stats(ratings_table(spark, base), genre_rows(movies_table(spark, base)))


# Ratings and distinct titles per occupation. Ratings are first counted per
# (user, movie) pair, which collapses repeated ratings map-side before the
# joins; the result equals counting the joined rating rows directly.
OCCUPATION_SQL = """
SELECT u.occupation,
       SUM(r.n) AS n_ratings,
       COUNT(DISTINCT m.title) AS n_titles
FROM (SELECT user_id, movie_id, COUNT(*) AS n FROM ratings GROUP BY user_id, movie_id) r
JOIN users u ON r.user_id = u.user_id
JOIN movies m ON r.movie_id = m.movie_id
GROUP BY u.occupation
"""


def sql_over_views(spark: SparkSession, base: str, sql: str = OCCUPATION_SQL, args: dict[str, object] | None = None) -> DataFrame:
    """Publish ratings, users and movies as temp views and answer ``sql`` over them.

    ``args`` gives values to markers such as ``:title`` in the SQL text. They are never
    read as SQL, whatever quotes they hold.
    """
    ratings_table(spark, base).createOrReplaceTempView("ratings")
    users_table(spark, base).createOrReplaceTempView("users")
    movies_table(spark, base).createOrReplaceTempView("movies")
    return spark.sql(sql, args=args)


# The same results stated as SQL (DuckDB dialect) over the raw line tables,
# for checking the jobs above against an independent engine.

INGEST_RATINGS_SQL = with_ctes(PARSED_RATINGS_CTE) + "SELECT user_id, movie_id, rating FROM ratings"

INGEST_USERS_SQL = with_ctes(PARSED_USERS_CTE) + "SELECT user_id, gender, age, occupation, zip FROM users"

INGEST_MOVIES_SQL = with_ctes(PARSED_MOVIES_CTE) + "SELECT movie_id, title, genres FROM movies"

QUARANTINE_REPORT_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_USERS_CTE, PARSED_MOVIES_CTE) + """
SELECT source, reason, COUNT(*) AS n_lines FROM (
    SELECT 'rating_lines' AS source, CASE WHEN n_fields <> 4 THEN 'arity'
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'number' END AS reason FROM parsed_ratings
    UNION ALL
    SELECT 'user_lines', CASE WHEN n_fields <> 5 THEN 'arity'
        WHEN user_id IS NULL OR age IS NULL OR occupation IS NULL THEN 'number' END FROM parsed_users
    UNION ALL
    SELECT 'movie_lines', CASE WHEN n_fields <> 3 THEN 'arity'
        WHEN movie_id IS NULL THEN 'number' END FROM parsed_movies)
WHERE reason IS NOT NULL
GROUP BY source, reason"""

FIELD_COUNT_PROFILE_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_USERS_CTE, PARSED_MOVIES_CTE) + """
SELECT source, n_fields, n_fields = expected AS ok, COUNT(*) AS n_lines FROM (
    SELECT 'rating_lines' AS source, n_fields, 4 AS expected FROM parsed_ratings
    UNION ALL SELECT 'user_lines', n_fields, 5 FROM parsed_users
    UNION ALL SELECT 'movie_lines', n_fields, 3 FROM parsed_movies)
GROUP BY source, n_fields, expected"""

USER_FIELDS_SQL = f"""
SELECT value, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5
FROM (SELECT value, {split_sql('value', '::')} AS f FROM user_lines)"""

RATING_FIELD_TYPES_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT value, user_id, movie_id, rating,
       user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AS ok
FROM parsed_ratings WHERE n_fields = 4"""

CORPUS_LINES_SQL = "SELECT value FROM corpus_lines"

GENRE_ROWS_SQL = with_ctes(PARSED_MOVIES_CTE) + """
SELECT movie_id, CAST(pos AS INTEGER) AS pos, genres[pos] AS genre
FROM (SELECT movie_id, genres, generate_subscripts(genres, 1) AS pos FROM movies)"""

ITEM_RATING_STATS_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT movie_id, MAX(rating) AS rmax, MIN(rating) AS rmin, COUNT(DISTINCT user_id) AS ucnt
FROM ratings GROUP BY movie_id"""

_REPORT_ROWS = """
report_rows AS (
    SELECT s.movie_id, m.title, s.rmax, s.rmin, s.ucnt
    FROM (SELECT movie_id, MAX(rating) AS rmax, MIN(rating) AS rmin, COUNT(DISTINCT user_id) AS ucnt
          FROM ratings GROUP BY movie_id) s
    JOIN movies m ON s.movie_id = m.movie_id),
report AS (
    SELECT ROW_NUMBER() OVER (ORDER BY ucnt DESC, movie_id, title) AS pos, movie_id, title, rmax, rmin, ucnt
    FROM report_rows)"""

ITEM_RATING_REPORT_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_MOVIES_CTE, _REPORT_ROWS) + "SELECT * FROM report"

REPORT_HEAD_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_MOVIES_CTE, _REPORT_ROWS) + "SELECT * FROM report WHERE pos <= 20"

POPULARITY_RANK_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT ROW_NUMBER() OVER (ORDER BY ucnt DESC, movie_id) AS pos, movie_id, ucnt
FROM (SELECT movie_id, COUNT(DISTINCT user_id) AS ucnt FROM ratings GROUP BY movie_id)"""

USER_ACTIVITY_SQL = with_ctes(PARSED_RATINGS_CTE) + "SELECT user_id, COUNT(*) AS cnt FROM ratings GROUP BY user_id"

TOP_ACTIVE_USERS_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT CAST(pos AS INTEGER) AS pos, user_id, cnt FROM (
    SELECT ROW_NUMBER() OVER (ORDER BY cnt DESC, user_id) AS pos, user_id, cnt
    FROM (SELECT user_id, COUNT(*) AS cnt FROM ratings GROUP BY user_id))
WHERE pos <= 10"""

RATING_PROFILE_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies, COUNT(DISTINCT user_id) AS n_users
FROM ratings"""

_MOST_ACTIVE = """
most_active AS (
    SELECT user_id FROM ratings GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)"""

MOST_ACTIVE_HIGH_RATINGS_SQL = with_ctes(PARSED_RATINGS_CTE, _MOST_ACTIVE) + """
SELECT r.user_id, r.movie_id, r.rating FROM ratings r JOIN most_active a ON r.user_id = a.user_id
WHERE r.rating > 4"""

MOST_ACTIVE_FAVORITES_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_MOVIES_CTE, _MOST_ACTIVE) + """
SELECT DISTINCT m.title, r.rating
FROM ratings r JOIN most_active a ON r.user_id = a.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating > 4"""

DISTINCT_TITLE_RATINGS_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_MOVIES_CTE) + """
SELECT DISTINCT m.title, r.rating FROM ratings r JOIN movies m ON r.movie_id = m.movie_id"""

RATING_PAIRS_SQL = with_ctes(PARSED_RATINGS_CTE) + "SELECT user_id, movie_id FROM ratings"

GENRE_RATING_STATS_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_MOVIES_CTE) + """
SELECT g.genre, COUNT(*) AS n_ratings, COUNT(DISTINCT r.user_id) AS ucnt, MAX(r.rating) AS rmax, MIN(r.rating) AS rmin
FROM ratings r JOIN (SELECT movie_id, unnest(genres) AS genre FROM movies) g ON r.movie_id = g.movie_id
GROUP BY g.genre"""

OCCUPATION_RATINGS_SQL = with_ctes(PARSED_RATINGS_CTE, PARSED_USERS_CTE, PARSED_MOVIES_CTE) + """
SELECT u.occupation, COUNT(*) AS n_ratings, COUNT(DISTINCT m.title) AS n_titles
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
GROUP BY u.occupation"""
