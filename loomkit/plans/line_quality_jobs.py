"""Jobs that show what is wrong with the rating files: every rejected line, and ids that only ratings know."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.lines import int32_or_null
from loomkit.plans import rating_jobs
from loomkit.plans.line_sql import INT_RE, PARSED_MOVIES_CTE, PARSED_RATINGS_CTE, PARSED_USERS_CTE, with_ctes
from loomkit.plans.table_jobs import write_table
from loomkit.session import run_dir, sibling_session
from loomkit.sources import rating_files as rf
from loomkit.sources.tables import read_lines

PARSERS = {"rating_lines": rf.parse_ratings, "user_lines": rf.parse_users, "movie_lines": rf.parse_movies}
PLAIN_LINES = {"rating_lines": rf.PLAIN_RATING, "user_lines": rf.PLAIN_USER, "movie_lines": rf.PLAIN_MOVIE}


def _rejected(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rejected lines of a file.

    Spark repeats the parse in the filter on ``reason``, once for every field that the reason
    looks at. Most lines are valid and one match tells so; only the others are parsed.
    """
    value = F.col("value")
    unsure = read_lines(spark, base, name).where(value.isNull() | ~value.rlike(PLAIN_LINES[name]))
    return rf.rejected(PARSERS[name](unsure))


def rating_quarantine_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected lines of the three files to one quarantine table, unchanged, and return it."""
    lines = [_rejected(spark, base, name).select(F.lit(name).alias("source"), "value", "reason", "n_fields") for name in PARSERS]
    return write_table(reduce(DataFrame.unionByName, lines), os.path.join(run_dir(spark, "rating_quarantine_lines"), "lines"))


def rating_ingest_audit(spark: SparkSession, base: str, most_rejected: float = 0.5) -> DataFrame:
    """Write the typed rows and rejected lines of the three files, and return how many lines of each went where.

    The lines are counted while they are written, so the audit needs no second scan. A
    file with a larger share of rejected lines than ``most_rejected`` fails the job, as
    its format has probably changed.
    """
    root, counts, observing = run_dir(spark, "rating_ingest_audit"), [], sibling_session(spark)
    for name, columns in (("rating_lines", rf.RATING_COLUMNS), ("user_lines", rf.USER_COLUMNS), ("movie_lines", rf.MOVIE_COLUMNS)):
        found = rf.write_and_count(PARSERS[name](read_lines(observing, base, name)), columns, os.path.join(root, name))
        n_lines, n_valid, n_rejected = (found[c] for c in ("n_lines", "n_valid", "n_rejected"))
        if n_rejected > most_rejected * n_lines:
            raise ValueError(f"{n_rejected} of {n_lines} lines of {name} are rejected")
        counts.append((name, n_lines, n_valid, n_rejected))
    return spark.createDataFrame(counts, "source string, n_lines bigint, n_valid bigint, n_rejected bigint")


def missing_reference_ids(spark: SparkSession, base: str) -> DataFrame:
    """Users and movies of the ratings that have no valid line of their own, with the ratings that reports would lose.

    ``n_rejected`` tells an id whose line is bad (above 0) from one that is absent.
    """
    ratings = write_table(rating_jobs.ratings_table(spark, base), os.path.join(run_dir(spark, "missing_reference_ids"), "ratings"))

    def missing(kind: str, known: DataFrame) -> DataFrame:
        column = f"{kind}_id"
        rated = ratings.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n_ratings"))
        first = F.regexp_replace(F.split("value", rf.DELIMITER, 2)[0], r"^\s+|\s+\z", "")
        bad = _rejected(spark, base, f"{kind}_lines").select(int32_or_null(first).alias("id"))
        bad = bad.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n_rejected"))
        unknown = rated.join(known.select(F.col(column).alias("id")), "id", "left_anti").join(bad, "id", "left")
        return unknown.select(F.lit(kind).alias("kind"), "id", "n_ratings", F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"))

    users, movies = rating_jobs.users_table(spark, base), rating_jobs.movies_table(spark, base)
    return missing("user", users).unionByName(missing("movie", movies))


# The same results stated as SQL (DuckDB dialect) over the raw line tables.

_REJECTED_CTE = """
rejected AS (
    SELECT * FROM (
        SELECT 'rating_lines' AS source, value, CASE WHEN n_fields <> 4 THEN 'arity'
            WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'number' END AS reason, n_fields FROM parsed_ratings
        UNION ALL
        SELECT 'user_lines', value, CASE WHEN n_fields <> 5 THEN 'arity'
            WHEN user_id IS NULL OR age IS NULL OR occupation IS NULL THEN 'number' END, n_fields FROM parsed_users
        UNION ALL
        SELECT 'movie_lines', value, CASE WHEN n_fields <> 3 THEN 'arity' WHEN movie_id IS NULL THEN 'number' END, n_fields
        FROM parsed_movies)
    WHERE reason IS NOT NULL)"""

_ALL_CTES = with_ctes(PARSED_RATINGS_CTE, PARSED_USERS_CTE, PARSED_MOVIES_CTE, _REJECTED_CTE)

QUARANTINE_LINES_SQL = _ALL_CTES + "SELECT source, value, reason, n_fields FROM rejected"

INGEST_AUDIT_SQL = _ALL_CTES + """,
files AS (
    SELECT 'rating_lines' AS source, COUNT(*) AS n_lines FROM rating_lines
    UNION ALL SELECT 'user_lines', COUNT(*) FROM user_lines
    UNION ALL SELECT 'movie_lines', COUNT(*) FROM movie_lines)
SELECT source, n_lines, n_lines - COUNT(reason) AS n_valid, COUNT(reason) AS n_rejected
FROM files LEFT JOIN rejected USING (source) GROUP BY source, n_lines"""

MISSING_IDS_SQL = _ALL_CTES + f""",
bad AS (
    SELECT source, TRY_CAST(regexp_extract(value, '^\\s*({INT_RE})\\s*(::|$)', 1) AS INTEGER) AS id, COUNT(*) AS n
    FROM rejected GROUP BY ALL),
wanted AS (
    SELECT 'user' AS kind, user_id AS id, COUNT(*) AS n_ratings FROM ratings
    WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
    UNION ALL
    SELECT 'movie', movie_id, COUNT(*) FROM ratings
    WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id)
SELECT kind, w.id, n_ratings, COALESCE(n, 0) AS n_rejected
FROM wanted w LEFT JOIN bad b ON b.id = w.id AND b.source = kind || '_lines'"""
