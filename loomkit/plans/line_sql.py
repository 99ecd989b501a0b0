"""SQL (DuckDB dialect) that states what the line-parsing jobs return.

The jobs themselves run on Spark; these texts restate the same rules as
plain SQL over the raw tables, so tests can check the jobs against an
independent engine. Each ``*_SQL`` constant is one SELECT over views named
after the raw tables (``rating_lines``, ``user_lines``, ``movie_lines``,
``corpus_lines``).

The pieces below build the common steps: splitting a line on a literal
delimiter with the JVM's rule (empty fields at the end dropped), and the
CTEs of parsed ratings, users and movies.
"""

from __future__ import annotations


def split_sql(text: str, delimiter: str) -> str:
    """``text`` split on a literal delimiter, empty fields at the end dropped."""
    return _drop_trailing_empty(text, f"string_split({text}, '{delimiter}')")


def regex_split_sql(text: str, pattern: str) -> str:
    """``text`` split on every match of ``pattern``, empty fields at the end dropped."""
    return _drop_trailing_empty(text, f"regexp_split_to_array({text}, '{pattern}')")


def _drop_trailing_empty(text: str, parts: str) -> str:
    keep = (
        f"coalesce(len({parts}) - list_position(list_transform(list_reverse({parts}), lambda x: x <> ''), true) + 1, 0)"
    )
    return f"(CASE WHEN {text} = '' THEN [''] ELSE list_slice({parts}, 1, {keep}) END)"


# The white-space characters of Java regular expressions: space, tab,
# newline, vertical tab, form feed and carriage return.
WHITE_SPACE_RE = r"[ \t\n\v\f\r]"

# Base-10 integer with optional sign, nothing else; decimal number with
# optional fraction and white space around it.
INT_RE = "[+-]?[0-9]+"
DECIMAL_RE = r"\s*([+-]?[0-9]+(\.[0-9]+)?)\s*"
SECONDS_RE = r"^\s*([+-]?[0-9]+)\s*$"


def int_sql(field: str) -> str:
    return f"(CASE WHEN regexp_full_match({field}, '{INT_RE}') THEN TRY_CAST({field} AS INTEGER) END)"


def decimal_sql(field: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({field}, '{DECIMAL_RE}') "
        f"THEN TRY_CAST(regexp_extract({field}, '{DECIMAL_RE}', 1) AS DOUBLE) END)"
    )


PARSED_RATINGS_CTE = f"""
rating_fields AS (SELECT value, {split_sql('value', '::')} AS f FROM rating_lines),
parsed_ratings AS (
    SELECT value, CAST(len(f) AS INTEGER) AS n_fields,
           CASE WHEN len(f) = 4 THEN {int_sql('f[1]')} END AS user_id,
           CASE WHEN len(f) = 4 THEN {int_sql('f[2]')} END AS movie_id,
           CASE WHEN len(f) = 4 THEN {decimal_sql('f[3]')} END AS rating,
           CASE WHEN len(f) = 4 THEN f[4] END AS ts_text
    FROM rating_fields),
ratings AS (
    SELECT user_id, movie_id, rating FROM parsed_ratings
    WHERE n_fields = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
timed_ratings AS (
    SELECT user_id, movie_id, rating, make_timestamp(secs * 1000000) AS ts FROM (
        SELECT user_id, movie_id, rating,
               TRY_CAST(regexp_extract(ts_text, '{SECONDS_RE}', 1) AS BIGINT) AS secs
        FROM parsed_ratings
        WHERE n_fields = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
    WHERE secs IS NOT NULL)"""

PARSED_USERS_CTE = f"""
user_fields AS (SELECT value, {split_sql('value', '::')} AS f FROM user_lines),
parsed_users AS (
    SELECT value, CAST(len(f) AS INTEGER) AS n_fields,
           CASE WHEN len(f) = 5 THEN {int_sql('f[1]')} END AS user_id,
           CASE WHEN len(f) = 5 THEN f[2] END AS gender,
           CASE WHEN len(f) = 5 THEN {int_sql('f[3]')} END AS age,
           CASE WHEN len(f) = 5 THEN {int_sql('f[4]')} END AS occupation,
           CASE WHEN len(f) = 5 THEN f[5] END AS zip
    FROM user_fields),
users AS (
    SELECT user_id, gender, age, occupation, zip FROM parsed_users
    WHERE n_fields = 5 AND user_id IS NOT NULL AND age IS NOT NULL AND occupation IS NOT NULL)"""

PARSED_MOVIES_CTE = f"""
movie_fields AS (SELECT value, {split_sql('value', '::')} AS f FROM movie_lines),
parsed_movies AS (
    SELECT value, CAST(len(f) AS INTEGER) AS n_fields,
           CASE WHEN len(f) = 3 THEN {int_sql('f[1]')} END AS movie_id,
           CASE WHEN len(f) = 3 THEN f[2] END AS title,
           CASE WHEN len(f) = 3 THEN {split_sql('f[3]', '|')} END AS genres
    FROM movie_fields),
movies AS (SELECT movie_id, title, genres FROM parsed_movies WHERE n_fields = 3 AND movie_id IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given CTE texts."""
    return "WITH " + ",".join(ctes) + "\n"
