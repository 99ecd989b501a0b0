"""Parse and validate the three '::'-delimited files of the rating domain.

Each parser turns a ``value`` column of raw lines into typed columns plus a
``reason`` column: null for a valid line, ``'arity'`` when the number of
fields (after dropping empty fields at the end) is wrong, ``'number'`` when a
field that must be numeric is not. Valid rows and rejected lines come from
the same expression, so ``rows + rejects == lines`` holds by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loomkit.functions.lines import (
    decimal_or_null,
    field,
    int32_or_null,
    split_dropping_trailing_empty,
)

DELIMITER = "::"
RATING_FIELDS = 4
USER_FIELDS = 5
MOVIE_FIELDS = 3

RATING_COLUMNS = ["user_id", "movie_id", "rating"]
USER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]

# A line that matches its file's pattern is valid: numbers of up to 9 digits fit an int, and no field
# holds a colon. Other lines can be valid too, which only parsing them tells.
_INT = "[+-]?[0-9]{1,9}"
PLAIN_RATING = rf"^{_INT}::{_INT}::[+-]?[0-9]+(\.[0-9]+)?::[^:]+\z"
PLAIN_USER = rf"^{_INT}::[^:]*::{_INT}::{_INT}::[^:]+\z"
PLAIN_MOVIE = rf"^{_INT}::[^:]*::[^:]+\z"

# Epoch seconds at which the years 1 to 9999 begin and end (UTC).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _reason(n_fields: Column, expected: int, numbers: list[Column]) -> Column:
    all_numbers = F.lit(True)
    for c in numbers:
        all_numbers = all_numbers & c.isNotNull()
    return (
        F.when(n_fields != expected, F.lit("arity"))
        .when(~all_numbers, F.lit("number"))
        .otherwise(F.lit(None).cast("string"))
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Rating lines ``user::movie::rating::epoch_seconds`` to typed columns.

    Keeps every input column and adds n_fields, user_id, movie_id, rating,
    ts_text (the fourth field, unchecked) and reason.
    """
    fields = split_dropping_trailing_empty(F.col("value"), DELIMITER)
    df = lines.withColumn("_f", fields)
    n = F.size("_f")
    four = n == RATING_FIELDS
    user_id = F.when(four, int32_or_null(field(F.col("_f"), 1)))
    movie_id = F.when(four, int32_or_null(field(F.col("_f"), 2)))
    rating = F.when(four, decimal_or_null(field(F.col("_f"), 3)))
    return (
        df.withColumn("n_fields", n.cast("int"))
        .withColumn("user_id", user_id)
        .withColumn("movie_id", movie_id)
        .withColumn("rating", rating)
        .withColumn("ts_text", F.when(four, field(F.col("_f"), 4)))
        .withColumn("reason", _reason(F.col("n_fields"), RATING_FIELDS, [F.col("user_id"), F.col("movie_id"), F.col("rating")]))
        .drop("_f")
    )


def parse_users(lines: DataFrame) -> DataFrame:
    """User lines ``user::gender::age::occupation::zip``; gender and zip stay as written."""
    df = lines.withColumn("_f", split_dropping_trailing_empty(F.col("value"), DELIMITER))
    n = F.size("_f")
    five = n == USER_FIELDS
    return (
        df.withColumn("n_fields", n.cast("int"))
        .withColumn("user_id", F.when(five, int32_or_null(field(F.col("_f"), 1))))
        .withColumn("gender", F.when(five, field(F.col("_f"), 2)))
        .withColumn("age", F.when(five, int32_or_null(field(F.col("_f"), 3))))
        .withColumn("occupation", F.when(five, int32_or_null(field(F.col("_f"), 4))))
        .withColumn("zip", F.when(five, field(F.col("_f"), 5)))
        .withColumn("reason", _reason(F.col("n_fields"), USER_FIELDS, [F.col("user_id"), F.col("age"), F.col("occupation")]))
        .drop("_f")
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Movie lines ``movie::title::Genre|Genre``; genres become an ordered list."""
    df = lines.withColumn("_f", split_dropping_trailing_empty(F.col("value"), DELIMITER))
    n = F.size("_f")
    three = n == MOVIE_FIELDS
    return (
        df.withColumn("n_fields", n.cast("int"))
        .withColumn("movie_id", F.when(three, int32_or_null(field(F.col("_f"), 1))))
        .withColumn("title", F.when(three, field(F.col("_f"), 2)))
        .withColumn("genres", F.when(three, split_dropping_trailing_empty(field(F.col("_f"), 3), "|")))
        .withColumn("reason", _reason(F.col("n_fields"), MOVIE_FIELDS, [F.col("movie_id")]))
        .drop("_f")
    )


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of valid lines.

    Each line yields a list of zero or one typed rows that is exploded,
    rather than filtered on ``reason``: the optimizer pushes a filter below
    the projection by copying the whole parse into the filter condition,
    which would split and type every line twice.
    """
    kept = F.when(F.col("reason").isNull(), F.array(F.struct(*columns)))
    return parsed.select(F.inline(kept))


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected lines with their reason, for a quarantine table."""
    return parsed.where(F.col("reason").isNotNull()).select("value", "n_fields", "reason")


def ingest_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings ``user_id int, movie_id int, rating double`` from raw lines."""
    return valid(parse_ratings(lines), RATING_COLUMNS)


def ingest_users(lines: DataFrame) -> DataFrame:
    """Typed users ``user_id, gender, age, occupation, zip`` from raw lines."""
    return valid(parse_users(lines), USER_COLUMNS)


def ingest_movies(lines: DataFrame) -> DataFrame:
    """Typed movies ``movie_id, title, genres`` from raw lines."""
    return valid(parse_movies(lines), MOVIE_COLUMNS)


def ratings_with_time(lines: DataFrame) -> DataFrame:
    """Valid ratings with ``ts``: the fourth field as whole epoch seconds (trimmed).

    Ratings whose fourth field is not an integer, or no second of the years 1
    to 9999, are left out.
    """
    return with_time(valid(parse_ratings(lines), [*RATING_COLUMNS, "ts_text"]))


def with_time(parsed: DataFrame) -> DataFrame:
    """Typed ratings with ``ts`` from ``ts_text``; rows without a whole number of seconds in the years 1 to 9999 go."""
    secs = F.regexp_extract("ts_text", r"^\s*([+-]?[0-9]+)\s*\z", 1)
    return (
        parsed.withColumn("_secs", F.when(secs != "", secs.try_cast("bigint")))
        .where(F.col("_secs").between(FIRST_SECOND, LAST_SECOND))
        .select(*RATING_COLUMNS, F.timestamp_seconds("_secs").alias("ts"))
    )


def write_ingested(parsed: DataFrame, columns: list[str], out_dir: str) -> None:
    """Write valid rows and rejected lines of one parse in a single scan.

    The parse is written once, partitioned by ``status``: the typed table is
    ``out_dir/status=valid`` and the quarantine (raw line plus reason) is
    ``out_dir/status=rejected``. The input is read and split only once.
    """
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    line = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    parsed.select(*columns, line, "reason", status.alias("status")).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(out_dir)


def write_and_count(parsed: DataFrame, columns: list[str], out_dir: str) -> dict[str, int]:
    """Like :func:`write_ingested`; also returns n_lines, n_valid and n_rejected, counted while the rows are written."""
    seen, accepted = Observation(), F.col("reason").isNull()
    counts = [F.count(F.lit(1)).alias("n_lines"), F.count_if(accepted).alias("n_valid"), F.count_if(~accepted).alias("n_rejected")]
    write_ingested(parsed.observe(seen, *counts), columns, out_dir)
    return seen.get
