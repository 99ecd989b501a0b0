"""Structured Streaming jobs over files of lines that keep arriving.

Every job reads a folder (or glob) of Parquet files with a declared schema,
so the stream never infers one. A micro-batch takes all files that have arrived,
or at most ``files_per_batch`` if that is given. Progress lives in a checkpoint folder below the
job's output folder: a stopped job started again with the same folder
carries on from the last committed micro-batch.

Two sink styles give exactly-once results:

* appended rows go to Spark's file sink, whose commit log lists the files
  of committed micro-batches only, so a batch replayed after a crash is
  never read twice;
* running statistics are kept by Spark's state store (update mode) and each
  micro-batch's updated keys go to a keyed table partition named by the
  batch id (:mod:`loomkit.sources.keyed_tables`); a replayed batch id
  overwrites its own partition.

The ``run_*`` functions drain what has arrived (``availableNow``) and return
the table as stored; the ``(spark, base)`` jobs at the bottom stream the
input tables below ``base``.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loomkit.operators import current
from loomkit.operators.text import score_texts
from loomkit.operators.words import words
from loomkit.plans.line_sql import PARSED_RATINGS_CTE, with_ctes
from loomkit.plans.text_jobs import save_text_classifier
from loomkit.session import run_dir
from loomkit.sources import keyed_tables as kt
from loomkit.sources import rating_files as rf
from loomkit.sources.tables import table_path

LINES_SCHEMA = "value string"

# What the per-day job's table holds once the stream is drained, as SQL
# (DuckDB dialect) over ``rating_lines`` read at once.
DAILY_RATING_COUNTS_SQL = with_ctes(PARSED_RATINGS_CTE) + """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users
FROM timed_ratings GROUP BY 1"""
TEXTS_SCHEMA = "id bigint, text string"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-name glob."""
    local = path.removeprefix("file:")
    if "://" in path and not path.startswith("file:") or os.path.isdir(local) or not os.path.exists(local):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, "{" + name + "}")


def read_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(source))


def _drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query until every file present at its start is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def run_rating_ingest(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Append typed ratings and rejected lines of every arriving line; return (ratings, quarantine).

    Both go through one file sink partitioned by ``status``, so a line is
    parsed once and lands in exactly one of the two tables.
    """
    out = os.path.join(root, "ingested")
    parsed = rf.parse_ratings(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    line = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    rows = parsed.select(*rf.RATING_COLUMNS, line, "n_fields", "reason", status.alias("status"))
    _drain(rows.writeStream.format("parquet").partitionBy("status").option("path", out), os.path.join(root, "_progress"))
    stored = spark.read.parquet(out)
    return (
        stored.where(F.col("status") == "valid").select(*rf.RATING_COLUMNS),
        stored.where(F.col("status") == "rejected").select("value", "n_fields", "reason"),
    )


def run_latest_ratings(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert every micro-batch's latest rating per (user_id, movie_id) into a keyed table.

    Each batch is reduced to one mergeable summary row per pair before it is
    written; the current table merges all summaries with the same rule as the
    batch upsert job, so a late line never replaces a newer rating. Invalid
    lines are set aside in the table ``rejected`` beside it.
    """
    table = os.path.join(root, "current")
    rule = kt.combined(["user_id", "movie_id"], current.latest_merge())
    parsed = rf.parse_ratings(read_stream(spark, source, LINES_SCHEMA, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        timed = rf.with_time(rf.valid(batch, [*rf.RATING_COLUMNS, "ts_text"]))
        kt.write_and_compact(current.latest_partial(timed), table, batch_id, rule)
        kt.write_batch(rf.rejected(batch), os.path.join(root, "rejected"), batch_id)
        batch.unpersist()

    _drain(parsed.writeStream.foreachBatch(upsert), os.path.join(root, "_progress"))
    return current.from_latest_partial(kt.read_current(spark, table, current.PARTIAL_SCHEMA, rule))


def _run_state(rows: DataFrame, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Keep ``rows`` (an update-mode aggregation) current in a keyed table and return that table."""
    table = os.path.join(root, "state_rows")
    writer = rows.writeStream.outputMode("update").foreachBatch(kt.latest_batch_writer(table, keys))
    _drain(writer, os.path.join(root, "_progress"))
    return kt.read_current(rows.sparkSession, table, schema, kt.latest(keys))


def run_word_count(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count of every space-separated word: word, n."""
    counts = words(read_stream(spark, source, LINES_SCHEMA, files_per_batch)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _run_state(counts, root, "word string, n bigint", ["word"])


def run_user_activity(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running number of valid ratings per user: user_id, cnt."""
    ratings = rf.ingest_ratings(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    return _run_state(counts, root, "user_id int, cnt bigint", ["user_id"])


def run_item_stats(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running highest, lowest rating and exact distinct raters per movie.

    An exact distinct count must remember which users rated each movie, so
    the state is kept per (movie_id, user_id) with that pair's range; the
    per-movie row is one aggregation over the pairs. A user who rates a
    movie again in a later batch updates a pair, never adds one.
    """
    ratings = rf.ingest_ratings(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    pairs = ratings.groupBy("movie_id", "user_id").agg(F.max("rating").alias("rmax"), F.min("rating").alias("rmin"))
    state = _run_state(pairs, root, "movie_id int, user_id int, rmax double, rmin double", ["movie_id", "user_id"])
    return state.groupBy("movie_id").agg(
        F.max("rmax").alias("rmax"), F.min("rmin").alias("rmin"), F.count(F.lit(1)).alias("ucnt")
    )


def run_daily_rating_counts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running rating count and distinct raters per UTC day, late lines counted on their own day.

    No watermark is set, as no line may be dropped for lateness; the state
    holds one count per (day, user_id), and every micro-batch writes the rows of
    the days it changed to the table ``days``. Of the stored counts it reads only those days.
    """
    timed = rf.ratings_with_time(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    pairs = timed.groupBy(_day("ts").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    state, days = os.path.join(root, "state_rows"), os.path.join(root, "days")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kt.write_and_compact(batch, state, batch_id, kt.latest(["day", "user_id"]))
        changed = [r["day"] for r in batch.select("day").distinct().collect()]  # bounded by the calendar
        batch.unpersist()
        now = kt.read_current(spark, state, "day date, user_id int, n bigint", kt.latest(["day", "user_id"])).where(F.col("day").isin(changed))
        counts = now.groupBy("day").agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"))
        kt.write_and_compact(counts, days, batch_id, kt.latest(["day"]))

    _drain(pairs.writeStream.outputMode("update").foreachBatch(update), os.path.join(root, "_progress"))
    return kt.read_current(spark, days, "day date, n_ratings bigint, n_users bigint", kt.latest(["day"]))


def run_text_scoring(spark: SparkSession, model_path: str, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Append the score of every arriving text, loading the saved classifier once."""
    model = PipelineModel.load(model_path)
    out = os.path.join(root, "scored")
    scored = score_texts(model, read_stream(spark, source, TEXTS_SCHEMA, files_per_batch))
    _drain(scored.writeStream.format("parquet").option("path", out), os.path.join(root, "_progress"))
    return spark.read.parquet(out).select("id", "text", "p1", "prediction")


def streaming_rating_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rating lines into a typed ratings table and a quarantine; return the ratings."""
    root = run_dir(spark, "streaming_rating_ingest")
    return run_rating_ingest(spark, table_path(base, "rating_lines"), root)[0]


def streaming_latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rating lines into the current-ratings table."""
    root = run_dir(spark, "streaming_latest_ratings")
    return run_latest_ratings(spark, table_path(base, "rating_lines"), root)


def streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Stream the corpus lines into running word counts."""
    root = run_dir(spark, "streaming_word_count")
    return run_word_count(spark, table_path(base, "corpus_lines"), root)


def streaming_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rating lines into running rating counts per user."""
    root = run_dir(spark, "streaming_user_activity")
    return run_user_activity(spark, table_path(base, "rating_lines"), root)


def streaming_item_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rating lines into running per-movie statistics."""
    root = run_dir(spark, "streaming_item_stats")
    return run_item_stats(spark, table_path(base, "rating_lines"), root)


def streaming_daily_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rating lines into running per-day counts."""
    root = run_dir(spark, "streaming_daily_rating_counts")
    return run_daily_rating_counts(spark, table_path(base, "rating_lines"), root)


def streaming_text_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the text classifier, then score the new texts as a stream with the saved copy."""
    model_path = save_text_classifier(spark, base)
    root = run_dir(spark, "streaming_text_scoring")
    return run_text_scoring(spark, model_path, table_path(base, "snippets_new"), root)
