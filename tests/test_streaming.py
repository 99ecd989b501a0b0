"""Streaming jobs fed file by file, stopped and restarted, against the batch results."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from helpers import duckdb_rows, rows_of
from loomkit.plans import rating_jobs, table_jobs, word_jobs
from loomkit.streaming import jobs

N_FILES = 4


def land(table: pd.DataFrame, folder: str, first: int, last: int) -> None:
    """Write chunks ``first``..``last - 1`` of the table as separate Parquet files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(table) // N_FILES)
    for i in range(first, last):
        table.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def run_in_two_stops(spark, run, table: pd.DataFrame, tmp_path):
    """Land half the files, drain, land the rest, drain again from the same checkpoint."""
    source, root = str(tmp_path / "landing"), str(tmp_path / "job")
    land(table, source, 0, N_FILES // 2)
    run(spark, source, root, files_per_batch=1)
    land(table, source, N_FILES // 2, N_FILES)
    return run(spark, source, root, files_per_batch=1)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def _lines(odd_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(odd_dir, f"{name}.parquet"))


def test_rating_ingest_restarts_without_loss_or_repeats(spark, odd_dir, tmp_path):
    lines = _lines(odd_dir, "rating_lines")
    ratings, quarantine = run_in_two_stops(spark, jobs.run_rating_ingest, lines, tmp_path)
    assert rows_of(ratings.collect()) == duckdb_rows(odd_dir, rating_jobs.INGEST_RATINGS_SQL, ["rating_lines"])
    assert ratings.count() + quarantine.count() == len(lines)


def test_latest_ratings_restart_equals_batch(spark, odd_dir, tmp_path):
    got = run_in_two_stops(spark, jobs.run_latest_ratings, _lines(odd_dir, "rating_lines"), tmp_path)
    assert rows_of(got.collect()) == duckdb_rows(odd_dir, table_jobs.LATEST_RATINGS_SQL, ["rating_lines"])


def test_word_count_restart_equals_batch(spark, odd_dir, tmp_path):
    got = run_in_two_stops(spark, jobs.run_word_count, _lines(odd_dir, "corpus_lines"), tmp_path)
    assert rows_of(got.collect()) == duckdb_rows(odd_dir, word_jobs.WORD_COUNT_SQL, ["corpus_lines"])


def test_item_stats_restart_counts_each_rater_once(spark, odd_dir, tmp_path):
    got = run_in_two_stops(spark, jobs.run_item_stats, _lines(odd_dir, "rating_lines"), tmp_path)
    assert rows_of(got.collect()) == duckdb_rows(odd_dir, rating_jobs.ITEM_RATING_STATS_SQL, ["rating_lines"])


def test_user_activity_restart_equals_batch(spark, odd_dir, tmp_path):
    got = run_in_two_stops(spark, jobs.run_user_activity, _lines(odd_dir, "rating_lines"), tmp_path)
    assert rows_of(got.collect()) == duckdb_rows(odd_dir, rating_jobs.USER_ACTIVITY_SQL, ["rating_lines"])


def test_daily_counts_restart_keep_late_lines(spark, odd_dir, tmp_path):
    # Late lines first: the landing order is reversed so later days arrive before earlier ones.
    lines = _lines(odd_dir, "rating_lines").iloc[::-1].reset_index(drop=True)
    got = run_in_two_stops(spark, jobs.run_daily_rating_counts, lines, tmp_path)
    assert rows_of(got.collect()) == duckdb_rows(odd_dir, jobs.DAILY_RATING_COUNTS_SQL, ["rating_lines"])


def test_text_scoring_stream_equals_batch_scoring(spark, data_dir, tmp_path):
    from pyspark.ml import PipelineModel

    from loomkit.operators.text import score_texts
    from loomkit.plans import text_jobs

    base = os.path.join(data_dir, "sf0.001")
    model_path = text_jobs.save_text_classifier(spark, base)
    texts = _lines(base, "snippets_new")
    got = run_in_two_stops(
        spark, lambda s, src, root, **more: jobs.run_text_scoring(s, model_path, src, root, **more), texts, tmp_path
    )
    expected = score_texts(PipelineModel.load(model_path), text_jobs.new_texts(spark, base))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    assert got.select("id").distinct().count() == got.count()
