"""Every line-table job against the same result stated as SQL and run by DuckDB.

Runs on the smallest scale and on the small copy whose tables carry nulls,
repeated lines and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helpers import duckdb_rows, rows_of
from loomkit.plans import line_quality_jobs, rating_jobs, table_jobs, word_jobs
from loomkit.streaming import jobs as streaming_jobs

LINE_TABLES = ["rating_lines", "user_lines", "movie_lines", "corpus_lines"]

CASES = {
    "ingest_ratings": (rating_jobs.ingest_ratings, rating_jobs.INGEST_RATINGS_SQL),
    "ingest_users": (rating_jobs.ingest_users, rating_jobs.INGEST_USERS_SQL),
    "ingest_movies": (rating_jobs.ingest_movies, rating_jobs.INGEST_MOVIES_SQL),
    "quarantine_report": (rating_jobs.rating_quarantine_report, rating_jobs.QUARANTINE_REPORT_SQL),
    "quarantine_lines": (line_quality_jobs.rating_quarantine_lines, line_quality_jobs.QUARANTINE_LINES_SQL),
    "missing_ids": (line_quality_jobs.missing_reference_ids, line_quality_jobs.MISSING_IDS_SQL),
    "field_count_profile": (rating_jobs.validate_arity, rating_jobs.FIELD_COUNT_PROFILE_SQL),
    "corpus_lines": (rating_jobs.scan_text, rating_jobs.CORPUS_LINES_SQL),
    "user_fields": (rating_jobs.split_fields, rating_jobs.USER_FIELDS_SQL),
    "rating_field_types": (rating_jobs.cast_fields, rating_jobs.RATING_FIELD_TYPES_SQL),
    "genre_rows": (rating_jobs.split_genres, rating_jobs.GENRE_ROWS_SQL),
    "item_rating_stats": (rating_jobs.item_rating_stats, rating_jobs.ITEM_RATING_STATS_SQL),
    "item_rating_report": (rating_jobs.item_rating_report, rating_jobs.ITEM_RATING_REPORT_SQL),
    "stored_rating_report": (rating_jobs.stored_rating_report, rating_jobs.ITEM_RATING_REPORT_SQL),
    "ingest_audit": (line_quality_jobs.rating_ingest_audit, line_quality_jobs.INGEST_AUDIT_SQL),
    "report_head": (rating_jobs.head_rows, rating_jobs.REPORT_HEAD_SQL),
    "popularity_rank": (rating_jobs.sort_by_popularity, rating_jobs.POPULARITY_RANK_SQL),
    "user_activity": (rating_jobs.user_activity, rating_jobs.USER_ACTIVITY_SQL),
    "top_active_users": (rating_jobs.top_active_users, rating_jobs.TOP_ACTIVE_USERS_SQL),
    "rating_profile": (rating_jobs.distinct_counts, rating_jobs.RATING_PROFILE_SQL),
    "most_active_high_ratings": (rating_jobs.filter_ratings, rating_jobs.MOST_ACTIVE_HIGH_RATINGS_SQL),
    "most_active_favorites": (rating_jobs.user_favorites, rating_jobs.MOST_ACTIVE_FAVORITES_SQL),
    "distinct_title_ratings": (rating_jobs.distinct_rows, rating_jobs.DISTINCT_TITLE_RATINGS_SQL),
    "rating_pairs": (rating_jobs.project_columns, rating_jobs.RATING_PAIRS_SQL),
    "genre_rating_stats": (rating_jobs.genre_rating_stats, rating_jobs.GENRE_RATING_STATS_SQL),
    "occupation_ratings": (rating_jobs.sql_over_views, rating_jobs.OCCUPATION_RATINGS_SQL),
    "latest_ratings": (table_jobs.latest_ratings, table_jobs.LATEST_RATINGS_SQL),
    "upsert_merge": (table_jobs.rating_upsert_merge, table_jobs.LATEST_RATINGS_SQL),
    "rating_profile_merge": (table_jobs.rating_profile_merge, rating_jobs.RATING_PROFILE_SQL),
    "time_split": (table_jobs.time_based_split, table_jobs.TIME_SPLIT_SQL),
    "word_count_merge": (table_jobs.word_count_merge, word_jobs.WORD_COUNT_SQL),
    "explode_words": (word_jobs.explode_words, word_jobs.EXPLODE_WORDS_SQL),
    "word_count": (word_jobs.word_count, word_jobs.WORD_COUNT_SQL),
    "top_words": (word_jobs.top_words, word_jobs.TOP_WORDS_SQL),
    "token_frequencies": (word_jobs.token_frequencies, word_jobs.TOKEN_FREQUENCIES_SQL),
    "stream_ingest": (streaming_jobs.streaming_rating_ingest, rating_jobs.INGEST_RATINGS_SQL),
    "stream_latest": (streaming_jobs.streaming_latest_ratings, table_jobs.LATEST_RATINGS_SQL),
    "stream_word_count": (streaming_jobs.streaming_word_count, word_jobs.WORD_COUNT_SQL),
    "stream_item_stats": (streaming_jobs.streaming_item_stats, rating_jobs.ITEM_RATING_STATS_SQL),
    "stream_user_activity": (streaming_jobs.streaming_user_activity, rating_jobs.USER_ACTIVITY_SQL),
    "stream_daily_counts": (streaming_jobs.streaming_daily_rating_counts, streaming_jobs.DAILY_RATING_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    expected = duckdb_rows(base, sql, LINE_TABLES)
    got = rows_of(job(spark, base).collect())
    assert len(got) == len(expected)
    assert got == expected
