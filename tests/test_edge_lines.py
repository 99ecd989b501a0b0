"""Lines, splits, ties and merges at their edges. The odd lines are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from helpers import duckdb_rows, rows_of
from loomkit.functions import lines
from loomkit.operators import models as ml_ops
from loomkit.operators import recommend as rec
from loomkit.operators.words import explode_words
from loomkit.plans import line_quality_jobs, model_jobs, rating_jobs, table_jobs, text_jobs, word_jobs
from loomkit.sources import rating_files as rf
from loomkit.streaming import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("text, delimiter, expected", [
    ("foo bar \r", " ", ["foo", "bar", "\r"]),
    ("1::F::25::3::\r", "::", ["1", "F", "25", "3", "\r"]),
    ("1::2::3::\r", "::", ["1", "2", "3", "\r"]),
    ("A|\r", "|", ["A", "\r"]),
    ("a ", " ", ["a "]),
    ("::::", "::", []), (":::", "::", ["", ":"]), ("", "::", [""]), (" a  ", " ", ["", "a"]),
])
def test_only_empty_end_fields_are_dropped(spark, text, delimiter, expected):
    row = spark.createDataFrame([(text,)], "t string").select(lines.split_dropping_trailing_empty(F.col("t"), delimiter))
    assert row.first()[0] == expected


def test_numbers_allow_no_line_end(spark):
    texts = spark.createDataFrame([("25\r",), ("1\n",), ("-7",), ("99999999999",)], "t string")
    assert [r[0] for r in texts.select(lines.int32_or_null(F.col("t"))).collect()] == [None, None, -7, None]


@pytest.mark.parametrize("name, texts", [
    ("rating_lines", ["1::2::3::4", "+1::-2::3.5::x", "1::2::3::4::", "1::2:::3::4", "1::2::3:::4", "1::2::3::", "1::2::3::4\n", "1::2:: 3 ::4",
                      "999999999::2::3::4", "2147483648::2::3::4", "01234567890::2::3::4", "1::2::3.::4", "1::2\r::3::4", "1::2::3::4::5"]),
    ("user_lines", ["1::F::25::3::123", "1::::25::3::123", "1::F::25::3::", "1::F::25::3::a:b", "1::F::25 ::3::123", "1::F:::25::3::1", "1::F::25::3000000000::1"]),
    ("movie_lines", ["1::A: B::C|D", "1::A::B", "1::::B", "1::A::", "1::A:::", "x::A::B", "1::A::B::", "1::A\nB::C\n", "1::A::B::C", "3000000000::A::B"]),
])
def test_plain_lines_are_not_parsed_to_find_rejected_ones(spark, tmp_path, name, texts):
    lines_of = spark.createDataFrame([(t,) for t in [*texts, texts[2], "", "::", "::::", "text", None]], "value string")
    lines_of.write.parquet(f"{tmp_path}/{name}.parquet")
    found = line_quality_jobs._rejected(spark, str(tmp_path), name)
    assert rows_of(found.collect()) == rows_of(r for r in line_quality_jobs.PARSERS[name](lines_of).select("value", "n_fields", "reason").collect() if r.reason)
    condition = found._jdf.queryExecution().executedPlan().toString().split("Filter ")[1]
    assert "RLIKE(value" in condition.split("split(")[0].split("CASE")[0]


def test_times_out_of_range_are_left_out(spark):
    texts = spark.createDataFrame([("1::2::3::99999999999999",), ("1::2::3::1704067984",)], "value string")
    assert rf.ratings_with_time(texts).count() == 1


def test_inner_holdout_share_and_errors(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    train = model_jobs._outer(spark, base).where("part = 'train'").drop("part").persist()
    inner = model_jobs.assign_parts(train, ["file_name", "line_no"], (0.8, 0.2), ("train", "valid"), model_jobs.INNER_SEED)
    n = {r["part"]: r["count"] for r in inner.groupBy("part").count().collect()}
    assert abs(n["train"] / (n["train"] + n["valid"]) - 0.8) < 0.025
    found = model_jobs.holdout_grid_search(spark, base).collect()
    best = min(found, key=lambda r: r.rmse)
    assert best.is_best and sum(r.is_best for r in found) == 1 and len(found) == 12
    model = ml_ops.elastic_net(best.reg_param, best.elastic_net_param, best.fit_intercept, 20).fit(ml_ops.as_vectors(inner.where("part = 'train'")))
    scored = ml_ops.linear_score(model, inner.where("part = 'valid'"))
    assert RegressionEvaluator(metricName="rmse", labelCol="label").evaluate(scored) == pytest.approx(best.rmse, rel=1e-6)
    scores = model_jobs.holdout_best_score(spark, base)
    assert scores.count() == model_jobs._outer(spark, base).where("part = 'test'").count()
    assert scores.select("reg_param", "elastic_net_param", "fit_intercept").distinct().count() == 1


def test_equal_scores_take_the_smaller_movie(spark):
    rows = [(1, m, 5.0) for m in range(139, 99, -1)] + [(2, 7, 1.0), (2, 8, 4.0), (1, 7, 2.0)]
    model = rec.fit_als(spark.createDataFrame(rows, "user_id int, movie_id int, rating double"), rank=4, blocks=3)
    found = sorted(map(tuple, rec.recommend(model, 5).where("user_id = 1").select("rank", "movie_id").collect()))
    assert found == [(i + 1, 100 + i) for i in range(5)]


def test_merges_resume_and_skip(spark, small, data_dir, tmp_path):
    expected = duckdb_rows(small, table_jobs.LATEST_RATINGS_SQL, ["rating_lines"])
    root = str(tmp_path / "ratings")
    table_jobs.rating_upsert_merge(spark, small, months=["2025-03"], root=root)
    assert rows_of(table_jobs.rating_upsert_merge(spark, small, root=root).collect()) == expected
    assert rows_of(table_jobs.rating_upsert_merge(spark, small, root=root).collect()) == expected
    root = str(tmp_path / "words")
    table_jobs.word_count_merge(spark, small, order=[2, 0], root=root)
    assert rows_of(table_jobs.word_count_merge(spark, small, root=root).collect()) == duckdb_rows(small, word_jobs.WORD_COUNT_SQL, ["corpus_lines"])


def test_no_valid_line_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([("not a rating",)], "value string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    for job in (table_jobs.rating_upsert_merge, jobs.streaming_latest_ratings, jobs.streaming_user_activity, jobs.streaming_item_stats, jobs.streaming_daily_rating_counts):
        assert job(spark, str(tmp_path)).count() == 0


def test_current_tables_have_one_row_for_each_key(spark, small):
    users, movies = table_jobs.user_profiles(spark, small), table_jobs.movie_catalog(spark, small)
    assert users.count() == users.select("user_id").distinct().count() == rating_jobs.users_table(spark, small).select("user_id").distinct().count()
    assert movies.count() == rating_jobs.movies_table(spark, small).select("movie_id").distinct().count()
    assert table_jobs.rating_enrichment(spark, small).count() == table_jobs.latest_ratings(spark, small).count()


def test_split_sizes_and_repartitioning(spark, small):
    counts = table_jobs.row_counts(spark, small).first()
    split = table_jobs.train_test_split(spark, small)
    assert counts.n_total == counts.n_train + counts.n_test == split.count()
    assert abs(counts.n_train / counts.n_total - 0.8) < 0.02
    rows = table_jobs.positioned_ratings(spark, small)
    parts = lambda df: rows_of(table_jobs.assign_parts(df, ["file_name", "line_no"], (0.8, 0.2), ("train", "test"), 0).collect())
    assert parts(rows) == parts(rows.repartition(7))


def test_saved_and_loaded_classifier_scores_alike(spark, small):
    direct = {r.id: r.p1 for r in text_jobs.text_classifier_score(spark, small).collect()}
    for job in (text_jobs.score_saved_model, jobs.streaming_text_scoring):
        assert {r.id: r.p1 for r in job(spark, small).collect()} == pytest.approx(direct, rel=1e-6)
    fitted, again = text_jobs.text_classifier_fit(spark, small).collect(), text_jobs.save_reload_train(spark, small).collect()
    assert len(fitted) == len(again)
    assert 0.5 < text_jobs.text_classifier_holdout_auc(spark, small).first().auc <= 1
    assert text_jobs.cv_best_score(spark, small).count() > 0
    assert model_jobs.linear_score(spark, small).count() == model_jobs.scan_libsvm(spark, small).count()
    assert model_jobs.logistic_score(spark, small).count() == model_jobs.labeled_vectors(spark, small).count()


def test_words_of_long_lines_are_stored_small(spark, tmp_path):
    """2.4 MB of lines that stand in 120 rows each are not stored 120 times."""
    texts = [" ".join(f"{line * 120 + at:019x}" for at in range(120)) for line in range(1000)]
    lines_of = spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1)
    explode_words(lines_of).write.parquet(str(tmp_path / "words"))
    stored = spark.read.parquet(str(tmp_path / "words"))
    assert stored.count() == 120_000 and stored.distinct().count() == 120_000
    assert sum(f.stat().st_size for f in (tmp_path / "words").glob("*.parquet")) < 3 * sum(map(len, texts))
