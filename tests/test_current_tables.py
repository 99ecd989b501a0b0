"""Profiles, catalogue, wide ratings, splits and scored tables against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from helpers import rows_of
from loomkit.operators import ratings as rating_ops
from loomkit.operators.splits import assign_parts
from loomkit.plans import line_quality_jobs, model_jobs, rating_jobs, table_jobs, text_jobs

FOLDERS = ["sf0.001", "odd"]


def _int(text: str) -> int | None:
    value = int(text) if re.fullmatch("[+-]?[0-9]+", text) else None
    return value if value is not None and -(1 << 31) <= value < 1 << 31 else None


def _fields(base: str, name: str) -> list[list[str]]:
    """The lines' fields in file order, without the empty ones at the end."""
    out = []
    for line in pd.read_parquet(os.path.join(base, f"{name}.parquet"))["value"]:
        fields = line.split("::")
        while fields and not fields[-1]:
            fields.pop()
        out.append(fields)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_keep_the_last_valid_line(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    last, lines = {}, defaultdict(int)
    for f in _fields(base, "user_lines"):
        if len(f) == 5 and None not in (_int(f[0]), _int(f[2]), _int(f[3])):
            last[_int(f[0])] = (f[1], _int(f[2]), _int(f[3]), f[4])
            lines[_int(f[0])] += 1
    expected = rows_of((u, *v, lines[u]) for u, v in last.items())
    assert rows_of(table_jobs.user_profiles(spark, base).collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_takes_title_and_genres_from_one_line(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = defaultdict(list)
    for movie_id, title, genres in rating_jobs.movies_table(spark, base).collect():
        lines[movie_id].append((title, tuple(genres)))
    got = table_jobs.movie_catalog(spark, base).collect()
    assert {r["movie_id"] for r in got} == set(lines) and len(got) == len(lines)
    for r in got:
        own = lines[r["movie_id"]]
        assert (r["title"], tuple(r["genres"])) in own
        assert (r["n_lines"], r["n_titles"]) == (len(own), len({t for t, _ in own}))


@pytest.mark.parametrize("folder", FOLDERS)
def test_wide_ratings_neither_drop_nor_repeat(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    movies = {r["movie_id"]: (r["title"], r["genres"]) for r in table_jobs.movie_catalog(spark, base).collect()}
    users = {r["user_id"]: (r["gender"], r["age"], r["occupation"]) for r in table_jobs.user_profiles(spark, base).collect()}
    expected = [
        (r["user_id"], r["movie_id"], r["rating"], r["ts"], *movies.get(r["movie_id"], (None,) * 2), *users.get(r["user_id"], (None,) * 3))
        for r in table_jobs.latest_ratings(spark, base).collect()
    ]
    assert rows_of(table_jobs.rating_enrichment(spark, base).collect()) == rows_of(expected)


def test_split_sizes_and_independence_of_partitions(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    total, train, test = table_jobs.row_counts(spark, base).first()
    assert total == rating_jobs.ratings_table(spark, base).count() == train + test
    assert abs(test - 0.2 * total) <= 0.01 * total + 50
    rows = table_jobs.positioned_ratings(spark, base)
    parts = [
        rows_of(assign_parts(df, ["file_name", "line_no"]).select("line_no", "part").collect())
        for df in (rows, rows.repartition(7, "movie_id"))
    ]
    assert parts[0] == parts[1]


def test_linear_predictions_follow_from_the_weights(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    model = model_jobs.linear_fit(spark, base).first()
    got = model_jobs.linear_score(spark, base).toPandas()
    assert len(got) == model_jobs.scan_libsvm(spark, base).count()
    assert np.allclose(got["prediction"], np.stack(got["features"]) @ np.array(model["weights"]) + model["intercept"])


def test_logistic_scores_follow_from_the_refit(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    model = model_jobs.logistic_refit(spark, base).first()
    points = model_jobs.labeled_vectors(spark, base).toPandas().set_index("id")["features"]
    got = model_jobs.logistic_score(spark, base).toPandas()
    margin = np.stack(points.loc[got["id"]]) @ np.array([model["w1"], model["w2"], model["w3"]]) + model["intercept"]
    assert len(got) == len(points)
    assert np.allclose(got["margin"], margin) and np.allclose(got["p1"], 1 / (1 + np.exp(-margin)))
    assert (got["prediction"] == (got["p1"] > 0.55)).all()


def test_saved_text_classifier_scores_like_the_fitted_one(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    fitted, saved = (job(spark, base).toPandas().sort_values("id") for job in (text_jobs.text_classifier_score, text_jobs.score_saved_model))
    assert list(fitted["id"]) == list(saved["id"])
    assert np.allclose(fitted["p1"], saved["p1"], atol=1e-6)
    retrained, first = text_jobs.save_reload_train(spark, base).toPandas(), text_jobs.text_classifier_fit(spark, base).toPandas()
    assert list(retrained.columns) == list(first.columns) and len(retrained) == len(first)


def test_tables_by_movie_join_without_a_shuffle(spark, data_dir):
    ratings, movies = rating_jobs.tables_by_movie(spark, os.path.join(data_dir, "sf0.001"), 3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = rating_ops.item_rating_stats(ratings).join(movies, "movie_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_file_of_another_format_fails_the_audit(spark, tmp_path):
    for name in ("rating_lines", "user_lines", "movie_lines"):
        spark.createDataFrame([("1,2,3",), ("1::2::3::4",)], "value string").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="2 of 2 lines of user_lines"):
        line_quality_jobs.rating_ingest_audit(spark, str(tmp_path))


def test_classifiers_score_after_an_audit(spark, tmp_path):
    """The audit observes its writes; the session that ran it must still be able to send fitted models to tasks."""
    for name, line in (("rating_lines", "1::2::3::4"), ("user_lines", "1::M::35::17::00255"), ("movie_lines", "2::Title (2001)::Drama")):
        spark.createDataFrame([(line,)], "value string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [r["n_valid"] for r in line_quality_jobs.rating_ingest_audit(spark, str(tmp_path)).collect()] == [1, 1, 1]
    rows = spark.range(20).select((F.col("id") % 2).cast("double").alias("label"), array_to_vector(F.array("id")).alias("features"))
    assert len(LogisticRegression(maxIter=2).fit(rows).transform(rows).select("prediction").collect()) == 20
