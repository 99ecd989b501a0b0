"""ALS jobs: the normal equations of the last update, exact dot products and brute-force top-n."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from loomkit.operators import recommend as rec
from loomkit.plans import table_jobs


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    split = table_jobs.train_test_split(spark, base)
    train = split.where("part = 'train'").select("user_id", "movie_id", "rating")
    model = rec.fit_als(train)
    return base, train.toPandas(), split.where("part = 'test'").toPandas(), model


def _factors(df) -> dict[int, np.ndarray]:
    return {int(r["id"]): np.asarray(r["features"], dtype=np.float64) for _, r in df.toPandas().iterrows()}


def test_user_factors_solve_their_normal_equations(fitted):
    _, train, _, model = fitted
    users, movies = _factors(model.userFactors), _factors(model.itemFactors)
    for user_id, rows in train.groupby("user_id"):
        v = np.stack([movies[m] for m in rows["movie_id"]])
        lhs = v.T @ v + 0.01 * len(rows) * np.eye(v.shape[1])
        rhs = v.T @ rows["rating"].to_numpy()
        residual = np.linalg.norm(lhs @ users[user_id] - rhs) / np.linalg.norm(rhs)
        assert residual < 1e-3


def test_training_error_beats_the_mean(fitted):
    _, train, _, model = fitted
    users, movies = _factors(model.userFactors), _factors(model.itemFactors)
    pred = np.array([users[u] @ movies[m] for u, m in zip(train["user_id"], train["movie_id"])])
    y = train["rating"].to_numpy()
    assert np.sqrt(np.mean((pred - y) ** 2)) < np.sqrt(np.mean((y - y.mean()) ** 2))


def test_predictions_are_factor_dot_products(spark, fitted):
    _, _, test, model = fitted
    factors = rec.factor_table(model)
    users, movies = _factors(model.userFactors), _factors(model.itemFactors)
    pairs = spark.createDataFrame(test[["user_id", "movie_id", "rating"]])
    got = rec.predict_pairs(factors, pairs).toPandas()
    known = test[test["user_id"].isin(users) & test["movie_id"].isin(movies)]
    assert len(got) == len(known)
    expected = [users[u] @ movies[m] for u, m in zip(got["user_id"], got["movie_id"])]
    assert np.allclose(got["prediction"], expected, rtol=1e-5, atol=1e-6)


def test_top_five_equals_brute_force(fitted):
    _, _, _, model = fitted
    users, movies = _factors(model.userFactors), _factors(model.itemFactors)
    got = rec.recommend(model, 5).toPandas()
    movie_ids = np.array(sorted(movies))
    matrix = np.stack([movies[m] for m in movie_ids])
    for user_id, rows in got.groupby("user_id"):
        scores = matrix @ users[user_id]
        order = np.lexsort((movie_ids, -scores))[:5]
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(rows["score"], scores[order], rtol=1e-5, atol=1e-5)
    assert set(got["user_id"]) == set(users)


def test_titles_fail_on_unknown_movie(spark):
    recs = spark.createDataFrame([(1, 1, 10, 4.5), (1, 2, 99, 4.0)], "user_id int, rank int, movie_id int, score double")
    catalog = spark.createDataFrame([(10, "Known (2001)")], "movie_id int, title string")
    with pytest.raises(Exception, match="recommended movie has no title: 99"):
        rec.with_titles(recs, catalog).collect()


def test_titles_are_null_for_unknown_movies_unless_strict(spark):
    rows = [(1, 1, 10, 4.5), (1, 2, 99, 4.0), (2, 1, 7, 3.0), (2, 2, 99, 2.0)]
    recs = spark.createDataFrame(rows, "user_id int, rank int, movie_id int, score double")
    catalog = spark.createDataFrame([(10, "Known (2001)")], "movie_id int, title string")
    titled = rec.with_titles(recs, catalog, strict=False).select("user_id", "rank", "movie_id", "score", "title").collect()
    assert {tuple(r) for r in titled} == {(*r, "Known (2001)" if r[2] == 10 else None) for r in rows}
    with pytest.raises(Exception, match="recommended movie has no title: 7, 99"):
        rec.with_titles(recs, catalog).collect()
    known = recs.where("movie_id = 10")
    assert rec.with_titles(known, catalog).collect() == rec.with_titles(known, catalog, strict=False).collect()


def test_ids_beyond_32_bits_fail(spark):
    rows = spark.createDataFrame([(1 << 33, 5, 4.0)], "user_id bigint, movie_id bigint, rating double")
    with pytest.raises(Exception, match="beyond 32 bits"):
        rec.require_int32_ids(rows).collect()
