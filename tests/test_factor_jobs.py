"""Jobs on the factor model against brute force over small tables built here."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.operators import factors as fac
from loomkit.operators.metrics import threshold_counts
from loomkit.plans import factor_jobs, model_jobs, table_jobs


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(fac, "QUERIES_IN_BLOCK", 7)
    monkeypatch.setattr(fac, "ITEMS_IN_BLOCK", 11)


def test_top_items_equal_brute_force_over_many_blocks(spark, small_blocks):
    rng = np.random.default_rng(3)
    items = {i: rng.integers(-2, 3, 3).astype(float) for i in range(100, 160)}
    queries = {q: rng.integers(-2, 3, 3).astype(float) for q in range(30)}
    skip = {q: sorted(int(i) for i in rng.choice(list(items) + [7, 999], q * 2, replace=False)) for q in queries}
    wanted = spark.createDataFrame([(q, v.tolist(), skip[q]) for q, v in queries.items()], "id int, features array<double>, skip array<int>")
    offered = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id int, features array<double>")
    expected = []
    for q, v in queries.items():
        best = sorted((-float(v @ w), i) for i, w in items.items() if i not in skip[q])[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in fac.top_items(wanted, offered, 5).collect()) == sorted(expected)


def test_blocks_are_few_and_alone_in_their_tasks(spark):
    blocks = fac._blocks(spark.range(30_000), fac.QUERIES_IN_BLOCK, ["id"])
    tasks = [r[0] for r in blocks.select(F.spark_partition_id()).collect()]
    assert len(tasks) == len(set(tasks)) == 4
    assert blocks.select(F.explode("id")).distinct().count() == 30_000


def test_top_items_without_rows_or_with_few_items(spark):
    wanted = spark.createDataFrame([(1, [1.0], [10]), (2, [1.0], [10, 11])], "id int, features array<double>, skip array<int>")
    offered = spark.createDataFrame([(10, [2.0]), (11, [1.0])], "id int, features array<double>")
    assert [tuple(r) for r in fac.top_items(wanted, offered, 5).collect()] == [(1, 1, 11, 1.0)]
    assert fac.top_items(wanted.limit(0), offered, 5).count() == 0
    assert fac.top_items(wanted, offered.limit(0), 5).count() == 0


def test_solved_factors_and_their_residual(spark):
    rng = np.random.default_rng(5)
    movies = {m: rng.normal(size=4) for m in range(12)}
    ratings = [(u, int(m), float(rng.integers(1, 6))) for u in range(5) for m in rng.integers(0, 12, 9)]
    table = spark.createDataFrame([(m, v.tolist()) for m, v in movies.items()], "id int, features array<double>")
    equations = fac.user_equations(spark.createDataFrame(ratings, "user_id int, movie_id int, rating double"), table, 4)
    solved = equations.select("*", fac.solved_factors(0.01).alias("features"))
    for row in solved.select("*", fac.equation_residual(0.01).alias("residual")).collect():
        own = [(movies[m], r) for u, m, r in ratings if u == row["user_id"]]
        v, r = np.array([x for x, _ in own]), np.array([x for _, x in own])
        assert row["n_ratings"] == len(own)
        assert np.allclose(row["features"], np.linalg.solve(v.T @ v + 0.01 * len(own) * np.eye(4), v.T @ r))
        assert row["residual"] < 1e-9


def _shuffled_bytes(node) -> int:
    """Bytes that the shuffles of an executed plan have sent."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_bytes(node.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_bytes(node.plan())
    own = node.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return own + sum(_shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


def _spread_ratings(spark):
    """30 users whose 40 ratings each lie in 40 different partitions, and the factors of 40 movies."""
    features = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.sin(i * (F.col("id") + 1)).cast("float"))
    movies = spark.range(40).select(F.col("id").cast("int").alias("id"), features.alias("features"))
    ratings = spark.range(1200, numPartitions=40).select(
        (F.col("id") % 30).cast("int").alias("user_id"), F.floor(F.col("id") / 30).cast("int").alias("movie_id"), (F.col("id") % 7 % 5 + 1.0).alias("rating")
    )
    return ratings, movies


def test_equations_shuffle_no_sums_of_scattered_users(spark):
    equations = fac.user_equations(*_spread_ratings(spark), 20)
    assert len(equations.collect()) == 30
    # One user's sums take 1,848 bytes, a rating with its movie's factors about 150.
    assert 1200 * 100 < _shuffled_bytes(equations._jdf.queryExecution().executedPlan()) < 1200 * 400


def test_equations_of_busy_accounts_are_the_same(spark, monkeypatch):
    ratings, movies = _spread_ratings(spark)
    ratings = ratings.where("user_id < 10 or movie_id < 5")
    found = []
    for many in (1000, 20, 0):
        monkeypatch.setattr(fac, "MANY_RATINGS", many)
        found.append(fac.user_equations(ratings, movies, 20).toPandas().sort_values("user_id"))
    for other in found:
        assert other["user_id"].tolist() == list(range(30)) and other["n_ratings"].tolist() == [40] * 10 + [5] * 20
        for column in ("gram", "right"):
            assert np.allclose(np.stack(other[column]), np.stack(found[0][column]))


def test_recommendation_feed_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    feed = factor_jobs.user_recommendation_feed(spark, base).toPandas()
    rated = table_jobs.latest_ratings(spark, base).toPandas()
    catalog = dict(table_jobs.movie_catalog(spark, base).select("movie_id", "title").collect())
    users = {r[0] for r in table_jobs.user_profiles(spark, base).select("user_id").collect()} | set(rated["user_id"])
    offered = set(rated["movie_id"]) & set(catalog)
    seen = rated.groupby("user_id")["movie_id"].agg(set)
    lengths = feed.groupby("user_id").size()
    # A user who has rated all movies on offer gets none.
    assert {u: int(lengths.get(u, 0)) for u in users} == {u: min(5, len(offered - seen.get(u, set()))) for u in users}
    assert not set(zip(feed["user_id"], feed["movie_id"])) & set(zip(rated["user_id"], rated["movie_id"]))
    assert all(catalog[m] == t for m, t in zip(feed["movie_id"], feed["title"]))
    assert set(feed.loc[feed["method"] == "model", "user_id"]) == set(rated["user_id"]) & set(feed["user_id"])
    counts = rated[rated["movie_id"].isin(catalog)].groupby("movie_id").size()
    popular = sorted(counts.index, key=lambda m: (-counts[m], m))[:5]
    for _, own in feed[feed["method"] == "popular"].groupby("user_id"):
        assert list(own.sort_values("rank")["movie_id"]) == popular


def test_similar_movies_laws(spark, data_dir):
    got = factor_jobs.similar_movies(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert (got["movie_id"] != got["similar_id"]).all()
    assert got["similarity"].between(-1, 1).all()
    assert all(own.sort_values("rank")["similarity"].is_monotonic_decreasing for _, own in got.groupby("movie_id"))
    value = {(a, b): s for a, b, s in zip(got["movie_id"], got["similar_id"], got["similarity"])}
    assert all(value[b, a] == s for (a, b), s in value.items() if (b, a) in value)


def test_popular_lists_are_judged_exactly(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = {r["method"]: r for r in factor_jobs.recommendation_ranking_evaluation(spark, base).collect()}
    split = table_jobs.time_based_split(spark, base).toPandas()
    train, test = split[split["part"] == "train"], split[split["part"] == "test"]
    raters = train.groupby("movie_id")["user_id"].nunique()
    order = sorted(raters.index, key=lambda m: (-raters[m], m))
    seen = train.groupby("user_id")["movie_id"].agg(set)
    hits, shares = [], []
    for user, own in test[test["rating"] > 4].groupby("user_id"):
        liked = set(own["movie_id"]) - seen.get(user, set())
        if user in seen.index and liked:
            hits.append(len(liked & set([m for m in order if m not in seen[user]][:5])))
            shares.append(hits[-1] / len(liked))
    row = got["popular"]
    assert (row["n_users"], row["n_hits"]) == (len(hits), sum(hits)) and got["model"]["n_users"] == len(hits)
    assert np.allclose([row["precision_5"], row["recall_5"], row["hit_rate"]], [sum(hits) / 5 / len(hits), np.mean(shares), np.mean(np.array(hits) > 0)])


def test_user_factors_are_solved_for_every_training_user(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = factor_jobs.als_user_factor_residuals(spark, base).toPandas()
    train = table_jobs.train_test_split(spark, base).where("part = 'train'").toPandas()
    assert dict(zip(got["user_id"], got["n_ratings"])) == train.groupby("user_id").size().to_dict()
    assert got["residual"].between(0, 1e-3).all() and (got["change"] >= 0).all()


def test_threshold_counts(spark):
    scored = spark.createDataFrame([(0.5, 1.0), (0.51, 0.0), (0.9, 1.0), (0.1, 0.0)], "score double, label double")
    assert [tuple(r) for r in threshold_counts(scored, (50, 95)).collect()] == [(50, 1, 1, 1, 1), (95, 0, 0, 2, 2)]


def test_threshold_report_laws(spark, data_dir):
    got = model_jobs.logistic_threshold_report(spark, os.path.join(data_dir, "sf0.001")).toPandas().sort_values("threshold_pct")
    assert list(got["threshold_pct"]) == list(range(5, 100, 5))
    assert (got["tp"] + got["fn"]).nunique() == 1 and (got["fp"] + got["tn"]).nunique() == 1
    assert got["tp"].is_monotonic_decreasing and got["fp"].is_monotonic_decreasing


def test_short_vectors_are_left_out():
    """With a few long item vectors, most products are never made, and the lists stay those of all products."""
    rng = np.random.default_rng(6)
    offers = rng.normal(size=(4000, 8)) * np.where(np.arange(4000) % 40 == 0, 20.0, 1.0)[:, None]
    vectors, ids = rng.normal(size=(50, 8)), rng.permutation(4000).astype(np.int32)
    skip = np.repeat(np.arange(50), 3), rng.integers(0, 5000, 150).astype(np.int32)
    got_ids, got_scores, products = fac.best_items(vectors, skip, ids, offers, 5)
    score = vectors @ offers.T
    for row, item in zip(*skip):
        score[row, ids == item] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, score.shape), -score))[:, :5]
    assert (got_ids == ids[order]).all() and np.allclose(got_scores, np.take_along_axis(score, order, 1))
    assert products < score.size / 4


def test_lists_among_many_items_of_one_length_are_quick_and_exact():
    """Lengths rule nothing out here: every vector is multiplied with every item."""
    rng = np.random.default_rng(8)
    unit = lambda n: (lambda v: v / np.linalg.norm(v, axis=1)[:, None])(rng.normal(size=(n, 20)))
    vectors, offers, ids = unit(4096), unit(40_000), rng.permutation(40_000).astype(np.int32)
    offers[20_000:20_100] = offers[:100]  # these tie
    none = np.empty(0, dtype=np.int32)
    start = time.thread_time()
    got_ids, got_scores, _ = fac.best_items(vectors, (none, none), ids, offers, 5)
    assert time.thread_time() - start < 6
    some = vectors[:100] @ offers.T
    assert np.allclose(got_scores[:100], -np.sort(-some, axis=1)[:, :5])
    place = np.argsort(ids)[got_ids]
    assert np.allclose(got_scores, np.einsum("qk,qnk->qn", vectors, offers[place]))
    tied = got_scores[:, :-1] == got_scores[:, 1:]
    assert tied.any() and (got_ids[:, :-1] < got_ids[:, 1:])[tied].all()


def test_new_users_get_lists_from_their_own_ratings(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = factor_jobs.new_user_recommendations(spark, base).toPandas()
    split = table_jobs.time_based_split(spark, base).toPandas()
    train, test = split[split["part"] == "train"], split[split["part"] == "test"]
    known = test[test["movie_id"].isin(train["movie_id"])]
    new = known[~known["user_id"].isin(train["user_id"])]
    assert set(rows["user_id"]) == set(new["user_id"])
    assert dict(zip(rows["user_id"], rows["n_ratings"])) == new.groupby("user_id").size().to_dict()
    assert not set(zip(rows["user_id"], rows["movie_id"])) & set(zip(test["user_id"], test["movie_id"]))
    for _, own in rows.groupby("user_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and own["score"].is_monotonic_decreasing


def test_tuning_judges_on_later_ratings(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = factor_jobs.als_tuning_evaluation(spark, base).toPandas()
    split = table_jobs.time_based_split(spark, base).toPandas()
    train, test = split[split["part"] == "train"], split[split["part"] == "test"]
    judged = test[test["user_id"].isin(train["user_id"]) & test["movie_id"].isin(train["movie_id"])]
    error = judged["rating"] - judged["movie_id"].map(train.groupby("movie_id")["rating"].mean())
    assert list(zip(rows["rank"], rows["reg_param"])) == [(10, 0.1), (10, 0.01), (20, 0.1), (20, 0.01)]
    assert rows["is_best"].sum() == 1 and rows["rmse"].idxmin() == rows["is_best"].idxmax()
    assert set(rows["test_pairs"]) == {len(judged)} and rows["n_pairs"].nunique() == 1
    assert rows["baseline_rmse"].to_numpy() == pytest.approx(np.sqrt((error**2).mean())) and rows["test_rmse"].nunique() == 1
