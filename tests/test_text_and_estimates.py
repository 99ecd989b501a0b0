"""Text classifier stages against plain Python, the fit against an exact minimiser,
and the estimating queries against exact counts."""

from __future__ import annotations

import os
import time
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows
from loomkit.plans import rating_jobs, text_jobs, word_jobs

WHITE = re.compile(r"[ \t\n\x0b\f\r]")


def tokens_of(text: str) -> list[str]:
    """Lower-case, split on each white-space character, drop empty tokens at the end."""
    parts = WHITE.split(text.lower())
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, n: int = 1000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def _labeled(data_dir: str, folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, folder, "snippets_labeled.parquet"))
    return df[df["text"].notna()]


def test_bucket_rule_known_value():
    assert bucket("table") == 931


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokenize_matches_plain_split(spark, data_dir, folder):
    texts = _labeled(data_dir, folder)
    expected = sorted((int(i), p + 1, t) for i, s in zip(texts["id"], texts["text"]) for p, t in enumerate(tokens_of(s)))
    got = sorted(tuple(r) for r in text_jobs.tokenize(spark, os.path.join(data_dir, folder)).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hashing_tf_matches_murmur_buckets(spark, data_dir, folder):
    texts = _labeled(data_dir, folder)
    counts: dict[tuple[int, int], float] = {}
    for i, s in zip(texts["id"], texts["text"]):
        for t in tokens_of(s):
            key = (int(i), bucket(t))
            counts[key] = counts.get(key, 0.0) + 1.0
    got = {(r["id"], r["bucket"]): r["tf"] for r in text_jobs.hashing_tf(spark, os.path.join(data_dir, folder)).collect()}
    assert got == counts


def _exact_text_weights(data_dir: str) -> np.ndarray:
    """Newton's method on the classifier's objective over the 1000 bucket counts (intercept last)."""
    texts = _labeled(data_dir, "sf0.01")
    x = np.zeros((len(texts), 1000))
    for row, s in enumerate(texts["text"]):
        for t in tokens_of(s):
            x[row, bucket(t)] += 1
    y = texts["label"].to_numpy(dtype=float)
    s = x.std(axis=0, ddof=1)
    used = s > 0
    a = np.hstack([x[:, used], np.ones((len(y), 1))])
    pen = np.append(s[used] ** 2, 0.0) * 0.01
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / len(y) + pen * w
        hess = (a * (p * (1 - p))[:, None]).T @ a / len(y) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-10:
            break
    exact = np.zeros(1001)
    exact[:1000][used] = w[:-1]
    exact[1000] = w[-1]
    return exact


def _off_weights(fitted: dict, exact: np.ndarray) -> list:
    got = np.array([fitted[b] for b in range(1000)] + [fitted[-1]])
    close = np.abs(got - exact) <= np.maximum(0.1, 0.05 * np.abs(exact))
    return [(int(b), got[b], exact[b]) for b in np.flatnonzero(~close)]


def test_text_classifier_objective_is_the_stated_one(spark, data_dir):
    from loomkit.operators import text

    model = text.fit_text_classifier(
        text_jobs.labeled(spark, os.path.join(data_dir, "sf0.01")), text.text_pipeline(1000, 0.01, 300)
    )
    fitted = dict(text.classifier_weights(spark, model).collect())
    assert _off_weights(fitted, _exact_text_weights(data_dir)) == []


def test_text_classifier_fit_near_minimiser(spark, data_dir):
    fitted = dict(text_jobs.text_classifier_fit(spark, os.path.join(data_dir, "sf0.01")).collect())
    assert _off_weights(fitted, _exact_text_weights(data_dir)) == []


def _objective(data_dir: str, weights: np.ndarray) -> float:
    texts = _labeled(data_dir, "sf0.01")
    x = np.zeros((len(texts), 1000))
    for row, s in enumerate(texts["text"]):
        for t in tokens_of(s):
            x[row, bucket(t)] += 1
    margin = x @ weights[:1000] + weights[1000]
    loss = np.logaddexp(0, margin) - texts["label"].to_numpy(dtype=float) * margin
    return loss.mean() + 0.005 * ((x.std(axis=0, ddof=1) * weights[:1000]) ** 2).sum()


def test_objective_is_near_its_minimum_and_bounded(spark, data_dir):
    """At most 0.1% above the exact minimum, and the bound that needs no exact fit holds."""
    from loomkit.operators import text

    labeled = text_jobs.labeled(spark, os.path.join(data_dir, "sf0.01"))
    least = _objective(data_dir, _exact_text_weights(data_dir))
    bounds = []
    for iterations in (5, 20):
        model = text.fit_text_classifier(labeled, text.text_pipeline(1000, 0.01, iterations))
        objective, excess = text.optimality(model, labeled)
        fitted = dict(text.classifier_weights(spark, model).collect())
        assert objective == pytest.approx(_objective(data_dir, np.array([fitted[b] for b in [*range(1000), -1]])), rel=1e-9)
        assert 0 <= objective - least <= excess
        bounds.append(excess)
    assert objective <= 1.001 * least and bounds[1] < bounds[0] / 10


def test_inner_white_space_takes_linear_time(spark):
    from loomkit.functions.words import classifier_tokens

    text = "A" + " " * 200_000 + "b" + " " * 200_000
    rows = spark.createDataFrame([(text,), (" " * 200_000,)], "text string")
    start = time.perf_counter()
    sizes = [r[0] for r in rows.select(F.size(classifier_tokens(F.col("text")))).collect()]
    assert sizes == [200_001, 0] and time.perf_counter() - start < 5


def test_search_equals_separate_pipelines(spark, data_dir):
    """Hashing the tokens once for all candidates gives the AUC of pipelines that tokenise for every fit."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from loomkit.operators import text, tuning
    from loomkit.operators.splits import assign_folds

    base = os.path.join(data_dir, "sf0.001")
    rows = assign_folds(text_jobs.labeled(spark, base), ["id"], text_jobs.CV_FOLDS, text_jobs.CV_SEED)
    pipeline = text.text_pipeline(1000, 0.01, 20)
    hashing, lr = pipeline.getStages()[1:]
    maps = tuning.grid((hashing.numFeatures, [10, 100, 1000]), (lr.regParam, [0.1, 0.01]))
    want = tuning.cv_metrics(pipeline, maps, rows, "fold", text_jobs.CV_FOLDS, BinaryClassificationEvaluator(numBins=0))
    got = text_jobs.cv_grid_search(spark, base).collect()
    assert [r["auc"] for r in got] == pytest.approx(want, abs=1e-9)
    assert "text" not in text.hashed_texts(rows, [10]).columns


def test_cv_grid_search_shape(spark, data_dir):
    table = text_jobs.cv_grid_search(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert len(table) == 6
    assert table["auc"].between(0, 1).all()
    assert table["is_best"].sum() == 1
    assert table.loc[table["is_best"], "auc"].iloc[0] == table["auc"].max()


def test_approx_distinct_counts_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = duckdb_rows(base, rating_jobs.RATING_PROFILE_SQL, ["rating_lines"])[0]
    got = rating_jobs.approx_distinct_counts(spark, base).first()
    assert got["n_ratings"] == exact[0]
    assert abs(got["n_movies"] - exact[1]) <= 0.05 * exact[1]
    assert abs(got["n_users"] - exact[2]) <= 0.05 * exact[2]


def test_approx_item_stats_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r[0]: r[1:] for r in duckdb_rows(base, rating_jobs.ITEM_RATING_STATS_SQL, ["rating_lines"])}
    got = {r["movie_id"]: (r["rmax"], r["rmin"], r["ucnt"]) for r in rating_jobs.approx_item_rating_stats(spark, base).collect()}
    assert set(got) == set(exact)
    for m, (rmax, rmin, ucnt) in got.items():
        emax, emin, c = exact[m]
        assert (rmax, rmin) == (emax, emin)
        assert ucnt >= 1
        assert abs(ucnt - c) <= (2 if c < 40 else 0.05 * c)


def test_approx_top_words_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = dict(duckdb_rows(base, word_jobs.WORD_COUNT_SQL, ["corpus_lines"]))
    total = sum(exact.values())
    got = dict(word_jobs.approx_top_words(spark, base).collect())
    for w, n in exact.items():
        if n > 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, n in got.items():
        assert exact[w] - 0.0005 * total <= n <= exact[w]
