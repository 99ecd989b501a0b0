"""Model jobs against brute-force parsers, exact minimisers and rank formulas."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from helpers import rows_of
from loomkit.plans import model_jobs
from loomkit.sources import libsvm

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def parse_libsvm_line(line: str, width: int = 10):
    """Plain-Python reading of one LIBSVM line; None when the line breaks the format."""
    parts = line.strip().split()
    if not parts or not NUMBER.match(parts[0]):
        return None
    features = [0.0] * width
    last = 0
    for p in parts[1:]:
        if ":" not in p:
            return None
        i, v = p.split(":", 1)
        if not i.isdigit() or not NUMBER.match(v):
            return None
        i = int(i)
        if i < 1 or i > width or i <= last:
            return None
        features[i - 1] = float(v)
        last = i
    return (float(parts[0]), features)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_libsvm_matches_plain_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = pd.read_parquet(os.path.join(base, "libsvm_lines.parquet"))["value"]
    expected = rows_of([r for r in (parse_libsvm_line(v) for v in lines) if r is not None])
    got = rows_of(model_jobs.scan_libsvm(spark, base).collect())
    assert got == expected


def test_libsvm_lines_of_any_length(spark):
    cases = [
        (" ".join(["1", *(f"{i}:0.5" for i in range(1, 100_001))]), "index", None),
        (" ".join(["1", *["1:0.5"] * 100_000]), "order", None),
        ("2 " + "x" * 100_000, "format", None),
        (" 3\t01:1 10:-2.5  ", None, 3.0),
        ("", "format", None),
        ("  ", "format", None),
        ("4", None, 4.0),
        ("5 99999999999:1", "index", None),
        ("6 1:1 ", None, 6.0),
        ("7 1:1 :2", "format", None),
        ("8 2:1 2:1", "order", None),
        ("+9.5 +1:1", "format", None),
    ]
    rows = spark.createDataFrame([(line,) for line, _, _ in cases], "value string")
    assert [(r["reason"], r["label"]) for r in libsvm.parse_libsvm(rows).collect()] == [c[1:] for c in cases]


def _points(data_dir: str, folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, folder, "points_labeled.parquet"))
    ok = df["features"].map(lambda f: f is not None and len(f) == 3 and all(x is not None and not pd.isna(x) for x in f))
    return df[ok & df["label"].notna()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labeled_vectors_keep_full_rows(spark, data_dir, folder):
    pts = _points(data_dir, folder)
    got = rows_of(model_jobs.labeled_vectors(spark, os.path.join(data_dir, folder)).collect())
    expected = rows_of((int(i), float(l), [float(x) for x in f]) for i, l, f in zip(pts["id"], pts["label"], pts["features"]))
    assert got == expected


def mid_rank_auc(score, label) -> float | None:
    s = pd.Series(score)
    y = np.asarray(label)
    p, n = int((y == 1).sum()), int((y == 0).sum())
    if p == 0 or n == 0:
        return None
    ranks = s.rank(method="average").to_numpy()
    return (ranks[y == 1].sum() - p * (p + 1) / 2) / (p * n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_binary_auc_is_mid_rank_formula(spark, data_dir, folder):
    pts = _points(data_dir, folder)
    expected = mid_rank_auc([f[0] for f in pts["features"]], pts["label"])
    got = model_jobs.binary_auc(spark, os.path.join(data_dir, folder)).first()["auc"]
    assert got == pytest.approx(expected, rel=1e-9)


def logistic_minimiser(x: np.ndarray, y: np.ndarray, reg: float) -> np.ndarray:
    """Newton's method on mean log-loss + reg/2 * sum (s_j w_j)^2 (intercept last, unpenalised)."""
    s = x.std(axis=0, ddof=1)
    a = np.hstack([x, np.ones((len(x), 1))])
    pen = np.append(s**2, 0.0) * reg
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / len(y) + pen * w
        hess = (a * (p * (1 - p))[:, None]).T @ a / len(y) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def _xy(pts: pd.DataFrame):
    return np.array([list(f) for f in pts["features"]], dtype=float), pts["label"].to_numpy(dtype=float)


def test_logistic_fit_reaches_the_minimiser(spark, data_dir):
    x, y = _xy(_points(data_dir, "sf0.01"))
    exact = logistic_minimiser(x, y, 0.01)
    row = model_jobs.logistic_fit(spark, os.path.join(data_dir, "sf0.01")).first()
    got = np.array([row["w1"], row["w2"], row["w3"], row["intercept"]])
    assert np.allclose(got, exact, rtol=0.01, atol=0.01 * np.abs(exact).max())


def test_logistic_refit_uses_overrides_and_scores(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    x, y = _xy(_points(data_dir, "sf0.01"))
    exact = logistic_minimiser(x, y, 0.1)
    row = model_jobs.logistic_refit(spark, base).first()
    assert (row["max_iter"], row["reg_param"], row["threshold"]) == (30, 0.1, 0.55)
    got = np.array([row["w1"], row["w2"], row["w3"], row["intercept"]])
    assert np.allclose(got, exact, rtol=0.01, atol=0.01 * np.abs(exact).max())

    scored = model_jobs.logistic_fit_refit_score(spark, base).toPandas().set_index("id")
    pts = _points(data_dir, "sf0.01").set_index("id")
    margin = np.array([np.dot(f, got[:3]) for f in pts.loc[scored.index, "features"]]) + got[3]
    assert np.allclose(scored["margin"], margin, rtol=1e-6, atol=1e-9)
    assert np.allclose(scored["p1"], 1 / (1 + np.exp(-margin)), rtol=1e-6)
    assert ((scored["p1"] > 0.55) == (scored["prediction"] == 1.0)).all()
    assert len(scored) == len(pts)


def test_refit_leaves_estimator_settings(spark, data_dir):
    from loomkit.operators import models as ml_ops

    rows = ml_ops.as_vectors(model_jobs.labeled_vectors(spark, os.path.join(data_dir, "sf0.001")))
    estimator = ml_ops.logistic(10, 0.01)
    model = ml_ops.refit(estimator, rows, model_jobs.REFIT_OVERRIDES)
    assert (estimator.getMaxIter(), estimator.getRegParam()) == (10, 0.01)
    assert (model.getMaxIter(), model.getRegParam(), model.getThreshold()) == (30, 0.1, 0.55)


def test_logistic_holdout_auc_near_in_sample(spark, data_dir):
    # The 0.01 bound is a statement about sampling error, so it is checked
    # where the holdout is large enough for it (about 8,000 test rows); at
    # 800 rows the standard error of an AUC near 0.9 is itself about 0.015.
    base = os.path.join(data_dir, "sf0.1")
    pts = _points(data_dir, "sf0.1")
    x, y = _xy(pts)
    w = logistic_minimiser(x, y, 0.01)
    in_sample = mid_rank_auc(x @ w[:3] + w[3], y)
    row = model_jobs.logistic_holdout_auc(spark, base).first()
    assert row["n_train"] + row["n_test"] == len(pts)
    assert abs(row["n_test"] / len(pts) - 0.2) <= 0.01
    assert abs(row["auc"] - in_sample) <= 0.01


def elastic_net_minimiser(x, y, reg, mix, intercept=True, iters=200000):
    """FISTA on (1/2n)|y - xw - b|^2 + reg*(mix*sum s_j|w_j| + (1-mix)/2 * sum s_j^2 w_j^2 / s_y)."""
    n = len(y)
    s = x.std(axis=0)
    sy = y.std()
    l2 = reg * (1 - mix) * s**2 / sy
    l1 = reg * mix * s
    a = np.hstack([x, np.ones((n, 1))]) if intercept else x
    lip = np.linalg.eigvalsh(a.T @ a / n).max() + l2.max()
    w = np.zeros(a.shape[1])
    z, t = w.copy(), 1.0
    k = x.shape[1]
    for _ in range(iters):
        r = a @ z - y
        g = a.T @ r / n
        g[:k] += l2 * z[:k]
        nxt = z - g / lip
        nxt[:k] = np.sign(nxt[:k]) * np.maximum(np.abs(nxt[:k]) - l1 / lip, 0.0)
        t2 = (1 + math.sqrt(1 + 4 * t * t)) / 2
        z = nxt + (t - 1) / t2 * (nxt - w)
        if np.abs(nxt - w).max() < 1e-14:
            w = nxt
            break
        w, t = nxt, t2
    return w


def test_linear_fit_reaches_the_minimiser(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = model_jobs.scan_libsvm(spark, base).toPandas()
    x = np.array([list(f) for f in rows["features"]])
    y = rows["label"].to_numpy()
    exact = elastic_net_minimiser(x, y, 0.1, 0.5)
    row = model_jobs.linear_fit(spark, base).first()
    assert (row["reg_param"], row["elastic_net_param"], row["fit_intercept"]) == (0.1, 0.5, True)
    got = np.array([*row["weights"], row["intercept"]])
    assert np.all(np.abs(got - exact) <= np.maximum(1e-3 * np.abs(exact), 1e-4))


def test_holdout_search_and_best_score(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    table = model_jobs.holdout_grid_search(spark, base).toPandas()
    assert len(table) == 12
    assert table["is_best"].sum() == 1
    best = table[table["is_best"]].iloc[0]
    assert best["rmse"] == table["rmse"].min()
    scored = model_jobs.holdout_best_score(spark, base).toPandas()
    n_rows = model_jobs.scan_libsvm(spark, base).count()
    assert abs(len(scored) / n_rows - 0.1) <= 0.01
    assert (scored["elastic_net_param"] == best["elastic_net_param"]).all()
    assert (scored["reg_param"] == best["reg_param"]).all()
