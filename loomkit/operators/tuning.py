"""Hyperparameter search over explicit parameter grids.

Candidates are fitted with ``Estimator.fitMultiple`` from a small thread
pool, as MLlib's own tuning classes do, so several distributed fits run at
once and share the cached training data. The grid is an ordered list of
parameter maps, so "ties go to the earlier grid point" is well defined.

Rows are assigned to folds or to the holdout by a hash of a key column and
the seed (:mod:`loomkit.operators.splits`), so the search sees the same split
on every run whatever the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid(*axes: tuple[object, Sequence[object]]) -> list[dict]:
    """The product of (param, values) axes, the first axis varying slowest."""
    maps: list[dict] = [{}]
    for param, values in axes:
        maps = [{**m, param: v} for m in maps for v in values]
    return maps


def _fit_and_score(
    estimator, param_maps: list[dict], train: DataFrame, valid: DataFrame, evaluator: Evaluator, parallelism: int | None
) -> list[float]:
    """Fit every candidate on ``train`` and evaluate it on ``valid``.

    Each fit is a chain of small distributed jobs (one per solver iteration),
    so by default all candidates run at once and their tasks fill the
    cluster between each other's iterations.
    """
    parallelism = len(param_maps) if parallelism is None else parallelism
    models = estimator.fitMultiple(train, param_maps)
    metrics = [0.0] * len(param_maps)

    def one(_):
        index, model = next(models)
        metrics[index] = float(evaluator.evaluate(model.transform(valid)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, range(len(param_maps))))
    return metrics


def holdout_metrics(
    estimator, param_maps: list[dict], rows: DataFrame, part: str, evaluator: Evaluator, parallelism: int | None = None
) -> list[float]:
    """Each candidate's metric on the rows with ``part == 'valid'`` after fitting on 'train'."""
    cached = rows.persist()
    try:
        train = cached.where(F.col(part) == "train")
        valid = cached.where(F.col(part) == "valid")
        return _fit_and_score(estimator, param_maps, train, valid, evaluator, parallelism)
    finally:
        cached.unpersist()


def cv_metrics(
    estimator, param_maps: list[dict], rows: DataFrame, fold: str, k: int, evaluator: Evaluator, parallelism: int | None = None
) -> list[float]:
    """Each candidate's metric averaged over ``k`` folds (fit on the others, judge on one)."""
    cached = rows.persist()
    try:
        sums = [0.0] * len(param_maps)
        for f in range(k):
            train = cached.where(F.col(fold) != f)
            valid = cached.where(F.col(fold) == f)
            for i, m in enumerate(_fit_and_score(estimator, param_maps, train, valid, evaluator, parallelism)):
                sums[i] += m
        return [s / k for s in sums]
    finally:
        cached.unpersist()


def best_index(metrics: Sequence[float], larger_is_better: bool) -> int:
    """Index of the best metric; ties go to the earlier candidate."""
    best = 0
    for i, m in enumerate(metrics):
        if (m > metrics[best]) if larger_is_better else (m < metrics[best]):
            best = i
    return best
