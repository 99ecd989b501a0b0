"""Logistic and elastic-net jobs over ``points_labeled`` and ``libsvm_lines``.

Fitting runs on the cluster through ``pyspark.ml``; the jobs return the
fitted weights, settings and metrics as one-row tables and the scored rows
as ordinary DataFrames.
"""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import metrics
from loomkit.operators import models as ml_ops
from loomkit.operators import tuning
from loomkit.operators.splits import assign_parts
from loomkit.session import run_dir
from loomkit.sources.libsvm import parse_libsvm
from loomkit.sources.tables import read_lines, read_table

log = logging.getLogger(__name__)

LIBSVM_WIDTH = 10

# Per-fit overrides of the logistic refit, in the order they are given; a
# later value for the same setting wins.
REFIT_OVERRIDES = [("maxIter", 20), ("maxIter", 30), ("regParam", 0.1), ("threshold", 0.55)]


def labeled_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Points with a set label and exactly three non-null features."""
    return ml_ops.labeled_vectors(read_table(spark, base, "points_labeled"), 3)


def binary_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC of the first feature as a score against the label."""
    rows = labeled_vectors(spark, base).select(F.col("features")[0].alias("score"), "label")
    return metrics.binary_auc(spark, rows, "score", "label")


def _fit(spark: SparkSession, base: str):
    return ml_ops.logistic(10, 0.01).fit(ml_ops.as_vectors(labeled_vectors(spark, base)))


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Weights and intercept of the L2 logistic model (10 iterations, regulariser 0.01)."""
    return ml_ops.logistic_coefficients(spark, _fit(spark, base))


def _refit(spark: SparkSession, base: str):
    estimator = ml_ops.logistic(10, 0.01)
    train = ml_ops.as_vectors(labeled_vectors(spark, base))
    return estimator, ml_ops.refit(estimator, train, REFIT_OVERRIDES)


def logistic_refit(spark: SparkSession, base: str) -> DataFrame:
    """The settings and weights of the refit with overrides; the estimator keeps its own settings."""
    _, model = _refit(spark, base)
    return ml_ops.effective_settings(spark, model)


def logistic_score(spark: SparkSession, base: str) -> DataFrame:
    """Margin, probability and class at threshold 0.55 from the refitted model."""
    _, model = _refit(spark, base)
    return ml_ops.logistic_score(model, labeled_vectors(spark, base))


def logistic_fit_refit_score(spark: SparkSession, base: str) -> DataFrame:
    """Build vectors, fit, refit with overrides, report both fits' settings and score the table."""
    rows = labeled_vectors(spark, base)
    estimator = ml_ops.logistic(10, 0.01)
    vectors = ml_ops.as_vectors(rows)
    first = estimator.fit(vectors)
    second = ml_ops.refit(estimator, vectors, REFIT_OVERRIDES)
    settings = [(name, m.getMaxIter(), m.getRegParam(), m.getThreshold()) for name, m in (("fit", first), ("refit", second))]
    table = spark.createDataFrame(settings, "name string, max_iter int, reg_param double, threshold double")
    folder = run_dir(spark, "logistic_fit_refit_score") + "/settings"
    table.write.parquet(folder)
    log.warning("settings of both fits are stored in %s: %s", folder, settings)
    return ml_ops.logistic_score(second, rows)


def logistic_holdout_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC on a seeded 20% of points of the model fitted on the other 80%."""
    parts = assign_parts(labeled_vectors(spark, base), ["id"], (0.8, 0.2), ("train", "test"), 0).persist()
    model = ml_ops.logistic(10, 0.01).fit(ml_ops.as_vectors(parts.where(F.col("part") == "train")))
    scored = ml_ops.logistic_score(model, parts.where(F.col("part") == "test"))
    auc = metrics.auc_value(scored, "p1", "label")
    counts = parts.agg(F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test")).first()
    parts.unpersist()
    return spark.createDataFrame([(counts["n_train"], counts["n_test"], auc)], "n_train bigint, n_test bigint, auc double")


def logistic_threshold_report(spark: SparkSession, base: str) -> DataFrame:
    """Right and wrong predictions on a held-out 20% of points at the thresholds 0.05, 0.10, ... 0.95.

    The scored test rows are written first; all thresholds are counted in one pass over them.
    """
    parts = assign_parts(labeled_vectors(spark, base), ["id"], (0.8, 0.2), ("train", "test"), 0)
    model = ml_ops.refit(ml_ops.logistic(10, 0.01), ml_ops.as_vectors(parts.where(F.col("part") == "train")), REFIT_OVERRIDES)
    path = run_dir(spark, "logistic_threshold_report") + "/scores"
    ml_ops.logistic_score(model, parts.where(F.col("part") == "test")).write.parquet(path)
    counts = metrics.threshold_counts(spark.read.parquet(path), range(5, 100, 5), "p1", "label")
    share = lambda whole: F.when(whole > 0, F.col("tp") / whole)
    return counts.select(
        "*", share(F.col("tp") + F.col("fp")).alias("precision_1"), share(F.col("tp") + F.col("fn")).alias("recall_1")
    )


def libsvm_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid LIBSVM rows with the position of their line as a row key."""
    lines = read_lines(spark, base, "libsvm_lines", with_position=True)
    parsed = parse_libsvm(lines, LIBSVM_WIDTH)
    kept = F.when(F.col("reason").isNull(), F.array(F.struct("label", "features", "file_name", "line_no")))
    return parsed.select(F.inline(kept))


def scan_libsvm(spark: SparkSession, base: str) -> DataFrame:
    """label and a 10-wide feature array of every valid LIBSVM line."""
    return libsvm_rows(spark, base).select("label", "features")


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Settings, weights and intercept of the elastic-net fit (0.1, mix 0.5, intercept, 20 iterations)."""
    model = ml_ops.elastic_net(0.1, 0.5, True, 20).fit(ml_ops.as_vectors(scan_libsvm(spark, base)))
    return ml_ops.linear_summary(spark, model)


def linear_score(spark: SparkSession, base: str) -> DataFrame:
    """Every LIBSVM row with the elastic-net model's prediction."""
    rows = scan_libsvm(spark, base)
    model = ml_ops.elastic_net(0.1, 0.5, True, 20).fit(ml_ops.as_vectors(rows))
    return ml_ops.linear_score(model, rows)


def linear_coefficient_tests(spark: SparkSession, base: str) -> DataFrame:
    """Which features matter: least-squares coefficients with standard errors, t and p values."""
    return ml_ops.coefficient_tests(scan_libsvm(spark, base), LIBSVM_WIDTH)


def linear_grid(estimator):
    """Elastic-net mix {0, 0.5, 1} x regulariser {0.1, 0.01} x intercept {true, false}."""
    return tuning.grid(
        (estimator.elasticNetParam, [0.0, 0.5, 1.0]),
        (estimator.regParam, [0.1, 0.01]),
        (estimator.fitIntercept, [True, False]),
    )


# Two seeds: with one, the rows left by the outer split would all have small hashes and the inner shares be wrong.
OUTER_SEED, INNER_SEED = 12345, 54321


def _search(spark: SparkSession, rows: DataFrame, seed: int, train_ratio: float = 0.8):
    estimator = ml_ops.elastic_net(max_iter=20)
    maps = linear_grid(estimator)
    split = assign_parts(rows, ["file_name", "line_no"], (train_ratio, 1 - train_ratio), ("train", "valid"), seed)
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction")
    rmse = tuning.holdout_metrics(estimator, maps, ml_ops.as_vectors(split), "part", evaluator)
    best = tuning.best_index(rmse, larger_is_better=False)
    table = spark.createDataFrame(
        [
            (float(m[estimator.elasticNetParam]), float(m[estimator.regParam]), bool(m[estimator.fitIntercept]), r, i == best)
            for i, (m, r) in enumerate(zip(maps, rmse))
        ],
        "elastic_net_param double, reg_param double, fit_intercept boolean, rmse double, is_best boolean",
    )
    return estimator, maps[best], table


def _outer(spark: SparkSession, base: str) -> DataFrame:
    return assign_parts(libsvm_rows(spark, base), ["file_name", "line_no"], (0.9, 0.1), ("train", "test"), OUTER_SEED)


def holdout_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of the 12 elastic-net candidates on one seeded 80/20 holdout of the outer 90%."""
    outer = _outer(spark, base)
    _, _, table = _search(spark, outer.where(F.col("part") == "train").drop("part"), INNER_SEED)
    return table


def holdout_best_score(spark: SparkSession, base: str) -> DataFrame:
    """Search on the outer 90%, refit the best candidate on all of it, score the outer 10%."""
    outer = _outer(spark, base)
    train = outer.where(F.col("part") == "train").drop("part")
    estimator, best, _ = _search(spark, train, INNER_SEED)
    model = estimator.fit(ml_ops.as_vectors(train), best)
    scored = ml_ops.linear_score(model, outer.where(F.col("part") == "test"))
    return scored.select(
        "label", "features", "prediction",
        F.lit(float(best[estimator.elasticNetParam])).alias("elastic_net_param"),
        F.lit(float(best[estimator.regParam])).alias("reg_param"),
        F.lit(bool(best[estimator.fitIntercept])).alias("fit_intercept"),
    )
