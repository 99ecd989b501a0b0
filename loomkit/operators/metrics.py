"""Error and ranking metrics as aggregations over a table.

Each metric is one ``agg`` over the scored rows, so Spark combines partial
sums inside every task and only one row per task crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_actual_predicted(actual: DataFrame, predicted: DataFrame, keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Each actual row paired with the predicted row of the same key (inner join)."""
    return actual.join(predicted, list(keys), "inner")


def with_abs_error(pairs: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """Append ``abs_error`` = |actual - predicted|."""
    return pairs.withColumn("abs_error", F.abs(F.col(actual) - F.col(predicted)))


def mean_abs_error(errors: DataFrame) -> DataFrame:
    """Row count and mean of ``abs_error``; null (never NaN) over no rows."""
    return errors.agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))


def regression_metrics(pairs: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """Row count, mean absolute error and root mean squared error in one pass."""
    e = F.col(actual) - F.col(predicted)
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def segment_errors(pairs: DataFrame, profiles: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Errors of predicted ratings by each of the profiles' ``dimensions``, and over all pairs.

    Columns dimension, value (null for users without a profile), n_pairs, mae, rmse and
    bias. Errors are summed per user before the profiles are joined, so a user with very
    many ratings is one row there.
    """
    error = F.col("prediction") - F.col("rating")
    sums = {"n": F.count(F.lit(1)), "away": F.sum(F.abs(error)), "squares": F.sum(error * error), "total": F.sum(error)}
    users = pairs.groupBy("user_id").agg(*[c.alias(name) for name, c in sums.items()]).join(profiles, "user_id", "left")
    segments = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    segments.append(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")))
    n = F.sum("n")
    return users.select(*sums, F.inline(F.array(*segments))).groupBy("dimension", "value").agg(
        n.alias("n_pairs"), (F.sum("away") / n).alias("mae"), F.sqrt(F.sum("squares") / n).alias("rmse"), (F.sum("total") / n).alias("bias")
    )


def auc_value(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Unbinned area under the ROC curve, or None without both classes.

    MLlib's evaluator sorts the distinct scores across the cluster and sums
    the curve per partition; tied scores form one step of the curve, which
    equals the mid-rank formula. Class counts are checked first in one pass.
    """
    counts = scored.agg(
        F.count(F.when(F.col(label) == 1.0, 1)).alias("p"), F.count(F.when(F.col(label) == 0.0, 1)).alias("n")
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def binary_auc(spark: SparkSession, scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One-row table holding the AUC of ``score`` against ``label``."""
    return spark.createDataFrame([(auc_value(scored, score, label),)], "auc double")


def threshold_counts(scored: DataFrame, percents: Iterable[int], score: str = "score", label: str = "label") -> DataFrame:
    """threshold_pct, tp, fp, tn and fn: a row counts as predicted 1 when its score is above the threshold."""

    def counts(percent: int):
        above, positive = F.col(score) > percent / 100, F.col(label) == 1.0
        cells = {"tp": above & positive, "fp": above & ~positive, "tn": ~above & ~positive, "fn": ~above & positive}
        return F.struct(F.lit(percent).alias("threshold_pct"), *[F.count_if(c).alias(n) for n, c in cells.items()])

    return scored.agg(F.array(*[counts(p) for p in percents]).alias("_rows")).select(F.inline("_rows"))
