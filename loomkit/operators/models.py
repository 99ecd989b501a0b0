"""Linear models on labelled feature rows, through ``pyspark.ml``.

Fitting runs MLlib's distributed solvers: each iteration aggregates
gradients (logistic) or the normal equations (linear) across tasks in a
tree, so only coefficient-sized vectors reach the driver. Feature arrays
are turned into ML vectors with ``array_to_vector`` inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def labeled_vectors(points: DataFrame, width: int = 3) -> DataFrame:
    """Rows whose feature list holds exactly ``width`` non-null values and whose label is set."""
    ok = (F.size("features") == width) & F.forall("features", lambda x: x.isNotNull()) & F.col("label").isNotNull()
    return points.where(ok).select("id", F.col("label").cast("double").alias("label"), "features")


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an ``array<double>`` feature column with an ML vector column."""
    return df.withColumn(features, array_to_vector(F.col(features)))


def logistic(max_iter: int = 10, reg_param: float = 0.01) -> LogisticRegression:
    """Binary L2 logistic regression with a fitted intercept and standardised penalty."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, fitIntercept=True, standardization=True
    )


def overrides(estimator, pairs: Iterable[tuple[str, object]]) -> dict:
    """Per-fit parameter overrides from (name, value) pairs; a later value for a name wins."""
    out = {}
    for name, value in pairs:
        out[estimator.getParam(name)] = value
    return out


def refit(estimator, train: DataFrame, pairs: Sequence[tuple[str, object]]):
    """Fit ``estimator`` once with overrides, leaving the estimator's own settings as they were."""
    return estimator.fit(train, overrides(estimator, pairs))


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row: w1..wk and intercept."""
    w = [float(x) for x in model.coefficients.toArray()]
    cols = ", ".join(f"w{i + 1} double" for i in range(len(w)))
    return spark.createDataFrame([(*w, float(model.intercept))], f"{cols}, intercept double")


def effective_settings(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row: the iteration cap, regulariser and threshold the model was fitted with, then its weights."""
    w = [float(x) for x in model.coefficients.toArray()]
    cols = ", ".join(f"w{i + 1} double" for i in range(len(w)))
    row = (int(model.getMaxIter()), float(model.getRegParam()), float(model.getThreshold()), *w, float(model.intercept))
    return spark.createDataFrame([row], f"max_iter int, reg_param double, threshold double, {cols}, intercept double")


def logistic_score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Margin, probability of class 1 and predicted class for each row (id and label kept)."""
    scored = model.transform(as_vectors(rows))
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return scored.select("id", "label", raw[1].alias("margin"), prob[1].alias("p1"), "prediction")


def elastic_net(
    reg_param: float = 0.1, elastic_net_param: float = 0.5, fit_intercept: bool = True, max_iter: int = 20
) -> LinearRegression:
    """Least squares with an elastic-net penalty on standardised features.

    The "normal" solver reads the rows once to build the small Gram matrix
    of the features (a tree aggregation of a 10 x 10 matrix here) and then
    solves the penalised problem on it locally, up to ``max_iter``
    quasi-Newton steps for an L1 part. Iterative solvers would instead pass
    over all rows once per iteration.
    """
    return LinearRegression(
        regParam=reg_param, elasticNetParam=elastic_net_param, fitIntercept=fit_intercept, maxIter=max_iter,
        standardization=True, solver="normal",
    )


def linear_summary(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row: the settings used, the weights in index order and the intercept."""
    row = (
        float(model.getRegParam()),
        float(model.getElasticNetParam()),
        bool(model.getFitIntercept()),
        [float(x) for x in model.coefficients.toArray()],
        float(model.intercept),
    )
    return spark.createDataFrame(
        [row], "reg_param double, elastic_net_param double, fit_intercept boolean, weights array<double>, intercept double"
    )


# Smallest eigenvalue of the features' correlations below which they count as dependent on each other.
DEPENDENT_BELOW = 1e-10


def coefficient_tests(rows: DataFrame, width: int) -> DataFrame:
    """Least squares without penalty: feature (1 to ``width``, 0 for the intercept), coefficient, std_error, t_value, p_value.

    Fails where the coefficients are not determined: with too few rows, or with a
    feature that is constant or a linear combination of others. Only sums of products
    of features reach Spark's driver.
    """
    n, vectors = rows.count(), as_vectors(rows)
    if n < width + 2:
        raise ValueError(f"{n} rows are too few to test {width} coefficients and an intercept")
    correlations = Correlation.corr(vectors, "features").first()[0].toArray()
    if not np.isfinite(correlations).all() or np.linalg.eigvalsh(correlations)[0] < DEPENDENT_BELOW:
        raise ValueError("X'X has no inverse: a feature is constant or a linear combination of others")
    model = elastic_net(0.0, 0.0).fit(vectors)
    found = model.summary
    tested = zip(
        [*range(1, width + 1), 0], [*model.coefficients.toArray().tolist(), model.intercept],
        found.coefficientStandardErrors, found.tValues, found.pValues,
    )
    schema = "feature int, coefficient double, std_error double, t_value double, p_value double"
    return rows.sparkSession.createDataFrame([(i, *map(float, values)) for i, *values in tested], schema)


def linear_score(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """Label, features (as an array) and the model's prediction for each row."""
    return model.transform(as_vectors(rows)).select(
        "label", vector_to_array("features").alias("features"), "prediction"
    )
