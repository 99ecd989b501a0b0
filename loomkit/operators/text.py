"""The text classifier: tokenise, hash raw term counts, logistic regression.

The three stages are ``pyspark.ml`` transformers and an estimator in one
``Pipeline``, so fitting, saving, loading and scoring use MLlib's own
distributed code and persistence format. Rows with null text are removed
before the pipeline, since the tokenizer cannot take them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.words import classifier_tokens


def with_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text is not null."""
    return df.where(F.col(text).isNotNull())


def tokenize(df: DataFrame, key: str = "id", text: str = "text") -> DataFrame:
    """One row per token of every non-null text: key, 1-based pos, token."""
    return (
        with_text(df, text)
        .select(key, F.posexplode(classifier_tokens(F.col(text))).alias("pos", "token"))
        .select(key, (F.col("pos") + 1).cast("int").alias("pos"), "token")
    )


def tokenizer(text: str = "text") -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol="words")


def hashing(num_features: int = 1000) -> HashingTF:
    """Raw (not binary) term counts in ``num_features`` buckets."""
    return HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=False)


def sparse_entries(df: DataFrame, vector: str = "features") -> DataFrame:
    """Replace a vector column with its non-zero (index, value) entries, one row each.

    A sparse vector is read as it is stored, so a 1000-bucket row costs its few
    non-zero entries rather than 1000 slots.
    """
    parts = F.unwrap_udt(F.col(vector))
    dense = parts["type"] == 1
    idx = F.when(dense, F.sequence(F.lit(0), F.size(parts["values"]) - 1)).otherwise(parts["indices"])
    entries = F.arrays_zip(idx.alias("i"), parts["values"].alias("x"))
    return df.withColumn("_e", F.explode(entries)).where(F.col("_e.x") != 0).drop(vector)


def hashing_tf(df: DataFrame, num_features: int = 1000, key: str = "id", text: str = "text") -> DataFrame:
    """One row per (key, bucket) with its raw token count tf > 0."""
    words = tokenizer(text).transform(with_text(df, text).select(key, text))
    counted = hashing(num_features).transform(words).select(key, "features")
    return sparse_entries(counted).select(
        key, F.col("_e.i").cast("int").alias("bucket"), F.col("_e.x").cast("double").alias("tf")
    )


def hashed_texts(rows: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Replace the text by its term counts in each number of buckets, as ``features_<buckets>``; it is tokenised once."""
    words = tokenizer().transform(with_text(rows))
    for n in sizes:
        words = hashing(n).setOutputCol(f"features_{n}").transform(words)
    return words.drop("text", "words")


def text_pipeline(num_features: int = 1000, reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    """Unfitted pipeline: Tokenizer -> HashingTF(num_features) -> L2 logistic regression."""
    lr = LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, fitIntercept=True, standardization=True
    )
    return Pipeline(stages=[tokenizer(), hashing(num_features), lr])


def fit_text_classifier(labeled: DataFrame, pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit the pipeline on rows with non-null text."""
    return (pipeline or text_pipeline()).fit(with_text(labeled).select("id", "text", F.col("label").cast("double")))


def classifier_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per bucket with its weight, plus bucket -1 holding the intercept."""
    lr = model.stages[-1]
    rows = [(i, float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    rows.append((-1, float(lr.intercept)))
    return spark.createDataFrame(rows, "bucket int, weight double")


def score_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """id, text, probability of class 1 and predicted class for every non-null text."""
    scored = model.transform(with_text(texts).select("id", "text"))
    return scored.select("id", "text", vector_to_array("probability")[1].alias("p1"), "prediction")


def prediction_reasons(texts: DataFrame, weights: DataFrame, num_features: int = 1000) -> DataFrame:
    """How far each distinct token of a text moved its margin: id, token, n, contribution, margin, p1.

    ``weights`` is a table as made by :func:`classifier_weights`. Tokens that share a
    bucket share its weight. The contributions and the intercept add up to the margin.
    """
    counted = tokenize(texts).groupBy("id", "token").agg(F.count(F.lit(1)).alias("n"))
    hashed = sparse_entries(hashing(num_features).transform(counted.withColumn("words", F.array("token"))))
    intercept = weights.where("bucket = -1").select(F.col("weight").alias("intercept"))
    known = weights.where("bucket >= 0").crossJoin(intercept)  # one row of intercept beside each bucket's weight
    joined = hashed.withColumn("bucket", F.col("_e.i")).join(F.broadcast(known), "bucket")  # one row per bucket
    contribution = F.col("n") * F.col("weight")
    margin = F.col("intercept") + F.sum(contribution).over(Window.partitionBy("id"))
    told = joined.select("id", "token", "n", contribution.alias("contribution"), margin.alias("margin"))
    return told.withColumn("p1", 1 / (1 + F.exp(-F.col("margin"))))


def optimality(model: PipelineModel, labeled: DataFrame) -> tuple[float, float]:
    """The fitted objective (mean log-loss plus penalty) on ``labeled``, and how far it is above its minimum at most.

    With the best intercept for the given weights, the objective is strongly convex in
    the standardised weights, by the regulariser. Its distance to the minimum is then at
    most the squared gradient over twice the regulariser. That takes a few passes over
    the rows and needs no second fit; one number per bucket reaches Spark's driver.
    """
    lr = model.stages[-1]
    weights, reg_param = lr.coefficients.toArray(), lr.getRegParam()
    scored = model.transform(with_text(labeled).select("id", "text", F.col("label").cast("double")))
    rows = scored.select("features", "label", vector_to_array("rawPrediction")[1].alias("margin")).persist()
    try:
        moved = lambda shift: F.col("margin") + shift
        p = lambda shift: 1 / (1 + F.exp(-moved(shift)))
        # log(1 + exp(m)) without overflow, less m for texts of class 1
        loss = lambda shift: F.avg(F.log1p(F.exp(-F.abs(moved(shift)))) + F.greatest(moved(shift), F.lit(0.0)) - F.col("label") * moved(shift))
        shift = 0.0
        for _ in range(5):
            slope, bend = rows.agg(F.avg(p(shift) - F.col("label")), F.avg(p(shift) * (1 - p(shift)))).first()
            shift -= slope / bend if bend else 0.0
        n, fitted, best = rows.agg(F.count(F.lit(1)), loss(0.0), loss(shift)).first()
        entries = sparse_entries(rows.withColumn("off", p(shift) - F.col("label"))).select("off", F.col("_e.i").alias("i"), F.col("_e.x").alias("x"))
        x = F.col("x")
        sums = entries.groupBy("i").agg(F.sum(F.col("off") * x), F.sum(x), F.sum(x * x)).collect()
    finally:
        rows.unpersist()
    slope, total, squares = np.zeros((3, len(weights)))
    for bucket, *values in sums:
        slope[bucket], total[bucket], squares[bucket] = values
    spread = np.sqrt(np.maximum(squares - total**2 / n, 0) / max(1, n - 1))
    varies = spread > 1e-9
    scaled = weights[varies] * spread[varies]
    gradient = slope[varies] / n / spread[varies] + reg_param * scaled
    return fitted + reg_param / 2 * scaled @ scaled, fitted - best + gradient @ gradient / (2 * reg_param)
