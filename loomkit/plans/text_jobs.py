"""Text classifier jobs over ``snippets_labeled`` (id, text, label) and ``snippets_new`` (id, text)."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import metrics, text, tuning
from loomkit.operators.splits import assign_folds, assign_parts
from loomkit.plans.table_jobs import write_table
from loomkit.session import run_dir
from loomkit.sources.tables import read_table


def labeled(spark: SparkSession, base: str) -> DataFrame:
    return text.with_text(read_table(spark, base, "snippets_labeled")).select("id", "text", "label")


def new_texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snippets_new").select("id", "text")


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased white-space tokens of every labelled text with their positions."""
    return text.tokenize(labeled(spark, base))


def hashing_tf(spark: SparkSession, base: str) -> DataFrame:
    """Raw term counts of every labelled text in 1000 hashed buckets."""
    return text.hashing_tf(labeled(spark, base), 1000)


def _fit(spark: SparkSession, base: str) -> PipelineModel:
    return text.fit_text_classifier(labeled(spark, base), text.text_pipeline(1000, 0.01, 20))


def text_classifier_fit(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every bucket of the fitted classifier, with the intercept as bucket -1."""
    return text.classifier_weights(spark, _fit(spark, base))


def text_classifier_optimality(spark: SparkSession, base: str) -> DataFrame:
    """The fitted classifier's objective and an upper bound of its distance to the minimum: whether more iterations could pay."""
    objective, excess = text.optimality(_fit(spark, base), labeled(spark, base))
    return spark.createDataFrame([(float(objective), float(excess))], "objective double, most_above_minimum double")


def text_classifier_score(spark: SparkSession, base: str) -> DataFrame:
    """Probability of class 1 and predicted class for every new text."""
    return text.score_texts(_fit(spark, base), new_texts(spark, base))


def text_prediction_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Each word's part in the classifier's decision on every new text, from the written weights."""
    path = os.path.join(run_dir(spark, "text_prediction_reasons"), "weights")
    weights = write_table(text.classifier_weights(spark, _fit(spark, base)), path)
    return text.prediction_reasons(new_texts(spark, base), weights)


def save_reload_train(spark: SparkSession, base: str) -> DataFrame:
    """Save the unfitted pipeline, load it back and fit the loaded copy."""
    path = os.path.join(run_dir(spark, "save_reload_train"), "pipeline")
    text.text_pipeline(1000, 0.01, 20).save(path)
    model = text.fit_text_classifier(labeled(spark, base), Pipeline.load(path))
    return text.classifier_weights(spark, model)


def save_text_classifier(spark: SparkSession, base: str) -> str:
    """Fit the classifier on the labelled texts, save it and return its folder."""
    path = os.path.join(run_dir(spark, "text_classifier"), "model")
    _fit(spark, base).save(path)
    return path


def score_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the classifier, load it back and score the new texts with the loaded copy."""
    path = save_text_classifier(spark, base)
    return text.score_texts(PipelineModel.load(path), new_texts(spark, base))


def text_classifier_holdout_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC on a seeded 20% of labelled texts of the classifier fitted on the other 80%."""
    parts = assign_parts(labeled(spark, base), ["id"], (0.8, 0.2), ("train", "test"), 0).persist()
    model = text.fit_text_classifier(parts.where(F.col("part") == "train"), text.text_pipeline(1000, 0.01, 20))
    scored = text.score_texts(model, parts.where(F.col("part") == "test")).join(
        parts.select("id", "label"), "id"
    )
    auc = metrics.auc_value(scored, "p1", "label")
    counts = parts.agg(F.count_if(F.col("part") == "train").alias("a"), F.count_if(F.col("part") == "test").alias("b")).first()
    parts.unpersist()
    return spark.createDataFrame([(counts["a"], counts["b"], auc)], "n_train bigint, n_test bigint, auc double")


CV_FOLDS = 2
CV_SEED = 0
BUCKETS = [10, 100, 1000]


def _cv(spark: SparkSession, base: str):
    """Search over term counts that are hashed once for all candidates and folds."""
    lr = text.text_pipeline(1000, 0.01, 20).getStages()[2]
    maps = tuning.grid((lr.featuresCol, [f"features_{n}" for n in BUCKETS]), (lr.regParam, [0.1, 0.01]))
    rows = assign_folds(labeled(spark, base), ["id"], CV_FOLDS, CV_SEED).withColumn("label", F.col("label").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0)
    auc = tuning.cv_metrics(lr, maps, text.hashed_texts(rows, BUCKETS), "fold", CV_FOLDS, evaluator)
    best = tuning.best_index(auc, larger_is_better=True)
    settings = [(int(m[lr.featuresCol].removeprefix("features_")), float(m[lr.regParam])) for m in maps]
    table = spark.createDataFrame(
        [(*own, a, i == best) for i, (own, a) in enumerate(zip(settings, auc))], "num_features int, reg_param double, auc double, is_best boolean"
    )
    return settings[best], table


def cv_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Mean two-fold AUC of the six (bucket count, regulariser) candidates."""
    return _cv(spark, base)[1]


def cv_best_score(spark: SparkSession, base: str) -> DataFrame:
    """Refit the best cross-validated candidate on all labelled texts and score the new ones."""
    (num_features, reg_param), _ = _cv(spark, base)
    model = text.fit_text_classifier(labeled(spark, base), text.text_pipeline(num_features, reg_param, 20))
    return text.score_texts(model, new_texts(spark, base)).select(
        "id", "text", "p1", "prediction",
        F.lit(num_features).alias("num_features"), F.lit(reg_param).alias("reg_param"),
    )
