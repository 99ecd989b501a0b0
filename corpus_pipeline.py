"""Prepare a document corpus for training a language model.

Every stage reads what the one before it kept and returns documents again; the
last returns the training mix. ``run`` writes each stage's result to the session's
shared folder, so a stopped run has lost at most the stage it was in.

Where documents share text, one that holds an item of the benchmark gives way to the
others, as it is dropped later: it never stands for a group of near duplicates, and
shared passages are cut out of it rather than out of a clean document.

A row whose id is null gets one from its text while near duplicates are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.decontamination import with_leaks
from loomkit.llm.language_id import UNKNOWN, fit, language_of, vocabulary_path
from loomkit.llm.long_repeats import text_left, without_repeats
from loomkit.llm.mixing import mixed_documents
from loomkit.llm.simhash import near_duplicates
from loomkit.llm.storage import stored
from loomkit.sources.tables import read_table

LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language clearly better than the others together.

    Without any labelled document there is no language to tell apart, and all documents with letters stay.
    """
    model = fit(docs, vocabulary_path())
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_CERTAINTY)).select("doc.*")


def marked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as the struct ``doc``, and whether it holds an item of the benchmark (``leaked``)."""
    return with_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc", (F.size("leaks") > 0).alias("leaked"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, a clean one if there is any.

    Different texts can share an id, so a hash of the text tells them apart.
    """
    from_text = F.xxhash64("doc.text").bitwiseAND((1 << 62) - 1) + (1 << 62)
    own = F.struct("leaked", F.coalesce("doc.doc_id", from_text).alias("doc_id"), F.xxhash64("doc.text").alias("text"))
    whole = stored(marked(spark, docs, base_dir).select(own.alias("id"), "doc"), "pipeline/marked")
    groups = near_duplicates(whole.select("id", "doc.text"), "id", "text", width=4, radius=4)
    kept = groups.select(F.col("component_id").alias("id")).distinct()
    return whole.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("doc.*")


def without_long_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out long passages that stand in an earlier document; documents of which nothing is left go.

    Documents with an item of the benchmark come after all others.
    """
    last = F.coalesce("doc.doc_id", F.lit(0)).bitwiseOR(F.lit(1 << 62))
    place = "place".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other column's name
    given = F.when(F.col("leaked"), last).otherwise(F.col("doc.doc_id")).alias(place)
    ordered = marked(spark, docs, base_dir).select(given, "doc.*")
    some_left = F.trim(F.col("kept").cast("string")) != ""
    cut = without_repeats(ordered, place).where((F.col("n_removed") == 0) | some_left).withColumn("left", text_left(F.col("kept")))
    changed = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    own = lambda c: F.col("doc")[c]
    return cut.select(*[F.when(F.col("n_removed") > 0, changed[c]).otherwise(own(c)).alias(c) if c in changed else own(c).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return marked(spark, docs, base_dir).where(~F.col("leaked")).select("doc.*")


def training_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts of all sources in training order (column ``slot``), mixed to the sources' weights."""
    return mixed_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("long repeats", without_long_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
