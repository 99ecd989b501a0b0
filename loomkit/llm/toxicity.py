"""Toxicity by a chain of linear classifiers.

The labels are predicted one after the other, each by a logistic regression
over hashed words that also sees the probabilities of the labels before it. A
later model is trained with probabilities that come from models that have not
seen the row (out of fold), so it learns how far to trust them. At the end
every link is fitted once more on all rows.

The models are fitted on at most about ``max_rows`` labelled rows, chosen by a
hash of the row without its labels, and applied to every document. Copies of a text and rows
without one are thus drawn one by one if another column, such as an id, differs.

Defined results for unusual input: a null or empty text is scored like any
text without known words; rows with a null label are not trained on; without
labelled rows every probability is 0.5. Repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches
from loomkit.sources.tables import read_table

FOLDS = 3
BUCKETS = 1 << 17
BATCH = 128
WORD = re.compile(r"[^\W_]+")
PART = 1 << 20
CACHED_WORDS = 150_000


class WordBuckets(dict):
    """Maps a word to its hashed feature; forgets all words when there are many."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a text."""
        text, seen, start = text or "", set(), 0
        while start < len(text):
            end = start + PART
            while start + PART < len(text) and end < len(text) and not text[end].isspace():
                end += 1
            seen.update(map(self.__getitem__, WORD.findall(text[start:end].lower())))
            start = end
        return np.fromiter(seen, dtype=np.int32, count=len(seen))


@dataclass
class Link:
    """One logistic regression: word weights, weights of the earlier labels' log odds, intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float

    def chance(self, score: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(score + earlier @ self.earlier + self.intercept, -30, 30)))


def log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def word_scores(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[f].sum() for f in features])


def telling(features: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """How much more often each feature goes with the label than without it: log ratio, squared, with its sign."""
    count = lambda own: np.bincount(np.concatenate([np.empty(0, np.int32), *(features[i] for i in own)]), minlength=BUCKETS)
    odds = max(label.sum(), 1) / max(len(label) - label.sum(), 1)
    ratio = np.log((count(np.flatnonzero(label == 1)) + 1) / (count(np.flatnonzero(label == 0)) * odds + 1))
    return ratio * np.abs(ratio)


def fit_link(features: list[np.ndarray], earlier: np.ndarray, label: np.ndarray, epochs: int = 12, decay: float = 1e-3) -> Link:
    """Logistic regression by small batches, with a step size for each weight (AdaGrad).

    Features are scaled by how telling they are, so that the penalty on the
    weights falls on the many rare words and hardly on the few that matter.
    """
    scale = np.r_[telling(features, label), np.ones(earlier.shape[1])]
    n_all = len(scale)
    weights, squares = np.zeros(n_all), np.full(n_all, 1e-6)
    intercept, intercept_squares = float(log_odds(np.array(label.mean()))), 1e-6
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for own in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            row = np.repeat(np.arange(len(own)), [len(features[i]) for i in own])
            bucket = np.concatenate([features[i] for i in own])
            score = np.bincount(row, weights[bucket] * scale[bucket], len(own))
            error = (Link(weights, weights[BUCKETS:], intercept).chance(score, earlier[own]) - label[own]) / len(own)
            slope = np.bincount(bucket, error[row], n_all)
            slope[BUCKETS:] += error @ earlier[own]
            slope = slope * scale + decay * weights
            squares += slope**2
            weights -= 0.1 * slope / np.sqrt(squares)
            intercept_squares += error.sum() ** 2
            intercept -= 0.1 * error.sum() / np.sqrt(intercept_squares)
    return Link(weights[:BUCKETS] * scale[:BUCKETS], weights[BUCKETS:], float(intercept))


def fit_chain(labelled: DataFrame, text: str, labels: list[str], max_rows: int = 20_000) -> list[Link]:
    """Fit one link for each label (columns of 0 and 1), in the order given. Without rows: no links."""
    bound_text_batches()
    drawn_by = [c for c in labelled.columns if c not in labels]
    known = labelled.select(text, *labels, F.xxhash64(*drawn_by).alias("draw")).dropna(subset=labels)
    n = known.count()
    chosen = known.where(F.pmod("draw", F.lit(1 << 20)) < min(1.0, max_rows / max(n, 1)) * (1 << 20)).drop("draw")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = WordBuckets()
        for b in batches:
            fold = [zlib.crc32((t or "").encode("utf-8", "surrogatepass")) % FOLDS for t in b[text]]
            yield pd.DataFrame({"words": [buckets.of(t) for t in b[text]], "fold": fold, "labels": b[labels].to_numpy(dtype=float).tolist()})

    rows = chosen.mapInPandas(extract, "words array<int>, fold int, labels array<double>").toPandas()
    if rows.empty:
        return []
    features, fold, truth = [np.asarray(w, dtype=np.int32) for w in rows["words"]], rows["fold"].to_numpy(), np.array(rows["labels"].tolist())
    links, earlier = [], np.empty((len(rows), 0))
    for k in range(len(labels)):
        links.append(fit_link(features, earlier, truth[:, k]))
        if k + 1 < len(labels):
            chance = np.full(len(rows), truth[:, k].mean())
            for out in range(FOLDS):
                own, rest = np.flatnonzero(fold == out), np.flatnonzero(fold != out)
                if len(own) and len(rest):
                    link = fit_link([features[i] for i in rest], earlier[rest], truth[rest, k])
                    chance[own] = link.chance(word_scores([features[i] for i in own], link.words), earlier[own])
            earlier = np.c_[earlier, log_odds(chance)]
    return links


def chances(text: Column, links: list[Link], labels: list[str]) -> Column:
    """A struct with the probability of each label."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = WordBuckets()
        stacked = np.array([x.words for x in links]).reshape(len(links), BUCKETS).T.copy()
        for texts in batches:
            found = [buckets.of(t) for t in texts]
            scores = np.array([stacked[f].sum(0) for f in found]).reshape(len(texts), len(links))
            out, earlier = np.full((len(texts), len(labels)), 0.5), np.empty((len(texts), 0))
            for k, link in enumerate(links):
                out[:, k] = link.chance(scores[:, k], earlier)
                earlier = np.c_[earlier, log_odds(out[:, k])]
            yield pd.DataFrame(out, columns=labels)

    bound_text_batches()
    return F.pandas_udf(predict, ", ".join(f"`{x}` double" for x in labels))(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document: doc_id, toxic (true or false), p_toxic and p_quality.

    Quality comes first in the chain: texts of low quality are told from toxic ones that way.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = ["quality", "toxic"]
    # The sample is drawn by columns of the documents alone, so Spark draws it before the join and moves few texts.
    labelled = docs.join(read_table(spark, base_dir, "labels").select("doc_id", *labels), "doc_id")
    scored = docs.select("doc_id", chances(F.col("text"), fit_chain(labelled, "text", labels), labels).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("p_toxic"), F.col("p.quality").alias("p_quality"))
