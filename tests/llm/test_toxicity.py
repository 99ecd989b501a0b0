"""The chain on held-out texts and odd rows. The words stand in for abuse; all texts are made up for the test."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from loomkit.llm import toxicity as tx


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    rows = []
    for _ in range(900):
        toxic, junk = rng.random() < 0.2, rng.random() < 0.3
        words = [word() for _ in range(60)] + ["badword", "worseword"][: 2 * toxic] + ["spam"] * junk
        rng.shuffle(words)
        rows.append((" ".join(words), 1 - int(junk), int(toxic)))
    labels = ["quality", "toxic"]
    schema = "text string, quality int, toxic int"
    train = spark.createDataFrame([*rows[:600], (None, 1, 0), ("", 1, 0), ("no label", None, 1)], schema)
    links = tx.fit_chain(train, "text", labels)
    found = spark.createDataFrame(rows[600:], schema).select("*", tx.chances(F.col("text"), links, labels).alias("p")).collect()
    assert sum((r.p.toxic >= 0.5) == (r.toxic == 1) for r in found) > 0.97 * len(found)
    assert sum((r.p.quality >= 0.5) == (r.quality == 1) for r in found) > 0.9 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("x " * 2_000_000,)], "text string")
    assert all(0 <= r.p.toxic < 0.5 for r in odd.select(tx.chances(F.col("text"), links, labels).alias("p")).collect())
    assert tx.fit_chain(train.limit(0), "text", labels) == []
    assert odd.select(tx.chances(F.col("text"), [], labels).alias("p")).first().p.toxic == 0.5


def test_sample_is_bounded_with_copies_and_nulls(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(tx, "fit_link", lambda features, earlier, label: seen.append(len(label)))
    for text in ("null", "'the same words'"):
        rows = spark.range(4000).selectExpr("id doc_id", f"cast({text} as string) text", "cast(id % 2 as int) toxic")
        tx.fit_chain(rows, "text", ["toxic"], max_rows=400)
    assert len(seen) == 2 and all(300 < n < 500 for n in seen)


def test_later_links_learn_from_predictions_for_unseen_texts(spark, monkeypatch):
    """With links that predict the mean label of their rows, every text's input to the second link is the mean of the other folds."""
    calls = []

    def mean_link(features, earlier, label):
        calls.append((len(label), earlier.copy(), label.copy()))
        return tx.Link(np.zeros(tx.BUCKETS), np.zeros(earlier.shape[1]), float(tx.log_odds(np.array(label.mean()))))

    monkeypatch.setattr(tx, "fit_link", mean_link)
    rows = [(i, f"text {i}", int(i % 3 == 0), int(i % 5 == 0)) for i in range(90)]
    tx.fit_chain(spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").coalesce(1), "text", ["quality", "toxic"])
    fold = [zlib.crc32(text.encode()) % tx.FOLDS for _, text, _, _ in rows]
    others = [np.mean([q for (_, _, q, _), f in zip(rows, fold) if f != own]) for own in range(tx.FOLDS)]
    assert [n for n, _, _ in calls] == [90, *(90 - fold.count(f) for f in range(tx.FOLDS)), 90]
    assert np.allclose(calls[-1][1][:, 0], [tx.log_odds(np.array(others[f])) for f in fold])
    assert calls[-1][2].tolist() == [t for *_, t in rows]


def test_stored_table_columns(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["ab", "cd", "ef", "gh"], k=30) + ["badword"] * (i % 4 == 0)), 5) for i in range(400)]
    spark.createDataFrame([*rows, (900, None, 5)], "doc_id long, text string, toxic int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in tx.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == 401 and all(r.toxic == (r.p_toxic >= 0.5) and 0 <= r.p_quality <= 1 for r in got.values())
    assert sum(got[i].toxic == (i % 4 == 0) for i in range(400)) > 390 and not got[900].toxic
