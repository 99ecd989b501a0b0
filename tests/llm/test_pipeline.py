"""The pipeline's stages on a few documents, odd ones among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, doc string"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(4)
    word = {"en": lambda: "".join(rng.choices(["th", "e", "ing", "wh", "on"], k=3)), "fr": lambda: "".join(rng.choices(["eau", "qu", "é", "oi", "x"], k=3))}
    prose = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    rows = [(i, prose(lang := "en" if i % 2 else "fr", 120), lang, f"s{i % 3}") for i in range(60)]
    shared, item = prose("en", 60), prose("en", 20)
    rows += [(100, rows[1][1], "en", "s0"), (101, rows[1][1] + " end", None, "s0"), (102, "?! 123", None, None), (103, None, None, "s1"), (104, "", "en", "s1")]
    rows += [(105, prose("en", 90) + shared, "en", "s1"), (106, shared + prose("en", 90), "en", "s1"), (107, prose("en", 50) + " " + item + prose("en", 50), "en", None)]
    rows += [(None, prose("fr", 70), "fr", "s2"), rows[5]]
    spark.createDataFrame([(*r, len(r[1] or ""), "f", "d") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, shared


def test_stages_decide_as_described(spark, base):
    folder, shared = base
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in cp.STAGES[:-1]:
        docs = cp.stored(stage(spark, docs, folder), "test")
        assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
        kept.append({r.doc_id: r.text for r in docs.collect()})
        repeated_rows = 1 if len(kept) == 1 else 0
        assert docs.count() == len(kept[-1]) + repeated_rows
    whole = set(range(60)) | {105, 106, 107, None}
    assert set(kept[0]) == whole | {100, 101}
    assert set(kept[1]) == whole and set(kept[2]) == whole
    assert kept[2][105].endswith(shared) and shared[:50] not in kept[2][106]
    assert set(kept[3]) == whole - {107}


def test_whole_run_and_empty_table(spark, base, tmp_path):
    folder, _ = base
    mixed = cp.run(spark, folder)
    assert mixed.where("n_words > 0").count() == mixed.count() > 50
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert cp.run(spark, str(tmp_path)).count() == 0


def test_texts_that_share_an_id_keep_their_groups(spark, base):
    rng = random.Random(8)
    first, second = (" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(80)) for _ in range(2))
    docs = spark.createDataFrame([(1, first), (1, second), (1, second), (2, first), (3, second)], "doc_id long, text string")
    assert sorted(map(tuple, cp.one_of_each_group(spark, docs, base[0]).collect())) == sorted([(1, first), (1, second)])


def test_clean_text_shared_with_a_leaked_document_stays(spark, tmp_path):
    """The first documents hold a benchmark item; a passage and a near copy they share with clean ones must survive them."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices(["th", "e", "ing", "wh", "on"], k=3)) for _ in range(n))
    item, passage, article = prose(20), prose(60), prose(300)
    rows = [(1, f"{prose(80)} {item} {prose(40)} {passage}"), (2, f"{prose(90)} {passage} {prose(80)}"), (3, f"{article} {item}"), (4, f"{article} end")]
    rows += [(i, prose(80)) for i in range(10, 30)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = {r.doc_id: r.text for r in cp.run(spark, str(tmp_path)).collect()}
    assert passage in mix[2] and article in mix[4] and not any(item in t for t in mix.values())


def test_without_language_labels_documents_with_letters_stay(spark, base):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ½", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in cp.known_language(spark, docs, base[0]).collect()) == [1, 4]
