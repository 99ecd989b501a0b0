"""Targets, schedule and texts of the mix, against plain recounts."""

import re
from collections import Counter, defaultdict

import pytest

from loomkit.llm import mixing

WORDS = re.compile(mixing.WORD)


def test_targets_share_the_excess_by_weight():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert mixing.targets([0, 0], [5, 2], 3) == [0, 0]
    assert mixing.targets([], [], 3) == []


def corpus(spark):
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(i * 7 % 90)) + " ", "abc"[i % 7 % 3], i) for i in range(400)]
    rows += [(1000, " ".join(f"long{k}" for k in range(9000)), "b", 0), (1001, None, "a", None), (1002, "x y", None, 1), (1002, "x y", None, 1), (None, "one\tword\nmore", "c", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int"), rows


def test_mixed_texts_meet_the_targets(spark):
    docs, rows = corpus(spark)
    mixed = mixing.mixed_documents(docs, block=64).collect()
    size = defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len(WORDS.findall(text or ""))
    names = sorted(size, key=lambda x: (x is None, x or ""))
    goal = dict(zip(names, mixing.targets([size[x] for x in names], [5, 2, 1, 5], 3)))
    taken, uses = Counter(), Counter()
    for r in mixed:
        words = WORDS.findall(r.text)
        assert len(words) == r.n_words
        taken[r.source] += len(words)
        uses.update((r.doc_id, w) for w in words)
    for x in names:
        assert abs(taken[x] - goal[x]) < 1
    held = Counter((d, w) for d, text, _, _ in rows for w in WORDS.findall(text or ""))
    assert all(n <= 3 * held[k] for k, n in uses.items())
    early = Counter()
    for r in sorted(mixed, key=lambda r: r.slot):
        if r.slot < 100:
            early[r.source] += r.n_words
    for x in names[:3]:
        assert abs(early[x] / early.total() - goal[x] / sum(goal.values())) < 0.08
    again = mixing.mixed_documents(docs.repartition(3), block=64).collect()
    key = lambda r: (r.slot, r.text)
    assert sorted(map(key, mixed)) == sorted(map(key, again))


def test_empty_tables(spark):
    docs, _ = corpus(spark)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.where("text is null")).count() == 0


def test_long_documents_are_read_once(spark):
    """A document of a million words has many parts, but is one row when its text is cut."""
    text = "w " * 1_000_000
    docs = spark.createDataFrame([(0, text, "a"), (1, "b c", "b")], "doc_id long, text string, source string")
    sized = mixing.stored(mixing.with_sizes(docs, "doc_id", "text", "source").drop("doc"), "test")
    mix, _ = mixing.mixture(sized, (5, 2, 1), 3, 4096)
    assert mix.count() > 244 and mixing.parts_by_document(mix).count() == 2
    got = mixing.mixed_documents(docs).where("doc_id = 0").selectExpr("sum(n_words)", "sum(length(text))").first()
    assert 0 < got[0] <= 3_000_000 and abs(got[1] - 2 * got[0]) < 1000


def test_many_sources(spark):
    docs = spark.createDataFrame([(i, "some words here", f"host{i % 3000}") for i in range(6000)], "doc_id long, text string, source string")
    taken = mixing.mixed_documents(docs, block=16).selectExpr("count(distinct source)", "sum(n_words)").first()
    assert taken[0] == 3000 and 15_000 <= taken[1] <= 18_000


def test_stored_table_columns(spark, tmp_path):
    rows = [(i, " ".join("w" * (i % 3 + 1) for _ in range(i % 40)), "abc"[i % 3]) for i in range(120)] + [(500, None, None), (501, "x\ty", None)]
    spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, target int").write.parquet(f"{tmp_path}/documents.parquet")
    size = {i: len(WORDS.findall(t or "")) for i, t, _ in rows}
    names = ["a", "b", "c", None]
    whole = {x: sum(size[i] for i, _, s in rows if s == x) for x in names}
    goal = dict(zip(names, mixing.targets([whole[x] for x in names], [5, 2, 1, 5], 3)))
    got = {r.doc_id: r for r in mixing.document_mix(spark, str(tmp_path)).collect()}
    assert {(i, r.size, r.source_size) for i, r in got.items()} == {(i, size[i], whole[s]) for i, _, s in rows}
    for x in names:
        own = [got[i] for i, _, s in rows if s == x]
        assert all(r.target == pytest.approx(goal[x]) and 0 <= r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - goal[x]) < 1
