"""Removal of long repeats against a plain scan of all strings."""

import hashlib
import random

import numpy as np
import pandas as pd

from loomkit.llm import long_repeats as lr


def plain_cut(rows):
    """rows: (id, text) without repeated ids. What is left of each text, and its number of removed runs."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - lr.LENGTH + 1):
            if (part := data[i : i + lr.LENGTH]) in seen:
                gone[i : i + lr.LENGTH] = True
            seen.add(part)
        runs = int((gone[1:] > gone[:-1]).sum()) + int(gone[0])
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def corpus():
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    passages = [prose(rng.randint(18, 60)) for _ in range(6)]
    rows = []
    for i in range(160):
        parts = [prose(rng.randint(0, 30)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            at = rng.randint(0, 40)
            parts.insert(rng.randint(0, 3), p[at:] if rng.random() < 0.5 else p[: len(p) - at])
        rows.append((i, "".join(parts)))
    rows += [(200, rows[3][1]), (201, rows[3][1] + "!"), (202, "a" * 700), (203, "b" + "a" * 300), (204, "the end " * 90), (205, "xthe end " * 30 + "the end " * 40)]
    rows += [(206, None), (207, ""), (208, "x" * 99), (209, "x" * 100), (210, "x" * 101), (211, passages[0]), (212, passages[0][:100])]
    return rows


def test_equals_plain_scan(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc.doc_id: (bytes(r.kept), r.n_spans) for r in lr.without_repeats(docs).collect()}
    assert found == plain_cut(rows)


def test_passage_with_different_text_around_it_in_most_documents(spark):
    """More different surroundings than one text holds, at both edges of the passage and inside it."""
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh ", k=170))
    own = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(0, 90)))
    rows = [(i, own() + passage[: rng.choice([120, 150, 170])] + own()) for i in range(lr.CROWDED * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc.doc_id: (bytes(r.kept), r.n_spans) for r in lr.without_repeats(docs).collect()}
    assert found == plain_cut(rows)


def test_small_batches_and_parts(monkeypatch):
    """The same steps with limits so small that every text, anchor and group is split."""
    monkeypatch.setattr(lr, "PART", 300)
    monkeypatch.setattr(lr, "TEXT_AT_ONCE", 2000)
    monkeypatch.setattr(lr, "STRETCHES_AT_ONCE", 50)
    monkeypatch.setattr(lr, "CROWDED", 4)
    rows = corpus()
    data = {doc: (text or "").encode() for doc, text in rows}
    in_batches = lambda f: [f.iloc[i : i + 7] for i in range(0, len(f), 7)]
    texts = pd.DataFrame({"doc": list(data), "variant": 0, "data": list(data.values())})
    found = pd.concat(lr.find_stretches(in_batches(texts))).sort_values(["anchor", "content", "doc", "place"])
    compared = pd.concat(lr.compare_stretches(in_batches(found)))
    edges = compared[compared.anchor != 0].reset_index(drop=True)
    assert edges.crowded.any() and not edges.crowded.all()
    assert edges[~edges.crowded].anchor.value_counts().between(2, 4).all()
    first, count = edges.place // 2**lr.COUNT_BITS, edges.place % 2**lr.COUNT_BITS
    edges["data"] = [data[d][a : a + n + lr.LENGTH - 1] for d, a, n in zip(edges.doc, first, count)]
    parts = pd.concat(lr.part_crowded(in_batches(edges)))
    parts = parts.assign(text=parts.data.notna()).sort_values(["text", "anchor", "content", "doc", "place"])
    places = pd.concat([compared[compared.anchor == 0], *lr.compare_parts(in_batches(parts))]).groupby("doc").place
    places = {doc: own.to_numpy() for doc, own in places}
    left = {d: lr.cut_out(t, places.get(d, np.empty(0, dtype=np.int64))) for d, t in data.items()}
    assert {d: (kept, runs) for d, (_, runs, kept) in left.items()} == plain_cut(rows)


def test_classes_of_equal_starts():
    text = np.r_[np.frombuffer((b"xy" * 130 + b"z" * 210 + b"xy" * 80), dtype=np.uint8).astype(np.int64) + 2, 0]
    kind = lr.equal_starts(text)
    starts = {}
    for i in range(len(text) - lr.LENGTH):
        starts.setdefault(text[i : i + lr.LENGTH].tobytes(), set()).add(int(kind[i]))
    assert all(len(k) == 1 for k in starts.values())
    assert len(set.union(*starts.values())) == len(starts)


def test_odd_rows(spark):
    text = " ".join(str(i) for i in range(90))
    rows = [(5, text, 1), (5, text, 1), (5, text + "?", 2), (None, text, 3), (9, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    found = sorted((r.doc.place, r.n_removed) for r in lr.without_repeats(docs).collect())
    first = [n for place, n in found if place < 3]
    assert first[0] == first[1] and sorted([bool(first[0]), bool(first[2])]) == [False, True]
    assert found[3:] == [(3, len(text)), (4, 0)]
    assert lr.without_repeats(docs.limit(0)).count() == 0


def test_stored_table_columns(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, n_removed int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in lr.document_remainders(spark, str(tmp_path)).collect()}
    for i, (kept, runs) in plain_cut(rows).items():
        n = len((dict(rows)[i] or "").encode())
        assert got[i] == (n, n - len(kept), runs, hashlib.sha256(kept).hexdigest())
