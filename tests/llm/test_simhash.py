"""Bit-sliced comparison and grouping against a plain all-pairs version."""

import random

import numpy as np

from loomkit.llm import simhash


def plain_print(text, width=4):
    import xxhash

    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}
    ).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=4):
    """rows: (id, fingerprint). Smallest id reachable from each row."""
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if least[j] < least[i] and (a ^ b).bit_count() <= radius:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_matches_plain_version():
    texts = [None, "", " \t\n", "One", "one two three", "A b C d", "É é ß  x\x0by", "the same line " * 400]
    texts += [" ".join(random.Random(i).choices("abcdefg", k=300)) for i in range(5)]
    assert [simhash.fingerprint(t, 4) for t in texts] == [plain_print(t) for t in texts]


def test_within_counts_every_distance():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 64, dtype=np.uint64)
    query = values.copy()
    for i in range(64):
        for k in rng.choice(64, i % 9, replace=False):
            query[i] ^= np.uint64(1) << np.uint64(k)
    planes = simhash.bit_planes(values)
    for radius in (0, 3, 4, 7):
        marks = simhash.within(query, planes, np.zeros(64, dtype=np.int64), radius)
        for i in range(64):
            expected = sum(1 << j for j in range(64) if (int(query[i]) ^ int(values[j])).bit_count() <= radius)
            assert int(marks[i]) == expected


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        base = rng.choice(prints)
        for k in rng.sample(range(64), rng.randint(0, 5)):
            base ^= 1 << k
        prints.append(base)
    rows = list(enumerate(prints))
    signed = [(v - (v >> 63 << 64),) for v in prints]
    edges = simhash.linked_fingerprints(spark.createDataFrame(signed, "fp long"), 4).collect()
    assert len(edges) <= 15 * len(set(prints))
    unsigned = lambda v: v % 2**64
    parent = {v: v for v in prints}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        parent[find(unsigned(a))] = find(unsigned(b))
    expected = plain_groups(rows)
    for i, v in rows:
        for j, w in rows:
            assert (expected[i] == expected[j]) == (find(v) == find(w))


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text + " more"), (3, text + " more"), (9, None), (8, ""), (None, text), (1, "quite another text here")]
    rows += [(100 + i, "repeated copy of one short text") for i in range(50)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    found = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.component_id) for r in found if (r.doc_id or 0) < 100) == [
        (0, 3), (1, 1), (3, 3), (3, 3), (7, 3), (8, 8), (9, 8)]
    assert {r.component_id for r in found if (r.doc_id or 0) >= 100} == {100}
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


def test_stored_table_columns(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [texts[5] + " z", texts[5], None, "", "One two"] + [" ".join(["same", "words"] * 40)] * 3
    spark.createDataFrame([(i + 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fp int").write.parquet(f"{tmp_path}/documents.parquet")
    prints = [(i + 10, plain_print(t)) for i, t in enumerate(texts)]
    groups = plain_groups(prints)
    got = {tuple(r) for r in simhash.document_groups(spark, str(tmp_path)).collect()}
    assert got == {(i, f"{p:016x}", groups[i]) for i, p in prints}
