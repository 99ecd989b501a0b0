"""Search through the approximation file against a scan of all exact vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import vector_search as vs


def test_equals_full_scan(spark):
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-60, 60, 8).tolist() for i in range(300)}
    rows |= {300 + i: [5, 5, 5, 5, 5, 5, 5, -40] for i in range(40)}
    rows |= {400: [1, 2], 401: [3, -4], 402: [0, 0], 403: [], 502: [1 << 40] * 8, 520: [-(1 << 33), 1 << 27, 3, 0, 0, 0, 0, 9]}
    odd = [(500, None), (501, [1, None]), (None, [1, 2]), (7, rows[7])]
    frame = spark.createDataFrame([*rows.items(), *odd], "id long, vector array<long>").repartition(3)
    found = {}
    for r in vs.nearest(vs.approximation_file(frame), F.col("id") % 20 == 0, 5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    for q in (i for i in rows if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        assert sorted(found[q]) == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert vs.nearest(vs.approximation_file(frame.limit(0)), F.lit(True), 5).count() == 0


def test_reads_few_exact_vectors(spark, monkeypatch):
    """Wide components, of which the cells hold the upper bits only: exact vectors are read for few pairs."""
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(1500, 8)) * 5000).astype(int)
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "id long, vector array<long>")
    read, scores = [], vs.exact_scores
    monkeypatch.setattr(vs, "exact_scores", lambda pairs, exact: read.append(pairs.count()) or scores(pairs, exact))
    got = {(r.query_id, r["rank"]): r.score for r in vs.nearest(vs.approximation_file(frame), F.col("id") % 100 == 0, 10).collect()}
    product = rows @ rows[::100].T
    for n, q in enumerate(range(0, 1500, 100)):
        assert [got[q, rank] for rank in range(1, 11)] == sorted(np.delete(product[:, n], q), reverse=True)[:10]
    assert 150 <= sum(read) < 15 * 1499 / 20


def test_bounds_hold():
    rng = np.random.default_rng(4)
    rows, shift = rng.integers(-(1 << 40), 1 << 40, (200, 5)), np.full(200, 34)
    low, high = vs.bounds((rows >> 34).astype(np.int8), shift, rows[:9] >> 20)
    exact = rows.astype(object) @ (rows[:9] >> 20).astype(object).T
    assert (low <= exact).all() and (exact <= high).all()


def test_large_and_unusable_components(spark, tmp_path):
    table = lambda name, rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    table("large", [(20, [1.0, 2.0]), (1, [3e6, 0.0]), (2, [1.0, 1.0]), (3, [float("inf"), 1.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0])])
    found = vs.embedding_neighbours(spark, f"{tmp_path}/large").collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 64 * 64 * 3_000_000), (2, 64 * 64 * 3)]
    for name, size in (("score", 1e12), ("component", 1e30)):
        table(name, [(20, [size]), (1, [size])])
        with pytest.raises(Exception, match="does not fit 64 bits"):
            vs.embedding_neighbours(spark, f"{tmp_path}/{name}").collect()
