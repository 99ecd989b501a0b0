"""Groups of movie ids by title, and movies liked together, against plain counts."""

from __future__ import annotations

import itertools
import os
import random
import re

import pytest

from helpers import duckdb_rows, rows_of
from loomkit.operators import links
from loomkit.plans import catalogue_jobs, rating_jobs


def plain_groups(pairs):
    """Smallest linked item of every item, by relabelling until nothing changes."""
    group = {item: item for item, _ in pairs}
    while True:
        least = {}
        for item, key in pairs:
            least[key] = min(least.get(key, group[item]), group[item])
        new = {item: min(least[key] for own, key in pairs if own == item) for item in group}
        if new == group:
            return group
        group = new


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_movie_groups(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    titles = {(r["movie_id"], re.sub(r"\s+", " ", r["title"].lower()).strip()) for r in rating_jobs.movies_table(spark, base).collect()}
    group = plain_groups([t for t in titles if t[1]])
    members, raters = {}, {}
    for movie, own in group.items():
        members.setdefault(own, set()).add(movie)
    for r in rating_jobs.ratings_table(spark, base).collect():
        raters.setdefault(group.get(r["movie_id"]), set()).add(r["user_id"])
    want = {(m, g, len(ids), len(raters.get(g, ()))) for g, ids in members.items() if len(ids) > 1 for m in ids}
    got = [tuple(r) for r in catalogue_jobs.duplicate_movie_groups(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_groups_follow_long_chains(spark, tmp_path):
    ids = random.Random(3).sample(range(-500, 500), 60)
    pairs = [(i, f"k{n}") for n, two in enumerate(itertools.pairwise(ids[:50])) for i in two] + [(i, f"own{i}") for i in ids[50:]]
    members = spark.createDataFrame(pairs + pairs[:5], "item int, key string")
    got = {r["item"]: r["group_id"] for r in links.smallest_linked(members, "item", "key", str(tmp_path / "a")).collect()}
    assert got == {i: min(ids[:50]) for i in ids[:50]} | {i: i for i in ids[50:]}
    assert links.smallest_linked(members.limit(0), "item", "key", str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_liked_together_equals_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = rows_of(catalogue_jobs.liked_together_movies(spark, base).collect())
    assert got == duckdb_rows(base, catalogue_jobs.LIKED_TOGETHER_SQL, ["rating_lines"]) and got


def test_pairs_over_several_blocks(spark):
    """One user chose more items than a block holds."""
    n = links.ITEMS_AT_ONCE + 40
    rows = [(1, i) for i in range(n)] + [(2, 3), (2, n - 1), (3, n - 1)]
    pairs = links.items_in_common(spark.createDataFrame(rows, "user int, item long"), "user", "item").cache()
    assert pairs.count() == n * (n - 1) // 2 and pairs.where("a >= b").count() == 0
    assert [tuple(r) for r in pairs.where("n_both > 1").collect()] == [(3, n - 1, 2, 2, 3, 1.0)]
    assert links.items_in_common(pairs.select("a", "b").limit(0), "a", "b").count() == 0
