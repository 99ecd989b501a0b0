"""Work on stored factor tables: exact top lists in blocks, and the equations of a user's factors.

A factor table has one row per id with ``features``, an array of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_IN_BLOCK = 1 << 13
ITEMS_IN_BLOCK = 1 << 17
FIRST_ITEMS, ITEMS_AT_ONCE, QUERIES_AT_ONCE = 32, 2048, 256
MANY_RATINGS = 1 << 12


def _blocks(rows: DataFrame, size: int, columns: list[str]) -> DataFrame:
    """Rows dealt by id into blocks of about ``size``, one to a task, each column as a list in the same order."""
    blocks = max(1, -(-rows.count() // size))
    dealt = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("_block"))
    listed = dealt.agg(F.collect_list(F.struct(*columns)).alias("_rows")).repartitionById(blocks, "_block")
    return listed.select(*[F.col("_rows")[c].alias(c) for c in columns])


def _near_products(vectors: np.ndarray, offers: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``vectors`` and ``offers`` whose product is not below the vector's ``least``."""
    found = []
    for first in range(0, len(vectors), QUERIES_AT_ONCE):
        part = slice(first, first + QUERIES_AT_ONCE)
        near = np.flatnonzero(~(vectors[part] @ offers.T < least[part, None]))
        found.append(near + first * len(offers))
    return np.divmod(np.concatenate(found), len(offers))


def best_items(
    vectors: np.ndarray, skip: tuple[np.ndarray, np.ndarray], item_ids: np.ndarray, offers: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of each vector's ``n`` best items (score -inf where there are fewer), and the number of products made.

    ``skip``: row numbers of ``vectors`` and the item ids they must not get. Items are
    tried from the longest vector down. A product is at most the product of both
    lengths, so a search ends when that cannot reach the n-th score any more.
    Single-precision matrix products find the few items that may reach that score;
    only theirs are then summed exactly.
    """
    size = np.sqrt((offers**2).sum(1))
    order = np.lexsort((item_ids, -size))
    item_ids, offers, size = item_ids[order], offers[order], size[order]
    by_id = np.argsort(item_ids)
    place = by_id[np.minimum(np.searchsorted(item_ids, skip[1], sorter=by_id), len(item_ids) - 1)]
    hit = item_ids[place] == skip[1]
    left_out = np.unique(skip[0][hit].astype(np.int64) * len(item_ids) + place[hit])

    own_size = np.sqrt((vectors**2).sum(1)) * (1 + 1e-9)  # room for rounding
    rough_vectors, rough_offers = vectors.astype(np.float32), offers.astype(np.float32)
    rounding = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    ids, scores = np.full((len(vectors), n), np.iinfo(item_ids.dtype).max), np.full((len(vectors), n), -np.inf)
    products = first = 0
    while first < len(item_ids):
        rows = np.flatnonzero(own_size * size[first] >= scores[:, -1])
        if not len(rows):
            break
        # As many as were tried before, so that few of them beat the n-th score.
        part = slice(first, first + min(max(first, FIRST_ITEMS), ITEMS_AT_ONCE))
        least = scores[rows, -1] - rounding * own_size[rows] * size[first]
        least = np.nextafter(least.astype(np.float32), np.float32(-np.inf))
        row, item = _near_products(rough_vectors[rows], rough_offers[part], least)
        products += len(rows) * len(item_ids[part])
        row, item = rows[row], item + first
        first = part.stop
        if len(left_out):
            pair = row * len(item_ids) + item
            wanted = left_out[np.minimum(np.searchsorted(left_out, pair), len(left_out) - 1)] != pair
            row, item = row[wanted], item[wanted]
        score = np.zeros(len(row))
        for own, other in zip(vectors[row].T, offers[item].T):
            score += own * other
        _put_best(ids, scores, row, item_ids[item], score)
    return ids, scores, products


def _put_best(ids: np.ndarray, scores: np.ndarray, row: np.ndarray, item_id: np.ndarray, score: np.ndarray) -> None:
    """Put each scored item into the list of its row if it is among the best there; equal scores by the smaller id."""
    n, rows = ids.shape[1], np.unique(row)
    row = np.concatenate([np.repeat(rows, n), row])
    item_id, score = np.concatenate([ids[rows].ravel(), item_id]), np.concatenate([scores[rows].ravel(), score])
    order = np.lexsort((item_id, -score, row))
    rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    best = order[rank < n]
    ids[rows], scores[rows] = item_id[best].reshape(-1, n), score[best].reshape(-1, n)


def top_items(queries: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """The ``n`` items with the highest dot product for every query: id, rank 1..n, item_id, score.

    ``queries`` holds id, features and ``skip``, the ids of the items that the
    query must not get; ``items`` holds id and features. Equal scores are ranked
    by the smaller item id. Blocks of queries meet blocks of items, and each pair
    of blocks passes on at most ``n`` items a query, so no product of single rows
    is ever built; short item vectors are left out where they cannot be among the best.
    Scores are summed factor by factor in a fixed order: items with equal factors tie exactly.
    """
    wanted = _blocks(queries, QUERIES_IN_BLOCK, ["id", "features", "skip"])
    offered = _blocks(items, ITEMS_IN_BLOCK, ["id", "features"]).select(F.col("id").alias("item_id"), F.col("features").alias("item_features"))
    pairs = wanted.crossJoin(offered).select(
        "id", F.flatten("features").alias("features"), F.flatten("skip").alias("skip"),
        F.transform("skip", F.size).alias("skips"), "item_id", F.flatten("item_features").alias("item_features"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = row.features.astype(np.float64).reshape(len(row.id), -1)
                offers = row.item_features.astype(np.float64).reshape(len(row.item_id), -1)
                skip = np.repeat(np.arange(len(row.id)), row.skips), row.skip
                ids, scores, _ = best_items(vectors, skip, row.item_id, offers, n)
                query, rank = np.nonzero(scores > -np.inf)
                yield pd.DataFrame({"id": row.id[query], "item_id": ids[query, rank], "score": scores[query, rank]})

    found = pairs.mapInPandas(search, "id int, item_id int, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "item_id")))
    return ranked.where(F.col("rank") <= n).select("id", "rank", "item_id", "score")


def with_rated(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``skip``, the movies a user has rated; its length is bounded by the number of movies."""
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("movie_id").alias("skip"))
    none = F.array().cast("array<int>")
    return users.join(rated, "id", "left").select("id", "features", F.coalesce("skip", none).alias("skip"))


def user_equations(ratings: DataFrame, movie_factors: DataFrame, rank: int) -> DataFrame:
    """The sums that determine every user's factors: user_id, n_ratings, ``gram`` (V'V, upper half by rows) and ``right`` (V'r).

    V holds the factors of the rated movies, a row for each rating. The sums are much
    longer than a rating with its factors, so ratings travel to their user's task and
    are summed there, however many tasks read them. Accounts with over ``MANY_RATINGS``
    are summed inside every reading task first: they send one row a task.
    """
    rated = ratings.join(movie_factors.select(F.col("id").alias("movie_id"), "features"), "movie_id").select("user_id", "rating", "features")
    busy = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_RATINGS).select("user_id")
    at = lambda i: F.get("features", F.lit(i)).cast("double")
    gram = {f"g{i}_{j}": F.sum(at(i) * at(j)) for i in range(rank) for j in range(i, rank)}
    right = {f"r{i}": F.sum(at(i) * F.col("rating")) for i in range(rank)}
    totals = [F.count(F.lit(1)).alias("n_ratings"), *[total.alias(name) for name, total in (gram | right).items()]]
    few = rated.join(busy, "user_id", "left_anti").repartition("user_id").groupBy("user_id").agg(*totals)
    many = rated.join(busy, "user_id", "left_semi").groupBy("user_id").agg(*totals)
    return few.unionByName(many).select("user_id", "n_ratings", F.array(*gram).alias("gram"), F.array(*right).alias("right"))


def _systems(gram: pd.Series, right: pd.Series, n: pd.Series, reg_param: float) -> tuple[np.ndarray, np.ndarray]:
    """Left and right sides of the regularised equations, stacked over the rows."""
    b = np.stack(right.to_list())
    rank = b.shape[1]
    upper = np.zeros((len(b), rank, rank))
    upper[:, *np.triu_indices(rank)] = np.stack(gram.to_list())
    a = upper + np.triu(upper, 1).transpose(0, 2, 1)
    return a + reg_param * n.to_numpy(dtype=np.float64)[:, None, None] * np.eye(rank), b


def solved_factors(reg_param: float) -> Column:
    """A user's factors from the columns of :func:`user_equations`, the regulariser scaled by the number of ratings."""

    def solve(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for gram, right, n in batches:
            if len(n):
                a, b = _systems(gram, right, n, reg_param)
                yield pd.Series(list(np.linalg.solve(a, b[:, :, None])[:, :, 0]))

    return F.pandas_udf(solve, "array<double>")("gram", "right", "n_ratings")


def equation_residual(reg_param: float) -> Column:
    """How far ``features`` are from solving a user's equations, relative to the right side; null if that is zero."""

    def measure(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for gram, right, n, features in batches:
            if len(n):
                a, b = _systems(gram, right, n, reg_param)
                gap = np.linalg.norm((a @ np.stack(features.to_list())[:, :, None])[:, :, 0] - b, axis=1)
                size = np.linalg.norm(b, axis=1)
                yield pd.Series([g / s if s else None for g, s in zip(gap, size)], dtype="float64")

    return F.pandas_udf(measure, "double")("gram", "right", "n_ratings", F.col("features").cast("array<double>"))


def length(vector: Column) -> Column:
    """Euclidean length of an array of numbers."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
