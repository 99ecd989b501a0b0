"""Exact nearest vectors by inner product, with a vector-approximation file.

The file holds two tables: for every vector one byte a component, the number of the
cell the component lies in, and apart from them the exact whole numbers. A search
has two phases.

1. Blocks of queries meet blocks of cells. A vector's cells bound its score for a query
   from both sides. The k-th highest lower bound is a score that k vectors surely reach,
   so only vectors whose upper bound reaches it stay candidates.
2. Exact vectors are read for candidates only, the highest upper bounds first: after k
   of them, the k-th best score found rules out every candidate whose upper bound is
   below it; the others are read as well, and the result is certain.

Queries stay on Spark like all other vectors; none pass through its driver.

Defined results for unusual input: vectors that are null or hold a null, an
infinite or a not-a-number component take no part; a component that does not fit 64
bits ends the search with an error, as does such a score of a candidate; a query is
compared with vectors of its own length; a repeated id counts once, with its largest
vector. Ties go to the smaller id. With fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.storage import stored
from loomkit.llm.vector_blocks import CANDIDATES_IN_BLOCK, QUERIES_IN_BLOCK, block_pairs, blocks_of, whole_vectors
from loomkit.sources.tables import read_table

CELL_BITS = 7


def approximation_file(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From rows id, vector (array of integers): blocks of cells, and the exact vectors by id, both stored."""
    usable = F.forall("vector", lambda x: x.isNotNull())
    kept = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable).groupBy("id").agg(F.max("vector").alias("vector"))
    exact = stored(kept, "exact_vectors")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, rows in blocks_of(batches, CANDIDATES_IN_BLOCK):
            whole = whole_vectors(rows, size)
            largest = np.max(whole ^ (whole >> 63), axis=1, initial=0)
            shift = np.array([max(0, int(x).bit_length() - CELL_BITS) for x in largest], dtype=np.int64)
            cells = (whole >> shift[:, None]).astype(np.int8)
            yield pd.DataFrame([(size, rows["id"].to_numpy().tobytes(), shift.tobytes(), cells.tobytes())])

    return stored(exact.mapInPandas(pack, "size int, ids binary, shift binary, cells binary"), "vector_cells"), exact


def bounds(cells: np.ndarray, shift: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every vector's score (rows) for every query (columns)."""
    step = np.exp2(shift.astype(np.float64))[:, None]
    parts = queries.astype(np.float64).T
    least = (cells * step) @ parts
    rounding = 2.0**CELL_BITS * step * (len(parts) + 8) * 2.0**-51 * np.abs(parts).sum(0)
    return least + (step - 1) * np.minimum(parts, 0).sum(0) - rounding, least + (step - 1) * np.maximum(parts, 0).sum(0) + rounding


def near_cells(k: int):
    """From pairs of blocks, the candidates that no k others of the task surely beat: query_id, id, low, high."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reached = b"", np.empty(0)
        for batch in batches:
            for a, b in zip(batch["query"], batch["block"]):
                if a["size"] != b["size"]:
                    continue
                query_ids, ids = np.frombuffer(a["ids"], np.int64), np.frombuffer(b["ids"], np.int64)
                if a["ids"] != current:
                    current, reached = a["ids"], np.full(len(query_ids), -np.inf)
                cells = np.frombuffer(b["cells"], np.int8).reshape(len(ids), a["size"])
                low, high = bounds(cells, np.frombuffer(b["shift"], np.int64), np.frombuffer(a["vectors"], np.int64).reshape(len(query_ids), a["size"]))
                own = ids[:, None] == query_ids
                low[own] = high[own] = -np.inf
                if len(ids) >= k:
                    reached = np.maximum(reached, np.partition(low, len(ids) - k, axis=0)[len(ids) - k])
                row, query = np.nonzero((high >= reached) & ~own)
                yield pd.DataFrame({"query_id": query_ids[query], "id": ids[row], "low": low[row, query], "high": high[row, query]})

    return search


def products(one: np.ndarray, other: np.ndarray) -> list[int]:
    """Inner products of vectors row by row; an error if one does not fit 64 bits."""
    if (np.abs(one.astype(np.float64)) * np.abs(other.astype(np.float64))).sum(1).max(initial=0) < 2.0**62:
        return (one * other).sum(1).tolist()
    whole = [sum(a * b for a, b in zip(v, w)) for v, w in zip(one.tolist(), other.tolist())]
    if any(not -(1 << 63) <= x < 1 << 63 for x in whole):
        raise OverflowError("The inner product of two vectors does not fit 64 bits; scale the vectors down.")
    return whole


def exact_scores(pairs: DataFrame, exact: DataFrame) -> DataFrame:
    """Read both exact vectors of every pair query_id, id and add their score."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].str.len()):
                one, other = (whole_vectors(rows[["id", c]].rename(columns={c: "vector"}), int(size)) for c in ("vector", "query"))
                yield pd.DataFrame({"query_id": rows["query_id"], "id": rows["id"], "score": products(one, other)})

    queries = exact.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    both = pairs.select("query_id", "id").join(exact, "id").join(queries, "query_id")
    return both.mapInPandas(score, "query_id long, id long, score long")


def nearest(file: tuple[DataFrame, DataFrame], is_query: Column, k: int) -> DataFrame:
    """The k best vectors for every vector of the file that ``is_query`` chooses: query_id, rank, id, score."""
    cells, exact = file

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, rows in blocks_of(batches, QUERIES_IN_BLOCK):
            yield pd.DataFrame([(size, rows["id"].to_numpy().tobytes(), whole_vectors(rows, size).tobytes())])

    queries = stored(exact.where(is_query).mapInPandas(pack, "size int, ids binary, vectors binary"), "query_blocks")
    found = stored(block_pairs(queries, cells).mapInPandas(near_cells(k), "query_id long, id long, low double, high double"), "near_cells")

    place = lambda *order: F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    surely = found.withColumn("place", place(F.desc("low"))).where(F.col("place") == k).select("query_id", F.col("low").alias("reached"))
    left = found.join(surely, "query_id", "left").where("reached is null or high >= reached")
    candidates = stored(left.select("query_id", "id", "high", place(F.desc("high"), "id").alias("place")), "candidates")

    first = stored(exact_scores(candidates.where(F.col("place") <= k), exact), "first_scores")
    beaten = first.groupBy("query_id").agg(F.min("score").alias("worst"))
    # More than 2**53, a score rounds as a double; the bounds leave room for that.
    more = candidates.where(F.col("place") > k).join(beaten, "query_id").where(F.col("high") >= F.col("worst").cast("double"))
    ranked = first.unionByName(exact_scores(more, exact)).withColumn("rank", place(F.desc("score"), "id"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth stored embedding: query_id, rank, vec_id, score.

    Components are scaled by 64 and rounded down, so scores are whole numbers.
    """
    too_large = F.raise_error(F.lit("A component of an embedding does not fit 64 bits; scale the embeddings down.")).cast("long")
    size = lambda x: F.abs(x.cast("double"))
    scaled = F.transform("embedding", lambda x: F.when(size(x) < 2.0**57, F.floor(x.cast("double") * 64)).when(size(x) < float("inf"), too_large))
    file = approximation_file(read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled.alias("vector")))
    return nearest(file, F.col("id") % 20 == 0, 20).withColumnRenamed("id", "vec_id")
