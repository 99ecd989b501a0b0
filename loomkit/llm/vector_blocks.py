"""Compare a set of query vectors with all stored vectors, block by block.

Vectors travel packed, a few thousand to a row. Every block of queries meets every
block of candidates exactly once, in one cell of a grid; a cell holds one block of
queries and a bounded number of candidate blocks, so tasks stay the same size
however many vectors there are, and a hot label or source is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATES_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 512
BLOCKS_IN_CELL = 8


def blocks_of(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows in blocks of one vector length, sorted by id."""
    held: dict[int, list[pd.DataFrame]] = {}
    for batch in batches:
        for size, own in batch.groupby(batch["vector"].str.len()):
            held.setdefault(int(size), []).append(own)
            if sum(map(len, held[int(size)])) >= rows:
                whole = pd.concat(held.pop(int(size)), ignore_index=True)
                yield from ((int(size), whole.iloc[i : i + rows].sort_values("id")) for i in range(0, len(whole), rows))
    for size, parts in held.items():
        yield size, pd.concat(parts, ignore_index=True).sort_values("id")


def whole_vectors(rows: pd.DataFrame, size: int) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *rows["vector"]]).astype(np.int64).reshape(len(rows), size)


def numbered(blocks: DataFrame, per_cell: int) -> tuple[DataFrame, int]:
    """Deal the blocks of a stored table to as many lines of the grid as it takes."""
    lines = -(-blocks.count() // per_cell) or 1
    return blocks.withColumn("line", F.pmod(F.xxhash64("ids"), F.lit(lines))), lines


def block_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each row of ``queries`` beside each row of ``candidates``, as structs ``query`` and ``block``.

    Both are stored tables of blocks with a binary column ``ids``. Pairs of the same
    query block mostly follow each other.
    """
    queries, rows = numbered(queries, 1)
    candidates, columns = numbered(candidates, BLOCKS_IN_CELL)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = queries.select("line", every(columns).alias("column"), F.struct(*queries.drop("line").columns).alias("query"))
    right = candidates.select(every(rows).alias("line"), F.col("line").alias("column"), F.struct(*candidates.drop("line").columns).alias("block"))
    dealt = [side.repartition(rows * columns, "line", "column") for side in (left, right)]
    return dealt[0].hint("merge").join(dealt[1], ["line", "column"]).select("query", "block")
