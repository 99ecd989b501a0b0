"""Connected components of a graph stored as rows of edges.

Edges are contracted towards the smallest id by alternating star operations:
every node points its larger neighbours, then its smaller ones, at the
smallest id it knows of. Each round is a few joins and aggregations over the
edge table, written to the shared folder, and the number of rounds grows with
the logarithm of the graph's size. No component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` but the smallest of its component to that smallest: columns a, b.

    Ids are longs. Loops and repeated edges change nothing; without edges the
    result is empty.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, before = stored(pairs, "component_edges"), None
    while before != (now := _state(pairs)):
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select("b", "root").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = stored(small.union(least).distinct(), "component_edges")
    return pairs
