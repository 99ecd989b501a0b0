"""Links between items: groups of items that share keys, and how many users two items have in common."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Users and items of one dense block: 16 MB each side.
USERS_AT_ONCE, ITEMS_AT_ONCE = 4096, 1024


def smallest_linked(members: DataFrame, item: str, key: str, root: str) -> DataFrame:
    """Map every item to ``group_id``, the smallest item that it reaches over shared keys in any number of steps.

    Every item takes over the smallest group of its keys' items, and then that group's
    own group, so long chains shorten quickly. Each turn is written below the folder
    ``root``. Groups only ever get smaller, so an unchanged sum ends the search.
    """
    spark = members.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(root, name))
        return spark.read.schema(df.schema).parquet(os.path.join(root, name))

    total = lambda groups: groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
    members = stored(members.select(item, key).distinct(), "members")
    groups, before, turn = members.select(item, F.col(item).alias("group_id")).distinct(), None, 0
    while before != (now := total(groups)):
        of_key = members.join(groups, item).groupBy(key).agg(F.min("group_id").alias("group_id"))
        near = members.join(of_key, key).groupBy(item).agg(F.min("group_id").alias("near"))
        further = groups.select(F.col(item).alias("near"), "group_id")
        groups = stored(near.join(further, "near").select(item, F.least("near", "group_id").alias("group_id")), f"turn{turn}")
        before, turn = now, turn + 1
    return groups


def _common_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows with a user's ``items``: pairs of items a < b with their number of common users in a block of users."""
    for batch in batches:
        for start in range(0, len(batch), USERS_AT_ONCE):
            lists = batch["items"].iloc[start : start + USERS_AT_ONCE]
            user = np.repeat(np.arange(len(lists)), lists.str.len())
            items, place = np.unique(np.concatenate(lists.to_list()), return_inverse=True)

            def block(first: int) -> np.ndarray:
                inside = (place >= first) & (place < first + ITEMS_AT_ONCE)
                out = np.zeros((len(lists), min(ITEMS_AT_ONCE, len(items) - first)), dtype=np.float32)
                out[user[inside], place[inside] - first] = 1
                return out

            for a in range(0, len(items), ITEMS_AT_ONCE):
                left = block(a)
                for b in range(a, len(items), ITEMS_AT_ONCE):
                    both = left.T @ block(b)
                    if a == b:
                        both = np.triu(both, 1)
                    i, j = np.nonzero(both)
                    yield pd.DataFrame({"a": items[a + i], "b": items[b + j], "n": both[i, j].astype(np.int64)})


def items_in_common(chosen: DataFrame, user: str, item: str, per_users: int = 1000) -> DataFrame:
    """Pairs of items that at least one in ``per_users`` users chose both of: a, b, n_both, n_a, n_b, lift.

    ``chosen`` has one row per user and item. Lift compares n_both with what chance would
    give, and excludes no pair. Items that too few users chose can't be in a pair and go
    first, so a user's list is bounded by the frequent items. Common users are counted in
    blocks of users by matrix products; what is shuffled are counts, not a user's pairs.
    """
    n_users = chosen.select(user).distinct().count()
    often = lambda n: F.col(n) * per_users >= n_users
    counts = chosen.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(often("n"))
    lists = chosen.join(counts, item).groupBy(user).agg(F.collect_list(item).alias("items")).where(F.size("items") > 1)
    kind = chosen.schema[item].dataType.simpleString()
    pairs = lists.select("items").mapInPandas(_common_users, f"a {kind}, b {kind}, n long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("n_both")).where(often("n_both"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col(item).alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("n_both") * F.lit(float(n_users)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("a", "b", "n_both", "n_a", "n_b", lift.alias("lift"))
