"""Near-duplicate documents by SimHash fingerprints.

A text's words, with A-Z in lower case, give overlapping shingles; every bit of
the 64-bit fingerprint is set if it is set in over half of the shingles'
hashes. Two fingerprints are linked if they differ in at most ``radius`` bits,
and documents that links connect form one group.

Only distinct fingerprints are compared. The 64 bits are cut into radius + 2
parts; two fingerprints within the radius agree in at least two of them, so
each fingerprint goes to one bucket for every pair of parts and no link is
missed. A bucket is stored bit-sliced: 64 fingerprints become 64 words, of
which word k holds everyone's bit k. One exclusive-or per bit then updates 64
distances at once, kept in carry-save counters, and a block is abandoned when
all its distances exceed the radius. Fingerprints already reached are not
compared again, so a bucket of near copies costs about one pass and yields one
edge per member, never all pairs.

Defined results for unusual input: a null text or one without words has
fingerprint zero and is linked like any other; a text of fewer words than a
shingle is one shingle. Repeated rows share a group. Rows whose id is null
count towards their group but never name it.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.components import connected
from loomkit.llm.storage import bound_text_batches, stored
from loomkit.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18
BUCKET_ROWS = 1 << 20


def fingerprint(text: str | None, width: int) -> int:
    """The fingerprint as an unsigned integer."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    edge = np.cumsum([0] + [len(w) + 1 for w in words])
    n = max(1, len(words) - width + 1)
    start, end = edge[:n].tolist(), (edge[min(width, len(words)) :] - 1).tolist()
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        own = slice(i, i + HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(start[own], end[own])], dtype=np.uint64)
        for first in range(0, len(hashes), 255):
            bits = np.unpackbits(hashes[first : first + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, width: int) -> Column:
    """The fingerprint as a long whose 64 bits are the fingerprint's."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    bound_text_batches()
    return F.pandas_udf(compute, "long")(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes[w, k]`` holds bit k of the values 64w to 64w + 63, one in each of its bits."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]


def within(query: np.ndarray, planes: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For query i, a word that marks which of the 64 values of ``block[i]`` differ in at most ``radius`` bits.

    Distances are counted from the radius downwards in binary counters that
    are themselves bit-sliced; ``over`` marks those that ran past it.
    """
    size = radius.bit_length() + 1
    spare = (1 << size) - 1 - radius
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.zeros(len(query), dtype=np.uint64)
    live = np.arange(len(query))
    counter = [np.full(len(query), every if spare >> k & 1 else 0, dtype=np.uint64) for k in range(size)]
    over = np.zeros(len(query), dtype=np.uint64)
    for k in range(64):
        carry = planes[block, k] ^ (np.uint64(0) - (query >> np.uint64(k) & np.uint64(1)))
        for i in range(size):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        over |= carry
        if k % 8 == 7:
            stay = np.flatnonzero(over != every)
            if len(stay) < 0.8 * len(over):
                live, query, block, over = live[stay], query[stay], block[stay], over[stay]
                counter = [c[stay] for c in counter]
    out[live] = ~over
    return out


def lanes(words: np.ndarray) -> np.ndarray:
    """Positions of the set bits, counted through all words."""
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def bucket_groups(bucket: np.ndarray, value: np.ndarray, radius: int) -> np.ndarray:
    """For each value its group's first value; groups are what links within a bucket connect.

    ``bucket`` is sorted and the values of a bucket are distinct. In every
    turn, each bucket compares the values reached last with all not reached
    yet, or starts a new group if there are none to compare.
    """
    runs = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    length = np.diff(np.r_[runs, len(bucket)])
    n_words = -(-length // 64)
    first_word = np.cumsum(n_words) - n_words
    run_of = np.repeat(np.arange(len(runs)), length)
    lane = 64 * first_word[run_of] + np.arange(len(bucket)) - runs[run_of]
    laid = np.zeros(64 * int(n_words.sum()), dtype=np.uint64)
    laid[lane] = value
    open_ = np.zeros(len(laid), dtype=np.uint8)
    open_[lane] = 1
    todo = np.packbits(open_, bitorder="little").view(np.uint64).copy()
    planes, run_of_word = bit_planes(laid), np.repeat(np.arange(len(runs)), n_words)
    group = np.zeros(len(laid), dtype=np.uint64)
    seed = np.zeros(len(runs), dtype=np.uint64)
    front = np.empty(0, dtype=np.int64)
    while True:
        active = np.flatnonzero(todo)
        if not len(active):
            return group[lane]
        idle = np.ones(len(runs), dtype=bool)
        idle[run_of_word[front // 64]] = False
        word = active[np.r_[True, run_of_word[active[1:]] != run_of_word[active[:-1]]]]
        word = word[idle[run_of_word[word]]]
        lowest = todo[word] & (~todo[word] + np.uint64(1))
        todo[word] ^= lowest
        new = 64 * word + np.log2(lowest.astype(np.float64)).astype(np.int64)
        seed[run_of_word[word]] = group[new] = laid[new]
        front = np.sort(np.r_[front, new])

        active = np.flatnonzero(todo)
        own = run_of_word[active]
        low = np.searchsorted(own, run_of_word[front // 64])
        many = np.searchsorted(own, run_of_word[front // 64], side="right") - low
        reached = np.zeros(len(todo), dtype=np.uint64)
        edge = np.r_[0, np.cumsum(many)]
        begin = 0
        while begin < len(front):
            end = max(begin + 1, int(np.searchsorted(edge, edge[begin] + PAIRS_AT_ONCE, side="right")) - 1)
            count = many[begin:end]
            at = np.repeat(low[begin:end] - (edge[begin:end] - edge[begin]), count) + np.arange(int(count.sum()))
            block = active[at]
            still = todo[block] & ~reached[block]
            block, query = block[still != 0], np.repeat(laid[front[begin:end]], count)[still != 0]
            np.bitwise_or.at(reached, block, within(query, planes, block, radius) & todo[block])
            begin = end
        todo ^= reached
        front = lanes(reached)
        group[front] = seed[run_of_word[front // 64]]


def link_buckets(radius: int):
    """Edges within buckets, from rows sorted by bucket; a bucket that spans batches is kept until it ends."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def edges(rows: pd.DataFrame) -> pd.DataFrame:
            same = rows["bucket"].to_numpy()
            shared = np.r_[False, same[1:] == same[:-1]]
            shared |= np.r_[shared[1:], False]
            bucket, value = same[shared], rows["fp"].to_numpy()[shared].view(np.uint64)
            if not len(bucket):
                return pd.DataFrame({"a": [], "b": []}, dtype="int64")
            group = bucket_groups(bucket, value, radius)
            return pd.DataFrame({"a": value[group != value].view(np.int64), "b": group[group != value].view(np.int64)})

        for batch in batches:
            held.append(batch)
            if batch["bucket"].iat[0] != batch["bucket"].iat[-1] and sum(map(len, held)) > BUCKET_ROWS:
                rows = pd.concat(held)
                last = np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iat[-1])
                yield edges(rows.iloc[:last])
                held = [rows.iloc[last:]]
        if held:
            yield edges(pd.concat(held))

    return link


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect the distinct values of column ``fp`` exactly as all links within the radius do."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(cuts)]
    signed = [(a | b) - ((a | b) >> 63 << 64) for a, b in itertools.combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    rows = fingerprints.select("fp").distinct().select("fp", F.explode(keys).alias("bucket"))
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", "fp")
    return dealt.mapInPandas(link_buckets(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str, text: str, width: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every row: doc_id, fp (the 64 bits as a long), component_id.

    ``component_id`` is the smallest document id in the group.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(F.col(text), width).alias("fp"))
    prints = stored(prints, "fingerprints")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected(linked_fingerprints(prints, radius)).select(F.col("a").alias("fp"), F.col("b").alias("root"))
    member = least.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = member.groupBy("root").agg(F.min("least").alias("component_id"))
    group = member.join(named, "root").select("fp", "component_id")
    return prints.join(group, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document: doc_id, fingerprint in hexadecimal, component_id."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
