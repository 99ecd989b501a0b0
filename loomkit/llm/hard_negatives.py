"""Hard negatives for training embedding models: near vectors with another label.

For every anchor, the best vectors of its own label are positives. A negative of a
positive has another label and scores close below it: similar enough to teach
something, far enough to be a true negative.

Scores are exact inner products, found by look-ups instead of multiplications.
Candidates are stored as bit planes: one byte holds the same bit of eight
dimensions. For each eight dimensions of an anchor a table lists the sums of all 256
subsets of its components. A candidate's byte picks its subset's sum; the sums of a
plane are added, and the planes are added up with a shift by one bit from each to the
next. One pass of look-ups scores a candidate for hundreds of anchors at once.

Defined results for unusual input: rows whose id, label or vector is null, or whose
vector is empty or holds a null, take no part; a repeated id counts once, with its largest vector;
vectors of different lengths are not compared; ties go to the smaller id; an anchor
without positives, or a positive without fitting negatives, has no rows. Components
so large that a score might not fit 64 bits end the search with an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.storage import stored
from loomkit.llm.vector_blocks import CANDIDATES_IN_BLOCK, QUERIES_IN_BLOCK, block_pairs, blocks_of, whole_vectors

GROUP = 8
PLANES = "size int, ids binary, labels binary, largest long, planes binary"
ANCHORS = "size int, ids binary, labels binary, vectors binary, owner binary, tags binary, low binary, high binary"
LEAST, MOST = -(1 << 62), 1 << 62


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``planes[k, g, i]``: bit k, as in two's complement, of dimensions 8g to 8g + 7 of vector i, in one byte."""
    n_bits = int(np.max(vectors ^ (vectors >> 63), initial=0)).bit_length() + 1
    padded = np.zeros((len(vectors), -(-vectors.shape[1] // GROUP) * GROUP), dtype=np.int64)
    padded[:, : vectors.shape[1]] = vectors
    return np.array([np.packbits((padded >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(n_bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[g, byte, a]``: the sum of those of anchor a's components 8g to 8g + 7 whose bit is set in the byte."""
    parts = np.zeros((-(-anchors.shape[1] // GROUP) * GROUP, len(anchors)), dtype=anchors.dtype)
    parts[: anchors.shape[1]] = anchors.T
    sums = np.zeros((len(parts) // GROUP, 1 << GROUP, len(anchors)), dtype=anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[bit::GROUP, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``score[a, i]``: inner product of anchor a and candidate i. The highest plane holds the sign and counts negative."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        plane = sum(np.take(table, picked, axis=0) for table, picked in zip(sums, planes[k]))
        total = total + total + (plane if k < len(planes) - 1 else -plane)
    return np.ascontiguousarray(total.T)


def best(score: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row by row the k best allowed places, the first of equal ones first, as pairs of row and place numbers."""
    left = np.where(allowed, score, np.iinfo(score.dtype).min)
    rows = np.arange(len(score))
    for _ in range(min(k, score.shape[1])):
        place = left[rows].argmax(1)
        some = left[rows, place] > np.iinfo(score.dtype).min
        rows, place = rows[some], place[some]
        yield rows, place
        left[rows, place] = np.iinfo(score.dtype).min


def pack_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for size, rows in blocks_of(batches, CANDIDATES_IN_BLOCK):
        vectors = whole_vectors(rows, size)
        planes, largest = bit_planes(vectors), int(np.abs(vectors).max(initial=0))
        yield pd.DataFrame([(size, rows["id"].to_numpy().tobytes(), rows["label"].to_numpy().tobytes(), largest, planes.tobytes())])


def pack_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors with what is wanted for them: for each tag, vectors that score between low and high."""
    for size, rows in blocks_of(batches, QUERIES_IN_BLOCK):
        owner = np.repeat(np.arange(len(rows)), rows["wanted"].str.len())
        tags, low, high = (np.array([w[i] for all_ in rows["wanted"] for w in all_], dtype=np.int64) for i in ("tag", "low", "high"))
        vectors = whole_vectors(rows, size)
        yield pd.DataFrame([(size, *(x.tobytes() for x in (rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, owner, tags, low, high)))])


def best_in_blocks(same_label: bool, k: int):
    """From pairs of blocks, the k best candidates for each anchor and tag: anchor_id, tag, id, score."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, current = None, b""
        for batch in batches:
            for a, b in zip(batch["query"], batch["block"]):
                if a["size"] != b["size"]:
                    continue
                if a["ids"] != current:
                    current = a["ids"]
                    anchors = {x: np.frombuffer(a[x], np.int64) for x in ("ids", "labels", "vectors", "owner", "tags", "low", "high")}
                    vectors = anchors["vectors"].reshape(-1, a["size"])
                    reach = int(np.abs(vectors.astype(np.float64)).sum(1).max(initial=0))
                    kept: dict[type, np.ndarray] = {}
                ids, labels = np.frombuffer(b["ids"], np.int64), np.frombuffer(b["labels"], np.int64)
                planes = np.frombuffer(b["planes"], np.uint8).reshape(-1, -(-a["size"] // GROUP), len(ids))
                bound = reach << len(planes)
                if bound >= MOST:
                    raise OverflowError("The inner product of two vectors might not fit 64 bits; scale the vectors down.")
                kind = np.int32 if bound < 1 << 31 else np.int64
                if kind not in kept:
                    kept[kind] = subset_sums(vectors.astype(kind))
                score = scores(kept[kind], planes)
                fits = (anchors["labels"][:, None] == labels) == same_label
                fits &= anchors["ids"][:, None] != ids
                edge = np.flatnonzero(np.r_[True, anchors["owner"][1:] != anchors["owner"][:-1]][: len(anchors["owner"])])
                turn = np.arange(len(anchors["owner"])) - np.repeat(edge, np.diff(np.r_[edge, len(anchors["owner"])]))
                for t in range(int(turn.max(initial=-1)) + 1):  # every anchor's t-th wish
                    wish = np.flatnonzero(turn == t)
                    own = anchors["owner"][wish]
                    value = score[own]
                    allowed = fits[own] & (value >= anchors["low"][wish, None]) & (value <= anchors["high"][wish, None])
                    for row, place in best(value, allowed, k):
                        yield pd.DataFrame({
                            "anchor_id": anchors["ids"][own[row]], "tag": anchors["tags"][wish[row]],
                            "id": ids[place], "score": value[row, place].astype(np.int64),
                        })

    return search


def best_matches(anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best candidates for every anchor and tag: anchor_id, tag, rank, id, score.

    ``anchors``: id, label, vector and wanted (an array of tag, low, high); ``candidates``: blocks of bit planes.
    """
    blocks = stored(anchors.mapInPandas(pack_anchors, ANCHORS), "anchor_blocks")
    found = block_pairs(blocks, candidates).mapInPandas(best_in_blocks(same_label, k), "anchor_id long, tag long, id long, score long")
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
) -> DataFrame:
    """Negatives for the best positives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors``: id, label (whole numbers) and vector (array of whole numbers). A
    negative scores between the two percentages of the positive's score, both included.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    one_each = vectors.where(usable).groupBy("id").agg(F.max(F.struct("vector", "label")).alias("kept"))
    table = stored(one_each.select("id", F.col("kept.label").cast("long").alias("label"), "kept.vector"), "labelled_vectors")
    candidates = stored(table.mapInPandas(pack_candidates, PLANES), "candidate_blocks")
    anchors = table.where(is_anchor)

    wish = lambda tag, low, high: F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    any_score = anchors.withColumn("wanted", F.array(wish(F.lit(0), F.lit(LEAST), F.lit(MOST))))
    near = stored(best_matches(any_score, candidates, True, positives), "positives")

    lowest = F.ceil(F.col("score") * F.lit(low_percent).cast("decimal(10,0)") / 100)
    highest = F.floor(F.col("score") * F.lit(high_percent).cast("decimal(10,0)") / 100)
    bands = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(wish(F.col("id"), lowest, highest)).alias("wanted"))
    found = best_matches(anchors.join(bands, "id"), candidates, False, negatives)
    found = found.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for those that are null or not finite."""
    too_large = F.raise_error(F.lit("A component does not fit 64 bits; scale the vectors down.")).cast("long")

    def scaled(x: Column) -> Column:
        value = x.cast("double") * scale
        return F.when(F.abs(value) < 2.0**62, F.floor(value)).when(F.abs(x.cast("double")) < float("inf"), too_large)

    return F.transform(vector, scaled)


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings(vec_id, label, embedding)``, components in steps of 1/256."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(vectors, F.col("id") % 50 == 0)
