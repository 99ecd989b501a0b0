"""Mix sources to target weights in a fixed, evenly spread order.

Each source's documents are shuffled by a hash and read as one long stream of
words, cut into blocks of equal length. The schedule's slots are golden-ratio
points in the unit interval; the part of the cumulative weights that a point
falls into names the slot's source. The slots of a source, counted in order,
take its blocks in turn and start again after the last one, until the source's
target is met to the word. Any stretch of the schedule thus holds the sources
close to their weights.

A target is a share of all words by weight, but at most ``most`` times the
words the source has; what is left over goes to the other sources by weight.

A document's blocks are cut out in one pass over its text, however many there are.

Positions in a stream and ranks of slots are running totals. They are summed
in buckets first, so that no source, however large, is sorted in one task. One
row per source reaches the driver.

Defined results for unusual input: a null source is a source of its own, the
last; texts without words have size 0 and are never taken; repeated rows are
separate documents; without any words the mixture is empty.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches, stored
from loomkit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 1327217885  # 2**31 divided by the golden ratio
BUCKET_ROWS = 8192


@dataclass
class Source:
    name: str | None
    words: int
    documents: int
    target: float


def targets(words: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its words; the excess is shared again."""
    out = [0.0] * len(words)
    free, left = [i for i, n in enumerate(words) if n], float(sum(words))
    while free:
        per_weight = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * per_weight > most * words[i]]
        for i in full or free:
            out[i] = float(most * words[i] if full else weights[i] * per_weight)
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return out


def running_start(rows: DataFrame, group: str, bucket: str, order: list, amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the group's rows before this one, by bucket and then ``order``."""
    sums = rows.groupBy(group, bucket).agg(F.sum(amount).alias("in_bucket"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, bucket, F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("before_bucket"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("start", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return inside.join(sums, [group, bucket]).withColumn("start", F.col("start") + F.col("before_bucket")).drop("before_bucket")


def source_table(sized: DataFrame, weights: tuple[float, ...], most: float) -> list[Source]:
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["words"] for r in found], list(itertools.islice(itertools.cycle(weights), len(found))), most)
    return [Source(r["source"], r["words"], r["n"], t) for r, t in zip(found, wanted)]


def source_of(edges: list[float]) -> Column:
    """Number of the source whose part of the unit interval holds the golden-ratio point of slot ``id``."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for slot in batches:
            point = slot.to_numpy() % (1 << 31) * GOLDEN % (1 << 31) / float(1 << 31)
            yield pd.Series(np.searchsorted(edges, point, side="right"))

    return F.pandas_udf(find, "int")("id")


def schedule(spark: SparkSession, sources: list[Source], block: int) -> DataFrame:
    """Slots in order: slot, s, block, words. ``words`` of the block are taken, all but for a source's last slot."""
    goal = [int(x.target) for x in sources]
    blocks = [max(1, -(-x.words // block)) for x in sources]
    need = [g // max(1, x.words) * b + -(-(g % max(1, x.words)) // block) for g, x, b in zip(goal, sources, blocks)]
    edges = np.cumsum(goal) / max(1, sum(goal))
    n_slots = sum(need)
    slots = spark.range(n_slots).select("id", source_of(edges[:-1].tolist()).alias("s"), F.floor(F.col("id") / BUCKET_ROWS).alias("bucket"), F.lit(1).alias("one"))
    ranked = running_start(slots, "s", "bucket", ["id"], "one").select(F.col("id").alias("slot"), "s", F.col("start").alias("rank"))
    reached = {r["s"]: r["count"] for r in ranked.groupBy("s").count().collect()}
    short = [(i, reached.get(i, 0), n) for i, n in enumerate(need) if reached.get(i, 0) < n]
    if short:
        rest = spark.createDataFrame(short, "s int, low long, high long")
        rest = rest.select("s", F.explode(F.sequence("low", F.col("high") - 1)).alias("rank"))
        ranked = ranked.unionByName(rest.select((F.col("rank") + n_slots).alias("slot"), "s", "rank"))
    known = spark.createDataFrame([(i, x.words, b, g) for i, (x, b, g) in enumerate(zip(sources, blocks, goal))], "s int, size long, blocks long, goal long")
    placed = ranked.join(known, "s").withColumn("block", F.col("rank") % F.col("blocks")).withColumn("turn", F.floor(F.col("rank") / F.col("blocks")))
    left = F.col("goal") - F.col("turn") * F.col("size") - F.col("block") * block
    return placed.select("slot", "s", "block", F.least(left, F.lit(block)).alias("words")).where("words > 0")


def mixture(sized: DataFrame, weights: tuple[float, ...], most: float, block: int) -> tuple[DataFrame, list[Source]]:
    """The mix as rows ``slot, row, first, words``: which words of which document stand in which slot.

    ``sized`` is a stored table of ``row`` (unique), ``source``, ``size`` and
    ``shuffle``, the hash that orders a source's documents.
    """
    spark = sized.sparkSession
    sources = source_table(sized, weights, most)
    if not sum(x.words for x in sources):
        return spark.createDataFrame([], "slot long, row long, first long, words long"), sources
    names = spark.createDataFrame([(i, x.name, -(-x.documents // BUCKET_ROWS)) for i, x in enumerate(sources)], "s int, name string, buckets long")
    rows = sized.where("size > 0").join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.select("row", "size", "shuffle", "s", F.pmod("shuffle", "buckets").alias("bucket"))
    laid = running_start(rows, "s", "bucket", ["shuffle", "row"], "size")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    parts = laid.select("row", "s", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    used = parts.join(schedule(spark, sources, block), ["s", "block"])
    low = F.greatest(F.col("start"), F.col("block") * block)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("words"))
    return used.select("slot", "row", (low - F.col("start")).alias("first"), (high - low).alias("words")).where("words > 0"), sources


def with_sizes(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """Columns row, source, size and shuffle beside those of ``docs`` in the struct ``doc``."""
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("shuffle"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
    )


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text in UTF-8 begin and end; what parts them is ASCII."""
    apart = np.r_[True, (data == 32) | (data >= 9) & (data <= 13), True]
    return np.flatnonzero(apart[:-1] & ~apart[1:]), np.flatnonzero(~apart[:-1] & apart[1:])


def cut_parts(text: Column, parts: Column) -> Column:
    """The text of every part (an array of structs with ``first`` and ``words``, in words), with what stands between the words."""

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, wanted in batches:
            out = []
            for text, own in zip(texts, wanted):
                data = text.encode("utf-8", "surrogatepass")
                begin, end = word_edges(np.frombuffer(data, dtype=np.uint8))
                spans = [(0, len(data)) if p["words"] == len(begin) else (begin[p["first"]], end[p["first"] + p["words"] - 1]) for p in own]
                out.append([data[a:b].decode("utf-8", "surrogatepass") for a, b in spans])
            yield pd.Series(out, dtype=object)

    bound_text_batches()
    return F.pandas_udf(cut, "array<string>")(text, parts)


def parts_by_document(mix: DataFrame) -> DataFrame:
    """One row per document with all its parts; their number is bounded by its length."""
    return mix.groupBy("row").agg(F.collect_list(F.struct("slot", "first", "words")).alias("parts"))


def mixed_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block: int = 4096,
) -> DataFrame:
    """The mixed texts: ``slot``, ``first_word``, ``n_words`` and the documents' columns, ``text`` holding just that part.

    Sort by ``slot`` for the training order. Columns of ``docs`` with one of
    the three names are left out.
    """
    whole = stored(with_sizes(docs, doc_id, text, source), "mixing")
    mix, _ = mixture(whole.drop("doc"), weights, most, block)
    joined = parts_by_document(mix).join(whole.select("row", "doc"), "row")
    others = [c for c in docs.columns if c not in ("slot", "first_word", "n_words", text)]
    cut = joined.select(F.struct(F.lit(0), *[F.col("doc")[c].alias(c) for c in others]).alias("own"), "parts", cut_parts(F.col("doc")[text], F.col("parts")).alias("texts"))
    laid = cut.select("own", F.inline(F.arrays_zip("parts", "texts")))
    kept = [F.col("texts").alias(c) if c == text else F.col("own")[c].alias(c) for c in docs.columns if c == text or c in others]
    return laid.select("parts.slot", F.col("parts.first").alias("first_word"), F.col("parts.words").alias("n_words"), *kept)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every stored document the mix takes: doc_id, size, source_size, target, taken (all in words)."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    sized = stored(with_sizes(docs, "doc_id", "text", "source").withColumn("doc", F.col("doc.doc_id")), "mixing")
    mix, sources = mixture(sized, (5, 2, 1), 3, 4096)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    table = spark.createDataFrame([(x.name, x.words, x.target) for x in sources], "name string, source_size long, target double")
    found = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).join(taken, "row", "left")
    return found.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
