"""Remove long byte strings that already occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. Strings are
compared on the input as it is and never across documents.

1. Every string of that length is filed under an anchor, the smallest hash among
   its short substrings, so equal strings share an anchor. Neighbouring strings
   mostly have the same anchor and form one stretch.
2. Stretches are sorted by anchor and content. Where equal stretches are known,
   all but the first are repeats as a whole. An anchor that has only one kind of
   stretch is settled by that.
3. What remains are anchors with different surroundings, at the edges of shared
   passages. Their stretches are joined to a text whose Burrows-Wheeler transform
   is expanded breadth first: extending the common prefixes of length l
   backwards by a byte gives those of length l + 1, up to the wanted length.
   Suffixes that are still together then start with equal strings.
4. An anchor with too many different surroundings for one text is crowded, such
   as the edge of a licence header that many documents carry. Its strings are
   filed one by one under their own hashes, so they spread over all tasks, and
   are compared as in step 2.

Only stretches of steps 3 and 4 travel as text. Stretches and strings that repeat
inside a task are settled there, so a passage that a third of all documents share
sends one row from each task to where its anchor is compared.

Defined results for unusual input: null texts are empty; a null id counts as the
largest; rows that repeat both id and text are one document, each with the same
result; rows with the same id and another text are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches, stored
from loomkit.sources.tables import read_table

LENGTH = 100
GRAM = 32
GRAMS = LENGTH - GRAM + 1
PART = 1 << 19
STRETCHES_AT_ONCE = 1 << 18
TEXT_AT_ONCE = 1 << 18
CROWDED = TEXT_AT_ONCE // (LENGTH + GRAMS)  # so many stretches fit one text, whatever their lengths
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
FACTOR = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
# A place in a document: 22 bits of the text's hash, 34 bits of the offset, 7 bits for a stretch's number of strings.
COUNT_BITS, OFFSET_BITS = 7, 34


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR[0]
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Finds the stretches of a text: anchor, content hash, first offset, number of strings."""

    def __init__(self):
        self.power = powers(BASE, PART + LENGTH)
        self.inverse = powers(pow(BASE, -1, 1 << 64), PART + LENGTH)

    def of(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """The strings that start in ``data``, which has at most PART of them."""
        n = len(data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.power[:n], out=total[1:])
        gram = mixed((total[GRAM:] - total[:-GRAM]) * self.inverse[: n - GRAM + 1])
        least = gram
        for step in (1, 2, 4, 8, 16, 32, GRAMS - 64):
            least = np.minimum(least[:-step], least[step:])
        begin = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        end, value = np.r_[begin[1:], len(least)], least[begin]
        at = begin + (gram[begin[:, None] + np.arange(GRAMS)] == value[:, None]).argmax(1)
        again = np.flatnonzero(end - 1 > at)  # the same hash occurs twice: periodic text
        if len(again):
            pieces = [(begin, end, at)]
            for i in again:
                place = begin[i] + np.flatnonzero(gram[begin[i] : end[i] + GRAMS - 1] == value[i])
                first, last = np.r_[begin[i], place[:-1] + 1], np.minimum(place + 1, end[i])
                pieces.append((first[first < last], last[first < last], place[first < last]))
            keep = np.ones(len(begin), dtype=bool)
            keep[again] = False
            pieces[0] = (begin[keep], end[keep], at[keep])
            begin, end, at = map(np.concatenate, zip(*pieces))
        content = (total[end - 1 + LENGTH] - total[begin]) * self.inverse[begin]
        shape = (at - begin).astype(np.uint64) << np.uint64(COUNT_BITS) | (end - begin).astype(np.uint64)
        return gram[at], mixed(content ^ (shape + np.uint64(1)) * FACTOR[1]), begin, end - begin


def settled(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Rows key, anchor, content, doc, place from arrays of the last four; later ones of equal content are known repeats."""
    anchor, content, doc, place = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    seen = np.r_[False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])]
    same_text = np.r_[False, (doc[1:] == doc[:-1]) & (place[1:] == place[:-1])]
    seen &= ~same_text
    key = np.where(seen, mixed(place ^ doc.astype(np.uint64)), anchor)
    anchor, content = np.where(seen, 0, anchor), np.where(seen, 0, content)
    columns = {"key": key, "anchor": anchor, "content": content, "place": place}
    return pd.DataFrame({k: v.view(np.int64) for k, v in columns.items()} | {"doc": doc})[["key", "anchor", "content", "doc", "place"]]


def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows key, anchor, content, doc, place. A stretch seen earlier in the task has anchor and content 0, and any key."""
    finder = Stretches()
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for doc, variant, data in zip(batch["doc"], batch["variant"], batch["data"]):
            data = np.frombuffer(data, dtype=np.uint8)
            for offset in range(0, len(data) - LENGTH + 1, PART):
                anchor, content, begin, count = finder.of(data[offset : offset + PART + LENGTH - 1])
                place = variant << OFFSET_BITS + COUNT_BITS | (begin + offset) << COUNT_BITS | count
                held.append((anchor | np.uint64(1), content, np.full(len(begin), doc), place.astype(np.uint64)))
            if sum(len(x[0]) for x in held) > STRETCHES_AT_ONCE:
                yield settled(held)
                held.clear()
    if held:
        yield settled(held)


def compare_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by anchor, content and position: repeats (anchor 0) and the first stretches of split anchors.

    Whether an anchor is split or crowded shows at its further kinds of stretches,
    so the first stretches of the last anchor wait for them, at most ``CROWDED``.
    """
    columns = ["anchor", "doc", "place"]
    last = pd.DataFrame({"anchor": [0], "content": [0], "doc": [-1], "place": [-1]})
    waiting, busy = last[columns].iloc[:0], 0
    for batch in batches:
        rows = pd.concat([last, batch[["anchor", "content", "doc", "place"]]], ignore_index=True)
        last = rows.iloc[-1:]
        value = {c: rows[c].to_numpy() for c in rows}
        new_anchor = np.r_[True, value["anchor"][1:] != value["anchor"][:-1]]
        new_kind = new_anchor | np.r_[True, value["content"][1:] != value["content"][:-1]]
        same = np.r_[True, (value["doc"][1:] == value["doc"][:-1]) & (value["place"][1:] == value["place"][:-1])]
        known = value["anchor"] == 0
        repeat = (known | ~new_kind & ~same) & (np.arange(len(rows)) > 0)
        yield rows.loc[repeat, columns].assign(anchor=0, crowded=False)
        first = new_kind & ~known & (np.arange(len(rows)) > 0)
        kinds = pd.concat([waiting, rows.loc[first, columns]], ignore_index=True)
        if len(kinds):
            anchor = kinds["anchor"]
            number = anchor.groupby(anchor).transform("size")
            crowded = (number > CROWDED) | (anchor == busy)
            undecided = (anchor == anchor.iloc[-1]) & ~crowded
            yield kinds.assign(crowded=crowded)[crowded | (number > 1) & ~undecided]
            waiting, busy = kinds[undecided], anchor.iloc[-1] if crowded.iloc[-1] else 0
    if len(waiting) > 1:
        yield waiting.assign(crowded=False)


def part_crowded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of crowded anchors one by one, without text, under their hashes; other stretches under their anchor."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        crowded = batch["crowded"].to_numpy()
        others = batch[~crowded].drop(columns="crowded")
        yield others.assign(key=others["anchor"], content=0)
        if crowded.any():
            rows = batch[crowded]
            count = rows["data"].str.len().to_numpy() - LENGTH + 1
            digests = b"".join(xxhash.xxh3_128_digest(d[i : i + LENGTH]) for d, n in zip(rows["data"], count) for i in range(n))
            anchor, content = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2).T
            within = np.arange(len(anchor)) - np.repeat(np.cumsum(count) - count, count)
            place = np.repeat(rows["place"].to_numpy() >> COUNT_BITS, count) + within << COUNT_BITS | 1
            held.append((anchor | np.uint64(1), content, np.repeat(rows["doc"].to_numpy(), count), place.astype(np.uint64)))
            if sum(len(x[0]) for x in held) > STRETCHES_AT_ONCE:
                yield settled(held).assign(data=None)
                held.clear()
    if held:
        yield settled(held).assign(data=None)


def compare_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From single strings and then stretches with text, each sorted: those that start earlier elsewhere, as rows doc, place."""
    batches, stretches = iter(batches), []

    def strings() -> Iterator[pd.DataFrame]:
        for batch in batches:
            single = batch["data"].isna()
            yield batch[single]
            if not single.all():
                stretches.append(batch[~single])
                return

    for found in compare_stretches(strings()):
        yield found.loc[found["anchor"] == 0, ["doc", "place"]]
    yield from compare_texts(chain(stretches, batches))


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by at least their first LENGTH symbols, and each suffix's rank. Symbols are below 512."""
    n, covered = len(text), 7
    padded = np.r_[text, np.zeros(covered, dtype=text.dtype)].astype(np.int64)
    key = sum(padded[i : i + n] << 9 * (covered - 1 - i) for i in range(covered))
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        if covered >= LENGTH:
            rank[order] = np.arange(n)
            return order, rank
        later = np.zeros(n, dtype=np.int64)
        later[: n - covered] = rank[covered:] + 1
        key, covered = rank * (n + 1) + later, 2 * covered


def equal_starts(text: np.ndarray) -> np.ndarray:
    """A class number for every position; equal numbers mean that the next LENGTH symbols are equal.

    ``cut`` marks neighbours in suffix order whose common prefix is known to
    end. Two neighbours c + u and c + v part after l + 1 symbols if u and v part
    after l, that is, if a cut found in the last turn lies between them.
    """
    order, rank = suffix_order(text)
    after = rank[(order + 1) % len(text)]
    low, high = np.minimum(after[1:], after[:-1]), np.maximum(after[1:], after[:-1])
    first = text[order]
    cut = np.r_[True, first[1:] != first[:-1]]
    together = np.flatnonzero(~cut)
    low, high = low[together - 1], high[together - 1]
    for _ in range(LENGTH - 1):
        cuts = np.cumsum(cut, dtype=np.int32)
        parted = cuts[high] > cuts[low]
        if not parted.any():
            break
        cut[together[parted]] = True
        together, low, high = together[~parted], low[~parted], high[~parted]
    out = np.empty(len(text), dtype=np.int64)
    out[order] = np.cumsum(cut)
    return out


def compare_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the stretches' bytes, sorted by anchor: the strings that start earlier elsewhere, as rows doc, place."""
    held: list[pd.DataFrame] = []

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["data"].str.len().to_numpy()
        text = np.frombuffer(b"\0".join(rows["data"]) + b"\0", dtype=np.uint8).astype(np.int64) + 2
        edge = np.cumsum(size + 1)
        text[edge - 1] = 1
        text[-1] = 0
        count = size - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        kind = equal_starts(text)[(edge - size - 1)[row] + within]
        doc, place = rows["doc"].to_numpy()[row], (rows["place"].to_numpy() >> COUNT_BITS)[row] + within
        order = np.lexsort((place, doc, kind))
        one, two = order[:-1], order[1:]
        repeat = two[(kind[one] == kind[two]) & ((doc[one] != doc[two]) | (place[one] != place[two]))]
        repeat = repeat[np.lexsort((place[repeat], doc[repeat]))]
        doc, place = doc[repeat], place[repeat]
        start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)][: len(doc)])
        runs = np.diff(np.r_[start, len(doc)])
        # A run can be longer than the bits for its length; it is then told in parts.
        parts = -(-runs // LENGTH)
        part = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        number = np.minimum(np.repeat(runs, parts) - part * LENGTH, LENGTH)
        place = np.repeat(place[start], parts) + part * LENGTH
        return pd.DataFrame({"doc": np.repeat(doc[start], parts), "place": place << COUNT_BITS | number})

    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["data"].str.len().sum())
        while size > TEXT_AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            anchor, filled = rows["anchor"].to_numpy(), rows["data"].str.len().cumsum().to_numpy()
            start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            full = start[1:][filled[start[1:] - 1] >= TEXT_AT_ONCE]
            end = int(full[0]) if len(full) else int(start[-1])
            held = [rows.iloc[end:]]
            size = int(held[0]["data"].str.len().sum())
            if not end:
                break
            yield repeats(rows.iloc[:end])
    if held and len(rows := pd.concat(held, ignore_index=True)):
        yield repeats(rows)


def cut_out(data: bytes, places: np.ndarray) -> tuple[int, int, bytes]:
    """Number of bytes and of separate runs removed, and what is left."""
    offset, count = places >> COUNT_BITS & (1 << OFFSET_BITS) - 1, places & (1 << COUNT_BITS) - 1
    order = np.argsort(offset)
    begin, end = offset[order], np.maximum.accumulate((offset + count + LENGTH - 1)[order])
    new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]][: len(begin)])
    begin, end = begin[new].tolist(), end[np.r_[new[1:] - 1, len(end) - 1]].tolist() if len(new) else []
    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)]))
    return len(data) - len(kept), len(begin), kept


def repeated_places(texts: DataFrame) -> DataFrame:
    """Repeats as rows doc, variant, place, from ``doc`` (long), ``variant`` (22 bits of the text's hash) and ``data``."""
    bound_text_batches()
    found = texts.mapInPandas(find_stretches, "key long, anchor long, content long, doc long, place long")
    dealt = found.repartition("key").sortWithinPartitions("anchor", "content", "doc", "place")
    compared = stored(dealt.mapInPandas(compare_stretches, "anchor long, doc long, place long, crowded boolean"), "long_repeats")

    offset = F.shiftright("place", COUNT_BITS).bitwiseAND((1 << OFFSET_BITS) - 1)
    variant = F.shiftright("place", COUNT_BITS + OFFSET_BITS).alias("variant")
    wanted = compared.where("anchor <> 0").select("doc", variant, F.struct("anchor", "place", "crowded", offset.alias("offset")).alias("part"))
    wanted = wanted.groupBy("doc", "variant").agg(F.collect_list("part").alias("parts"))
    whole = wanted.join(texts, ["doc", "variant"])
    parts = whole.select("doc", "data", F.explode("parts").alias("part"))
    size = F.col("part.place").bitwiseAND((1 << COUNT_BITS) - 1) + LENGTH - 1
    data = F.substring("data", F.col("part.offset").cast("int") + 1, size.cast("int")).alias("data")
    parts = parts.select("part.anchor", "doc", "part.place", "part.crowded", data)
    parts = parts.mapInPandas(part_crowded, "key long, anchor long, content long, doc long, place long, data binary")
    dealt = parts.repartition("key").sortWithinPartitions(F.isnotnull("data"), "anchor", "content", "doc", "place")
    edges = dealt.mapInPandas(compare_parts, "doc long, place long")
    places = compared.where("anchor = 0").select("doc", "place").unionByName(edges)
    return places.select("doc", variant.alias("variant"), "place")


def texts_of(docs: DataFrame, doc_id: str, text: str, *more: Column) -> DataFrame:
    variant = F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 63 - OFFSET_BITS - COUNT_BITS)).alias("variant")
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), variant, *more)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``n_removed``, ``n_spans`` and ``kept`` (the bytes left)."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    places = repeated_places(texts_of(docs, doc_id, text, data.alias("data")))
    places = places.groupBy("doc", "variant").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = [(0, 0, t) if p is None else cut_out(t, p) for t, p in zip(texts, found)]
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    whole = texts_of(docs, doc_id, text, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = whole.join(places, ["doc", "variant"], "left")
    own = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    left = F.pandas_udf(cut, "n_removed long, n_spans long, kept binary")(own, F.col("places"))
    # As a generator's rows, the parts can be filtered on without running the function again.
    return joined.select(F.col("row").alias("doc"), F.inline(F.array(left)))


def text_left(kept: Column) -> Column:
    """The bytes left as text; what remains of a character cut in two goes."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for data in batches:
            yield data.map(lambda b: b.decode("utf-8", "ignore"))

    return F.pandas_udf(decode, "string")(kept)


def document_remainders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every stored document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cut = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long").alias("n_bytes")
    return cut.select("doc.doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
