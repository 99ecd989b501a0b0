"""Find benchmark passages inside documents, also when a few characters differ.

An item of n characters that occurs in a text with at most e edits shares at
least ``n + 1 - q * (e + 1)`` of its character q-grams with it, and all of them
lie on neighbouring diagonals (position in the text minus position in the
item). Each text's q-grams are looked up in an index of the items, the hits are
counted in overlapping bands of diagonals, and the regions that reach the
bound are verified by an alignment confined to their band. The filter loses no
match within the edit budget, and nothing unverified is reported.

Letters compare in lower case and every run of white space as one space. Offsets
count characters of the text as it is.

The index is sent to every task. It holds at most ``INDEX_CHARS`` characters. A
larger benchmark is searched part by part: the matches of a part are written before
the next part's index is built. Texts are searched in stretches short enough that
their q-grams have a bounded number of hits.

Defined results for unusual input: null or empty texts contain nothing;
benchmark items shorter than ``exact_below`` are found only without edits and
as whole words, as a few edits would turn them into other sentences; those shorter
than a q-gram have an automaton of their own; items that are null or blank are not
searched; a repeated item is found under each of its ids; a document that holds an
item twice has two matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches, stored
from loomkit.sources.tables import read_table

Q = 10
INDEX_CHARS = 20_000_000
PART = 1 << 20
HITS_AT_ONCE = 1 << 20
TABLE_BITS = 22
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
EDIT = 1 << 40
MATCHES = "array<struct<item_id:long,start:long,end:long,edits:int>>"


def codes(text: str) -> np.ndarray:
    """Code points in lower case, one for each character, with white space as spaces."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    out = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    out[(out >= 9) & (out <= 13) | (out == 0xA0)] = 32
    return out


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points with one space for each run of white space, and where in the text they stand."""
    points, places, after_space = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], False
    for offset in range(0, len(text), PART):
        own = codes(text[offset : offset + PART])
        space = own == 32
        kept = np.flatnonzero(~(space & np.r_[after_space, space[:-1]]))
        after_space = bool(space[-1])
        points.append(own[kept])
        places.append(kept + offset)
    return np.concatenate(points), np.concatenate(places)


def grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each position."""
    n = len(points) - Q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    narrow = (points ^ (points >> 8) * 31).astype(np.uint8).tobytes()
    first, last = (np.ndarray(n, "<u8", narrow, offset, (1,)) for offset in (0, Q - 8))
    return first * FACTORS[0] ^ last * FACTORS[1]


@dataclass
class Index:
    """Items of a benchmark with their q-grams sorted by hash; ``tiny``: ids of items shorter than a q-gram, by text."""

    ids: list[int]
    items: list[np.ndarray]
    edits: np.ndarray
    short: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray
    tiny: dict[str, list[int]]


def build_index(items: list[tuple[int, str]], edit_share: float, exact_below: int = 0) -> Index:
    """Items of fewer than ``exact_below`` characters are taken without the white space around them."""
    points = [folded(text.strip() if len(text) < exact_below else text)[0] for _, text in items]
    tiny: dict[str, list[int]] = {}
    for (item_id, _), own in zip(items, points):
        if 0 < len(own) < Q:
            tiny.setdefault(own.tobytes().decode("utf-32-le", "surrogatepass"), []).append(item_id)
    long_enough = [i for i, own in enumerate(points) if len(own) >= Q]
    items, texts = [items[i] for i in long_enough], [points[i] for i in long_enough]
    short = np.array([len(text) < exact_below for _, text in items], dtype=bool)
    hashes = [grams(t) for t in texts]
    gram = np.concatenate([*hashes, np.empty(0, dtype=np.uint64)])
    order = np.argsort(gram, kind="stable")
    sizes = [len(h) for h in hashes]
    item = np.repeat(np.arange(len(items)), sizes)[order]
    place = np.concatenate([*map(np.arange, sizes), np.empty(0, dtype=np.int64)])[order].astype(np.int64)
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[(gram >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    edits = np.array([min(int(edit_share * len(t)), (len(t) - Q) // Q) for t in texts], dtype=np.int64)
    edits[short] = 0
    return Index([i for i, _ in items], texts, edits, short, gram[order], item, place, table, tiny)


def hits(points: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of q-grams that the index knows, the first entry of each there and their number."""
    hashes = grams(points)
    at = np.flatnonzero(index.table[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
    low = np.searchsorted(index.gram, hashes[at])
    return at, low, np.searchsorted(index.gram, hashes[at], side="right") - low


def regions(found: tuple[np.ndarray, ...], index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Items and first diagonals of the bands with enough shared q-grams; a band is 2 * (edits + 1) wide."""
    at, low, many = found
    edge = np.cumsum(many)
    entry = np.repeat(low - (edge - many), many) + np.arange(int(edge[-1]) if len(edge) else 0)
    item, place = index.item[entry], index.place[entry]
    step = index.edits[item] + 1
    longest = max(map(len, index.items), default=0)
    band = (np.repeat(at, many) - place + longest) // step + 1
    # A hit counts for the band that starts at its step and for the one before; q-grams repeated in the text count once.
    item, place, band = np.tile(item, 2), np.tile(place, 2), np.r_[band, band - 1]
    order = np.lexsort((place, band, item))
    item, place, band = item[order], place[order], band[order]
    other = np.r_[True, (item[1:] != item[:-1]) | (band[1:] != band[:-1])][: len(item)]
    new = other | np.r_[True, place[1:] != place[:-1]][: len(item)]
    first = np.flatnonzero(other)
    shared = np.add.reduceat(new.astype(np.int64), first) if len(first) else np.empty(0, dtype=np.int64)
    item, band = item[first], band[first]
    size = np.array([len(t) for t in index.items])
    enough = shared >= size[item] + 1 - Q * (index.edits[item] + 1)
    return item[enough], ((band - 1) * (index.edits[item] + 1) - longest)[enough]


def align(item: np.ndarray, points: np.ndarray, diagonal: int, edits: int) -> tuple[int, int, int]:
    """Fewest edits that turn a stretch of the text into the item, within the band: edits, start, end.

    A cell holds its edits times EDIT plus the start of its stretch, so the
    least value has the fewest edits and then the earliest start.
    """
    low = diagonal - edits
    width = 2 * (edits + 1) + 2 * edits + 1
    pad = np.full(len(item) + width, 0xFFFFFFFF, dtype=np.uint32)
    begin, end = max(0, low), min(len(points), low + len(pad))
    pad[begin - low : end - low] = points[begin:end]
    ramp = np.arange(width, dtype=np.int64) * EDIT
    cost = np.clip(np.arange(low, low + width, dtype=np.int64), 0, len(points))
    for i, c in enumerate(item):
        new = cost + np.where(pad[i : i + width] == c, 0, EDIT)
        new[:-1] = np.minimum(new[:-1], cost[1:] + EDIT)
        cost = np.minimum.accumulate(new - ramp) + ramp
    best = int(cost.argmin())
    found, start = divmod(int(cost[best]), EDIT)
    return found, start, min(len(points), low + len(item) + best)


def spaced(c: str) -> bool:
    """Whether the character is a letter or digit of a script that puts spaces between words."""
    return c.isalnum() and (c < "\u0e00" or "\u10a0" <= c < "\u1780" or "\u1e00" <= c < "\u2000")


def splits_word(text: str, start: int, end: int) -> bool:
    return any(0 < at < len(text) and spaced(text[at - 1]) and spaced(text[at]) for at in (start, end))


def stretches(points: np.ndarray, index: Index) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
    """Overlapping stretches of a text with their hits; where these are many, stretches are shorter."""
    overlap = 2 * max(map(len, index.items))
    start, size = 0, PART
    while start < len(points):
        own = points[start : start + size + overlap]
        found = hits(own, index)
        if found[2].sum() > HITS_AT_ONCE and size > overlap:
            size //= 2
            continue
        yield start, own, found
        start, size = start + size, min(PART, 2 * size)


def tiny_leaks(text: str, points: np.ndarray, places: np.ndarray, tiny: ahocorasick.Automaton) -> list[tuple[int, int, int, int]]:
    """Whole-word matches of the items that are shorter than a q-gram."""
    found = []
    for last, (size, ids) in tiny.iter(points.tobytes().decode("utf-32-le", "surrogatepass")):
        start, end = int(places[last + 1 - size]), int(places[last]) + 1
        if not splits_word(text, start, end):
            found += [(i, start, end, 0) for i in ids]
    return found


def automaton(index: Index) -> ahocorasick.Automaton | None:
    if not index.tiny:
        return None
    out = ahocorasick.Automaton()
    for text, ids in index.tiny.items():
        out.add_word(text, (len(text), ids))
    out.make_automaton()
    return out


def leaks(text: str | None, index: Index, tiny: ahocorasick.Automaton | None = None) -> list[tuple[int, int, int, int]]:
    """Benchmark items in the text: item id, start, end, edits."""
    if not text:
        return []
    points, places = folded(text)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    covered: dict[int, int] = {}
    for offset, own, known in stretches(points, index) if index.items else ():
        for i, diagonal in zip(*regions(known, index)):
            if offset + diagonal + 3 * (index.edits[i] + 1) < covered.get(i, 0):  # within a match without edits
                continue
            edits, first, last = align(index.items[i], own, int(diagonal), int(index.edits[i]))
            if edits == 0:
                covered[i] = offset + last
            if edits > index.edits[i] or last <= first:
                continue
            start, end = int(places[offset + first]), int(places[offset + last - 1]) + 1
            if not (index.short[i] and splits_word(text, start, end)):
                key = (int(i), start)
                best[key] = min(best.get(key, (edits, end)), (edits, end))
    found: list[tuple[int, int, int, int]] = []
    last: tuple[int, int] = (-1, 0)
    for (i, start), (edits, end) in sorted(best.items()):
        if (i, start) < last:  # the same passage, aligned a little differently
            found[-1] = min(found[-1], (index.ids[i], start, end, edits), key=lambda x: x[3])
        else:
            found.append((index.ids[i], start, end, edits))
        last = (i, end)
    return found + (tiny_leaks(text, points, places, tiny) if tiny else [])


def leaks_of(text: Column, index: Index) -> Column:
    """An array of the matches (item_id, start, end, edits) of one index in the text column."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tiny = automaton(index)
        for texts in batches:
            yield pd.Series([leaks(t, index, tiny) for t in texts], dtype=object)

    bound_text_batches()
    return F.pandas_udf(find, MATCHES)(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = 0.08, exact_below: int = 40) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``leaks``: the matches of ``benchmark(item_id, text)``."""
    items = benchmark.select("item_id", "text").where(F.trim("text") != "")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // INDEX_CHARS) or 1
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        matches = leaks_of(F.col("doc")[text], build_index([tuple(r) for r in own], edit_share, exact_below))
        found = found.select("doc", (F.concat("leaks", matches) if part else matches).alias("leaks"))
        if parts > 1:
            found = stored(found, "benchmark_leaks")
    return found


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in a stored document: doc_id, item_id, start, end, edits."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
