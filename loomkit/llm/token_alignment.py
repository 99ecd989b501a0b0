"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. The cumulative byte lengths of each are
kept in a dictionary from end to token number; the ends that both dictionaries hold
are the places where the tokenizers agree. In order, they slice both sequences into
groups that cover the same bytes, and in each slice the two tokens that end together
are linked.

Neither tokenizer joins a word to the single space behind it, so both always agree
there. Texts are aligned word by word, and the groups of common words are remembered.

How often two ids are linked in the whole corpus tells how reliable a link is. The
counts are joined back to the documents: pairs with at least one link in FREQUENT are
few by that very rule and are sent to all tasks; only the rare ones travel.

Defined results for unusual input: a text that is null or empty, or of which either
tokenizer does not keep every byte, has no groups and no links; repeated rows are
documents of their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.byte_pairs import Remembered, encoder_of, read_vocabulary
from loomkit.llm.storage import bound_text_batches, stored
from loomkit.llm.token_counts import PATTERN
from loomkit.sources.tables import read_table

MARK = "▁"
CUT = re.compile(r"(?<=\S) (?=\S)")
FREQUENT = 1 << 18
LINKS = "array<struct<pair:long,n:int>>"


class Tokenizer(Protocol):
    """The bytes of every token by id, and the ids of a text with a space put in front of it."""

    tokens: list[bytes]

    def encode(self, text: str) -> list[int]: ...


class RankTokenizer:
    """A byte-pair vocabulary given as a rank file's content."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        self.own = encoder_of(vocabulary)
        self.tokens = self.own.tokens
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.own.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode_ordinary(" " + text)
        except ValueError:  # a run of white space too long for its splitter
            return self.own.encode(" " + text).tolist()


class PieceTokenizer:
    """A sentencepiece model given as its file's content; it puts the space there itself."""

    def __init__(self, proto: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        as_bytes = lambda i, p: bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode()
        self.tokens = [as_bytes(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text) or [self.model.piece_to_id(MARK)]


@lru_cache(maxsize=2)
def rank_tokenizer(vocabulary: bytes) -> RankTokenizer:
    """Made once in each Python process."""
    return RankTokenizer(vocabulary)


@lru_cache(maxsize=2)
def piece_tokenizer(proto: bytes) -> PieceTokenizer:
    """Made once in each Python process."""
    return PieceTokenizer(proto)


def common_ends(a: list[bytes], b: list[bytes]) -> tuple[list[int], list[int]]:
    """How many tokens of each sequence lie before every place where both end one; tokens are never empty."""
    a_after = dict(zip(accumulate(map(len, a)), count(1)))
    b_after = dict(zip(accumulate(map(len, b)), count(1)))
    ends = sorted(a_after.keys() & b_after.keys())
    return list(map(a_after.__getitem__, ends)), list(map(b_after.__getitem__, ends))


def aligned_word(word: str, left: Tokenizer, right: Tokenizer) -> tuple[bytes, bytes, int, int]:
    """Its groups written out, its linked pairs packed, and both numbers of tokens; empty if a tokenizer changes the word."""
    a, b = left.encode(word), right.encode(word)
    a_bytes, b_bytes = list(map(left.tokens.__getitem__, a)), list(map(right.tokens.__getitem__, b))
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + word.encode("utf-8", "surrogatepass"):
        return b"", b"", 0, 0
    if len(a) == len(b) and list(map(len, a_bytes)) == list(map(len, b_bytes)):  # both cut the word alike
        groups = [f"{x}|{y}" for x, y in zip(a, b)]
        return ";".join(groups).encode(), array("q", [x << 32 | y for x, y in zip(a, b)]).tobytes(), len(a), len(b)
    groups, pairs, i, j = [], [], 0, 0
    for a_end, b_end in zip(*common_ends(a_bytes, b_bytes)):
        if a_end - i == b_end - j == 1:
            groups.append(f"{a[i]}|{b[j]}")
        else:
            groups.append(",".join(map(str, a[i:a_end])) + "|" + ",".join(map(str, b[j:b_end])))
        pairs.append(a[a_end - 1] << 32 | b[b_end - 1])
        i, j = a_end, b_end
    return ";".join(groups).encode(), array("q", pairs).tobytes(), len(a), len(b)


def alignment_of(text: Column, left: Callable[[], Tokenizer], right: Callable[[], Tokenizer]) -> Column:
    """A column ``struct<groups, n_a, n_b, n_groups, links>`` for the text's tokens under two tokenizers.

    ``groups`` lists the ids of both, as in ``5,17|9;3|4,8``; see ``ids_by_group``.
    ``links`` counts the linked id pairs; ``pair`` is the left id times 2**32 plus the
    right one. ``left`` and ``right`` return the tokenizers where the texts are.
    """

    def align(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one, two = left(), right()
        known = Remembered(lambda word: aligned_word(word, one, two))

        def row(text: str | None) -> tuple:
            words = list(map(known.__getitem__, CUT.split(text))) if text else []
            groups, pairs, n_a, n_b = zip(*words) if words else ((), (), (), ())
            if not all(groups):
                groups, pairs, n_a, n_b = (), (), (), ()
            pairs = np.frombuffer(b"".join(pairs), dtype=np.int64)
            return b";".join(groups), sum(n_a), sum(n_b), len(pairs), *np.unique(pairs, return_counts=True)

        for batch in texts:
            groups, n_a, n_b, n_groups, pairs, counts = zip(*map(row, batch.to_pylist())) if len(batch) else [()] * 6
            flat = [pa.array(np.concatenate([np.empty(0, np.int64), *x]), kind) for x, kind in ((pairs, pa.int64()), (counts, pa.int32()))]
            edges = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            links = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(flat, ["pair", "n"]))
            sizes = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)]
            yield pa.StructArray.from_arrays([pa.array(groups, pa.binary()).cast(pa.string()), *sizes, links], ["groups", "n_a", "n_b", "n_groups", "links"])

    bound_text_batches()
    return F.arrow_udf(align, f"groups string, n_a long, n_b long, n_groups long, links {LINKS}")(text)


def ids_by_group(groups: Column) -> Column:
    """The written groups as an array of structs a and b, each an array of ids."""
    ids = lambda side: F.split(side, ",").cast("array<int>")
    one = lambda g: F.struct(ids(F.substring_index(g, "|", 1)).alias("a"), ids(F.substring_index(g, "|", -1)).alias("b"))
    return F.when(groups == "", F.array().cast("array<struct<a:array<int>,b:array<int>>>")).otherwise(F.transform(F.split(groups, ";"), one))


def pair_counts(links: DataFrame) -> DataFrame:
    """From rows pair, n: every pair's links in the corpus, and whether no other left id has more with its right id."""
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    same_right = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    return counts.select("pair", "count", (F.col("count") == F.max("count").over(same_right)).alias("best"))


def link_support(aligned_rows: DataFrame, share: int = FREQUENT) -> DataFrame:
    """From rows row, links: row, n_links, n_best (links whose pair is the best for its right id), count_sum.

    Pairs with at least one in ``share`` of all links are sent to all tasks; there are at most ``share`` of them.
    """
    links = aligned_rows.select("row", F.inline("links"))
    counts = stored(pair_counts(links), "pair_counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent, rare = (counts.where(f"count * {share} {sign} {total}") for sign in (">=", "<"))
    tried = links.join(F.broadcast(frequent), "pair", "left")
    sums = F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    common = tried.where("count is not null").groupBy("row").agg(*sums)
    others = tried.where("count is null").select("row", "pair", "n").join(rare, "pair").groupBy("row").agg(*sums)
    return common.union(others).groupBy("row").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' views of every stored document fit together.

    doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, and groups_sha256, a digest
    of the groups written out as ``a1,a2|b1;a3|b2``.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = partial(piece_tokenizer, file.read())
    ranks = partial(rank_tokenizer, read_vocabulary())
    found = read_table(spark, base_dir, "documents").select("doc_id", alignment_of(F.col("text"), ranks, pieces).alias("found"))
    rows = found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.links",
        F.when(F.col("found.groups") != "", F.sha2(F.col("found.groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"),
    )
    rows = stored(rows, "alignments")
    whole = rows.drop("links").join(link_support(rows), "row", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return whole.select("doc_id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256")
