"""Byte-level BPE encoding by longest matches with backtracking, and decoding.

Merging pair by pair takes quadratic time on long pieces. Here an automaton finds
the longest token that starts at every byte. Tokens are placed from left to right,
longest first; two neighbours are accepted only if merging their bytes gives those
same two tokens. A sequence of which all neighbours agree is what the merges give,
so the first one that reaches the end is the encoding. A byte from which the end
cannot be reached is never tried again, so the time grows with the length alone.

Whether two tokens can stand next to each other is remembered, and so are the tokens
of short pieces, which come back again and again.

Defined results for unusual input: a null or empty text has no tokens; strings that
look like special tokens are ordinary text; ids outside the vocabulary cannot be
decoded and are an error.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches
from loomkit.sources.tables import read_table

# White space as Unicode defines it, which \s does not name in every library.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
KEPT_TEXTS = 150_000
KEPT_PAIRS = 2_000_000
SHORT = 64
WINDOW = 256
NEVER = 1 << 62


class Remembered(dict):
    """Values of short texts seen lately; others are computed.

    A full store becomes the old one, from which texts that come back are taken over.
    """

    def __init__(self, compute: Callable[[str], object]):
        self.compute = compute
        self.old: dict[str, object] = {}

    def __missing__(self, text: str) -> object:
        found = self.old.get(text)
        if found is None:
            found = self.compute(text)
        if len(text) <= SHORT:
            if len(self) >= KEPT_TEXTS:
                self.old = dict(self)
                self.clear()
            self[text] = found
        return found


class Encoder:
    """A byte-pair vocabulary whose tokens are numbered in the order of their merges."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.sizes = list(map(len, self.tokens))
        self.longest = max(self.sizes)
        self.halves: dict[int, tuple[int, int]] = {}
        self.agree: dict[tuple[int, int], bool] = {}
        self.shorter = list(map(self.next_shorter, self.tokens))
        self.pieces = regex.compile(split).findall
        self.known = Remembered(self.packed)

    def next_shorter(self, data: bytes) -> int:
        """The longest token that begins this one, -1 for a single byte."""
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)

    def merged_from(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made this one."""
        if token not in self.halves:
            parts = [self.tokens[token][i : i + 1] for i in range(self.sizes[token])]
            while len(parts) > 2:
                made = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = made.index(min(made))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return self.halves[token]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two.

        The merges are undone from the last to the first. At each step the parts that
        touch must not have had an earlier merge with each other than the one that
        used them up; of equal merges the one further left comes first.
        """
        a, b, a_used, b_used = left, right, NEVER, NEVER
        fits = True
        while fits:
            across = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
            fits = across == NEVER or across >= a_used or across > b_used
            if self.sizes[a] == self.sizes[b] == 1:
                break
            if self.sizes[b] == 1 or self.sizes[a] > 1 and a > b:
                a, a_used = self.merged_from(a)[1], a
            else:
                b, b_used = self.merged_from(b)[0], b
        if len(self.agree) >= KEPT_PAIRS:
            self.agree.clear()
        self.agree[left, right] = fits
        return fits

    def encode_bytes(self, data: bytes) -> list[int]:
        """Tokens of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        sizes, agree, text = self.sizes, self.agree, data.decode("latin-1")
        dead: set[int] = set()
        found: list[int] = []
        at, before, begin, follows = 0, -1, 0, False
        while at < len(data):
            if not follows or at > begin + WINDOW:  # a match must not be cut short by the window's end
                begin, ahead = at, self.matches.iter_long(text[at : at + WINDOW + self.longest])
            last, token = next(ahead, (-1, -1))
            follows = begin + last + 1 - sizes[token] == at
            if not follows:
                raise ValueError("The vocabulary has no token for one of the text's bytes.")
            while True:
                end = at + sizes[token]
                fits = end not in dead and (before < 0 or agree.get((before, token)))
                if fits or fits is None and self.can_follow(before, token):
                    break
                token, follows = self.shorter[token], False
                while token < 0:  # nothing leads on from here
                    dead.add(at)
                    token = found.pop()
                    at -= sizes[token]
                    token, before = self.shorter[token], found[-1] if found else -1
            found.append(token)
            at, before = end, token
        return found

    def packed(self, piece: str) -> bytes:
        return array("i", self.encode_bytes(piece.encode("utf-8", "surrogatepass"))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Tokens of the text: each match of the split pattern is encoded by itself."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.pieces(text))), dtype=np.int32)

    def decode(self, tokens: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, tokens.tolist()))


@lru_cache(maxsize=2)
def encoder_of(vocabulary: bytes) -> Encoder:
    """The encoder of a rank file's content (a base64 token and its rank a line), made once in each Python process."""
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())})


def encoded(text: Column, vocabulary: bytes) -> Column:
    """The text's tokens as an array of integers. ``vocabulary``: content of a rank file."""

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for batch in texts:
            rows = [encoder.encode(t or "") for t in batch.to_pylist()]
            edges = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(rows or [np.empty(0, np.int32)])))

    bound_text_batches()
    return F.arrow_udf(encode, "array<int>")(text)


def decoded(tokens: Column, vocabulary: bytes) -> Column:
    """The bytes that an array of tokens stands for; null for null."""

    def decode(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary)
        for batch in rows:
            edges, ids = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            known = batch.is_valid().to_pylist()
            yield pa.array([encoder.decode(ids[a:b]) if k else None for k, a, b in zip(known, edges, edges[1:])], pa.binary())

    bound_text_batches()
    return F.arrow_udf(decode, "binary")(tokens)


def read_vocabulary(name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding of every stored document and what it decodes to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, base_dir, "documents").select("doc_id", encoded(F.col("text"), vocabulary).alias("ids"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
