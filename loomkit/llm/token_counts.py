"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text as a model reads
it. Here each text is encoded once; the tokens' byte lengths give every token's
span, and the spans are joined to the sections' intervals. A token that crosses
a section's end counts for the section that holds its first character, so the
sections' counts add up to the document's.

Defined results for unusual input: a null or empty text is one section without
tokens; empty sections are kept with 0 tokens; repeated rows are counted each;
texts with a run of white space too long for the library's splitter get the same
tokens from ``byte_pairs``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.byte_pairs import Encoder
from loomkit.llm.storage import bound_text_batches
from loomkit.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTIONS = "array<struct<section:int,start:long,end:long,n_tokens:long>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def line_starts(text: str) -> np.ndarray:
    """Character offsets at which the lines begin; a line keeps its line feed."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.r_[0, np.flatnonzero(points[:-1] == 10) + 1]


def section_counts(text: str, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens by section; ``starts``: ascending character offsets from 0; ``lengths``: bytes of each token."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    first_bytes = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    begins = np.cumsum(lengths) - lengths
    # A token may begin inside a character; it belongs to where that character stands.
    edges = np.searchsorted(begins, first_bytes[starts[1:]])
    return np.diff(np.r_[0, edges, len(begins)])


def encode(encoding, text: str, own: Callable[[], Encoder]) -> np.ndarray:
    """Tokens of the text; ``own`` encodes what the library's splitter has no room for on its stack."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        return own().encode(text)


def tokens_by_section(text: Column, ranks: dict[bytes, int], starts: Callable[[str], np.ndarray] = line_starts) -> Column:
    """An array of section, start, end (characters) and n_tokens; ``starts`` gives the sections' offsets in a text."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        own = cache(lambda: Encoder(ranks))
        size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            size[rank] = len(token)

        def sections(text: str | None) -> list[tuple[int, int, int, int]]:
            if not text:
                return [(0, 0, 0, 0)]
            begin = starts(text)
            n = section_counts(text, begin, size[encode(encoding, text, own)])
            return list(zip(range(len(begin)), begin.tolist(), [*begin[1:].tolist(), len(text)], n.tolist()))

        for texts in batches:
            yield pd.Series([sections(t) for t in texts], dtype=object)

    bound_text_batches()
    return F.pandas_udf(count, SECTIONS)(text)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every stored document: doc_id, section (line number from 0), start, end, n_tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.explode(tokens_by_section(F.col("text"), ranks)).alias("part"))
    return found.select("doc_id", "part.*")
