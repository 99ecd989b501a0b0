"""Byte-pair encoding against the tokenizer library, and the way back."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from loomkit.llm.byte_pairs import Encoder, document_encodings, encoder_of, read_vocabulary
from loomkit.llm.token_counts import PATTERN

TEXTS = [
    None, "", " ", "plain words, and more words", "plain words, and more words", "  two  spaces \n\n\t end ", "<|endoftext|> is text",
    "Überraß déjà-vu 日本語のテキスト عربى 😀👩‍👩‍👧", "a\x00b\x1c c\x85d\xa0e　f", "1234567890" * 50, "it's we'll I'd", "a" * 5000, " " * 3000 + "x", "-=" * 2000,
]


@pytest.fixture(scope="module")
def encoder():
    return encoder_of(read_vocabulary())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_equals_the_library(encoder, library):
    rng = random.Random(3)
    mixed = ["".join(rng.choice("abest  the-–é日\n1'") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + mixed:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)) == text.encode()


def test_backtracks_where_the_longest_match_is_wrong():
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"ab": 257, b"bcd": 258, b"abb": 259}
    own, library = Encoder(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    for data in [b"abcd"] + [bytes(rng.choices(b"abcd", k=rng.randint(1, 12))) for _ in range(2000)]:
        assert own.encode_bytes(data) == library.encode_ordinary(data.decode())
    assert own.encode_bytes(b"abcd") == [97, 258]


def test_missing_bytes_are_an_error():
    with pytest.raises(ValueError, match="no token"):
        Encoder({b"a": 0, b"b": 1}).encode_bytes(b"abc")


def test_stored_documents(spark, tmp_path, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in document_encodings(spark, str(tmp_path)).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_encodings(spark, str(tmp_path)).count() == 0
