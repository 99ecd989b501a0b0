"""Tokens by section against a plain walk over the tokens' bytes."""

import os

import tiktoken
from pyspark.sql import functions as F

from loomkit.llm import token_counts as tc
from loomkit.llm.byte_pairs import Encoder


def test_each_token_counts_where_it_begins(spark):
    ranks = tc.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["one line", "two\n\n\n  lines é\n日本語\n", "\n", "", None, "\t\n" * 50, "x" * 5000 + "\n🙂 end", "<|endoftext|>\r\nok"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.parts for r in rows.select("doc_id", tc.tokens_by_section(F.col("text"), ranks).alias("parts")).collect()}
    for i, text in enumerate(texts):
        if not text:
            assert [tuple(p) for p in found[i]] == [(0, 0, 0, 0)]
            continue
        starts = [0] + [k + 1 for k, c in enumerate(text[:-1]) if c == "\n"]
        counts, at = [0] * len(starts), 0
        for token in encoding.encode_ordinary(text):
            char = len(text.encode()[: at + 1].decode("utf-8", "ignore")) if at else 0
            whole = len(text.encode()[:at].decode("utf-8", "ignore"))
            counts[sum(s <= min(char, whole) for s in starts) - 1] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert [tuple(p) for p in found[i]] == list(zip(range(len(starts)), starts, [*starts[1:], len(text)], counts))
    assert rows.limit(0).select(tc.tokens_by_section(F.col("text"), ranks)).count() == 0


def test_huge_white_space():
    """The whole run is one piece: pairs of spaces, of which the last belongs to the next word."""
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256}
    encoding = tiktoken.Encoding("small", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for n in (10, 1_500_000):
        tokens = tc.encode(encoding, "a" + " " * n + "b", lambda: Encoder(ranks))
        assert tokens.tolist() == [97] + [256] * (n // 2 - 1) + [32, 32, 98]


def test_stored_table_counts(spark, tmp_path):
    ranks = tc.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {1: "First line\nand a second one.\n", 2: None, 3: "é"}
    spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r) for r in tc.document_tokens(spark, str(tmp_path)).orderBy("doc_id", "section").collect()]
    assert [r[:4] for r in rows] == [(1, 0, 0, 11), (1, 1, 11, 29), (2, 0, 0, 0), (3, 0, 0, 1)]
    for i, text in texts.items():
        assert sum(r[4] for r in rows if r[0] == i) == len(encoding.encode_ordinary(text or ""))
