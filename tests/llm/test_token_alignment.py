"""Token alignment against the tokenizer libraries and plain loops over all tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm.token_alignment import document_alignments, ids_by_group, link_support

TEXTS = [
    None, "", " ", "unbelievable stories of tokenizers", "unbelievable stories of tokenizers", "  two  spaces \n\n  and lines\t ", "a ▁ mark",
    "Überraß déjà-vu 日本語のテキスト عربى 😀", "<s> <0x41> <|endoftext|>", "ﬁne ½ nbsp　wide", "the end", "the " * 300 + "end", "x" * 3000, " " * 2000,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    return left, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plain_groups(text, tokenizers):
    """Groups of ids, from byte offsets collected token by token."""
    left, right = tokenizers
    if not text:
        return []
    from_letter = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    rest = [b for b in range(256) if b not in from_letter.values()]
    from_letter |= {chr(256 + i): b for i, b in enumerate(rest)}
    a = left.encode(" " + text, add_special_tokens=False).ids
    a_bytes = [bytes(from_letter[c] for c in left.id_to_token(i)) for i in a]
    b = right.encode(text)
    b_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    groups, i, j, a_end, b_end, i0, j0 = [], 0, 0, 0, 0, 0, 0
    while i < len(a):
        a_end, i = a_end + len(a_bytes[i]), i + 1
        while b_end < a_end:
            b_end, j = b_end + len(b_bytes[j]), j + 1
        if a_end == b_end:
            groups.append((a[i0:i], b[j0:j]))
            i0, j0 = i, j
    return groups


def test_stored_documents(spark, tmp_path, tokenizers):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    groups = {i: plain_groups(t, tokenizers) for i, t, _ in rows}
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    want = set()
    for i, found in groups.items():
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        want.add((
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    assert {tuple(r) for r in document_alignments(spark, str(tmp_path)).collect()} == want
    assert groups[6] == [] and len(groups[4]) > 3


def test_written_groups_as_arrays(spark):
    rows = spark.createDataFrame([("5,17|9;3|4,8",), ("",)], "g string").select(ids_by_group(F.col("g")))
    assert [[(tuple(g["a"]), tuple(g["b"])) for g in r[0]] for r in rows.collect()] == [[((5, 17), (9,)), ((3,), (4, 8))], []]


def test_rare_pairs_are_joined_as_well(spark):
    """With a low share, only the most frequent pair is sent to the tasks; the sums stay the same."""
    rows = [(1, [(7, 50), (8, 1)]), (2, [(7, 2), (9, 3)]), (3, []), (4, [((1 << 32) + 8, 2)])]
    table = spark.createDataFrame(rows, "row long, links array<struct<pair:long,n:int>>")
    want = [(1, 51, 50, 50 * 52 + 1), (2, 5, 5, 2 * 52 + 9), (4, 2, 2, 4)]
    for share in (1, 2, 1 << 18):
        assert [tuple(r) for r in link_support(table, share).orderBy("row").collect()] == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignments(spark, str(tmp_path)).where(F.lit(True)).count() == 0
