"""Summed segmentations against a plain recursion, and accuracy on unseen texts."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from loomkit.llm import language_id as li


def plain_sum(text, probability):
    """Sum over all cuttings of the products of the pieces' probabilities."""
    if not text:
        return 1.0
    return sum(p * plain_sum(text[len(piece) :], probability) for piece, p in probability.items() if text.startswith(piece))


def model(pieces, columns):
    index = li.piece_index(pieces)
    return li.PieceModel(["a", "b"], index, np.array([*columns, [1e-6, 1e-5]]), np.log([0.5, 0.5]))


def test_forward_and_expected_counts():
    pieces = ["▁", "▁a", "a", "b", "ab", "aba", "▁ab", "c"]
    columns = np.random.default_rng(0).random((len(pieces), 2)) / 4
    m = model(pieces, columns)
    words = ["a", "ab", "ababab", "cab", "bbbb", "zb"]
    found = li.word_scores(words, m)
    for k in range(2):
        known = dict(zip(pieces, columns[:, k])) | {"z": [1e-6, 1e-5][k]}
        assert np.allclose(found[:, k], [np.log(plain_sum("▁" + w, known)) for w in words])
    for word in ("zab" * 5, "ab" * 9):  # the way of long words gives the same sums
        assert np.allclose(li.long_word_score(word, m), li.word_scores([word], m)[0])
    counts, language = np.array([3.0, 1, 2, 1, 5, 1]), np.array([0, 1, 0, 1, 0, 1])
    uses = li.expected_pieces(language, words, counts, m)
    step = 1e-6
    for piece, k in ((1, 0), (3, 0), (4, 1)):  # the expected use is the slope of the log sum by the log probability
        more = columns.copy()
        more[piece, k] *= 1 + step
        slope = (li.word_scores(words, model(pieces, more)) - found)[:, k] / step
        assert abs(uses[piece, k] - (slope * counts)[language == k].sum()) < 1e-3


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(0)
    word = {"x": lambda: "".join(rng.choices(["the", "ing", "re"], k=2)), "y": lambda: "".join(rng.choices(["eau", "ion", "té"], k=2))}
    rows = [(" ".join(word[x]() for _ in range(12)), x) for x in "xy" * 40]
    path = li.vocabulary_path() if "TOKENIZER_DIR" in os.environ else ""
    fitted = li.fit(spark.createDataFrame([*rows[:60], ("no label", None), (None, "x")], "text string, lang string"), path)
    odd = [("", "und"), (None, "und"), ("12 !?", "und"), ("² ½ ① Ⅷ ٣", "und"), ("THEING RETHE " * 90_000, "x"), ("eauté" * 5000, "y")]
    test = spark.createDataFrame([*rows[60:], *odd], "text string, lang string")
    found = test.select("lang", li.language_of(F.col("text"), fitted).alias("p")).collect()
    assert [r.p.lang_pred for r in found] == [r.lang for r in found]
    assert all(0 <= r.p.score <= 1 for r in found)
    none = li.fit(test.limit(0), path)
    assert {r.p.lang_pred for r in test.select(li.language_of(F.col("text"), none).alias("p")).collect()} == {"und"}


def test_long_unspaced_words_are_summed_whole():
    """A pair of letters that only one piece covers, across every place where a cut could fall."""
    rng = np.random.default_rng(5)
    pieces = ["▁", "a", "b", "ab", "ba"]
    columns = rng.random((len(pieces), 2)) / 3
    word = "".join(rng.choice(["a", "b"], 3000))
    want = []
    for k in range(2):
        known, log_total = dict(zip(pieces, columns[:, k])), [0.0]
        for end in range(1, len(word) + 2):
            text = "▁" + word
            ways = [log_total[end - n] + np.log(known[text[end - n : end]]) for n in (1, 2) if end >= n and text[end - n : end] in known]
            log_total.append(np.logaddexp.reduce(ways))
        want.append(log_total[-1])
    assert np.allclose(li.word_scores([word], model(pieces, columns))[0], want)


def test_stored_table_predictions_never_learn_from_held_out_documents(spark, tmp_path):
    """Every held-out document carries a wrong label; predictions must still follow the others."""
    rng = random.Random(2)
    word = {"x": lambda: "".join(rng.choices(["the", "ing", "re"], k=2)), "y": lambda: "".join(rng.choices(["eau", "ion", "té"], k=2))}
    rows = []
    for i in range(240):
        x = "xy"[i % 2]
        out = zlib.crc32(str(i).encode()) % 3 == 1
        rows.append((i, " ".join(word[x]() for _ in range(12)), "wrong" if out else x, x, out))
    spark.createDataFrame([(*r[:3], "s") for r in rows], "doc_id long, text string, lang string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in li.document_languages(spark, str(tmp_path)).collect()}
    assert {(i, got[i].held_out, got[i].lang_pred) for i, *_ in rows} == {(i, out, x) for i, _, _, x, out in rows}
