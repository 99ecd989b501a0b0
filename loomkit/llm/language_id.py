"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of one fixed public
vocabulary. The probability of a word is the sum, over all ways to cut it into
pieces, of the product of the piece probabilities; a forward pass over the
word's characters computes that sum without listing the ways. A text's score
in a language is the sum of its words' log probabilities plus the language's
log share, and the prediction is the language with the highest score.

The piece probabilities are fitted by expectation maximisation: a
forward-backward pass over the counted words of each language gives the
expected use of every piece, Spark adds these up, and the sums become the next
probabilities. Only one row per (language, piece) reaches the driver.

Words are runs of letters in lower case, whole sentences in scripts without spaces.
The sums of a long word are scaled up on the way, as they would leave a double's
range. Only for fitting are words of over ``FITTED`` letters cut into parts of that length.

Defined results for unusual input: a null text, or one without a letter, is
``und`` with score 0; with no labelled text to learn from every text is
``und``. Repeated rows are predicted alike.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.storage import bound_text_batches, stored
from loomkit.sources.tables import read_table

RUNS = re.compile(r"[^\W\d_]+")
FITTED = 32
WORD_START = "▁"
UNKNOWN = "und"
FLOOR = 1e-9
SLICE = 1 << 20
CACHED_WORDS = 300_000
COUNTED_WORDS = 100_000
WORDS_AT_ONCE = 4096
TEXTS_AT_ONCE = 256


@dataclass
class PieceModel:
    """Piece probabilities by language; ``index`` maps pieces to rows, and prefixes of pieces to -1."""

    languages: list[str]
    index: dict[str, int]
    probability: np.ndarray
    log_share: np.ndarray


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary file, in its order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i)]


def piece_index(pieces: list[str]) -> dict[str, int]:
    index = {}
    for piece in pieces:
        for end in range(1, len(piece)):
            index.setdefault(piece[:end], -1)
    index.update((piece, i) for i, piece in enumerate(dict.fromkeys(pieces)))
    return index


def slices(text: str) -> Iterator[str]:
    """The text in parts of at most about a million characters, cut at white space where there is any."""
    start = 0
    while len(text) - start > SLICE:
        end = text.rfind(" ", start, start + SLICE) + 1 or start + SLICE
        yield text[start:end]
        start = end
    yield text[start:]


def letters(run: str) -> str:
    """The run without numbers such as ² or ½, which are word characters for a pattern, but no letters."""
    return run if run.isalpha() else "".join(filter(str.isalpha, run))


def lattice(words: list[str], index: dict[str, int]) -> tuple[np.ndarray, ...]:
    """All pieces found in the words: word number, start, end and piece row, sorted by end.

    A character at which no piece starts becomes a piece of its own, the last row.
    """
    unknown = max(index.values(), default=-1) + 1
    word, start, end, piece = [], [], [], []
    for w, text in enumerate(words):
        text = WORD_START + text
        for i in range(len(text)):
            found = False
            for j in range(i + 1, len(text) + 1):
                row = index.get(text[i:j])
                if row is None:
                    break
                if row >= 0:
                    found |= j == i + 1
                    word.append(w), start.append(i), end.append(j), piece.append(row)
            if not found:
                word.append(w), start.append(i), end.append(i + 1), piece.append(unknown)
    arcs = np.array([word, start, end, piece], dtype=np.int64).reshape(4, -1)
    return tuple(arcs[:, np.argsort(arcs[2], kind="stable")])


def forward(arcs: tuple[np.ndarray, ...], weight: np.ndarray, n_words: int) -> np.ndarray:
    """``total[w, e]``: summed probability of all cuttings of word w up to character e; weight: by arc."""
    word, start, end, _ = arcs
    longest = int(end.max(initial=0))
    total = np.zeros((n_words, longest + 1, weight.shape[1]))
    total[:, 0] = 1
    bounds = np.searchsorted(end, np.arange(1, longest + 2))
    for e in range(1, longest + 1):
        own = slice(bounds[e - 1], bounds[e])
        if own.start < own.stop:
            w = word[own]
            first = np.flatnonzero(np.r_[True, w[1:] != w[:-1]])
            total[w[first], e] = np.add.reduceat(total[w, start[own]] * weight[own], first)
    return total


def long_word_score(word: str, model: PieceModel) -> np.ndarray:
    """The same for one long word: only sums that a piece can still start from are kept, scaled up when they get small."""
    text, unknown = WORD_START + word, len(model.probability) - 1
    scale = np.zeros(len(model.languages))
    waiting: dict[int, np.ndarray] = {0: np.ones(len(model.languages))}
    for i in range(len(text)):
        own = waiting.pop(i)
        ends = {}
        for j in range(i + 1, len(text) + 1):
            row = model.index.get(text[i:j])
            if row is None:
                break
            if row >= 0:
                ends[j] = row
        ends.setdefault(i + 1, unknown)
        for j, row in ends.items():
            waiting[j] = waiting.get(j, 0) + own * model.probability[row]
        small = np.max([*waiting.values()], axis=0) < 1e-100
        if small.any():
            for total in waiting.values():
                total[small] *= 1e100
            scale[small] += np.log(1e100)
    return np.log(waiting[len(text)]) - scale


def word_scores(words: list[str], model: PieceModel) -> np.ndarray:
    """Log probability of every word in every language. Few words at a time bound the memory for their pieces."""
    found = np.empty((len(words), len(model.languages)))
    short = [i for i, w in enumerate(words) if len(w) <= FITTED]
    for numbers in (short[i : i + WORDS_AT_ONCE] for i in range(0, len(short), WORDS_AT_ONCE)):
        own = [words[i] for i in numbers]
        arcs = lattice(own, model.index)
        total = forward(arcs, model.probability[arcs[3]], len(own))
        found[numbers] = np.log(total[np.arange(len(own)), [len(w) + 1 for w in own]])
    for i in set(range(len(words))).difference(short):
        found[i] = long_word_score(words[i], model)
    return found


def expected_pieces(languages: np.ndarray, words: list[str], counts: np.ndarray, model: PieceModel) -> np.ndarray:
    """Expected number of uses of every piece by language, given counted words of known languages."""
    word, start, end, piece = arcs = lattice(words, model.index)
    weight = model.probability[piece, languages[word]][:, None]
    ahead = forward(arcs, weight, len(words))[:, :, 0]
    length = np.array([len(w) + 1 for w in words])
    mirrored = np.array([word, length[word] - end, length[word] - start, piece])
    order = np.argsort(mirrored[2] * len(words) + word, kind="stable")
    behind = forward(tuple(mirrored[:, order]), weight[order], len(words))[:, :, 0]
    whole = ahead[np.arange(len(words)), length]
    used = counts[word] * ahead[word, start] * weight[:, 0] * behind[word, length[word] - end] / whole[word]
    out = np.zeros_like(model.probability)
    np.add.at(out, (piece, languages[word]), used)
    return out


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words with counts by language; a count is passed on whenever many words have gathered."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def gathered() -> pd.DataFrame:
        words = ((lang, letters(run), n) for lang, c in counts.items() for run, n in c.items())
        parts = [(lang, word[i : i + FITTED], n) for lang, word, n in words for i in range(0, len(word), FITTED)]
        return pd.DataFrame(parts, columns=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for part in slices(text):
                counts[lang].update(RUNS.findall(part.lower()))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield gathered()
                counts.clear()
    yield gathered()


def fit(docs: DataFrame, vocabulary: str, documents_per_language: int = 4000, rounds: int = 3) -> PieceModel:
    """Fit the models from the columns ``text`` and ``lang``; rows with a null in either take no part.

    A language with more than ``documents_per_language`` texts is represented
    by about that many, chosen by a hash of the text. ``vocabulary`` is the
    path of a sentencepiece model file that the driver can read.
    """
    bound_text_batches()
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    index = piece_index(read_pieces(vocabulary))
    n_pieces = max(index.values(), default=-1) + 2
    share = np.array([sizes[x] for x in languages], dtype=float)
    model = PieceModel(languages, index, np.full((n_pieces, len(languages)), 1 / n_pieces), np.log(share / share.sum()))
    if not languages:
        return model

    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    words = chosen.mapInPandas(count_words, "lang string, word string, n long")
    words = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    number = {x: i for i, x in enumerate(languages)}

    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], model: PieceModel = model) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(model.probability)
            for batch in batches:
                for b in (batch.iloc[i : i + WORDS_AT_ONCE] for i in range(0, len(batch), WORDS_AT_ONCE)):
                    total += expected_pieces(b["lang"].map(number).to_numpy(), b["word"].tolist(), b["n"].to_numpy(), model)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": total[piece, lang]})

        sums = words.mapInPandas(expect, "piece int, lang int, uses double").groupBy("piece", "lang").sum("uses").toPandas()
        uses = np.full_like(model.probability, 0.1)
        uses[sums["piece"], sums["lang"]] += sums["sum(uses)"]
        model = PieceModel(languages, index, np.maximum(uses / uses.sum(0), FLOOR), model.log_share)
    return model


class WordNumbers(dict):
    """Numbers words in order of first use; runs without a letter are -1. ``fresh`` lists the words not scored yet."""

    def __init__(self):
        self.fresh: list[str] = []
        self.words = 0

    def __missing__(self, run: str) -> int:
        word = letters(run)
        if word != run:
            self[run] = self[word] if word else -1
        else:
            self[run] = self.words
            self.words += 1
            self.fresh.append(run)
        return self[run]

    def of(self, text: str | None) -> np.ndarray:
        parts = [np.array(list(map(self.__getitem__, RUNS.findall(p.lower()))), dtype=np.int32) for p in slices(text or "")]
        found = np.concatenate(parts)
        return found[found >= 0]


def summed(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return sum(scores[ids[i : i + SLICE]].sum(0) for i in range(0, len(ids), SLICE))


def best_language(total: np.ndarray, model: PieceModel) -> tuple[str, float]:
    """The language of the highest total, and its share of the probability; without languages ``und``."""
    if not len(total):
        return UNKNOWN, 0.0
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def language_of(text: Column, model: PieceModel) -> Column:
    """A column ``struct<lang_pred, score>``: the likeliest language and its posterior probability."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = WordNumbers()
        known = np.empty((0, len(model.languages)))
        for texts in batches:
            found = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                used = [number.of(text) for text in texts.iloc[first : first + TEXTS_AT_ONCE]]
                known = np.concatenate([known, word_scores(number.fresh, model)])
                number.fresh.clear()
                found += [best_language(summed(known, ids) + model.log_share, model) if len(ids) else (UNKNOWN, 0.0) for ids in used]
                if len(number) > CACHED_WORDS:
                    number.clear()
                    number.words = 0
                    known = known[:0]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    bound_text_batches()
    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every stored document, learnt from two thirds of them: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~is_held_out("doc_id")), vocabulary_path())
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
