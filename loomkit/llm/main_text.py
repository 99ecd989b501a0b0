"""Main text of web pages by a conditional random field over their text blocks.

A page's DOM is cut into leaf blocks: runs of text without a block-level tag
inside; images, scripts and unknown elements do not part the text around them. Each block has features from its ancestors' tags and names and from its
text. A linear-chain model weighs the features and how labels follow each other,
and Viterbi decoding finds the best labelling of the whole page. It is trained on
labelled pages (see ``page_layouts``) and sent to the tasks, which handle pages
one by one.

Scripts, styles, form controls, titles and the head are never text. A head without
an end tag ends where a browser ends it: at the body, or at the first text or tag that
can't stand in a head. Character references are decoded, white space in a block becomes one space, and the blocks of main
text are joined by a space in page order.

Defined results for unusual input: null, empty and markup-only pages have an empty
text; broken markup is read as far as it goes; repeated pages are handled each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.page_layouts import MAIN, labelled_pages
from loomkit.llm.storage import bound_text_batches
from loomkit.sources.tables import read_table

BLOCK = set("""address article aside blockquote body br caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure footer
    form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li listing main menu nav ol optgroup option p plaintext pre search section summary
    table tbody td tfoot th thead title tr ul xmp""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style noscript template svg select textarea button option iframe object canvas".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSES_ALL = BLOCK | HIDDEN  # their end tags also end what was opened inside and left open
NAME = re.compile(r"[a-z]+")
FEATURES = 1 << 14


class Blocks(HTMLParser):
    """Collects ``found``: the blocks' text, features and whether they stand in an element marked as main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.around: Counter = Counter()
        self.text: list[tuple[str, bool]] = []
        self.hidden = 0
        self.found: list[tuple[str, list[str], bool]] = []

    def handle_starttag(self, tag, attributes):
        if tag == "body" and "in template" not in self.around:
            self.handle_endtag("title")
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.close_head()
        if tag == "p" or tag in ENDS_PARAGRAPH:
            self.close_paragraph()
        if tag in BLOCK and not self.hidden:
            self.flush()
        if tag in VOID:
            return
        names = [f"in {tag}"]
        for key, value in attributes:
            if key in ("class", "id", "role"):
                names += [f"name {x}" for x in NAME.findall((value or "").lower())]
            elif key == MAIN:
                names.append(MAIN)
        self.open.append((tag, names))
        self.around.update(names)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if f"in {tag}" not in self.around:
            return
        if tag in BLOCK and not self.hidden:
            self.flush()
        if tag not in CLOSES_ALL:  # a stray inline end does not close the blocks opened since
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            self.forget(self.open.pop(at))
            return
        while self.open:
            last = self.open.pop()
            self.forget(last)
            if last[0] == tag:
                return

    def forget(self, element):
        self.hidden -= element[0] in HIDDEN
        self.around -= Counter(element[1])

    def close_head(self):
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def close_paragraph(self):
        for tag, _ in reversed(self.open):
            if tag == "p":
                return self.handle_endtag("p")
            if tag in CLOSES_ALL:
                return None
        return None

    def handle_data(self, data):
        if data.strip():
            self.close_head()
        if not self.hidden:
            self.text.append((data, "in a" in self.around))

    def flush(self):
        text = " ".join("".join(t for t, _ in self.text).split())
        if text:
            self.found.append((text, self.features(text), MAIN in self.around))
        self.text.clear()

    def features(self, text: str) -> list[str]:
        linked = sum(len(t) for t, link in self.text if link) / max(1, sum(len(t) for t, _ in self.text))
        n_words = text.count(" ") + 1
        own = [f"parent {next((t for t, _ in reversed(self.open) if t in CLOSES_ALL), '')}"]
        own += [f"words {min(7, n_words.bit_length())}", f"linked {round(3 * linked)}", f"ends {text[-1] in '.!?…'}"]
        own += ["copyright"] * ("©" in text or "copyright" in text.lower())
        return own + [x for x in self.around if x != MAIN]


def blocks(html: str | None) -> list[tuple[str, list[str], bool]]:
    parser = Blocks()
    parser.feed(html or "")
    if not parser.rawdata.startswith("<!"):  # else a comment that never ends
        parser.close()
    parser.flush()
    return parser.found


def numbered(features: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in ["any", *features]])


class Field:
    """Weights of the features by label (0 other, 1 main text) and of each pair of labels that follow each other."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 2))
        self.follow = np.zeros((2, 2))

    def scores(self, page: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum(0) for f in page])

    def decode(self, page: list[np.ndarray]) -> list[int]:
        """The best labels, by Viterbi."""
        if not page:
            return []
        score, back = self.scores(page), []
        best = score[0]
        for own in score[1:]:
            ways = best[:, None] + self.follow
            back.append(ways.argmax(0))
            best = ways.max(0) + own
        labels = [int(best.argmax())]
        for way in reversed(back):
            labels.append(int(way[labels[-1]]))
        return labels[::-1]

    def expected(self, page: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each block's label and expected number of each pair, by forward and backward sums."""
        score = self.scores(page)
        score = np.exp(score - score.max(1, keepdims=True))
        follow, ahead, behind = np.exp(self.follow), [score[0] / score[0].sum()], [np.ones(2)]
        for own in score[1:]:
            now = ahead[-1] @ follow * own
            ahead.append(now / now.sum())
        for own in score[:0:-1]:
            now = follow @ (own * behind[-1])
            behind.append(now / now.sum())
        behind.reverse()
        single = np.array(ahead) * np.array(behind)
        pairs = np.zeros((2, 2))
        for a, own, b in zip(ahead, score[1:], behind[1:]):
            both = a[:, None] * follow * (own * b)
            pairs += both / both.sum()
        return single / single.sum(1, keepdims=True), pairs


def train(pages: list[str], epochs: int = 6) -> Field:
    """Raise the likelihood of the pages' labels step by step; pages mark their main text with MAIN."""
    field = Field()
    squares, follow_squares = np.full(field.weights.shape, 1e-2), np.full((2, 2), 1.0)
    data = [(list(map(numbered, (f for _, f, _ in found))), [int(main) for *_, main in found]) for found in map(blocks, pages) if found]
    for _ in range(epochs):
        for page, labels in data:
            single, pairs = field.expected(page)
            pairs = -pairs
            np.add.at(pairs, (labels[:-1], labels[1:]), 1)
            wrong = np.eye(2)[labels] - single
            at = np.concatenate(page)
            unique, place = np.unique(at, return_inverse=True)
            slope = np.zeros((len(unique), 2))
            np.add.at(slope, place, np.repeat(wrong, [len(f) for f in page], axis=0))
            slope -= 1e-3 * field.weights[unique]
            squares[unique] += slope**2
            field.weights[unique] += 0.2 * slope / np.sqrt(squares[unique])
            follow_squares += pairs**2
            field.follow += 0.2 * pairs / np.sqrt(follow_squares)
    return field


@cache
def trained(n_pages: int = 1500) -> Field:
    """The model for the common layouts; training takes a few seconds, once a session."""
    return train(labelled_pages(n_pages))


def main_text(html: str | None, field: Field) -> str:
    found = blocks(html)
    labels = field.decode([numbered(f) for _, f, _ in found])
    return " ".join(text for (text, _, _), main in zip(found, labels) if main)


def main_text_of(html: Column, field: Field) -> Column:
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(h, field) for h in pages], dtype=object)

    bound_text_batches()
    return F.pandas_udf(extract, "string")(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page: page_id, url, text, n_chars."""
    pages = read_table(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", main_text_of(F.col("html"), trained()).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
