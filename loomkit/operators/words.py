"""Word counting over a table of text lines (``value string``).

Counts are declared as ``groupBy().count()``, so each task combines its own
words before the shuffle and a frequent word never sends more than one row
per task across the network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.words import classifier_tokens, space_words
from loomkit.operators.ordering import top_k

LINE_BYTES_IN_TASK = 1 << 19


def explode_words(lines: DataFrame) -> DataFrame:
    """One row per space-separated word: value, 1-based pos, word.

    Every row repeats its line, so a line of 4,000 words stands in 4,000 rows. Parquet
    stores a repeated value once, but only while the different values of a file fit its
    dictionary (1 MB by default). Lines are therefore dealt over tasks of LINE_BYTES_IN_TASK.
    """
    size = lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    dealt = lines.repartition(size // LINE_BYTES_IN_TASK + 1)
    return dealt.select("value", F.posexplode(space_words(F.col("value"))).alias("pos", "word")).select(
        "value", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame) -> DataFrame:
    """The words of every line, one per row, without their positions."""
    return lines.select(F.explode(space_words(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every word in all lines: word, n."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order, numbered 1..k."""
    ranked = top_k(counts, [F.desc("n"), F.asc("word")], k)
    return ranked.select(F.col("pos").cast("int").alias("pos"), "word", "n")


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every classifier token (lower-cased, split on white space)."""
    tokens = lines.select(F.explode(classifier_tokens(F.col("value"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def approx_top_words(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words whose count exceeds ``support`` of all words, found with bounded memory.

    Every task keeps a mergeable Misra-Gries summary of at most
    ceil(1/error) counters (``mapInPandas``), so no task holds more than
    that many words whatever the corpus size. The summaries are added up
    per word after one shuffle of at most that many rows per task. Summed
    counts undercount by at most ``error`` of all words N, so keeping the
    words whose summed count is at least (support - error) * N returns every
    word above ``support`` * N and none below (support - 2 * error) * N,
    with counts between exact - error * N and exact.
    """
    counters = math.ceil(1.0 / error)

    # Defined here so the function ships to the Python workers by value.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Misra-Gries summary of one partition's words, kept to ``counters`` entries.

        Each Arrow batch is counted with pandas and merged into the running
        summary; whenever the summary grows past ``counters`` entries, the
        (counters+1)-th largest count is subtracted from every entry and
        entries that reach zero are dropped. Memory is bounded by the summary
        plus one batch, and each word's count is low by at most
        (words seen) / (counters + 1).
        """
        summary = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch["word"].value_counts()
            summary = summary.add(seen, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.to_numpy(dtype="int64")})

    all_words = words(lines)
    summaries = all_words.mapInPandas(summarise, "word string, n bigint")
    total = all_words.select(F.count(F.lit(1))).scalar()
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= total * F.lit(support - error)).select("word", "n")
