"""Word-count jobs over the ``corpus_lines`` table (one text line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import words as ops
from loomkit.plans.line_sql import WHITE_SPACE_RE, regex_split_sql, split_sql
from loomkit.sources.tables import read_lines


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "corpus_lines")


def explode_words(spark: SparkSession, base: str) -> DataFrame:
    """One row per space-separated token of every line, with its position."""
    return ops.explode_words(corpus(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every space-separated word of the corpus, unordered."""
    return ops.word_count(corpus(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most frequent words, ties by word."""
    return ops.top_words(ops.word_count(corpus(spark, base)), 20)


def token_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Corpus-wide counts of the text classifier's tokens."""
    return ops.token_counts(corpus(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Words above 0.1% of all words, found with bounded memory per task."""
    return ops.approx_top_words(corpus(spark, base), support=0.001, error=0.0005)


# The same results stated as SQL (DuckDB dialect) over ``corpus_lines``.

_SPACE_WORDS = split_sql("value", " ")

EXPLODE_WORDS_SQL = f"""
SELECT value, CAST(pos AS INTEGER) AS pos, w[pos] AS word
FROM (SELECT value, w, generate_subscripts(w, 1) AS pos FROM (SELECT value, {_SPACE_WORDS} AS w FROM corpus_lines))"""

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS n FROM (SELECT unnest({_SPACE_WORDS}) AS word FROM corpus_lines) GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, word, n FROM (
    SELECT ROW_NUMBER() OVER (ORDER BY n DESC, word) AS pos, word, n FROM ({WORD_COUNT_SQL}))
WHERE pos <= 20"""

TOKEN_FREQUENCIES_SQL = f"""
SELECT token, COUNT(*) AS n
FROM (SELECT unnest({regex_split_sql("lower(value)", WHITE_SPACE_RE)}) AS token FROM corpus_lines)
GROUP BY token"""
