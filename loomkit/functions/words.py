"""Word splitting rules as column expressions.

Two rules are in use. The word-count jobs split a line on the single space
character only; tabs, carriage returns and punctuation stay inside words and
case matters. The text classifier lower-cases first and splits on every
white-space character, as ``pyspark.ml.feature.Tokenizer`` does. Both drop
empty pieces at the end of the text and keep leading and inner ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.functions.lines import split_dropping_trailing_empty, split_on_white_space

def space_words(text: Column) -> Column:
    """Words of a line split on single spaces (case and punctuation kept)."""
    return split_dropping_trailing_empty(text, " ")


def classifier_tokens(text: Column) -> Column:
    """Lower-cased text split on each white-space character; null stays null."""
    return split_on_white_space(F.lower(text))
