"""Column expressions for splitting and typing delimited text lines.

Everything here is a plain Spark column expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ also matches before a line terminator at the end.
# Base-10 integer with an optional sign and nothing else (no spaces).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: sign, digits, optional fraction; surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*\z"


def split_dropping_trailing_empty(col: Column, delimiter: str) -> Column:
    """Split ``col`` on a literal delimiter the way ``String.split`` does on the JVM.

    Empty fields at the end are dropped, leading and inner empty fields are
    kept, an empty string gives one empty field and a non-empty string made
    only of delimiters gives no fields at all.

    For a delimiter made of one repeated character (``::``, a space, ``|``)
    the empty end fields are removed before splitting: the JVM matches the
    delimiter from the left, so a run of that character at the end of the
    line is all delimiters exactly when its length is a multiple of the
    delimiter's; such a run is cut with one regular expression. Other
    delimiters go through the general rule below.
    """
    if len(set(delimiter)) != 1:
        return split_on_pattern(col, re.escape(delimiter))
    c = re.escape(delimiter[0])
    stripped = F.regexp_replace(col, rf"(?<!{c})(?:{c}{{{len(delimiter)}}})+\z", "")
    return _split_stripped(col, stripped, re.escape(delimiter))


def split_on_white_space(col: Column) -> Column:
    """Split on every single white-space character, empty end fields dropped."""
    return _split_stripped(col, F.regexp_replace(col, r"(?<!\s)\s+\z", ""), r"\s")


def _split_stripped(col: Column, stripped: Column, pattern: str) -> Column:
    # Looks at the whole text again only if it begins with a delimiter; `stripped` stays in one place.
    no_fields = col.rlike(rf"^(?:{pattern})+\z")
    return F.when(no_fields, F.array().cast("array<string>")).otherwise(F.split(stripped, pattern, -1))


def split_on_pattern(col: Column, pattern: str) -> Column:
    """Split ``col`` on a regular expression with the same rules as above."""
    parts = F.split(col, pattern, -1)
    last_filled_from_end = F.array_position(F.reverse(F.transform(parts, lambda x: x != "")), True)
    keep = F.when(last_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - last_filled_from_end + 1
    )
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep.cast("int")))


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, null when the line is shorter."""
    return F.get(fields, position - 1)


def int32_or_null(col: Column) -> Column:
    """The text as a signed 32-bit integer; null for any other character or on overflow."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def decimal_or_null(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, spaces around allowed."""
    number = F.regexp_extract(col, DECIMAL_PATTERN, 1)
    return F.when(col.rlike(DECIMAL_PATTERN), number.try_cast("double"))
