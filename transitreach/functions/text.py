"""Column expressions for text: whitespace tokenising and decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return and
# form feed. Other spaces, such as U+00A0, belong to words.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"

# A finite decimal: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around a value before it is parsed.
_EDGE_SPACE = "^[\\s\\u00A0]+|[\\s\\u00A0]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Array of the maximal runs of non-separator characters; never an empty token."""
    return F.filter(F.split(_col(c), WORD_SEPARATORS), lambda t: t != F.lit(""))


def strip_edges(c) -> Column:
    """The value without surrounding white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_decimal(c) -> Column:
    """The value as a double when, once trimmed, it is a finite decimal number.

    Comma decimals, ``null``, ``NaN``, words, blanks, null and numbers that
    overflow to infinity all give null.
    """
    s = strip_edges(c)
    v = s.try_cast("double")
    ok = s.rlike(DECIMAL_PATTERN) & v.isNotNull() & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v)


def is_blank(c) -> Column:
    """True for an empty value or one made only of white space."""
    return strip_edges(c) == F.lit("")
