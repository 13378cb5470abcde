"""Text predicates used by the review and campaign audits.

White space here means exactly space, tab, carriage return and line feed.
Lengths are counted in Unicode code points (Spark's ``length`` on strings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as white space: space, tab, CR, LF.
WHITESPACE = " \t\r\n"


def strip_ws(c: Column) -> Column:
    """``c`` without leading and trailing white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for an empty or white-space-only text; null for a null text."""
    return strip_ws(c) == F.lit("")


def is_padded(c: Column) -> Column:
    """True for a non-blank text with leading or trailing white space."""
    stripped = strip_ws(c)
    return (stripped != F.lit("")) & (stripped != c)


def code_points(c: Column) -> Column:
    """Length of a text in Unicode code points."""
    return F.length(c)
