"""Unicode-aware text normalization for searching and matching."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, trim

from tillworks.functions.columns import ColumnOrName

# Code points with the Unicode White_Space property. Spark's trim() only strips ASCII spaces.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def search_key(text: ColumnOrName) -> Column:
    """Strip and lowercase text for case-insensitive search."""
    return lower(strip_whitespace(text))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase and strip text, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"\p{IsWhite_Space}+", " "))
