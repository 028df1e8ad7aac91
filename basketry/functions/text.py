"""Whitespace trimming and default values for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, ltrim, when

from basketry.schemas import UNKNOWN

# Unicode whitespace plus the four ASCII separators. Spark's built-in `trim` only removes plain spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    *range(0x001C, 0x0021),
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_not_blank(text: Column) -> Column:
    """Return true for non-blank text, false for blank text, and null for null input."""
    return ltrim(text, lit(WHITESPACE)) != ""


def default_if_empty(text: Column, default: str = UNKNOWN) -> Column:
    """Replace null or empty strings with `default`."""
    return when(text != "", text).otherwise(default)
