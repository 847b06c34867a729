"""Text helpers as native column expressions (Java regular expressions, no Python UDFs).

Spark's ``trim`` removes only spaces. Feeds and delivered codes carry tabs, non-breaking spaces
and other white space, so stripping here uses the full white-space set below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters: ASCII tab, line feed, vertical tab, form feed, carriage return,
# the separators U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000 (the characters Python's str.isspace accepts).
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same white-space characters as a plain string, for Spark's character-set trims.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Line boundaries: CR LF, LF, CR, vertical tab, form feed, U+001C..U+001E, U+0085, U+2028 and
# U+2029 (the boundaries Python's str.splitlines uses).
LINE_BOUNDARY = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def lstrip_ws(c: Column) -> Column:
    """Remove leading white space only."""
    return F.ltrim(c, F.lit(WHITE_SPACE_CHARS))


def rstrip_ws(c: Column) -> Column:
    """Remove trailing white space only."""
    return F.rtrim(c, F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True for an empty or all-white-space string."""
    return strip_ws(c) == F.lit("")


def empty_to_null(c: Column) -> Column:
    """Null for an empty string, the string otherwise."""
    return F.when(c != F.lit(""), c)


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of one character."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
