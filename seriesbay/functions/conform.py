"""Conforming delivered observation text to the warehouse types.

Delivered rows carry series codes with stray white space, dates with or without a time part, and
values as decimal text mixed with missing-value tokens (``..``, ``n/a``, ``NA``, ``-``, ``nan``,
``inf``, blank) and thousands separators. Everything unreadable becomes null; nothing throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesbay.functions.text import empty_to_null, strip_ws
from seriesbay.schemas import VALUE_TYPE

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number of zeros only, whatever its exponent.
ZERO_TEXT = r"^[+-]?[0.]+([eE].*)?$"

# A calendar date at the start of the text; a T or a space and a time may follow it.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME_SEPARATORS = ("T", " ")

# Stored values are decimal(20, 8): magnitudes of 10^12 or more do not fit.
VALUE_LIMIT = 10**12


def clean_series_id(c: Column) -> Column:
    """Series code with surrounding white space removed, case kept; empty becomes null."""
    return empty_to_null(strip_ws(c))


def iso_date(c: Column) -> Column:
    """Date of text starting ``yyyy-mm-dd``; impossible dates and other text become null."""
    head = F.substring(c, 1, 10)
    follows = (F.length(c) == 10) | F.substring(c, 11, 1).isin(*ISO_TIME_SEPARATORS)
    return F.when(head.rlike(ISO_DATE) & follows, head.try_cast("date"))


def decimal_value(c: Column) -> Column:
    """Trimmed decimal text rounded half up to 8 places; tokens, non-numbers and overflow are null."""
    return value_and_overflow(c)[0]


def oversized_value(c: Column) -> Column:
    """True when the text is a finite decimal number too large for the stored precision.

    Such a value would silently become null; loads use this flag to fail instead.
    """
    return value_and_overflow(c)[1]


def value_and_overflow(c: Column) -> tuple[Column, Column]:
    """The stored value of decimal text and whether it is a number of 10^12 or more.

    A number just below 10^12 that only rounding to eight places lifts to it can't be stored
    either: its value is null, so its row counts as incomplete, but it isn't too large.
    """
    text = strip_ws(c)
    number_like = text.rlike(DECIMAL_TEXT)
    value = F.when(number_like, F.coalesce(text.try_cast(VALUE_TYPE), F.when(text.rlike(ZERO_TEXT), F.lit(0).cast(VALUE_TYPE))))
    below = F.abs(text.try_cast("decimal(38,20)")) < VALUE_LIMIT
    return value, F.coalesce(number_like & value.isNull() & ~F.coalesce(below, F.lit(False)), F.lit(False))


def conformed_observation_columns() -> dict[str, Column]:
    """Typed columns of a delivered observation row, plus the oversized flag, keyed by name."""
    value, oversized = value_and_overflow(F.col("value"))
    return {
        "series_id": clean_series_id(F.col("series_id")),
        "date_id": iso_date(F.col("date_id")),
        "value": value,
        "release_date": iso_date(F.col("release_date")),
        "oversized": oversized,
    }
