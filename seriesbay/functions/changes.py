"""Period-over-period arithmetic and age checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesbay.schemas import CHANGE_TYPE

# Series whose newest observation is older than this many days are stale.
MAX_AGE_DAYS = 120


def change_abs(current: Column, previous: Column) -> Column:
    """current - previous in exact decimal arithmetic; null if either is null."""
    return (current - previous).cast(CHANGE_TYPE)


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous as a double fraction with a signed denominator.

    Null when either side is null or previous is zero. The difference is exact (decimal), the
    division is in doubles; adding 0.0 turns a negative zero into +0.0.
    """
    diff = (current - previous).cast("double")
    ratio = F.try_divide(diff, previous.cast("double")) + F.lit(0.0)
    return F.when(previous != 0, ratio)


def stale_cutoff(as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> Column:
    """Oldest newest-date that still counts as fresh."""
    return F.date_sub(F.lit(as_of), max_age_days)


def is_stale(latest_date: Column, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> Column:
    """True when the newest date is before as_of minus max_age_days; exactly that age passes."""
    return latest_date < stale_cutoff(as_of, max_age_days)


def series_status(row_count: Column, latest_date: Column, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> Column:
    """no_data, stale or ok: no data is tested first, then age by observation date."""
    return (
        F.when(F.coalesce(row_count, F.lit(0)) == 0, F.lit("no_data"))
        .when(is_stale(latest_date, as_of, max_age_days), F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
