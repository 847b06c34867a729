"""Reporting and data-check jobs over a warehouse folder.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a DataFrame. Reports
are pinned to a reporting date so that reruns reproduce; pass ``as_of`` for another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.functions.calendar import calendar_columns
from seriesbay.functions.changes import MAX_AGE_DAYS
from seriesbay.operators import facts as fact_ops
from seriesbay.operators import history, quality, reporting
from seriesbay.sources.tables import read_table, read_tables

# Default reporting date: the end of the warehouse's observation span.
REPORT_AS_OF = dt.date(2026, 12, 31)
# Default date for point-in-time lookups.
POINT_IN_TIME = dt.date(2020, 12, 31)
# Headline series looked up after each refresh.
HEADLINE_SERIES = "HQRDPOL"
# Newest observations kept per series, and movers listed per source.
NEWEST_PER_SERIES = 2
MOVERS_PER_SOURCE = 5


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_observation")


def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each series' observations from newest (1) to oldest."""
    return fact_ops.recency_rank(_facts(spark, tables_dir))


def top_n_per_series(spark: SparkSession, tables_dir: str, n: int = NEWEST_PER_SERIES) -> DataFrame:
    """Each series' n newest observations."""
    return reporting.top_n_per_series(_facts(spark, tables_dir), n)


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogued series with its newest observation, value and load time."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.latest_value_per_series(dim_series, facts)


def change_vs_prev_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' newest value against its previous stored value."""
    return reporting.change_vs_prev_period(_facts(spark, tables_dir))


def change_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute change of every observation from the series' previous stored one."""
    return reporting.change_abs_history(_facts(spark, tables_dir))


def change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change of every observation from the series' previous stored one."""
    return reporting.change_pct_history(_facts(spark, tables_dir))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest load time and newest observation date of each series."""
    return reporting.data_freshness(_facts(spark, tables_dir))


def series_lookup(spark: SparkSession, tables_dir: str, series_id: str = HEADLINE_SERIES) -> DataFrame:
    """Latest date and value of one named series."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.series_lookup(dim_series, facts, series_id)


def latest_with_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table of catalogued series with newest value, previous value and change."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.latest_with_change(dim_series, facts)


def top_movers(spark: SparkSession, tables_dir: str, k: int = MOVERS_PER_SOURCE) -> DataFrame:
    """Per source, the series whose newest value moved most relative to the previous one."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.top_movers(dim_series, facts, k)


def latest_value_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = POINT_IN_TIME) -> DataFrame:
    """Each series' newest observation on or before as_of."""
    return reporting.latest_value_as_of(_facts(spark, tables_dir), as_of)


def series_health_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """One health row per catalogued series."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.series_health_report(dim_series, facts, as_of, max_age_days)


def freshness_by_source(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Per source: ok, stale and empty series counts and the newest load time."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.freshness_by_source(dim_series, facts, as_of, max_age_days)


def approx_distinct_series_per_source(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: catalog size and an estimate of how many of its series hold data."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.approx_distinct_series_per_source(dim_series, facts, rsd)


def approx_staleness_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per source: approximate median and tail age of series' newest observations."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return reporting.approx_staleness_quantiles(dim_series, facts, as_of)


def series_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations held per catalogued series; 0 when none."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return quality.series_row_count(dim_series, facts)


def series_latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest observation date per catalogued series; null when none."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return quality.series_latest_date(dim_series, facts)


def stale_flag(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Flag series whose newest observation is older than the allowed age."""
    return quality.stale_flag(_facts(spark, tables_dir), as_of, max_age_days)


def validate_series(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = REPORT_AS_OF,
    max_age_days: int = MAX_AGE_DAYS,
    series_id: str | None = None,
) -> DataFrame:
    """Validation status (no_data, stale or ok) per catalogued series, or of one series.

    Returns the rows; ``seriesbay.operators.quality.raise_if_not_ok`` turns failures into an
    exception for schedulers.
    """
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    if series_id is not None:
        dim_series, facts = (table.where(F.col("series_id") == series_id) for table in (dim_series, facts))
    return quality.validate_series(dim_series, facts, as_of, max_age_days)


def monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All series on one monthly grid without holes, with the change on a year earlier."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return history.monthly_panel(dim_series, facts)


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' average, range and closing value per calendar year."""
    dim_series, facts = read_tables(spark, tables_dir, "dim_series", "fact_observation")
    return history.yearly_summary(dim_series, facts)


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between observations that are longer than a series' frequency allows."""
    dim_series, facts, archive = read_tables(spark, tables_dir, "dim_series", "fact_observation", "observation_archive")
    return history.series_gaps(dim_series, facts, archive)


def spike_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single observations that jump far beyond their series' usual change and straight back."""
    return history.spikes(_facts(spark, tables_dir))


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys, null keys and missing required attributes in the warehouse tables."""
    dim_series, dim_date, facts = read_tables(spark, tables_dir, "dim_series", "dim_date", "fact_observation")
    return quality.key_audit(dim_series, dim_date, facts)


def orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose series or date is missing from its dimension."""
    dim_series, dim_date, facts = read_tables(spark, tables_dir, "dim_series", "dim_date", "fact_observation")
    return quality.orphan_check(facts, dim_series, dim_date)


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, quarter and month of every date in the date dimension."""
    return read_table(spark, tables_dir, "dim_date").select(*calendar_columns())
