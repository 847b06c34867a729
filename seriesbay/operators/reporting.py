"""Reporting operators: latest values, changes, freshness and per-source summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesbay.functions.changes import MAX_AGE_DAYS, change_abs, change_pct, series_status
from seriesbay.operators.facts import (
    latest_and_previous,
    latest_rows,
    newest_rows,
    series_key_stats,
    with_previous,
)

SERIES_ATTRIBUTES = ["series_name", "source", "unit", "frequency"]


def _catalog(dim_series: DataFrame, *cols: str) -> DataFrame:
    # A dimension written without key checks may repeat a series; report each series once.
    return dim_series.select("series_id", *cols).dropDuplicates(["series_id"])


def latest_value_per_series(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Each catalogued series with its newest observation, value (even null) and load time."""
    latest = latest_rows(facts)
    return _catalog(dim_series, *SERIES_ATTRIBUTES).join(latest, "series_id", "inner").select(
        "series_id",
        *SERIES_ATTRIBUTES,
        "latest_date",
        F.col("value").alias("latest_value"),
        "fetched_at",
    )


def change_vs_prev_period(facts: DataFrame) -> DataFrame:
    """Each fact series' newest value against its previous stored value, however far back."""
    lp = latest_and_previous(facts)
    return lp.select(
        "series_id",
        "latest_date",
        "latest_value",
        "prev_date",
        "prev_value",
        change_abs(F.col("latest_value"), F.col("prev_value")).alias("change_abs"),
        change_pct(F.col("latest_value"), F.col("prev_value")).alias("change_pct"),
    )


def latest_with_change(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Dashboard table: catalog attributes, newest and previous value, and the change."""
    lp = latest_and_previous(facts)
    return _catalog(dim_series, *SERIES_ATTRIBUTES).join(lp, "series_id", "inner").select(
        "series_id",
        *SERIES_ATTRIBUTES,
        "latest_date",
        "latest_value",
        "fetched_at",
        "prev_date",
        "prev_value",
        change_abs(F.col("latest_value"), F.col("prev_value")).alias("change_abs"),
        change_pct(F.col("latest_value"), F.col("prev_value")).alias("change_pct"),
    )


def data_freshness(facts: DataFrame) -> DataFrame:
    """Newest load time and newest observation date per fact series, over all rows."""
    return facts.groupBy("series_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("date_id").alias("latest_observation_date"),
    )


def series_lookup(dim_series: DataFrame, facts: DataFrame, series_id: str) -> DataFrame:
    """Latest date and value of one catalogued series; no row if it is unknown or empty.

    The filter on the series key reaches the Parquet scan of both tables.
    """
    one = F.col("series_id") == F.lit(series_id)
    latest = latest_rows(facts.where(one))
    known = dim_series.where(one).select("series_id").distinct()
    return latest.join(known, "series_id", "left_semi").select(
        "series_id", "latest_date", F.col("value").alias("latest_value")
    )


def latest_value_as_of(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Each fact series' newest observation dated on or before as_of."""
    latest = latest_rows(facts.where(F.col("date_id") <= F.lit(as_of)))
    return latest.select("series_id", F.col("latest_date").alias("as_of_date"), "value", "fetched_at")


def top_n_per_series(facts: DataFrame, n: int) -> DataFrame:
    """Each series' n newest repaired facts, rn 1 newest."""
    return newest_rows(facts, n).select("series_id", "date_id", "value", "rn")


def change_abs_history(facts: DataFrame) -> DataFrame:
    """Absolute change of every repaired fact from its series' previous stored fact."""
    h = with_previous(facts)
    return h.select(
        "series_id", "date_id", "prev_date", change_abs(F.col("value"), F.col("prev_value")).alias("change_abs")
    )


def change_pct_history(facts: DataFrame) -> DataFrame:
    """Relative change of every repaired fact from its series' previous stored fact."""
    h = with_previous(facts)
    return h.select("series_id", "date_id", change_pct(F.col("value"), F.col("prev_value")).alias("change_pct"))


def top_movers(dim_series: DataFrame, facts: DataFrame, k: int) -> DataFrame:
    """Per source, the k catalogued series whose newest value moved most relative to the previous.

    Ranked by |change_pct| descending, then series_id. The rank limit runs before the shuffle by
    source, so a source with very many series sends only k candidates per map task.
    """
    moves = latest_and_previous(facts).select(
        "series_id", change_pct(F.col("latest_value"), F.col("prev_value")).alias("change_pct")
    )
    ranked = _catalog(dim_series, "source").join(moves, "series_id", "inner").where(F.col("change_pct").isNotNull())
    by_move = Window.partitionBy("source").orderBy(F.abs("change_pct").desc(), F.col("series_id").asc())
    return (
        ranked.withColumn("mover_rank", F.row_number().over(by_move).cast("int"))
        .where(F.col("mover_rank") <= k)
        .select("source", "mover_rank", "series_id", "change_pct")
    )


def series_health_report(
    dim_series: DataFrame, facts: DataFrame, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """One health row per catalogued series: size, newest and previous value, change, status."""
    stats = series_key_stats(facts)
    lp = latest_and_previous(facts).select("series_id", "latest_value", "prev_value")
    base = _catalog(dim_series).join(stats, "series_id", "left").join(lp, "series_id", "left")
    return base.select(
        "series_id",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "latest_date",
        "latest_value",
        "prev_value",
        change_abs(F.col("latest_value"), F.col("prev_value")).alias("change_abs"),
        "last_fetched_at",
        series_status(F.col("row_count"), F.col("latest_date"), as_of, max_age_days).alias("status"),
    )


def freshness_by_source(
    dim_series: DataFrame, facts: DataFrame, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Per source: how many series are ok, stale or empty, and its newest load time."""
    per_series = facts.groupBy("series_id").agg(
        F.max("date_id").alias("latest_date"), F.max("fetched_at").alias("last_fetched_at")
    )
    rows = _catalog(dim_series, "source").join(per_series, "series_id", "left")
    status = series_status(
        F.when(F.col("latest_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)), F.col("latest_date"), as_of, max_age_days
    )
    rows = rows.withColumn("status", status)
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.count_if(F.col("status") == "ok").alias("ok_count"),
        F.count_if(F.col("status") == "stale").alias("stale_count"),
        F.count_if(F.col("status") == "no_data").alias("no_data_count"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def approx_distinct_series_per_source(dim_series: DataFrame, facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact catalog size and a HyperLogLog estimate of its series holding data.

    Fact rows are first reduced to their series (combined map-side, so a series with very many
    rows sends one row per map task), then matched to the catalog and sketched per source. The
    estimate is capped at the catalog count, which it can never truly exceed.
    """
    catalog = _catalog(dim_series, "source")
    sizes = catalog.groupBy("source").agg(F.count(F.lit(1)).alias("catalog_series"))
    with_data = (
        facts.select("series_id")
        .distinct()
        .join(catalog, "series_id", "inner")
        .groupBy("source")
        .agg(F.approx_count_distinct("series_id", rsd).alias("_approx"))
    )
    return sizes.join(with_data, "source", "left").select(
        "source",
        "catalog_series",
        F.least(F.coalesce(F.col("_approx"), F.lit(0)), F.col("catalog_series")).cast("bigint").alias("approx_with_data"),
    )


def approx_staleness_quantiles(
    dim_series: DataFrame, facts: DataFrame, as_of: dt.date, accuracy: int = 10000
) -> DataFrame:
    """Per source: approximate median, 90th and 99th percentile age in days of series' newest dates.

    ``percentile_approx`` returns observed ages; with the default accuracy the rank error is at
    most 1/accuracy of the series count.
    """
    newest = facts.groupBy("series_id").agg(F.max("date_id").alias("latest_date"))
    ages = _catalog(dim_series, "source").join(newest, "series_id", "inner").select(
        "source", F.datediff(F.lit(as_of), F.col("latest_date")).alias("age_days")
    )
    q = F.percentile_approx("age_days", [0.5, 0.9, 0.99], accuracy)
    return ages.groupBy("source").agg(F.count(F.lit(1)).alias("series_with_data"), q.alias("_q")).select(
        "source",
        "series_with_data",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )
