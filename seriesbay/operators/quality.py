"""Data checks: series sizes and staleness, key audits and orphaned facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesbay.functions.changes import MAX_AGE_DAYS, is_stale, series_status
from seriesbay.functions.conform import oversized_value
from seriesbay.operators.facts import series_key_stats


class SeriesValidationError(RuntimeError):
    """Raised after validation when any series is not ok; ``report`` holds the status rows."""

    def __init__(self, failed: int, report: DataFrame):
        super().__init__(f"{failed} series failed validation (no data or stale)")
        self.failed = failed
        self.report = report


def _catalog_ids(dim_series: DataFrame) -> DataFrame:
    return dim_series.select("series_id").dropDuplicates(["series_id"])


def series_row_count(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct observation dates held for each catalogued series; 0 when none."""
    stats = series_key_stats(facts).select("series_id", "row_count")
    return _catalog_ids(dim_series).join(stats, "series_id", "left").select(
        "series_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def series_latest_date(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Newest observation date of each catalogued series; null when none."""
    newest = facts.groupBy("series_id").agg(F.max("date_id").alias("latest_date"))
    return _catalog_ids(dim_series).join(newest, "series_id", "left").select("series_id", "latest_date")


def stale_flag(facts: DataFrame, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Per fact series: newest date and whether it is older than the allowed age."""
    newest = facts.groupBy("series_id").agg(F.max("date_id").alias("latest_date"))
    return newest.select("series_id", "latest_date", is_stale(F.col("latest_date"), as_of, max_age_days).alias("is_stale"))


def validate_series(dim_series: DataFrame, facts: DataFrame, as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Status per catalogued series: no_data, stale (by observation date) or ok."""
    stats = series_key_stats(facts).select("series_id", "row_count", "latest_date")
    rows = _catalog_ids(dim_series).join(stats, "series_id", "left")
    return rows.select(
        "series_id",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "latest_date",
        series_status(F.col("row_count"), F.col("latest_date"), as_of, max_age_days).alias("status"),
    )


def raise_if_not_ok(report: DataFrame) -> DataFrame:
    """Return the report when every status is ok; otherwise raise with the report attached.

    Only the count of failing series reaches the driver.
    """
    failed = report.where(F.col("status") != "ok").count()
    if failed:
        raise SeriesValidationError(failed, report)
    return report


def key_audit(dim_series: DataFrame, dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per violation: duplicate keys, null keys and missing required attributes."""

    def duplicates(df: DataFrame, table: str, keys: list[str], key_text) -> DataFrame:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        return (
            df.where(not_null)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit("duplicate_key").alias("check_name"),
                key_text.alias("key_text"),
                "row_count",
            )
        )

    def counted(df: DataFrame, table: str, checks: dict[str, object]) -> DataFrame:
        counts = df.agg(*(F.count_if(cond).alias(name) for name, cond in checks.items()))
        stacked = F.explode(
            F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("row_count")) for name in checks))
        )
        return (
            counts.select(stacked.alias("c"))
            .select(
                F.lit(table).alias("table_name"),
                F.col("c.check_name").alias("check_name"),
                F.lit(None).cast("string").alias("key_text"),
                F.col("c.row_count").cast("bigint").alias("row_count"),
            )
            .where(F.col("row_count") > 0)
        )

    date_text = F.date_format("date_id", "yyyy-MM-dd")
    parts = [
        duplicates(dim_series, "dim_series", ["series_id"], F.col("series_id")),
        duplicates(dim_date, "dim_date", ["date_id"], date_text),
        duplicates(facts, "fact_observation", ["series_id", "date_id"], F.concat_ws("|", "series_id", date_text)),
        counted(
            dim_series,
            "dim_series",
            {
                "null_key": F.col("series_id").isNull(),
                "null_series_name": F.col("series_name").isNull(),
                "null_source": F.col("source").isNull(),
            },
        ),
        counted(dim_date, "dim_date", {"null_key": F.col("date_id").isNull()}),
        counted(facts, "fact_observation", {"null_key": F.col("series_id").isNull() | F.col("date_id").isNull()}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_check(facts: DataFrame, dim_series: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact keys whose series or date is missing from its dimension, with their row counts.

    Facts are first reduced to distinct keys (combined map-side), so the dimension joins see at
    most one row per series and day.
    """
    keys = facts.groupBy("series_id", "date_id").agg(F.count(F.lit(1)).alias("row_count"))
    known_series = _catalog_ids(dim_series).withColumn("_s", F.lit(True))
    known_dates = dim_date.select("date_id").dropDuplicates(["date_id"]).withColumn("_d", F.lit(True))
    flagged = keys.join(known_series, "series_id", "left").join(known_dates, "date_id", "left")
    return flagged.select(
        "series_id",
        "date_id",
        F.col("_s").isNull().alias("missing_series"),
        F.col("_d").isNull().alias("missing_date"),
        F.col("row_count").cast("bigint").alias("row_count"),
    ).where(F.col("missing_series") | F.col("missing_date"))


def value_overflow_check(batches: DataFrame) -> DataFrame:
    """Delivered rows whose value is a finite number too large for decimal(20, 8).

    Such rows would otherwise become null and vanish; loads that carry them must fail.
    """
    return (
        batches.where(oversized_value(F.col("value")))
        .select("load_id", "ingest_seq", "series_id", F.col("value").alias("value_text"))
        .dropDuplicates(["ingest_seq"])
    )
