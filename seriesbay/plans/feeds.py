"""Feed-response jobs over a warehouse folder holding ``feed_payloads`` and ``feed_requests``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.functions import feeds as fx
from seriesbay.functions.changes import MAX_AGE_DAYS
from seriesbay.operators import feeds as ops
from seriesbay.operators import provider
from seriesbay.plans.reports import REPORT_AS_OF, validate_series
from seriesbay.session import work_dir
from seriesbay.sources.tables import read_table, read_tables, write_and_reload, write_table


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_attempts(read_table(spark, tables_dir, "feed_payloads"))


def html_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct attempt: whether its body is a web page rather than data."""
    payloads = read_table(spark, tables_dir, "feed_payloads")
    return payloads.select(*ops.ATTEMPT, fx.is_html(F.col("body")).alias("is_html")).dropDuplicates(ops.ATTEMPT)


def payload_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line preview of each web-page body, for error messages."""
    payloads = read_table(spark, tables_dir, "feed_payloads").where(fx.is_html(F.col("body")))
    return payloads.select(*ops.ATTEMPT, fx.preview(F.col("body")).alias("preview")).dropDuplicates(ops.ATTEMPT)


def line_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null body split into clean, non-blank lines."""
    payloads = read_table(spark, tables_dir, "feed_payloads").where(F.col("body").isNotNull())
    return payloads.select(*ops.ATTEMPT, fx.clean_lines(F.col("body")).alias("lines")).dropDuplicates(ops.ATTEMPT)


def header_locate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header line of each non-HTML body with at least one clean line."""
    p = _profiles(spark, tables_dir)
    return p.where(F.col("header_line").isNotNull()).select(*ops.ATTEMPT, "header_line", "header_text").dropDuplicates(ops.ATTEMPT)


def csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every data line after each body's header."""
    return ops.data_row_fields(_profiles(spark, tables_dir)).select(*ops.ROW, "fields").dropDuplicates(ops.ROW)


def column_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, series and value column positions of each body, by name, by position, or a shape error."""
    p = _profiles(spark, tables_dir).where(F.col("header_line").isNotNull())
    return p.select(*ops.ATTEMPT, "date_pos", "series_pos", "value_pos", "resolved_by").dropDuplicates(ops.ATTEMPT)


def _resolved_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _profiles(spark, tables_dir).where(F.col("resolved_by").isin("name", "position"))
    return ops.data_row_fields(p)


def date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data row's date text and date, read by the form chosen once per body."""
    rows = _resolved_rows(spark, tables_dir)
    return rows.select(
        *ops.ROW, "date_text", fx.feed_date(F.col("date_text"), F.col("uses_primary_dates")).alias("date_id")
    ).dropDuplicates(ops.ROW)


def value_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data row's value text and decimal value."""
    rows = _resolved_rows(spark, tables_dir)
    text = fx.field_text(F.col("fields"), F.col("value_pos"))
    return rows.select(*ops.ATTEMPT, "line_no", text.alias("value_text"), fx.feed_value(text).alias("value")).dropDuplicates(ops.ROW)


def observation_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four canonical observation columns of every data row, nulls kept."""
    rows = ops.observation_rows(_profiles(spark, tables_dir))
    return rows.select(*ops.ROW, "series_id", "date_id", "value", "release_date").dropDuplicates(ops.ROW)


def first_good_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the first usable attempt, else the last attempt's error."""
    return ops.first_good_payload(ops.attempt_outcomes(_profiles(spark, tables_dir)))


def feed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, complete observations of each request's first usable response."""
    rows = ops.parsed_observations(_profiles(spark, tables_dir))
    return rows.select(*ops.ATTEMPT, "line_no", "series_id", "date_id", "value", "release_date")


def payload_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write unusable attempts (bodies included) to their own table; returns it without bodies."""
    q = ops.quarantine(_profiles(spark, tables_dir))
    written = write_and_reload(spark, q, out_dir or work_dir(spark, "payload_quarantine"), "payload_quarantine")
    return written.select(*ops.ATTEMPT, "landed_at", "reason", "preview")


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: layout profile of its body."""
    return ops.payload_profile(_profiles(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refresh run: request outcomes and failed attempts by reason."""
    requests, payloads = read_tables(spark, tables_dir, "feed_requests", "feed_payloads")
    return ops.run_summary(requests, ops.profile_attempts(payloads))


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful request: asked codes missing from the response, and codes returned unasked."""
    requests, payloads = read_tables(spark, tables_dir, "feed_requests", "feed_payloads")
    return ops.request_coverage(requests, ops.profile_attempts(payloads))


def _staged_profiles(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Profiles of all attempts, written once for the steps that read them."""
    return write_and_reload(spark, ops.staged_profiles(_profiles(spark, tables_dir)), folder, "attempt_profiles")


def source_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per series, whether the warehouse holds what the provider's responses say.

    The keys that differ or are missing are written to ``key_differences`` with both values.
    """
    folder = out_dir or work_dir(spark, "source_reconciliation")
    parsed = ops.parsed_observations(_staged_profiles(spark, tables_dir, folder))
    compared = write_and_reload(spark, provider.compared_keys(parsed, read_table(spark, tables_dir, "fact_observation")), folder, "compared_keys")
    write_table(compared.where(F.col("state").isin("differing", "missing")), folder, "key_differences")
    return provider.source_reconciliation(compared)


def stale_series_causes(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """For each series that fails validation, why it has no fresh data."""
    profiles = _staged_profiles(spark, tables_dir, work_dir(spark, "stale_series_causes"))
    validated = validate_series(spark, tables_dir, as_of, max_age_days)
    return provider.stale_series_causes(validated, read_table(spark, tables_dir, "feed_requests"), profiles)


def series_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations of each request's codes over its date range."""
    requests, facts = read_tables(spark, tables_dir, "feed_requests", "fact_observation")
    return ops.series_extract(requests, facts)
