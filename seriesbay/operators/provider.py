"""Comparing the warehouse with what the data provider sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesbay.functions.changes import change_abs
from seriesbay.operators import feeds as feed_ops
from seriesbay.operators.batches import KEY, last_write_wins
from seriesbay.operators.facts import repair_fact_keys


def compared_keys(parsed: DataFrame, facts: DataFrame) -> DataFrame:
    """Observation keys of the provider's responses and of the warehouse, side by side.

    ``state`` is matching, differing, missing (not stored) or not_in_feed; the last only for stored
    dates between the first and the last that the responses give for the series.
    """
    sent = last_write_wins(parsed.select(*KEY, "request_id", "line_no", "value"), ["request_id", "line_no"])
    sent = sent.select(*KEY, F.col("value").alias("feed_value"), F.lit(True).alias("sent"))
    stored = repair_fact_keys(facts).select(*KEY, F.col("value").alias("stored_value"), F.lit(True).alias("stored"))
    # After the key repair a series has at most one row per calendar day in this window.
    series = Window.partitionBy("series_id")
    sent_date = F.when(F.col("sent"), F.col("date_id"))
    both = sent.join(stored, KEY, "full_outer").select(
        "*", F.min(sent_date).over(series).alias("first_sent"), F.max(sent_date).over(series).alias("last_sent")
    )
    state = (
        F.when(F.col("sent").isNull(), "not_in_feed")
        .when(F.col("stored").isNull(), "missing")
        .when(F.col("feed_value").eqNullSafe(F.col("stored_value")), "matching")
        .otherwise("differing")
    )
    return both.where(F.col("date_id").between(F.col("first_sent"), F.col("last_sent"))).select(
        *KEY, "feed_value", "stored_value", state.alias("state")
    )


def source_reconciliation(compared: DataFrame) -> DataFrame:
    """Per series that the responses hold, how many of its keys agree with the warehouse."""
    states = ["matching", "differing", "missing", "not_in_feed"]
    difference = F.abs(change_abs(F.col("feed_value"), F.col("stored_value")))
    return compared.groupBy("series_id").agg(
        F.count_if(F.col("state") != "not_in_feed").alias("feed_keys"),
        *(F.count_if(F.col("state") == state).alias(state) for state in states),
        F.max(difference).alias("max_difference"),
    )


def stale_series_causes(validated: DataFrame, requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Why each series without fresh data lacks it, judged by the last open-ended request for it.

    ``validated`` has the status rows of all series. Requests for a closed date range bring nothing
    new and don't count.
    """
    failing = validated.where(F.col("status") != "ok").select("series_id", "status", "latest_date")
    asked = requests.where(F.lower(F.trim("date_to")) == "now").select(
        F.explode("series_codes").alias("series_id"), F.struct("requested_at", "request_id").alias("request")
    )
    last = asked.groupBy("series_id").agg(F.max("request").getField("request_id").alias("request_id"))
    outcomes = feed_ops.attempt_outcomes(profiles)
    newest = (
        feed_ops.parsed_observations(profiles)
        .groupBy("request_id", "series_id")
        .agg(F.max("date_id").alias("newest_feed_date"))
    )
    answers = feed_ops.first_good_payload(outcomes).select("request_id", "outcome")
    found = failing.join(last, "series_id", "left").join(answers, "request_id", "left").join(newest, ["request_id", "series_id"], "left")
    cause = (
        F.when(F.col("request_id").isNull(), "never_requested")
        .when(F.col("outcome").isNull(), "unanswered")
        .when(F.col("outcome") == "failed", "failed")
        .when(F.col("newest_feed_date").isNull(), "not_returned")
        .when(F.col("latest_date").isNull() | (F.col("latest_date") < F.col("newest_feed_date")), "not_loaded")
        .otherwise("no_newer_data")
    )
    return found.select(
        "series_id", "status", "latest_date", F.col("request_id").alias("last_request_id"), "newest_feed_date", cause.alias("cause")
    )
