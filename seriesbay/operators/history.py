"""Series histories: monthly and yearly tables, gaps between observations, and past values.

Facts are first reduced to one row per series and day, which combines map-side. The windows over
a series then hold at most one row per calendar day, however often its history was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesbay.functions.calendar import utc_date
from seriesbay.functions.changes import change_abs, change_pct
from seriesbay.functions.conform import clean_series_id
from seriesbay.functions.text import strip_ws
from seriesbay.operators.batches import KEY, conform_rows, load_key_summary, verdicts_from_summary
from seriesbay.operators.facts import repair_fact_keys
from seriesbay.schemas import VALUE_TYPE
from seriesbay.session import checkpointed


def _stored_values(facts: DataFrame) -> DataFrame:
    return repair_fact_keys(facts).where(F.col("value").isNotNull())


def monthly_panel(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Each catalogued series on a monthly grid from its first to its last month, without holes.

    A month's value is its newest observation; a month without any repeats the one before, with
    ``observations`` 0. ``year_change_pct`` compares with the row of twelve months earlier.
    """
    newest = F.max(F.struct("date_id", "value"))
    months = _stored_values(facts).groupBy("series_id", F.trunc("date_id", "month").alias("first_day")).agg(
        newest.alias("newest"), F.count(F.lit(1)).alias("found")
    )
    months = months.join(dim_series.select("series_id").distinct(), "series_id", "left_semi")
    by_month = Window.partitionBy("series_id").orderBy("first_day")
    last_carried = F.coalesce(F.add_months(F.lead("first_day").over(by_month), -1), F.col("first_day"))
    grid = months.withColumn("until", last_carried).select(
        "series_id", "first_day", "newest", "found", F.explode(F.expr("sequence(first_day, until, interval 1 month)")).alias("month")
    )
    year_before = F.lag("newest.value", 12).over(Window.partitionBy("series_id").orderBy("month"))
    return grid.select(
        "series_id",
        "month",
        F.col("newest.value").alias("value"),
        F.col("newest.date_id").alias("value_date"),
        F.when(F.col("month") == F.col("first_day"), F.col("found")).otherwise(F.lit(0)).cast("bigint").alias("observations"),
        change_pct(F.col("newest.value"), year_before).alias("year_change_pct"),
    )


def yearly_summary(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Average, range and closing value of each catalogued series per calendar year with observations.

    ``average_change_pct`` compares the average with that of the calendar year before, if it has one.
    """
    average = F.sum("value") / F.count(F.lit(1)).cast("decimal(10,0)")
    years = _stored_values(facts).groupBy("series_id", F.year("date_id").alias("year")).agg(
        F.count(F.lit(1)).alias("observations"),
        average.cast(VALUE_TYPE).alias("average"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.max(F.struct("date_id", "value")).getField("value").alias("closing"),
    )
    by_year = Window.partitionBy("series_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("average").over(by_year))
    attributes = ["series_name", "source", "unit"]
    known = dim_series.select("series_id", *attributes).dropDuplicates(["series_id"])
    return years.withColumn("before", before).join(known, "series_id").select(
        "series_id", "year", *attributes, "observations", "average", "lowest", "highest", "closing",
        change_pct(F.col("average"), F.col("before")).alias("average_change_pct"),
    )


def _weekdays_before(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to, but not on, a day."""
    days = F.datediff(day, F.lit("1900-01-01").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def _whole_periods_between(frequency: Column, earlier: Column, later: Column) -> Column:
    """Periods of a frequency that lie between two days and hold neither; null for irregular series."""
    year = lambda day: F.year(day)
    quarter = lambda day: F.year(day) * 4 + F.quarter(day)
    month = lambda day: F.year(day) * 12 + F.month(day)
    kind = F.lower(strip_ws(frequency))
    return (
        F.when(kind == "daily", _weekdays_before(later) - _weekdays_before(F.date_add(earlier, 1)))
        .when(kind == "monthly", month(later) - month(earlier) - 1)
        .when(kind == "quarterly", quarter(later) - quarter(earlier) - 1)
        .when(kind == "annual", year(later) - year(earlier) - 1)
    ).cast("bigint")


def series_gaps(dim_series: DataFrame, facts: DataFrame, archive: DataFrame) -> DataFrame:
    """Pairs of successive observation dates with whole periods missing between them.

    Dates come from the facts and from an archive kept outside the warehouse. Series without a
    regular frequency may have any gap.
    """
    archived = archive.select(clean_series_id(F.col("series_id")).alias("series_id"), "date_id")
    dates = facts.select(*KEY).unionByName(archived).where(F.col("date_id").isNotNull()).distinct()
    following = F.lead("date_id").over(Window.partitionBy("series_id").orderBy("date_id"))
    pairs = dates.select("series_id", F.col("date_id").alias("gap_after"), following.alias("gap_before"))
    known = dim_series.select("series_id", "frequency").dropDuplicates(["series_id"])
    missing = _whole_periods_between(F.col("frequency"), F.col("gap_after"), F.col("gap_before"))
    return pairs.join(known, "series_id").select(
        "series_id", "gap_after", "gap_before", "frequency", missing.alias("missing_periods")
    ).where(F.col("missing_periods") > 0)


def _accepted_values(batches: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Per accepted load and key, the last value delivered: load_id, KEY, ingest_seq, value and received_at."""
    complete = F.col("series_id").isNotNull() & F.col("date_id").isNotNull() & F.col("value").isNotNull()
    place = F.when(complete, F.col("ingest_seq"))
    # Used for the verdicts and for the values, so it is computed once.
    summary = checkpointed(
        load_key_summary(
            conform_rows(batches),
            F.max(place).alias("ingest_seq"),
            F.max_by("value", place).alias("value"),
            F.max_by("received_at", place).alias("received_at"),
        )
    )
    accepted = verdicts_from_summary(summary, dim_series).where(F.col("status") == "accepted").select("load_id")
    return summary.where(F.col("ingest_seq").isNotNull()).join(accepted, "load_id", "left_semi")


def revision_history(batches: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Every value that accepted loads gave an observation, with the loads that set and replaced it.

    A load counts with its last delivered value of a key, so a key has at most one row per load
    when its values are put in order. A load that repeats the value before starts no version.
    """
    values = _accepted_values(batches, dim_series)
    in_order = Window.partitionBy(*KEY).orderBy("ingest_seq")
    changed = ~F.col("value").eqNullSafe(F.col("before"))
    versions = values.withColumn("before", F.lag("value").over(in_order)).where(changed)
    return versions.select(
        *KEY,
        F.row_number().over(in_order).cast("int").alias("version"),
        "value",
        "load_id",
        "received_at",
        F.lead("load_id").over(in_order).alias("replaced_by"),
        change_abs(F.col("value"), F.col("before")).alias("revision"),
    )


def point_in_time_panel(batches: DataFrame, dim_series: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What was known of each series at every month end from ``first`` to ``last``, two month starts.

    A snapshot knows the accepted loads received in or before its month; of a key's known values the
    one delivered last counts, even if another arrived later. ``final_value`` is what all loads say.
    A key keeps one value per month of receipt, so its history stays short however often it is sent.
    """
    received = F.trunc(utc_date(F.col("received_at")), "month")
    after = F.add_months(F.lit(last), 1)
    # Loads received before the first snapshot count from there on, those after the last one only for the final value.
    month = F.when(received > last, after).when(received < first, F.lit(first)).otherwise(F.coalesce(received, after))
    given = _accepted_values(batches, dim_series).groupBy(*KEY, month.alias("month")).agg(F.max(F.struct("ingest_seq", "value")).alias("newest"))
    keys = checkpointed(
        given.groupBy(*KEY).agg(
            F.min("month").alias("since"), F.max("newest").alias("final"), F.collect_list(F.struct("month", "newest")).alias("versions")
        )
    )
    started = keys.where(F.col("since") <= last).groupBy("series_id", "since").agg(F.count(F.lit(1)).alias("keys"), F.max("date_id").alias("date_id"))
    snapshots = F.explode(F.sequence("since", F.lit(last), F.expr("interval 1 month"))).alias("month")
    panel = started.select("series_id", "keys", "date_id", snapshots).groupBy("series_id", "month").agg(
        F.sum("keys").alias("known_keys"), F.max("date_id").alias("date_id")
    )
    known = F.filter("versions", lambda v: v["month"] <= F.col("panel.month"))
    latest = F.array_max(F.transform(known, lambda v: v["newest"]))["value"]
    return panel.alias("panel").join(keys, KEY).select(
        F.last_day("panel.month").alias("snapshot"),
        "series_id",
        "known_keys",
        F.col("date_id").alias("latest_date"),
        latest.alias("latest_value"),
        F.col("final.value").alias("final_value"),
        change_abs(F.col("final.value"), latest).alias("revision"),
    )


def spikes(facts: DataFrame, times: int = 5) -> DataFrame:
    """Values that jump away from both neighbours by more than ``2 * times`` the series' median change.

    All comparisons are between decimals: the distance is held against ``times`` the sum of the middle
    two changes. Every window is over a series, so the facts are shuffled once for all of them.
    """
    series = Window.partitionBy("series_id")
    by_date = series.orderBy("date_id")
    rows = _stored_values(facts).select(
        *KEY, "value", F.lag("value").over(by_date).alias("prev_value"), F.lead("value").over(by_date).alias("next_value")
    ).withColumn("change", F.abs(F.col("value") - F.col("prev_value")))
    ranked = rows.select("*", F.row_number().over(series.orderBy(F.col("change").asc_nulls_last())).alias("place"), F.count("change").over(series).alias("changes"))
    at = lambda place: F.max(F.when(F.col("place") == place, F.col("change"))).over(series)
    middle = ranked.withColumn("middle", at(F.floor((F.col("changes") + 1) / 2)) + at(F.floor(F.col("changes") / 2) + 1))
    value, before, behind = (F.col(name) for name in ("value", "prev_value", "next_value"))
    distance = F.least(F.abs(value - before), F.abs(value - behind))
    typical = F.col("middle").cast("double") / 2
    return middle.where(
        (((value > before) & (value > behind)) | ((value < before) & (value < behind))) & (distance > F.col("middle") * F.lit(times))
    ).select(*KEY, "value", "prev_value", "next_value", typical.alias("typical_change"), F.try_divide(distance.cast("double"), typical).alias("ratio"))
