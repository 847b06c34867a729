"""Building blocks over the fact table: key repair, recency ranking and per-series summaries.

The fact table is keyed by ``(series_id, date_id)`` but may hold repeats written without key
checks. Wherever a key has several rows, the one with the latest ``fetched_at`` counts, then the
larger ``value``, a null value last. That order is the natural order of the struct
``(fetched_at, value, release_date)``, where null sorts lowest, so a single ``max`` aggregate
picks the winner and Spark combines it map-side before the shuffle.

Skew: one series may hold a large share of all rows. Per-series work therefore either uses
aggregates that combine map-side (``max`` of a struct, counts), or ranks with a row limit that
Spark applies before the shuffle (``WindowGroupLimit``). Full per-series history (ranks and
changes over every row) is windowed after key repair, where a series holds at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["series_id", "date_id"]


def _winner() -> Column:
    return F.max(F.struct("fetched_at", "value", "release_date")).alias("_w")


def repair_fact_keys(facts: DataFrame) -> DataFrame:
    """One row per (series_id, date_id): the row with the latest fetched_at, then larger value.

    Rows are dealt out by their content before copies combine. The tasks that combine them sort
    their rows, and a task that reads a large file would otherwise sort all of it.
    """
    dealt = facts.select(*KEY, "value", "release_date", "fetched_at").repartition(F.xxhash64(*KEY, "value", "fetched_at"))
    return dealt.groupBy(*KEY).agg(_winner()).select(
        *KEY,
        F.col("_w.value").alias("value"),
        F.col("_w.release_date").alias("release_date"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def newest_rows(facts: DataFrame, n: int) -> DataFrame:
    """Repaired facts of each series' n newest dates, with rn 1 (newest) .. n.

    Keys are repaired first, so copies of a row combine map-side whatever their number. The
    ``row_number() <= n`` filter then plans as a partial ``WindowGroupLimit`` before the shuffle
    by series: at most n rows per series leave each map task, whatever the size of the series.
    """
    newest_first = Window.partitionBy("series_id").orderBy(F.col("date_id").desc())
    ranked = repair_fact_keys(facts).withColumn("rn", F.row_number().over(newest_first).cast("int"))
    return ranked.where(F.col("rn") <= n)


def latest_rows(facts: DataFrame) -> DataFrame:
    """Each series' newest repaired fact: (series_id, latest_date, value, release_date, fetched_at).

    Newest date first, then the key-repair order, as one map-side-combined ``max`` per series.
    """
    best = F.max(F.struct("date_id", "fetched_at", "value", "release_date")).alias("_n")
    return facts.groupBy("series_id").agg(best).select(
        "series_id",
        F.col("_n.date_id").alias("latest_date"),
        F.col("_n.value").alias("value"),
        F.col("_n.release_date").alias("release_date"),
        F.col("_n.fetched_at").alias("fetched_at"),
    )


def latest_and_previous(facts: DataFrame) -> DataFrame:
    """Per series: latest_date, latest_value, fetched_at, prev_date, prev_value (null if one fact).

    One scan: keys are repaired, and of each series only the two newest rows per map task leave
    for the series' task, however long its history is.
    """
    row = lambda rn: F.max(F.when(F.col("rn") == rn, F.struct("date_id", "value", "fetched_at")))
    return newest_rows(facts, 2).groupBy("series_id").agg(row(1).alias("_n"), row(2).alias("_p")).select(
        "series_id",
        F.col("_n.date_id").alias("latest_date"),
        F.col("_n.value").alias("latest_value"),
        F.col("_n.fetched_at").alias("fetched_at"),
        F.col("_p.date_id").alias("prev_date"),
        F.col("_p.value").alias("prev_value"),
    )


def series_key_stats(facts: DataFrame) -> DataFrame:
    """Per fact series: row_count (distinct dates), latest_date, last_fetched_at."""
    return facts.groupBy("series_id").agg(
        F.count_distinct("date_id").alias("row_count"),
        F.max("date_id").alias("latest_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def _series_history(facts: DataFrame) -> DataFrame:
    # Keys are repaired first (copies combine map-side), then the window shuffles by series; a
    # series then holds at most one row per calendar day, however many copies it had.
    return repair_fact_keys(facts)


def recency_rank(facts: DataFrame) -> DataFrame:
    """Every repaired fact with rn numbering its series from newest (1) to oldest."""
    newest_first = Window.partitionBy("series_id").orderBy(F.col("date_id").desc())
    return _series_history(facts).select(
        "series_id", "date_id", "value", F.row_number().over(newest_first).cast("int").alias("rn")
    )


def with_previous(facts: DataFrame) -> DataFrame:
    """Every repaired fact with prev_date and prev_value of the series' next older fact."""
    oldest_first = Window.partitionBy("series_id").orderBy("date_id")
    return _series_history(facts).select(
        "series_id",
        "date_id",
        "value",
        F.lag("date_id").over(oldest_first).alias("prev_date"),
        F.lag("value").over(oldest_first).alias("prev_value"),
    )
