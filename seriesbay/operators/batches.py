"""Operators over delivered observation rows (``observation_batches``).

Rows arrive as text with a load id, a delivery sequence number (``ingest_seq``, ascending with
the load) and the load's receipt time. Exact copies share an ``ingest_seq``. Conforming is a
narrow projection; everything keyed by ``(series_id, date_id)`` is combined map-side, so a series
re-sent in every load never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesbay.functions.conform import conformed_observation_columns
from seriesbay.operators.columns import pinned_struct
from seriesbay.operators.facts import repair_fact_keys
from seriesbay.session import checkpointed

KEY = ["series_id", "date_id"]
REQUIRED = ["series_id", "date_id", "value"]
# Columns a delivered batch must carry, even when all of a column's values are null.
DELIVERED_COLUMNS = ["load_id", "ingest_seq", "received_at", "series_id", "date_id", "value", "release_date"]


def conform_rows(batches: DataFrame) -> DataFrame:
    """Typed rows: load_id, ingest_seq, received_at, series_id, date_id, value, release_date, oversized.

    Unreadable text becomes null; ``oversized`` flags a finite value too large to store. The
    cleaning expressions are evaluated once per row even when later filters test their results.
    """
    missing = [c for c in DELIVERED_COLUMNS if c not in batches.columns]
    if missing:
        raise ValueError(f"observation batch lacks required columns: {', '.join(missing)}")
    return pinned_struct(batches, ["load_id", "ingest_seq", "received_at"], conformed_observation_columns())


def complete(rows: DataFrame) -> DataFrame:
    """Rows with series, date and value all present."""
    return rows.dropna(subset=REQUIRED)


def conformed_batch(batches: DataFrame) -> DataFrame:
    """Conformed, complete rows, one per distinct ingest_seq."""
    return (
        complete(conform_rows(batches))
        .select("load_id", "ingest_seq", "series_id", "date_id", "value", "release_date")
        .dropDuplicates(["ingest_seq"])
    )


def incomplete_counts(batches: DataFrame) -> DataFrame:
    """Per load: rows, rows missing each required column, rows dropped and kept (copies counted)."""
    rows = conform_rows(batches)
    missing = {c: F.col(c).isNull() for c in REQUIRED}
    dropped = missing["series_id"] | missing["date_id"] | missing["value"]
    return rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_total"),
        F.count_if(missing["series_id"]).alias("missing_series"),
        F.count_if(missing["date_id"]).alias("missing_date"),
        F.count_if(missing["value"]).alias("missing_value"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(~dropped).alias("kept"),
    )


def load_counts(batches: DataFrame) -> DataFrame:
    """Per load: rows submitted for upsert after cleaning, copies and repeats included."""
    rows = conform_rows(batches)
    kept = F.col("series_id").isNotNull() & F.col("date_id").isNotNull() & F.col("value").isNotNull()
    return rows.groupBy("load_id").agg(F.count_if(kept).alias("row_count"))


def load_stamps(batches: DataFrame) -> DataFrame:
    """Per load: the one load time stamped on every fact it writes (its receipt time)."""
    return batches.groupBy("load_id").agg(F.max("received_at").alias("fetched_at"))


def last_write_wins(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per (series_id, date_id): the row greatest by ``order`` (e.g. request, then line).

    A ``max`` over a struct led by the order columns; it combines map-side before the shuffle.
    """
    carried = [c for c in rows.columns if c not in KEY and c not in order]
    best = F.max(F.struct(*order, *carried)).alias("_b")
    return rows.groupBy(*KEY).agg(best).select(*KEY, *(F.col(f"_b.{c}").alias(c) for c in order + carried))


def latest_delivery(rows: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """One row per (series_id, date_id): the complete row with the greatest sequence number.

    ``rows`` are conformed rows, complete or not. Incomplete rows get a null ordering, which
    ``max_by`` ignores, and keys without any complete row are dropped after the aggregate. Not
    filtering first matters: Spark would push such a filter below the projection and evaluate
    every cleaning expression twice. ``max_by`` per column keeps fixed-width aggregation
    buffers, so Spark uses its code-generated hash aggregate with map-side combining. Rows
    sharing a sequence number are identical copies.
    """
    ordering = F.when(F.col("value").isNotNull(), F.col(seq))
    carried = [c for c in rows.columns if c not in KEY and c != seq]
    best = rows.groupBy(*KEY).agg(F.max(ordering).alias(seq), *(F.max_by(c, ordering).alias(c) for c in carried))
    return best.where(F.col(seq).isNotNull() & F.col("series_id").isNotNull() & F.col("date_id").isNotNull())


def batch_last_write_wins(batches: DataFrame) -> DataFrame:
    """Last delivered complete row per observation key, as upserting in delivery order would leave."""
    rows = conform_rows(batches).select("series_id", "date_id", "ingest_seq", "value", "release_date", "load_id")
    return latest_delivery(rows).select(
        "series_id", "date_id", "value", "release_date", "ingest_seq", "load_id"
    )


def batch_key_repeats(batches: DataFrame) -> DataFrame:
    """Per load, keys delivered more than once: deliveries, distinct values and the winning value."""
    rows = complete(conform_rows(batches))
    deliveries = rows.groupBy("load_id", *KEY, "ingest_seq").agg(F.max("value").alias("value"))
    return (
        deliveries.groupBy("load_id", *KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("value").alias("distinct_values"),
            F.max(F.struct("ingest_seq", "value")).getField("value").alias("winning_value"),
        )
        .where(F.col("deliveries") >= 2)
    )


def distinct_dates(batches: DataFrame) -> DataFrame:
    """Distinct observation dates of the complete rows of a batch."""
    return complete(conform_rows(batches)).select("date_id").distinct()


def upsert_key_classes(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Counts of batch keys to insert, batch keys to update, and fact keys left untouched."""
    batch_keys = complete(conform_rows(batches)).select(*KEY).distinct().withColumn("_b", F.lit(True))
    fact_keys = facts.select(*KEY).distinct().withColumn("_f", F.lit(True))
    both = batch_keys.join(fact_keys, KEY, "full_outer")
    counts = both.agg(
        F.count_if(F.col("_b") & F.col("_f").isNull()).alias("inserted"),
        F.count_if(F.col("_b") & F.col("_f")).alias("updated"),
        F.count_if(F.col("_f") & F.col("_b").isNull()).alias("untouched"),
    )
    classes = ["inserted", "updated", "untouched"]
    stacked = F.explode(F.array(*(F.struct(F.lit(c).alias("key_class"), F.col(c).alias("key_count")) for c in classes)))
    return counts.select(stacked.alias("k")).select(
        F.col("k.key_class").alias("key_class"), F.col("k.key_count").cast("bigint").alias("key_count")
    )


def revision_log(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored observations a batch would change: old value, new value and the revision."""
    incoming = batch_last_write_wins(batches).select(*KEY, F.col("value").alias("new_value"), "load_id")
    stored = repair_fact_keys(facts).select(*KEY, F.col("value").alias("old_value"))
    joined = incoming.join(stored, KEY, "inner")
    return joined.where(~F.col("new_value").eqNullSafe(F.col("old_value"))).select(
        *KEY,
        "old_value",
        "new_value",
        (F.col("new_value") - F.col("old_value")).cast("decimal(21,8)").alias("revision"),
        "load_id",
    )


def load_key_summary(rows: DataFrame, *more: Column, keys: list[str] = KEY) -> DataFrame:
    """Per load and ``keys`` of conformed rows: rows_in, rows_kept and any oversized value.

    Every per-load check is derived from this one aggregate, so the rows are cleaned and
    shuffled once however many checks use them. ``more`` aggregates can be added.
    """
    kept = F.col("series_id").isNotNull() & F.col("date_id").isNotNull() & F.col("value").isNotNull()
    return rows.groupBy("load_id", *keys).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("rows_kept"),
        F.bool_or("oversized").alias("oversized"),
        *more,
    )


def verdicts_from_summary(summary: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Per load: rows_in, rows_kept and status (rejected_value, rejected_series or accepted).

    The series check joins each load's distinct kept series codes, not its rows, to the catalog.
    """
    sizes = summary.groupBy("load_id").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_kept").alias("rows_kept"),
        F.bool_or("oversized").alias("_oversized"),
    )
    load_series = summary.where(F.col("rows_kept") > 0).select("load_id", "series_id").distinct()
    unknown = (
        load_series.join(dim_series.select("series_id").distinct(), "series_id", "left_anti")
        .select("load_id")
        .distinct()
        .withColumn("_unknown", F.lit(True))
    )
    status = (
        F.when(F.col("_oversized"), F.lit("rejected_value"))
        .when(F.col("_unknown").isNotNull(), F.lit("rejected_series"))
        .otherwise(F.lit("accepted"))
    )
    return sizes.join(unknown, "load_id", "left").select(
        "load_id", F.col("rows_in").cast("bigint"), F.col("rows_kept").cast("bigint"), status.alias("status")
    )


def load_verdicts(rows: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Per load verdicts of conformed rows (see ``verdicts_from_summary``)."""
    return verdicts_from_summary(load_key_summary(rows, keys=["series_id"]), dim_series)


def load_audit_trail(batches: DataFrame, facts: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Per load: rows received and kept, acceptance, and how many keys it inserts or revises.

    A key is new for the first accepted load that brings it when the fact table lacks it; every
    later accepted load revises it.
    """
    # The summary feeds several branches; a reliable checkpoint (in spark.checkpoint.dir) computes
    # it once, where column pruning would otherwise give each branch its own copy of the work.
    summary = checkpointed(load_key_summary(conform_rows(batches)))
    verdicts = verdicts_from_summary(summary, dim_series)
    load_keys = summary.where(F.col("rows_kept") > 0).select("load_id", *KEY)
    accepted = verdicts.where(F.col("status") == "accepted").select("load_id")
    first_load = load_keys.join(accepted, "load_id", "left_semi").groupBy(*KEY).agg(F.min("load_id").alias("load_id"))
    new_keys = first_load.join(facts.select(*KEY).distinct(), KEY, "left_anti")
    new_per_load = new_keys.groupBy("load_id").agg(F.count(F.lit(1)).alias("_new"))
    keys_per_load = load_keys.groupBy("load_id").agg(F.count(F.lit(1)).alias("keys"))
    out = verdicts.join(keys_per_load, "load_id", "left").join(new_per_load, "load_id", "left")
    is_accepted = F.col("status") == "accepted"
    keys = F.coalesce("keys", F.lit(0))
    new = F.when(is_accepted, F.coalesce("_new", F.lit(0))).otherwise(F.lit(0))
    return out.select(
        "load_id",
        "rows_in",
        "rows_kept",
        "status",
        keys.cast("bigint").alias("keys"),
        new.cast("bigint").alias("keys_new"),
        F.when(is_accepted, keys - new).otherwise(F.lit(0)).cast("bigint").alias("keys_revised"),
    )


def load_rejections(batches: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Per rejected load: its status, how many values were too large, and the unknown series codes.

    Explains each rejection so the delivery can be fixed: ``oversized_values`` counts rows whose
    value is a finite number too large to store; ``unknown_series`` lists, sorted, the kept
    series codes missing from the catalog.
    """
    values = F.count_if("oversized").alias("oversized_values")
    # Feeds every branch below, so the delivered text is cleaned once.
    summary = checkpointed(load_key_summary(conform_rows(batches), values, keys=["series_id"]))
    verdicts = verdicts_from_summary(summary, dim_series).where(F.col("status") != "accepted")
    oversized = summary.groupBy("load_id").agg(F.sum("oversized_values").alias("oversized_values"))
    unknown = (
        summary.where(F.col("rows_kept") > 0)
        .select("load_id", "series_id")
        .join(dim_series.select("series_id").distinct(), "series_id", "left_anti")
        .groupBy("load_id")
        .agg(F.array_sort(F.collect_list("series_id")).alias("unknown_series"))
    )
    return verdicts.join(oversized, "load_id", "left").join(unknown, "load_id", "left").select(
        "load_id",
        "status",
        F.col("oversized_values").cast("bigint"),
        F.coalesce("unknown_series", F.array().cast("array<string>")).alias("unknown_series"),
    )


def series_revision_summary(batches: DataFrame) -> DataFrame:
    """Per series: delivered keys, keys delivered with differing values, and the largest spread.

    A key is revised when its complete deliveries carry two or more distinct values; its spread is
    the largest minus the smallest delivered value. Exact copies count once.
    """
    rows = complete(conform_rows(batches))
    per_key = rows.groupBy(*KEY).agg(
        F.count_distinct("value").alias("_values"),
        (F.max("value") - F.min("value")).alias("_spread"),
    )
    return per_key.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("keys_delivered"),
        F.count_if(F.col("_values") >= 2).alias("keys_revised"),
        F.max("_spread").cast("decimal(21,8)").alias("max_spread"),
    )
