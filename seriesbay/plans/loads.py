"""Observation-load jobs over a warehouse folder holding ``observation_batches``.

Jobs that change a warehouse table write the new table to a fresh folder (under the shared
checkpoint folder unless ``out_dir`` is given) and return it read back, so the result never
depends on re-running the inputs and the tables being read are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.functions.conform import clean_series_id
from seriesbay.operators import batches as ops
from seriesbay.operators import history, quality, warehouse
from seriesbay.operators.facts import repair_fact_keys
from seriesbay.plans import standing
from seriesbay.plans.store import new_version
from seriesbay.session import work_dir
from seriesbay.sources.partitions import PartitionedTables
from seriesbay.sources.tables import read_table, read_tables, write_and_reload

log = logging.getLogger(__name__)

# First and last month whose end has a snapshot of what was known.
SNAPSHOTS = (dt.date(2025, 1, 1), dt.date(2026, 12, 1))
# Load time stamped by a one-off upsert whose rows carry no receipt time of their own.
UPSERT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observation_batches")


def series_id_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered series codes trimmed of white space, case kept, one row per ingest_seq."""
    b = _batches(spark, tables_dir)
    return b.select("ingest_seq", clean_series_id(F.col("series_id")).alias("series_id")).dropDuplicates(["ingest_seq"])


def batch_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows coerced to typed columns, incomplete rows dropped, one per ingest_seq."""
    return ops.conformed_batch(_batches(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: delivered rows lacking a series, date or value after conforming."""
    return ops.incomplete_counts(_batches(spark, tables_dir))


def load_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows submitted for upsert after cleaning."""
    return ops.load_counts(_batches(spark, tables_dir))


def load_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: the load time stamped on every fact it inserts or updates."""
    return ops.load_stamps(_batches(spark, tables_dir))


def batch_last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last delivered row of each observation key."""
    return ops.batch_last_write_wins(_batches(spark, tables_dir))


def batch_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, keys delivered more than once and the value that wins."""
    return ops.batch_key_repeats(_batches(spark, tables_dir))


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct observation dates a batch brings."""
    return ops.distinct_dates(_batches(spark, tables_dir))


def value_overflow_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered values too large for the stored precision."""
    return quality.value_overflow_check(_batches(spark, tables_dir))


def upsert_key_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys a batch would insert or update, and fact keys it leaves untouched."""
    b, facts = read_tables(spark, tables_dir, "observation_batches", "fact_observation")
    return ops.upsert_key_classes(b, facts)


def revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations a batch would revise."""
    b, facts = read_tables(spark, tables_dir, "observation_batches", "fact_observation")
    return ops.revision_log(b, facts)


def load_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows in and kept, acceptance, and keys inserted or revised."""
    b, facts, dim_series = read_tables(spark, tables_dir, "observation_batches", "fact_observation", "dim_series")
    return ops.load_audit_trail(b, facts, dim_series)


def date_dimension_extend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_date extended with the batch's unseen dates; returns the written table."""
    b, dim_date = read_tables(spark, tables_dir, "observation_batches", "dim_date")
    extended = warehouse.extend_date_dimension(dim_date, ops.distinct_dates(b))
    return write_and_reload(spark, extended, out_dir or work_dir(spark, "date_dimension_extend"), "dim_date")


def date_dimension_rebuild(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_date rebuilt to cover every fact date; returns the written table."""
    dim_date, facts = read_tables(spark, tables_dir, "dim_date", "fact_observation")
    rebuilt = warehouse.rebuild_date_dimension(dim_date, facts)
    return write_and_reload(spark, rebuilt, out_dir or work_dir(spark, "date_dimension_rebuild"), "dim_date")


def fact_key_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table with one row per key; returns the written table."""
    repaired = warehouse.clustered(repair_fact_keys(read_table(spark, tables_dir, "fact_observation")))
    return write_and_reload(spark, repaired, out_dir or work_dir(spark, "fact_key_repair"), "fact_observation")


def observation_upsert(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = UPSERT_RUN_TS, out_root: str | None = None
) -> DataFrame:
    """Upsert the whole batch into the facts at run_ts; returns the resulting fact rows.

    With the ``out_root`` of an earlier upsert or load, the batch goes into the facts that it left,
    and only the partitions of the batch's series are written.
    """
    tables = PartitionedTables(spark, out_root or work_dir(spark, "observation_upsert"))
    rows = ops.batch_last_write_wins(_batches(spark, tables_dir)).select(
        *ops.KEY, "value", "release_date", F.lit(run_ts).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("delivery")
    )
    incoming = write_and_reload(spark, rows, f"{tables.root}/staging-{new_version()}", "batch_rows")
    standing.upsert(spark, tables_dir, tables, incoming)
    return standing.current_facts(tables)


def warehouse_load(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply every observation load in load order; returns the resulting fact rows.

    Loads with an oversized value or an unknown series are rejected whole. Accepted loads upsert
    by key (last write wins), stamped with their receipt time, and add their unseen dates to
    dim_date. With the ``out_root`` of an earlier load, only loads that are new since then are read,
    and only the partitions of their series are written. See ``seriesbay.plans.standing``.
    """
    return standing.load_deliveries(spark, tables_dir, out_root or work_dir(spark, "warehouse_load")).facts


@dataclass
class PlainLoad:
    """What loading a plain batch did: rows left after cleaning, unknown series, and the tables after it.

    With unknown series the whole batch is rejected. ``tables`` is None if nothing was written.
    """

    row_count: int
    unknown_series: DataFrame | None = None
    tables: PartitionedTables | None = None


def load_plain_batch(
    spark: SparkSession, tables_dir: str, batch: DataFrame, run_ts: dt.datetime, out_root: str | None = None
) -> PlainLoad:
    """Load a batch of series_id, date_id, value and release_date, without load ids or delivery order.

    An empty batch loads nothing, whatever its columns. Its rows replace whatever is stored. With the
    ``out_root`` of an earlier load, only the partitions of the batch's series are written.
    """
    if batch.isEmpty():
        return PlainLoad(0)
    tables = PartitionedTables(spark, out_root or work_dir(spark, "plain_batch_load"))
    rows = write_and_reload(spark, warehouse.plain_batch_rows(batch), f"{tables.root}/staging-{new_version()}", "batch_rows")
    unknown = rows.select("series_id").distinct().join(read_table(spark, tables_dir, "dim_series").select("series_id"), "series_id", "left_anti")
    if not unknown.isEmpty():
        return PlainLoad(rows.count(), unknown)
    standing.upsert(spark, tables_dir, tables, warehouse.plain_batch_winners(rows, run_ts).withColumn("delivery", F.lit(None).cast("bigint")))
    return PlainLoad(rows.count(), tables=tables)


def plain_batch_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = UPSERT_RUN_TS) -> DataFrame:
    """Load the archived observations into the warehouse as one batch; returns the resulting fact rows."""
    loaded = load_plain_batch(spark, tables_dir, read_table(spark, tables_dir, "observation_archive"), run_ts)
    if loaded.unknown_series is not None:
        log.warning("batch of %d rows rejected: it names series that the catalog lacks", loaded.row_count)
    return standing.current_facts(loaded.tables) if loaded.tables else read_table(spark, tables_dir, "fact_observation")


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each observation has held across accepted loads."""
    b, dim_series = read_tables(spark, tables_dir, "observation_batches", "dim_series")
    return history.revision_history(b, dim_series)


def point_in_time_panel(spark: SparkSession, tables_dir: str, first: dt.date = SNAPSHOTS[0], last: dt.date = SNAPSHOTS[1]) -> DataFrame:
    """Each series as it was known at past month ends, so that models can be tested without later revisions."""
    b, dim_series = read_tables(spark, tables_dir, "observation_batches", "dim_series")
    return history.point_in_time_panel(b, dim_series, first, last)


def load_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejected load: why it was rejected (oversized values, unknown series codes)."""
    b, dim_series = read_tables(spark, tables_dir, "observation_batches", "dim_series")
    return ops.load_rejections(b, dim_series)


def series_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: delivered keys, revised keys and the largest spread of delivered values."""
    return ops.series_revision_summary(_batches(spark, tables_dir))
