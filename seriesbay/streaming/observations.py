"""Keeping per-series results current as delivered observation rows stream in.

Rows may arrive in any order and late; none is dropped, so there is no watermark. The streaming
aggregation keeps one small state row per series (a ``max`` over a struct), and each trigger
emits only the series it changed (``update`` mode). A ``foreachBatch`` sink folds those rows
into the previous committed result by key and commits the new version under the batch id, so
a restart resumes from the checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.operators.batches import complete, conform_rows
from seriesbay.schemas import OBSERVATION_BATCHES
from seriesbay.session import work_dir
from seriesbay.sources.tables import stream_table
from seriesbay.streaming.sinks import BatchVersions

RESULT = "result"


def latest_value_updates(rows: DataFrame) -> DataFrame:
    """Per series: the newest date and, among that date's rows, the last delivered value."""
    newest = F.max(F.struct("date_id", "ingest_seq", "value")).alias("_n")
    return (
        complete(conform_rows(rows))
        .groupBy("series_id")
        .agg(newest)
        .select("series_id", F.col("_n.date_id").alias("latest_date"), F.col("_n.value").alias("latest_value"))
    )


def freshness_updates(rows: DataFrame) -> DataFrame:
    """Per series: the newest observation date and the last receipt time."""
    return (
        complete(conform_rows(rows))
        .groupBy("series_id")
        .agg(F.max("date_id").alias("latest_observation_date"), F.max("received_at").alias("last_received_at"))
    )


def keyed_merge_sink(spark: SparkSession, output_root: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows by key into a versioned table."""
    versions = BatchVersions(spark, output_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if versions.is_committed(batch_id):
            return
        previous = versions.read(RESULT)
        # The batch is read twice below; its aggregation must run once.
        batch = batch.persist()
        merged = batch if previous is None else previous.join(batch.select(*key), key, "left_anti").unionByName(batch)
        versions.commit(batch_id, {RESULT: merged})
        batch.unpersist()

    return merge


def run_keyed_stream(
    spark: SparkSession,
    source: DataFrame,
    updates: Callable[[DataFrame], DataFrame],
    output_root: str,
    checkpoint: str,
    key: list[str],
) -> DataFrame:
    """Process everything available in ``source`` and return the committed result."""
    query = (
        updates(source)
        .writeStream.outputMode("update")
        .foreachBatch(keyed_merge_sink(spark, output_root, key))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = BatchVersions(spark, output_root).read(RESULT)
    if result is None:
        return spark.createDataFrame([], updates(spark.createDataFrame([], OBSERVATION_BATCHES)).schema)
    return result


def streaming_latest_value(
    spark: SparkSession,
    tables_dir: str,
    work: str | None = None,
    landing_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep each series' latest value current over ``observation_batches`` read as a stream."""
    work = work or work_dir(spark, "streaming_latest_value")
    source = stream_table(spark, tables_dir, "observation_batches", landing_dir, max_files)
    return run_keyed_stream(spark, source, latest_value_updates, f"{work}/output", f"{work}/checkpoint", ["series_id"])


def streaming_freshness(
    spark: SparkSession,
    tables_dir: str,
    work: str | None = None,
    landing_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep each series' newest date and last receipt current over ``observation_batches`` as a stream."""
    work = work or work_dir(spark, "streaming_freshness")
    source = stream_table(spark, tables_dir, "observation_batches", landing_dir, max_files)
    return run_keyed_stream(spark, source, freshness_updates, f"{work}/output", f"{work}/checkpoint", ["series_id"])
