"""Plain four-column batches: empty ones, missing columns, unknown series, repeats and reloading."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from seriesbay.plans.loads import UPSERT_RUN_TS, load_plain_batch
from seriesbay.schemas import DIM_DATE, DIM_SERIES, FACT_OBSERVATION, OBSERVATION_ARCHIVE
from seriesbay.sources.tables import write_table

DAY = dt.date(2025, 1, 31)


@pytest.fixture()
def warehouse(spark, scratch):
    write_table(spark.createDataFrame([("A", "a", "s", None, None, None)], DIM_SERIES), scratch, "dim_series")
    write_table(spark.createDataFrame([], DIM_DATE), scratch, "dim_date")
    old = ("A", DAY, Decimal(1), None, dt.datetime(2025, 2, 1))
    write_table(spark.createDataFrame([old, old], FACT_OBSERVATION), scratch, "fact_observation")
    return scratch


def _batch(spark, *rows):
    return spark.createDataFrame(rows, OBSERVATION_ARCHIVE)


def test_empty_and_incomplete_batches(spark, warehouse):
    assert load_plain_batch(spark, warehouse, spark.createDataFrame([], "other int"), UPSERT_RUN_TS).row_count == 0
    with pytest.raises(ValueError, match="release_date"):
        load_plain_batch(spark, warehouse, _batch(spark, ("A", DAY, Decimal(1), None)).drop("release_date"), UPSERT_RUN_TS)


def test_unknown_series_reject_the_batch(spark, warehouse):
    loaded = load_plain_batch(spark, warehouse, _batch(spark, ("A", DAY, Decimal(2), None), ("B", DAY, Decimal(2), None)), UPSERT_RUN_TS)
    assert loaded.tables is None
    assert [r.series_id for r in loaded.unknown_series.collect()] == ["B"]
