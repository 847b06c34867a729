"""Job-level laws: load order, validation failure, schema creation and live views."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seriesbay.operators import quality
from seriesbay.plans import catalog
from seriesbay.schemas import DIM_SERIES, FACT_OBSERVATION
from seriesbay.sources.tables import read_tables, table_path


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_validation_raises_with_report(spark):
    dim = spark.createDataFrame([("A", "a", "s", None, None, None), ("B", "b", "s", None, None, None)], DIM_SERIES)
    facts = spark.createDataFrame([("A", dt.date(2026, 12, 1), Decimal("1"), None, dt.datetime(2026, 12, 2))], FACT_OBSERVATION)
    report = quality.validate_series(dim, facts, dt.date(2026, 12, 31))
    with pytest.raises(quality.SeriesValidationError) as err:
        quality.raise_if_not_ok(report)
    assert err.value.failed == 1
    assert {r.series_id: r.status for r in err.value.report.collect()} == {"A": "ok", "B": "no_data"}
    assert quality.raise_if_not_ok(report.where("series_id = 'A'")).count() == 1


def test_star_schema_init_creates_only_missing_tables(spark, scratch):
    folder = f"{scratch}/warehouse"
    spark.createDataFrame([("A", "a", "s", None, None, None)], DIM_SERIES).write.parquet(table_path(folder, "dim_series"))
    counts = {r.table_name: r.row_count for r in catalog.star_schema_init(spark, folder).collect()}
    assert counts == {"dim_series": 1, "dim_date": 0, "fact_observation": 0}
    again = {r.table_name: r.row_count for r in catalog.star_schema_init(spark, folder).collect()}
    assert again == counts
    assert spark.read.parquet(table_path(folder, "fact_observation")).schema == FACT_OBSERVATION


def test_approximate_reports_within_stated_error(spark, sf001):
    import math

    from seriesbay.plans import reports

    dim_series, facts = read_tables(spark, sf001, "dim_series", "fact_observation")
    approx = {r.source: (r.catalog_series, r.approx_with_data) for r in reports.approx_distinct_series_per_source(spark, sf001).collect()}
    with_data = facts.select("series_id").distinct().join(dim_series.select("series_id", "source"), "series_id")
    exact = {r.source: r["count"] for r in with_data.groupBy("source").count().collect()}
    sizes = {r.source: r["count"] for r in dim_series.groupBy("source").count().collect()}
    assert set(approx) == set(sizes)
    for source, (catalog_series, estimate) in approx.items():
        assert catalog_series == sizes[source]
        assert estimate <= catalog_series
        assert abs(estimate - exact.get(source, 0)) <= 0.05 * exact.get(source, 0)

    ages = (
        facts.groupBy("series_id").agg(F.max("date_id").alias("d"))
        .join(dim_series.select("series_id", "source"), "series_id")
        .select("source", F.datediff(F.lit(dt.date(2026, 12, 31)), "d").alias("age"))
    )
    by_source = {}
    for r in ages.collect():
        by_source.setdefault(r.source, []).append(r.age)
    for r in reports.approx_staleness_quantiles(spark, sf001).collect():
        values = sorted(by_source[r.source])
        n = len(values)
        assert r.series_with_data == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            target = max(0, math.ceil(q * n) - 1)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - target) for i in ranks) <= slack
