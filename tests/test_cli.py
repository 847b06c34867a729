"""The command line runs a job by name, writes its result and reports validation failures."""

from __future__ import annotations

from seriesbay.__main__ import main


def test_runs_writes_and_signals_failures(spark, sf001, scratch):
    out = f"{scratch}/freshness"
    assert main(["data_freshness", sf001, "--show", "0", "--write", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/fact_observation.parquet").select("series_id").distinct().count()
    assert main(["validate_series", sf001, "--show", "0"]) == 1
