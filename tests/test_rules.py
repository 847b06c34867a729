"""Reporting, loading and catalog rules on small hand-made tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from seriesbay.operators import batches, facts, feeds, quality, reporting
from seriesbay.schemas import DIM_SERIES, FACT_OBSERVATION, OBSERVATION_BATCHES, SERIES_CATALOG
from seriesbay.sources.tables import read_table

D = dt.date
T0 = dt.datetime(2024, 6, 1)


def _series(spark, ids):
    return spark.createDataFrame([(s, f"{s} name", "SRC", "Index", "Monthly", None) for s in ids], DIM_SERIES)


def _facts(spark, rows):
    return spark.createDataFrame(
        [(s, d, None if v is None else Decimal(str(v)), None, ts or T0) for s, d, v, *rest in rows for ts in [rest[0] if rest else None]],
        FACT_OBSERVATION,
    )


REPORT_FACTS = [
    ("UP", D(2023, 12, 31), 9),
    ("UP", D(2024, 1, 31), 4, dt.datetime(2024, 6, 2)),
    ("UP", D(2024, 2, 29), 5),
    ("ONE", D(2024, 3, 2), 7),
    ("ZERO", D(2024, 2, 29), 0),
    ("ZERO", D(2024, 3, 1), 3),
    ("NEG", D(2024, 4, 30), -2),
    ("NEG", D(2024, 5, 31), -1),
    ("GAP", D(2023, 1, 31), 10),
    ("GAP", D(2024, 7, 31), 8),
    ("HOLE", D(2024, 4, 30), 6),
    ("HOLE", D(2024, 5, 31), None),
]
REPORT_SERIES = ["UP", "ONE", "ZERO", "NEG", "GAP", "HOLE", "EMPTY"]


def test_change_vs_previous_and_status(spark):
    f = _facts(spark, REPORT_FACTS)
    change = {r.series_id: (r.latest_value, r.prev_value, r.change_abs, r.change_pct) for r in reporting.change_vs_prev_period(f).collect()}
    assert change["UP"] == (Decimal("5.00000000"), Decimal("4.00000000"), Decimal("1.00000000"), 0.25)
    assert change["ONE"] == (Decimal("7.00000000"), None, None, None)
    assert change["ZERO"][2:] == (Decimal("3.00000000"), None)
    assert change["NEG"][3] == -0.5
    assert change["GAP"][3] == -0.2
    assert change["HOLE"] == (None, Decimal("6.00000000"), None, None)
    assert "EMPTY" not in change
    status = {r.series_id: r.status for r in quality.validate_series(_series(spark, REPORT_SERIES), f, D(2024, 6, 30)).collect()}
    assert status == {"UP": "stale", "ONE": "ok", "ZERO": "stale", "NEG": "ok", "GAP": "ok", "HOLE": "ok", "EMPTY": "no_data"}


def test_latest_uses_own_load_time_and_freshness_is_independent(spark):
    f = _facts(spark, REPORT_FACTS)
    latest = {r.series_id: r for r in reporting.latest_value_per_series(_series(spark, REPORT_SERIES), f).collect()}
    assert latest["UP"].fetched_at == T0 and latest["HOLE"].latest_value is None
    fresh = {r.series_id: r.last_fetched_at for r in reporting.data_freshness(f).collect()}
    assert fresh["UP"] == dt.datetime(2024, 6, 2)


def test_zero_change_is_positive_zero(spark):
    f = _facts(spark, [("Z", D(2024, 1, 31), -2), ("Z", D(2024, 2, 29), -2)])
    (row,) = reporting.change_vs_prev_period(f).collect()
    assert row.change_pct == 0.0 and str(row.change_pct) == "0.0"


def test_key_repair_order(spark):
    t1 = dt.datetime(2024, 7, 1)
    f = _facts(
        spark,
        [("A", D(2024, 1, 31), 1, T0), ("A", D(2024, 1, 31), 2, t1), ("A", D(2024, 1, 31), 3, T0),
         ("B", D(2024, 1, 31), None, t1), ("B", D(2024, 1, 31), 4, t1), ("B", D(2024, 1, 31), 4, t1)],
    )
    got = {r.series_id: (r.value, r.fetched_at) for r in facts.repair_fact_keys(f).collect()}
    assert got == {"A": (Decimal("2.00000000"), t1), "B": (Decimal("4.00000000"), t1)}


def _batch(spark, rows):
    out = []
    for seq, (load, series, date, value, *rel) in enumerate(rows, start=1):
        out.append((load, seq, dt.datetime(2025, 1, load), series, date, value, rel[0] if rel else None))
    return spark.createDataFrame(out, OBSERVATION_BATCHES)


@pytest.mark.parametrize(
    "text,expected",
    [("5.25", "5.25"), ("4.000000e-03", "0.004"), (" 7.1 ", "7.1"), ("1.000000005", "1.00000001"),
     ("..", None), ("n/a", None), ("NA", None), ("-", None), ("nan", None), ("inf", None),
     ("1,234.5", None), ("", None), ("  ", None), ("123456789012345.5", None)],
)
def test_value_conform(spark, text, expected):
    rows = batches.conform_rows(_batch(spark, [(1, "A", "2024-01-31", text)])).collect()
    assert rows[0].value == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize(
    "text,expected",
    [("2024-01-31", D(2024, 1, 31)), ("2024-01-31T00:00:00", D(2024, 1, 31)), ("2024-01-31 00:00:00", D(2024, 1, 31)),
     ("2024-02-30", None), ("31/01/2024", None), ("TBC", None), ("2024-1-31", None), (None, None)],
)
def test_date_conform(spark, text, expected):
    rows = batches.conform_rows(_batch(spark, [(1, "A", text, "1")])).collect()
    assert rows[0].date_id == expected


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(seq, b, mode, sid, name, "SRC", None, None, notes) for seq, (b, mode, sid, name, notes) in enumerate(rows, start=1)],
        SERIES_CATALOG,
    )


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from seriesbay.sources.tables import read_table

    b = read_table(spark, sf001, "observation_batches")
    one = batches.batch_last_write_wins(b.repartition(1))
    many = batches.batch_last_write_wins(b.repartition(13, "value"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_plans_stay_in_the_jvm_and_limit_before_shuffle(spark, sf001):
    f = read_table(spark, sf001, "fact_observation")
    plan = reporting.top_n_per_series(f, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = reporting.change_vs_prev_period(f)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "WindowGroupLimit" in plan and "Partial" in plan
    for df in (reporting.latest_with_change(_series(spark, ["A"]), f), batches.batch_last_write_wins(read_table(spark, sf001, "observation_batches"))):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_tasks_neither_sort_whole_files_nor_hold_all_requests(spark, sf001):
    stored, requests = (read_table(spark, sf001, name) for name in ("fact_observation", "feed_requests"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString().splitlines()
    # Plans list the last step first: rows are dealt out between the scan and the first sort.
    steps = plan(facts.repair_fact_keys(stored))
    assert "Exchange" in "".join(steps[max(i for i, step in enumerate(steps) if " Sort " in step) :])
    assert not any("BroadcastHashJoin" in step and "year" in step for step in plan(feeds.series_extract(requests, stored)))


def test_rows_of_a_request_are_sorted_once(spark, sf001):
    rows = feeds.chosen_rows(feeds.profile_attempts(read_table(spark, sf001, "feed_payloads")))
    assert rows._jdf.queryExecution().executedPlan().toString().count(" Sort ") == 1


def test_pinned_columns_keep_every_row(spark):
    from pyspark.sql import functions as F

    from seriesbay.operators.columns import pinned, pinned_struct

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, s string")
    once = pinned(df, "u", F.upper("s"))
    assert sorted((r.k, r.u) for r in once.collect()) == [(1, "A"), (2, None), (3, "C")]
    typed = pinned_struct(df, ["k"], {"n": F.length("s")})
    assert sorted((r.k, r.n) for r in typed.collect()) == [(1, 1), (2, None), (3, 1)]


@pytest.mark.parametrize(
    "text,value,oversized",
    [
        ("0e50", "0E-8", False), ("-0.0", "0E-8", False), ("1e12", None, True), ("-1000000000000", None, True), ("1e40", None, True),
        ("999999999999.99999999", "999999999999.99999999", False), ("999999999999.999999999", None, False), ("n/a", None, False), ("1e-30", "0E-8", False),
    ],
)
def test_oversized_values(spark, text, value, oversized):
    row = batches.conform_rows(_batch(spark, [(1, "A", "2024-01-31", text)])).first()
    assert (row.value, row.oversized) == (None if value is None else Decimal(value), oversized)


def test_previous_value_needs_no_join_of_facts(spark, sf001):
    from seriesbay.operators.facts import latest_and_previous

    plan = latest_and_previous(read_table(spark, sf001, "fact_observation"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1 and "WindowGroupLimit" in plan


def test_batch_without_release_date_column_is_refused(spark):
    rows = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 1), "A", "2024-01-31", "1")], "load_id bigint, ingest_seq bigint, received_at timestamp, series_id string, date_id string, value string")
    with pytest.raises(ValueError, match="release_date"):
        batches.conform_rows(rows)


@pytest.mark.parametrize(
    "text,expected",
    [(" ABC", "ABC"), ("ABC\t", "ABC"), ("\u00a0ABC\u3000", "ABC"), ("abc", "abc"), ("A B", "A B"), ("", None), (" \t ", None), (None, None)],
)
def test_series_id_conform(spark, text, expected):
    rows = batches.conform_rows(_batch(spark, [(1, text, "2024-01-31", "1")])).collect()
    assert rows[0].series_id == expected
    again = batches.conform_rows(_batch(spark, [(1, rows[0].series_id, "2024-01-31", "1")])).collect()
    assert again[0].series_id == expected
