"""Reconciliation and causes of stale series against plain-Python versions over whole table sets."""

from __future__ import annotations

import pytest

from seriesbay.plans import feeds, reports
from seriesbay.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_source_reconciliation(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    sent, stored = {}, {}
    for r in sorted(feeds.feed_parse(spark, tables_dir).collect(), key=lambda r: (r.request_id, r.line_no)):
        sent.setdefault(r.series_id, {})[r.date_id] = r.value
    for r in sorted(read_table(spark, tables_dir, "fact_observation").collect(), key=lambda r: (r.fetched_at, r.value is not None, r.value or 0)):
        stored.setdefault(r.series_id, {})[r.date_id] = r.value
    expected, differing_keys = {}, 0
    for series, values in sent.items():
        held = stored.get(series, {})
        both = [day for day in values if day in held]
        equal = sum(values[day] == held[day] for day in both)
        extra = sum(min(values) <= day <= max(values) and day not in values for day in held)
        gaps = [abs(values[day] - held[day]) for day in both if held[day] is not None]
        expected[series] = (len(values), equal, len(both) - equal, len(values) - len(both), extra, max(gaps, default=None))
        differing_keys += len(values) - equal
    got = feeds.source_reconciliation(spark, tables_dir, out_dir=scratch)
    assert {r.series_id: tuple(r)[1:] for r in got.collect()} == expected
    assert spark.read.parquet(f"{scratch}/key_differences.parquet").count() == differing_keys


@FOLDERS
def test_stale_series_causes(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    outcomes = {r.request_id: r.outcome for r in feeds.first_good_payload(spark, tables_dir).collect()}
    newest, last = {}, {}
    for r in feeds.feed_parse(spark, tables_dir).collect():
        key = r.request_id, r.series_id
        newest[key] = max(newest.get(key, r.date_id), r.date_id)
    for r in read_table(spark, tables_dir, "feed_requests").where("date_to = 'now'").collect():
        for code in r.series_codes:
            last[code] = max(last.get(code, (r.requested_at, r.request_id)), (r.requested_at, r.request_id))
    expected = set()
    for r in reports.validate_series(spark, tables_dir).where("status <> 'ok'").collect():
        request = last.get(r.series_id, (None, None))[1]
        day = newest.get((request, r.series_id))
        if request is None:
            cause = "never_requested"
        elif request not in outcomes:
            cause = "unanswered"
        elif outcomes[request] == "failed":
            cause = "failed"
        elif day is None:
            cause = "not_returned"
        else:
            cause = "not_loaded" if r.latest_date is None or r.latest_date < day else "no_newer_data"
        expected.add((r.series_id, r.status, r.latest_date, request, day, cause))
    got = feeds.stale_series_causes(spark, tables_dir).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
