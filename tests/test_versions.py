"""Versioned outputs: commits, replayed micro-batches and the tables a load writes."""

from __future__ import annotations

import datetime as dt
import os

from seriesbay.plans import loads
from seriesbay.sources.tables import read_table

LANDED = dt.datetime(2025, 1, 1)


def test_upserting_a_batch_twice_changes_only_the_load_time(spark, sf001, scratch):
    first = loads.observation_upsert(spark, sf001, dt.datetime(2027, 1, 1), out_root=scratch)
    again = loads.observation_upsert(spark, sf001, dt.datetime(2027, 1, 2), out_root=scratch)
    drop = lambda rows: rows.select("series_id", "date_id", "value", "release_date")
    assert drop(first).exceptAll(drop(again)).count() == drop(again).exceptAll(drop(first)).count() == 0
    assert again.where("fetched_at = timestamp'2027-01-02'").count() == first.where("fetched_at = timestamp'2027-01-01'").count() > 0
