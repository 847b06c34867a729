"""Streams equal one batch run over the same rows, whatever the arrival order, copies and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from seriesbay.sources.tables import read_table
from seriesbay.streaming import observations


def _land(table_path: str, key: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into files by ``key`` in scrambled order, one file landed twice."""
    table = pq.read_table(table_path)
    frame = table.to_pandas()
    keys = sorted(frame[key].dropna().unique(), key=str)
    scrambled = keys[::-1][::2] + keys[::-1][1::2]
    chunks = [scrambled[i::parts] for i in range(parts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for i, chunk in enumerate(chunks):
        part = frame[frame[key].isin(chunk)]
        if i == 0:
            part = frame[frame[key].isin(chunk) | frame[key].isna()]
        files.append((f"{i:03d}.parquet", part))
    files.append(("999-copy.parquet", files[1][1]))
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, part in files:
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), os.path.join(staged, name))
    return folder, [os.path.join(staged, n) for n, _ in files]


def _copy_in(paths: list[str], folder: str) -> None:
    for p in paths:
        with open(p, "rb") as src, open(os.path.join(folder, os.path.basename(p)), "wb") as dst:
            dst.write(src.read())


def _same(a, b) -> None:
    assert a.columns == b.columns
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_latest_value_and_freshness_streams(spark, odd, scratch):
    landing, files = _land(f"{odd}/observation_batches.parquet", "load_id", 4)
    batches = read_table(spark, odd, "observation_batches")
    _copy_in(files[:2], landing)
    observations.streaming_latest_value(spark, odd, work=f"{scratch}/lv", landing_dir=landing, max_files=1)
    observations.streaming_freshness(spark, odd, work=f"{scratch}/fr", landing_dir=landing, max_files=1)
    _copy_in(files[2:], landing)
    latest = observations.streaming_latest_value(spark, odd, work=f"{scratch}/lv", landing_dir=landing, max_files=1)
    fresh = observations.streaming_freshness(spark, odd, work=f"{scratch}/fr", landing_dir=landing, max_files=1)
    _same(latest, observations.latest_value_updates(batches))
    _same(fresh, observations.freshness_updates(batches))
