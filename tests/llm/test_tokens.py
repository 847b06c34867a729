"""Memory that the work on a batch took."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from seriesbay.llm.tokens import slices


def resident_mb() -> int:
    status = Path("/proc/self/status").read_text()
    return int(status.partition("VmRSS:")[2].split()[0]) // 1024


@pytest.mark.skipif(not Path("/proc/self/status").exists(), reason="needs Linux's memory figures")
def test_memory_of_a_batch_is_returned_before_the_next():
    batches = slices(iter([pa.RecordBatch.from_pydict({"text": ["a b"]})] * 2))
    next(batches)
    arrays = [np.ones(8000) for _ in range(3200)]
    pinned = np.ones(8000)
    full = resident_mb()
    del arrays
    next(batches)
    assert full - resident_mb() > 150
    assert len(pinned) == 8000
