"""Numeric arrays exchanged between tasks as packed blocks.

A task sorts its values by the shard that shall receive them and sends one row per shard whose
binary columns hold the shard's values side by side. Spark shuffles and groups these rows; the
receiving task reads the columns back as arrays. This moves hundreds of values per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesbay.llm.tokens import mixed

#: Text bytes whose values one shard holds, on average.
SHARD_BYTES = 6 << 20


def shard_count(docs: DataFrame) -> int:
    """Shards of an exchange about ``text``: they follow the text's size, so that each stays small."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key."""
    return (mixed(keys.astype(np.uint64)) % np.uint64(shards)).astype(np.int32)


def packed(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard that occurs; ``columns`` are aligned with ``shard``, in their order."""
    order = np.argsort(shard, kind="stable")
    kept, starts = np.unique(shard[order], return_index=True)
    bounds = np.append(starts, len(order))
    arrays = [pa.array(kept, pa.int32())]
    for values in columns.values():
        data = np.ascontiguousarray(values[order])
        width = data.dtype.itemsize * (data.shape[1] if data.ndim > 1 else 1)
        arrays.append(binary(data, bounds * width))
    return pa.RecordBatch.from_arrays(arrays, names=["shard", *columns])


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the byte ranges of ``data`` between the offsets."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.reshape(-1).view(np.uint8))]
    )


def unpacked(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """All values of a binary column, row after row."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def lengths(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """How many values each row of a binary column holds."""
    return np.array([len(x or b"") for x in column.to_pylist()], np.int64) // np.dtype(dtype).itemsize
