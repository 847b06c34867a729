"""Blocked Bloom filters of 64-bit keys, small enough for every task to hold."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per key that filters are planned for.
KEY_BITS = 16
#: Blocks of a filter that one task fills at once.
CHUNK = 1 << 13


class Filters(NamedTuple):
    """64-bit blocks of several filters; by part, a filter's first block and its number of blocks less one."""

    blocks: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _bits(keys: np.ndarray) -> np.ndarray:
    """The bits of its block that a key sets."""
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (keys & low)
    for shift in (6, 12, 18):
        bits |= one << ((keys >> np.uint64(shift)) & low)
    return bits


def built_filters(keyed: DataFrame, most_bytes: int) -> Filters:
    """One filter for each ``part`` (a small int) of the ``key`` column, all within about ``most_bytes``.

    Tasks fill stretches of the filters, which the driver puts side by side. With more keys than
    the bound has room for, the filters let more false positives through, but never miss a key.
    """
    sizes = keyed.groupBy("part").count().toArrow()
    parts, counts = sizes.column("part").to_numpy(), sizes.column("count").to_numpy()
    order = np.argsort(parts)
    parts, counts = parts[order], counts[order]
    bits = min(KEY_BITS, most_bytes * 4 / max(1, counts.sum()))
    blocks = 1 << np.ceil(np.log2(np.maximum(1, counts * bits / 64))).astype(np.int64)
    # Parts without keys share the first block, which stays empty.
    most = int(parts.max(initial=0))
    first, last = np.zeros(most + 2, np.int64), np.zeros(most + 2, np.uint64)
    first[parts], last[parts] = 1 + np.cumsum(blocks) - blocks, blocks - 1

    def placed(batches):
        for batch in batches:
            keys, part = batch.column("key").to_numpy().view(np.uint64), batch.column("part").to_numpy()
            at = first[part] + ((keys >> np.uint64(32)) & last[part]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at // CHUNK), pa.array(at % CHUNK), pa.array(_bits(keys).view(np.int64))], names=["chunk", "block", "bits"])

    def filled(table):
        stretch = np.zeros(CHUNK, np.uint64)
        np.bitwise_or.at(stretch, table.column("block").to_numpy(), table.column("bits").to_numpy().view(np.uint64))
        return pa.table({"chunk": table.column("chunk")[:1], "blocks": pa.array([stretch.tobytes()], pa.binary())})

    stretches = keyed.select("key", "part").mapInArrow(placed, "chunk long, block long, bits long")
    stretches = stretches.groupBy("chunk").applyInArrow(filled, "chunk long, blocks binary").toArrow()
    out = np.zeros(-(-int(1 + blocks.sum()) // CHUNK) * CHUNK, np.uint64)
    for chunk, stretch in zip(stretches.column("chunk").to_pylist(), stretches.column("blocks").to_pylist(), strict=True):
        out[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(stretch, np.uint64)
    return Filters(out, first, last)


def may_hold(filters: Filters, keys: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """Whether the filter of the given part may hold each key; if not, it certainly doesn't."""
    block = filters.blocks[filters.first[parts] + ((keys >> np.uint64(32)) & filters.last[parts]).astype(np.int64)]
    bits = _bits(keys)
    return (block & bits) == bits


def false_positives(filters: Filters) -> float:
    """About the share of absent keys that the filters let through."""
    return float(np.bitwise_count(filters.blocks).mean() / 64) ** 4


def may_be_among(ids: DataFrame, most_bytes: int = 16 << 20) -> Callable[[Column], Column]:
    """A test whether a column's value may be one of the single column ``ids``.

    It never misses one, so rows that fail it need no join with the ids, and their other columns no
    shuffle. Both columns must have the same type.
    """
    keyed = ids.select(F.xxhash64(ids.columns[0]).alias("key"), F.lit(0).alias("part"))
    shared = ids.sparkSession.sparkContext.broadcast(built_filters(keyed, most_bytes))

    @F.arrow_udf("boolean")
    def held(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(shared.value, keys.to_numpy().view(np.uint64), 0))

    return lambda column: held(F.xxhash64(column))
