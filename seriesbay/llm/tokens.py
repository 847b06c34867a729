"""Words of whole Arrow batches as 64-bit hashes, computed on the text's UTF-8 bytes.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; A-Z count as a-z.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; bounds the temporary arrays of a task.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word hashes of several texts; text ``i`` holds ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that every input bit affects every output bit."""
    v = values ^ (values >> np.uint64(33))
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's byte offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def release_memory() -> None:
    """Return freed memory to the system, as tasks of later stages run in the same process.

    NumPy's arrays come from the C library, which keeps what is freed unless it is told to trim.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
        release_memory()


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of every word, and the words' bounds by text."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] |= solid[edges]
    last[edges - 1] |= solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _ODD
    at, left, todo = starts, lengths, np.arange(len(starts))
    while len(todo):
        hashes[todo] = mixed(hashes[todo] * _ODD + (eights[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        at, left, todo = at[more] + 8, left[more] - 8, todo[more]
    return hashes


def words(column: pa.Array) -> Words:
    """Hashes of all words of a string column."""
    data, offsets = text_bytes(column)
    data = lowered(data)
    starts, lengths, bounds = word_spans(data, offsets)
    return Words(span_hashes(data, starts, lengths), bounds)


def shingles(found: Words, width: int = 5) -> Words:
    """Hashes of every run of ``width`` words; a text with fewer words gives one run of them all."""
    hashes, bounds = found
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    position = np.arange(len(hashes))
    runs = mixed(hashes + _ODD)
    for step in range(1, width):
        inside = np.flatnonzero(position + step < ends)
        runs[inside] = mixed(runs[inside] * _ODD + hashes[inside + step])
    keep = (position + width <= ends) | (position == np.repeat(bounds[:-1], counts))
    return Words(runs[keep], np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(counts - width + 1, 1), 0))]))


def distinct_by_text(found: Words) -> Words:
    """Each text's distinct hashes, ascending."""
    order = np.argsort(found.hashes)
    text = found.text_of.astype(np.int32)[order]
    order = order[np.argsort(text, kind="stable")]
    hashes, text = found.hashes[order], found.text_of[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[keep], np.searchsorted(text[keep], np.arange(len(found.bounds))))
