"""Removes every stretch of bytes that the documents hold earlier, too.

A byte goes when a string of ``length`` bytes around it also starts earlier in the collection. The
documents' suffixes are sorted column by column: each round puts one more byte in front of all
suffixes at once, brings them into the order of these bytes, keeping the order they had, and
updates how far neighbours agree. Equal strings are then neighbours that agree far enough.

Spark splits the collection so that tasks sort only suffixes that can meet. Any two equal strings
hold the same rarest gram (by a hash) at the same place, an anchor. Anchors that occur once are
filtered out; of the others, the bytes around them go to the anchor's task, aligned at the anchor,
so that a column holds the same place of all. The sorted columns arrive through Spark's shuffle
files and are bounded in number and length, whatever the documents' size. Anchors that occur too
often for one task are left to a comparison of single strings by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesbay.llm.blocks import packed, unpacked
from seriesbay.llm.bloom import Filters, built_filters, false_positives, may_hold
from seriesbay.llm.tokens import mixed, slices, text_bytes
from seriesbay.session import checkpointed
from seriesbay.sources.tables import table_path

#: Bytes of an anchor's gram.
GRAM = 32
#: Text bytes that a task looks at together; longer texts are taken in several pieces.
PIECE = 1 << 20
#: Text bytes whose anchors one task counts, and suffixes that one task sorts.
COUNTED, SORTED = 64 << 20, 1 << 17
#: Occurrences from which on an anchor's strings are compared one by one.
HOT = 1 << 12
#: Bytes of the filters of repeated anchors.
FILTER_BYTES = 64 << 20

REPEATED, OFTEN = 0, 1
_NONE = np.uint64(2**64 - 1)
#: Fills up suffixes beyond their text; no UTF-8 text holds it.
_PAD = 255
SPANS = "doc long, mark long, start long, stop long"


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes that strings of earlier ones, or of its own, cover.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts count as UTF-8 bytes.
    A string of ``length`` bytes (at least 33, at most 127) that also starts earlier, in a
    document of smaller doc_id or further up in the same one, is removed; all strings are judged
    on the input. Returns, one row per input row, ``doc_id``, ``n_bytes``, ``removed`` (maximal
    ``start`` to ``stop``, ascending) and ``kept`` (the bytes left, which may split a character).

    Null texts are empty. A null doc_id comes before all others. Rows that repeat a doc_id follow
    each other by a hash of their texts; if the texts are equal too, they count as one document.
    """
    if not GRAM < length < 128:
        raise ValueError("length must be from 33 to 127 bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("mark", F.xxhash64("text"))
    spans = repeated_spans(docs, length).groupBy("doc", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    found = docs.select("doc_id", "doc", "mark", F.col("text").cast("binary").alias("text")).join(spans, ["doc", "mark"], "left")
    return found.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start long, stop long>>, kept binary")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of ``text`` covered by earlier strings; they may overlap. ``docs`` has ``doc`` and ``mark``, too."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // COUNTED
    counted = docs.select("text").mapInArrow(lambda batches: _counted(batches, length, shards), "shard int, anchors binary")
    repeated = checkpointed(counted.groupBy("shard").applyInArrow(_repeated, "key long, part int, seen long"))
    filters = built_filters(repeated, FILTER_BYTES)
    shared = spark.sparkContext.broadcast(filters)
    seen = repeated.groupBy("part").agg(F.sum("seen")).collect()
    met = sum(n for part, n in seen if part == REPEATED) + false_positives(filters) * 2 * size / (length - GRAM)
    groups = int(1 + met // SORTED)
    sent = docs.select("doc", "mark", "text").mapInArrow(
        lambda batches: _suffixes(batches, length, shared.value, groups), "shard int, bytes binary, docs binary, marks binary, places binary"
    )
    spans = sent.groupBy("shard").applyInArrow(lambda table: _sorted_spans(table, length), SPANS)
    if not any(part == OFTEN for part, _ in seen):
        return spans
    strings = docs.select("doc", "mark", "text").mapInArrow(lambda batches: _strings(batches, length, shared.value), f"{SPANS}, sure boolean, high long, low long")
    turn = F.row_number().over(Window.partitionBy("sure", "high", "low").orderBy("doc", "mark", "start"))
    return spans.unionByName(strings.withColumn("turn", turn).where("sure or turn > 1").select("doc", "mark", "start", "stop"))


@lru_cache(maxsize=4)
def _hashing(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of an odd base and of its inverse."""
    choose = np.random.default_rng(seed)
    values = choose.integers(0, 2**64, 256, np.uint64)
    base = int(choose.integers(0, 2**62)) * 4 + 3
    powers = lambda b: np.append(np.uint64(1), np.cumprod(np.full(PIECE + 1023, b, np.uint64)))
    return values, powers(base), powers(pow(base, -1, 2**64))


def _rolling(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every string of ``width`` bytes."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    values, powers, inverse = _hashing(seed)
    sums = np.append(np.uint64(0), np.cumsum(values[data] * powers[: len(data)]))
    return mixed((sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1])


def _extremes(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or largest of every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[: len(values) - width + step], values[width - step :]) if step < width else values


def _across(ends: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of the first ``size`` strings of ``width`` bytes reach across the end of a text."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, np.clip(ends - width + 1, 0, size), 1)
    np.add.at(steps, np.clip(ends, 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per piece of the texts: its bounds, its anchors' places and their hashes (with a free last byte)."""
    reach = length - GRAM
    for start in range(0, len(data), PIECE):
        low, high = max(0, start - length), min(len(data), start + PIECE + 2 * length)
        if high - low < length:
            continue
        ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high, "left")] - low
        grams = _rolling(data[low:high], GRAM)
        grams[_across(ends, GRAM, len(grams))] = _NONE
        least = _extremes(grams, reach + 1, np.minimum)
        least[_across(ends, length, len(least))] = 0
        beside = np.zeros(reach, np.uint64)
        # An anchor is the least gram of some string around it.
        found = np.flatnonzero(_extremes(np.concatenate([beside, least, beside]), reach + 1, np.maximum) == grams)
        stop = min(start + PIECE, len(data))
        found = found[(found + low >= start) & (found + low < stop)]
        yield start, stop, found + low, grams[found] & ~np.uint64(255)


def _counted(batches, length, shards) -> Iterator[pa.RecordBatch]:
    """Per shard the anchors of some texts, each once; the last byte tells about how often it occurs."""
    for batch in slices(batches):
        hashes = [found for _, _, _, found in _anchors(*text_bytes(batch.column("text")), length)]
        if hashes:
            hashes, seen = np.unique(np.concatenate(hashes), return_counts=True)
            shard = ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
            yield packed(shard, {"anchors": hashes | np.ceil(np.log2(seen)).astype(np.uint64)})


def _repeated(table: pa.Table) -> pa.Table:
    """The anchors that occur more than once, and again those that occur very often."""
    anchors = np.sort(unpacked(table.column("anchors"), "u8"))
    hashes = anchors & ~np.uint64(255)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    seen = np.add.reduceat(np.int64(1) << (anchors & np.uint64(255)).astype(np.int64), first) if len(first) else first
    keys = mixed(hashes[first]).view(np.int64)
    some, often = seen > 1, seen >= HOT
    part = np.repeat(np.array([REPEATED, OFTEN], np.int32), [some.sum(), often.sum()])
    return pa.table({"key": np.concatenate([keys[some], keys[often]]), "part": part, "seen": np.concatenate([np.where(often, 0, seen)[some], seen[often]])})


def _owners(batch: pa.RecordBatch, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that hold the places, with their documents and marks."""
    text = np.searchsorted(offsets, places, "right") - 1
    return text, batch.column("doc").to_numpy()[text], batch.column("mark").to_numpy()[text]


def _suffixes(batches, length: int, filters: Filters, groups: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each repeated anchor, for the anchor's shard."""
    reach = length - GRAM
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        around = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(reach, _PAD, np.uint8), data, np.full(length, _PAD, np.uint8)]), reach + length)
        for _, _, places, hashes in _anchors(data, offsets, length):
            keys = mixed(hashes)
            kept = may_hold(filters, keys, REPEATED) & ~may_hold(filters, keys, OFTEN)
            places, keys = places[kept], keys[kept]
            text, docs, marks = _owners(batch, offsets, places)
            near, column = around[places], np.arange(reach + length)
            before, behind = offsets[text] - places + reach, offsets[text + 1] - places + reach
            cut = np.flatnonzero((before > 0) | (behind < reach + length))
            near[cut] = np.where((column >= before[cut, None]) & (column < behind[cut, None]), near[cut], _PAD)
            yield packed((keys % np.uint64(groups)).astype(np.int32), {"bytes": near, "docs": docs, "marks": marks, "places": places - offsets[text]})


def _sorted_spans(table: pa.Table, length: int) -> pa.Table:
    """Strings of one shard that also start earlier, found by sorting its suffixes column by column."""
    reach = length - GRAM
    width = reach + length
    columns = np.ascontiguousarray(unpacked(table.column("bytes"), "u1").reshape(-1, width).T)
    docs, marks, places = (unpacked(table.column(name), "i8") for name in ("docs", "marks", "places"))
    by_place = np.lexsort((places, marks, docs))
    fresh = np.append(False, np.any([np.diff(values[by_place]) != 0 for values in (docs, marks, places)], axis=0)) if len(docs) else np.zeros(0, bool)
    rank = np.empty(len(docs), np.int64)
    rank[by_place] = np.cumsum(fresh)
    order, agree = np.arange(len(docs)), np.full(len(docs), width, np.uint8)
    later = np.zeros((reach + 1, len(docs)), bool)
    for column in range(width - 1, -1, -1):
        order, agree = _inserted(columns[column], column, order, agree)
        if column > reach:
            continue
        same = agree >= column + length
        same[:1] = False
        some = np.flatnonzero(same | np.append(same[1:], False))
        if len(some):
            rows = order[some]
            first = np.flatnonzero(~same[some])
            earliest = np.repeat(np.minimum.reduceat(rank[rows], first), np.diff(np.append(first, len(some))))
            later[column, rows] = (rank[rows] > earliest) & (columns[column, rows] != _PAD) & (columns[column + length - 1, rows] != _PAD)
    edges = np.diff(np.pad(later.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pa.table({"doc": docs[row], "mark": marks[row], "start": places[row] - reach + start, "stop": places[row] - reach + stop - 1 + length})


def _inserted(symbols: np.ndarray, column: int, order: np.ndarray, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes with one more symbol in front, and the column up to which each agrees with the one before.

    The symbols in the old order are the transform's next column. Two suffixes with equal symbols
    agree as far as the least agreement between their old neighbours.
    """
    transform = symbols[order]
    moved = np.argsort(transform, kind="stable")
    least = [agree]
    gaps = np.diff(moved)
    same = transform[moved[1:]] == transform[moved[:-1]]
    gaps = np.where(same, gaps, 1)
    for level in range(int(gaps.max(initial=1)).bit_length() - 1):
        below, step = least[-1], 1 << level
        least.append(np.append(np.minimum(below[:-step], below[step:]), below[-step:]))
    level = np.frexp(gaps)[1] - 1
    least = np.stack(least)
    agreed = np.minimum(least[level, np.where(same, moved[:-1] + 1, 0)], least[level, np.where(same, moved[1:] + 1 - (1 << level), 0)])
    return order[moved], np.append(np.uint8(column), np.where(same, agreed, column).astype(np.uint8))[: len(order)]


def _strings(batches, length: int, filters: Filters) -> Iterator[pa.RecordBatch]:
    """Strings around very frequent anchors with their hashes, each once per piece; its repeats there are ``sure``."""
    reach = length - GRAM
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        for low, high, places, hashes in _anchors(data, offsets, length):
            places = places[may_hold(filters, mixed(hashes), OFTEN)]
            near = np.unique((places[:, None] - np.arange(reach + 1)).ravel())
            text, docs, marks = _owners(batch, offsets, near)
            kept = (near >= 0) & (near + length <= offsets[np.minimum(text + 1, len(offsets) - 1)])
            near, text, docs, marks = near[kept], text[kept], docs[kept], marks[kept]
            if not len(near):
                continue
            base = near[0]
            highs, lows = (_rolling(data[base : near[-1] + length], length, seed)[near - base].view(np.int64) for seed in (1, 2))
            starts = near - offsets[text]
            by_string = np.lexsort((starts, marks, docs, lows, highs))
            again = np.append(False, (np.diff(highs[by_string]) == 0) & (np.diff(lows[by_string]) == 0))
            leader = by_string[np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))]
            other = np.any([values[by_string] != values[leader] for values in (docs, marks, starts)], axis=0)
            sure = np.zeros(len(near), bool)
            sure[by_string] = again & other
            # Strings in a row that all repeat make one stretch.
            joined = np.append(False, sure[1:] & sure[:-1] & (np.diff(near) == 1) & (np.diff(text) == 0))
            first = np.flatnonzero(~joined)
            last = np.append(first[1:], len(near)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (docs[first], marks[first], starts[first], starts[last] + length, sure[first], highs[first], lows[first])],
                names=["doc", "mark", "start", "stop", "sure", "high", "low"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, which overlapping and touching ones are merged for."""
    for batch in batches:
        removed, kept = [], []
        texts = batch.column("text").to_pylist()
        for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
            merged, parts, at = [], [], 0
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                else:
                    merged.append(span)
            for span in merged:
                parts.append(text[at : span["start"]])
                at = span["stop"]
            removed.append(merged)
            kept.append(b"".join([*parts, text[at:]]))
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), spans, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"]
        )


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that earlier text holds."""
    found = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
