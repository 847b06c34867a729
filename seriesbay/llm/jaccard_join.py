"""Exact similarity join of documents on their sets of word shingles.

The document-by-shingle incidence matrix is multiplied with its transpose in blocks, which
gives the overlaps of all pairs of two blocks at once. Size-derived bounds keep the product
small without losing a pair:

1. A pair of similarity t shares at least t times either set, so a document of which fewer
   shingles occur in any second document has no partner and leaves.
2. With each set ordered by how many documents hold a shingle, rarest first, the two sets of a
   pair share a shingle within their first ``n - ceil(t * n) + 1``. Documents connected through
   such shingles form clusters; no pair crosses two clusters.
3. Within a cluster, blocks of documents are multiplied pairwise and pairs below the bound on
   their overlap dropped. Each product returns the links that connect its documents, not all
   its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.blocks import binary, lengths, packed, shard_count, shard_of, unpacked
from seriesbay.llm.components import components
from seriesbay.llm.tokens import distinct_by_text, mixed, shingles, slices, words
from seriesbay.session import checkpointed
from seriesbay.sources.tables import table_path

#: Documents in one block of the product.
BLOCK = 1024
#: Shingles held by more documents of a product than this are multiplied as dense columns.
DENSE = 24


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles and the component of similar documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, one row per input row. Two documents link when
    100 * intersection >= ``percent`` * union of their shingle sets; ``component_id`` is the
    smallest doc_id reachable by links, the document's own when it has none.

    A text of fewer than ``width`` words is one shingle. Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat a doc_id count as one document, linked
    through any of their texts. A null doc_id stays null and links with nothing. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = components(similar_links(docs, width, percent))
    sizes = docs.mapInArrow(lambda batches: _sizes(batches, width), "doc_id long, n_shingles long")
    return sizes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_links(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the components of similar documents."""
    shards = shard_count(docs)
    exchanged = docs.where("doc_id is not null").mapInArrow(
        lambda batches: _by_shingle(batches, width, shards),
        "shard int, hashes binary, docs binary, counts binary, marks binary",
    )
    shared = exchanged.groupBy("shard").applyInArrow(
        lambda table: _shared(table, shards), "shard int, docs binary, counts binary, marks binary, hashes binary, holders binary"
    )
    sets = checkpointed(
        shared.groupBy("shard").applyInArrow(
            lambda table: _sets(table, percent),
            "doc_id long, mark long, n long, hashes binary, first array<long>, whole boolean",
        )
    )
    # Equal sets: their smallest doc_id stands for all of them.
    equal = sets.where("whole").select("doc_id", "mark", F.sha2("hashes", 256).alias("digest"))
    leaders = equal.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    copies = checkpointed(equal.join(leaders, "digest").where("doc_id <> leader").select("doc_id", "mark", "leader"))
    kept = sets.join(copies, ["doc_id", "mark"], "left_anti")

    firsts = kept.select("doc_id", F.explode("first").alias("shingle"))
    hubs = firsts.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last")
    meets = firsts.join(hubs, "shingle").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = checkpointed(components(meets).withColumnRenamed("id", "doc_id"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        kept.join(clusters.join(blocks, "component"), "doc_id")
        .select("doc_id", "n", "hashes", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "n", "hashes", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = dealt.groupBy("component", "low", "high").applyInArrow(lambda table: _product(table, percent), "a long, b long")
    return links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))


def _sets_of(batch: pa.RecordBatch, width: int):
    return distinct_by_text(shingles(words(batch.column("text")), width))


def _sizes(batches, width):
    for batch in slices(batches):
        sizes = np.diff(_sets_of(batch, width).bounds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_shingles"])


def _by_shingle(batches, width, shards):
    """Per shard of the hash space: the shingles in document order, and how many each document has there."""
    for batch in slices(batches):
        found = _sets_of(batch, width)
        if not len(found.hashes):
            continue
        sizes = np.diff(found.bounds)
        doc = found.text_of
        # The set's size, and above it 32 bits of its content to tell apart rows that repeat a doc_id.
        sums = np.append(np.uint64(0), np.cumsum(mixed(found.hashes)))
        marks = sizes.astype(np.uint64) | (np.diff(sums[found.bounds]) << np.uint64(32))
        shard = ((found.hashes >> np.uint64(48)) % np.uint64(shards)).astype(np.int32)
        six = found.hashes.view(np.uint8).reshape(-1, 8)[:, :6]
        rows = packed(shard, {"hashes": six})
        groups, counts = np.unique(shard.astype(np.int64) * len(sizes) + doc, return_counts=True)
        doc, shard = groups % len(sizes), (groups // len(sizes)).astype(np.int32)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        more = packed(shard, {"docs": ids[doc], "counts": counts.astype(np.uint32), "marks": marks[doc]})
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, *more.columns[1:]], names=["shard", "hashes", "docs", "counts", "marks"]
        )


def _shared(table: pa.Table, shards: int) -> pa.Table:
    """The shingles that two or more documents hold, sent on to each document's shard."""
    own = table.column("shard")[0].as_py()
    six = unpacked(table.column("hashes"), "u1").reshape(-1, 6)
    hashes = np.zeros((len(six), 8), np.uint8)
    hashes[:, :6] = six
    hashes = hashes.view("<u8").reshape(-1)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] ^ np.uint64(1)))
    holders = np.empty(len(hashes), np.uint32)
    holders[order] = np.repeat(np.diff(np.append(starts, len(order))), np.diff(np.append(starts, len(order))))
    docs, counts, marks = (unpacked(table.column(c), t) for c, t in (("docs", "i8"), ("counts", "u4"), ("marks", "i8")))
    keep = holders > 1
    row = np.repeat(np.arange(len(docs)), counts)[keep]
    kept = np.bincount(row, minlength=len(docs))
    # The shard's number takes the place of the two bytes that it was derived from.
    full = hashes[keep] | (np.uint64(own) << np.uint64(48))
    some = kept > 0
    to = shard_of(docs, shards)
    values = packed(to[row], {"hashes": full, "holders": holders[keep]})
    heads = packed(to[some], {"docs": docs[some], "counts": kept[some].astype(np.uint32), "marks": marks[some]})
    names = ["shard", "docs", "counts", "marks", "hashes", "holders"]
    return pa.Table.from_arrays([*heads.columns, *values.columns[1:]], names=names)


def _sets(table: pa.Table, percent: int) -> pa.Table:
    """Per document that can have a partner: its shared shingles, and the rarest that a partner must meet."""
    docs, counts, marks = (unpacked(table.column(c), t) for c, t in (("docs", "i8"), ("counts", "u4"), ("marks", "i8")))
    hashes, holders = unpacked(table.column("hashes"), "u8"), unpacked(table.column("holders"), "u4")
    keys, doc = np.unique(np.rec.fromarrays([docs, marks]), return_inverse=True)
    docs, marks = keys.f0, keys.f1
    sizes = marks & 0xFFFFFFFF
    text = np.repeat(doc, counts)
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    order = order[fresh]
    hashes, holders, text = hashes[order], holders[order], text[order]
    held = np.bincount(text, minlength=len(docs))
    need = -(-sizes * percent // 100)
    stays = held >= need
    keep = stays[text]
    hashes, holders, text, held = hashes[keep], holders[keep], text[keep], held[stays]
    ends = np.append(0, np.cumsum(held))
    rare = np.lexsort((hashes, holders, text))
    place = np.arange(len(text)) - np.repeat(ends[:-1], held)
    first = place < np.repeat(held - need[stays] + 1, held)
    limits = np.append(0, np.cumsum(np.minimum(held - need[stays] + 1, held)))
    firsts = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(hashes[rare][first].view(np.int64)))
    return pa.Table.from_arrays(
        [pa.array(docs[stays]), pa.array(marks[stays]), pa.array(sizes[stays]), binary(hashes, ends * 8), firsts, pa.array(held == sizes[stays])],
        names=["doc_id", "mark", "n", "hashes", "first", "whole"],
    )


def _product(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of two blocks (or of one block with itself)."""
    docs = table.column("doc_id").to_numpy()
    sizes = table.column("n").to_numpy()
    side = table.column("own").to_numpy() == table.column("low")[0].as_py()
    same = table.column("low")[0].as_py() == table.column("high")[0].as_py()
    left, right = np.flatnonzero(side), np.arange(len(docs)) if same else np.flatnonzero(~side)
    row = np.repeat(np.arange(len(docs)), lengths(table.column("hashes"), "u8"))
    shingle = np.unique(unpacked(table.column("hashes"), "u8"), return_inverse=True)[1]
    overlap = _overlaps(row, shingle, left, right, len(docs))
    union = sizes[left][:, None] + sizes[right][None, :] - overlap
    near = (100 * overlap >= percent * union) & (overlap > 0)
    a, b = _forest(near, left, right, len(docs))
    return pa.table({"a": docs[a], "b": docs[b]})


def _overlaps(row, shingle, left, right, documents) -> np.ndarray:
    """The product of the incidence matrix's ``left`` rows with its ``right`` rows."""
    at = np.full((2, documents), -1)
    at[0, left], at[1, right] = np.arange(len(left)), np.arange(len(right))
    out = np.zeros((len(left), len(right)), np.float64)
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    holders = np.bincount(shingle)
    common = np.flatnonzero(holders > DENSE)
    column = np.full(len(holders), -1)
    column[common] = np.arange(len(common))
    for start in range(0, len(common), 2048):
        part = (column[shingle] >= start) & (column[shingle] < start + 2048)
        dense = np.zeros((documents, min(2048, len(common) - start)), np.float32)
        dense[row[part], column[shingle[part]] - start] = 1
        out += dense[left] @ dense[right].T
    rare = column[shingle] < 0
    row, shingle = row[rare], shingle[rare]
    for step in range(-DENSE + 1, DENSE):
        i = np.arange(max(0, -step), min(len(row), len(row) - step))
        i = i[shingle[i] == shingle[i + step]] if len(i) else i
        x, y = at[0, row[i]], at[1, row[i + step]]
        met = (x >= 0) & (y >= 0)
        out += np.bincount(x[met] * len(right) + y[met], minlength=out.size).reshape(out.shape) if met.any() else 0
    return out


def _forest(near, left, right, documents) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest of the documents that ``near`` joins."""
    place_left, place_right = np.full(documents, -1), np.full(documents, -1)
    place_left[left], place_right[right] = np.arange(len(left)), np.arange(len(right))
    fresh = np.ones(documents, bool)
    a, b = [], []
    for root in np.flatnonzero(np.bincount(left[near.any(1)], minlength=documents)):
        if not fresh[root]:
            continue
        fresh[root] = False
        front = np.array([root])
        while len(front):
            reached = np.zeros(documents, bool)
            rows, columns = place_left[front], place_right[front]
            reached[right[near[rows[rows >= 0]].any(0)]] = True
            reached[left[near[:, columns[columns >= 0]].any(1)]] = True
            front = np.flatnonzero(reached & fresh)
            fresh[front] = False
            a.append(front)
            b.append(np.full(len(front), root))
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar documents of the ``documents`` table by five-word shingles, at 80 percent."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
