"""Near-duplicate join of embedding vectors by their cosine.

Unit vectors of cosine c or more lie within a squared distance of 2 - 2c. After a fixed rotation,
which spreads the differences evenly, the coordinates are split into blocks. At least one block of
a near pair then has no more than its proportional share of that distance, so each block is joined
by range under that share, and the union of the pairs is verified with all coordinates.

The range join deals each block's vectors to cells around some of the vectors, whose number grows
with the table. A vector is at home in the cell of the nearest centre and meets the vectors of all
cells that reach into its range, so no pair is missed. How many those are depends on the data: for
vectors without any clusters the comparisons grow with the square of the table. Cells are dealt out
in groups, and large groups are split, so that no task sees more than ``GROUP`` homes and ``GROUP``
probes; groups return sums and the links of a spanning forest, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.blocks import binary
from seriesbay.llm.components import components, merge
from seriesbay.llm.tokens import mixed
from seriesbay.session import checkpointed
from seriesbay.sources.tables import table_path

BLOCKS = 4
GROUP = 1 << 15
#: Vectors per cell on average, and the most cells of a block, which bounds what tasks hold.
CELL, CELLS = 128, 1 << 14
#: Rounding allowances on squared distances, far above those of double and of single precision.
SLACK, COARSE = 1e-9, 1e-5
#: What a vector is to a group: at home there, or a probe from another group or from the same one.
HOME, GUEST, OWN = range(3)


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision, rotated."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ _rotation(vectors.shape[1])


def _edges(size: int) -> np.ndarray:
    """Where the blocks of a vector of this size begin and end."""
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _share(size: int, cosine: float) -> float:
    """The squared distance that a near pair keeps within in one of its blocks at least."""
    return (2 - 2 * cosine) / (len(_edges(size)) - 1) + SLACK


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per vector how many others lie within ``cosine``, and the component it belongs to.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Returns ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id reachable by links,
    itself included) and ``kept`` (it is that smallest one), one row per input row.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, nor do
    vectors of different lengths. Rows that repeat a vec_id and its vector count as one vector. An
    empty table gives an empty result.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    digest = F.when(usable, F.xxhash64("embedding")).alias("digest")
    rows = embeddings.select("vec_id", digest, "embedding")
    # Equal vectors: the smallest vec_id stands for all.
    distinct = checkpointed(
        rows.where("digest is not null and vec_id is not null").groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("leader"), F.count_distinct("vec_id").alias("copies"))
    )
    shared = embeddings.sparkSession.sparkContext.broadcast(_centres(distinct))
    populations = _populations(distinct, shared, cosine)
    dealt = distinct.mapInArrow(
        lambda batches: _dealt(batches, shared.value, populations, cosine), "cells long, part long, role long, leader long, copies long, vector binary"
    )
    met = checkpointed(dealt.groupBy("cells", "part").applyInArrow(lambda table: _met(table, cosine, shared.value), "leader long, links long, head long"))
    links = met.groupBy("leader").agg(F.sum("links").alias("links"))
    found = components(met.select(F.col("leader").alias("a"), F.col("head").alias("b")))
    groups = (
        distinct.select("digest", "embedding", "leader", "copies").join(links, "leader", "left")
        .join(found.withColumnRenamed("id", "leader"), "leader", "left")
        .select("digest", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "leader").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(groups, ["digest", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaders, copies and vectors, those of equal length together."""
    for batch in batches:
        column = batch.column("embedding")
        sizes = column.value_lengths().to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            some = column.take(pa.array(at))
            yield batch.column("leader").to_numpy()[at], batch.column("copies").to_numpy()[at], some.flatten().to_numpy().reshape(-1, size)


def _centres(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Rotated vectors, chosen by a hash, around which the cells lie, by the vectors' size."""
    cells = min(CELLS, 1 + distinct.count() // CELL)
    chosen = distinct.select("leader", "copies", "embedding").orderBy(F.xxhash64("digest"), "leader").limit(cells).toArrow()
    found = {}
    for _, _, vectors in _arrays(chosen.combine_chunks().to_batches()):
        found.setdefault(vectors.shape[1], []).append(_rotated(vectors).astype(np.float32))
    return {size: np.concatenate(parts) for size, parts in found.items()}


def _reached(own: np.ndarray, centres: np.ndarray, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some rows at a time: the first one's number, each row's home cell, and which cells it has to look in.

    A cell ends halfway between its centre and any other. It can hold a vector in range only if
    that border with the row's home cell is in range.
    """
    squares = (centres**2).sum(1)
    for first in range(0, len(own), step := max(1, min(1 << 13, (1 << 21) // len(centres)))):
        distance = squares - 2 * own[first : first + step] @ centres.T
        home = distance.argmin(1)
        apart = squares[home][:, None] + squares - 2 * centres[home] @ centres.T
        beyond = distance - distance.min(1, keepdims=True)
        yield first, home, beyond <= 2 * np.sqrt(share * np.maximum(apart + COARSE, 0)) + COARSE


def _block(turned: np.ndarray, centres: dict[int, np.ndarray], block: int) -> tuple[np.ndarray, np.ndarray]:
    """One block of the vectors and of the centres."""
    size = turned.shape[1]
    some = slice(*_edges(size)[block : block + 2])
    return turned[:, some].astype(np.float32), centres.get(size, np.zeros((1, size), np.float32))[:, some]


def _roles(vectors: np.ndarray, centres: dict[int, np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, groups of cells, and what the row is to the group, for every group that a vector goes to.

    Of two groups only one receives the other's vectors, in turns, as each pair has to meet once.
    """
    size, together = vectors.shape[1], max(1, GROUP // CELL)
    turned, found = _rotated(vectors), []
    for block in range(len(_edges(size)) - 1):
        own, among = _block(turned, centres, block)
        starts = np.arange(0, len(among), together)
        group = np.arange(len(starts))
        for first, home, near in _reached(own, among, _share(size, cosine)):
            at = home[:, None] // together
            host = (group == at) | ((group < at) == ((group + at) % 2 == 0))
            row, to = np.nonzero(np.logical_or.reduceat(near, starts, axis=1) & host)
            role = np.where(to == at[row, 0], OWN, GUEST)
            found.append((np.arange(first, first + len(home)), at[:, 0], np.full(len(home), HOME), block))
            found.append((first + row, to, role, block))
    rows, groups, roles = (np.concatenate([part[i] for part in found]) for i in range(3))
    blocks = np.repeat([part[3] for part in found], [len(part[0]) for part in found])
    return rows, ((size * BLOCKS + blocks) << 32) + groups, roles


def _populations(distinct: DataFrame, shared, cosine: float) -> dict[int, tuple[int, int]]:
    """Into how many parts each group's homes and probes are split."""

    def counted(batches):
        for _, _, vectors in _arrays(batches):
            _, groups, roles = _roles(vectors, shared.value, cosine)
            kept, at = np.unique(groups, return_inverse=True)
            own = np.bincount(at, roles == HOME, len(kept)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(own), pa.array(np.bincount(at) - own)], names=["cells", "homes", "probes"])

    counts = distinct.mapInArrow(counted, "cells long, homes long, probes long").groupBy("cells").agg(F.sum("homes"), F.sum("probes"))
    return {cells: (-(-homes // GROUP), -(-probes // GROUP)) for cells, homes, probes in counts.collect() if homes}


def _dealt(batches, centres, populations, cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector for every part of its groups in which it can meet others."""
    for leaders, copies, vectors in _arrays(batches):
        rows, groups, roles = _roles(vectors, centres, cosine)
        kept, at = np.unique(groups, return_inverse=True)
        parts = np.array([populations.get(int(group), (0, 0)) for group in kept]).reshape(-1, 2)[at]
        home = roles == HOME
        own, other = np.where(home[:, None], parts, parts[:, ::-1]).T
        of = np.repeat(np.arange(len(rows)), np.where(own > 0, other, 0))
        turn = np.arange(len(of)) - np.searchsorted(of, of)
        salt = (mixed(leaders.astype(np.uint64))[rows[of]] % own[of].astype(np.uint64)).astype(np.int64)
        part = np.where(home[of], (salt << 24) + turn, (turn << 24) + salt)
        for first in range(0, len(of), 20_000):
            some = of[first : first + 20_000]
            sent = np.ascontiguousarray(vectors[rows[some]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(groups[some]), pa.array(part[first : first + 20_000]), pa.array(roles[some]), pa.array(leaders[rows[some]]),
                    pa.array(copies[rows[some]]), binary(sent, np.arange(len(some) + 1) * sent.shape[1] * 8),
                ],
                names=["cells", "part", "role", "leader", "copies", "vector"],
            )


def _met(table: pa.Table, cosine: float, centres: dict[int, np.ndarray]) -> pa.Table:
    """Links between the homes and probes of one group that no earlier block has found."""
    size, block = divmod(table.column("cells")[0].as_py() >> 32, BLOCKS)
    leaders, copies, role = (table.column(name).to_numpy() for name in ("leader", "copies", "role"))
    turned = _rotated(np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, size))
    share, edges = _share(size, cosine), _edges(size)
    own, among = _block(turned, centres, block)
    length = (own**2).sum(1)
    homes, probes = np.flatnonzero(role == HOME), np.flatnonzero(role != HOME)
    cell = np.concatenate([home for _, home, _ in _reached(own[homes], among, share)] or [homes])
    homes, cell = homes[np.argsort(cell, kind="stable")], np.sort(cell)
    links, head = np.zeros(len(leaders), np.int64), np.arange(len(leaders))
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    together = [(cell[i], homes[k : min(k + 1024, j)]) for i, j in zip(starts, np.append(starts[1:], len(cell)), strict=True) for k in range(i, j, 1024)]
    for first, _, near in _reached(own[probes], among, share):
        for number, a in together:
            b = probes[first + np.flatnonzero(near[:, number])]
            x, y = np.nonzero(own[a] @ own[b].T >= (length[a][:, None] + (length[b] - share - COARSE)) / 2)
            for at in range(0, len(x), 100_000):
                u, v = a[x[at : at + 100_000]], b[y[at : at + 100_000]]
                # Vectors of the same group meet twice.
                once = (role[v] == GUEST) | (leaders[u] < leaders[v])
                u, v = u[once], v[once]
                alike = np.einsum("ij,ij->i", turned[u], turned[v]) >= cosine
                u, v = u[alike], v[alike]
                # Each pair counts in the first block that brings it together.
                within = np.add.reduceat((turned[u] - turned[v]) ** 2, edges[:-1], axis=1) <= share
                counts = within[:, block] & (within.argmax(1) == block)
                u, v = u[counts], v[counts]
                links += (np.bincount(u, copies[v], len(links)) + np.bincount(v, copies[u], len(links))).astype(np.int64)
                merge(head, u, v)
    some = (links > 0) | (head != np.arange(len(head)))
    return pa.table({"leader": leaders[some], "links": links[some], "head": leaders[head[some]]})


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among the vectors of the ``embeddings`` table, at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
