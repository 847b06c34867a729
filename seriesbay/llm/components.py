"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesbay.session import checkpointed

#: Links that one task reduces at once.
PACKED = 1 << 20


def merge(head: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the pairs ``a``, ``b`` connect the same, smallest head, in place."""
    while True:
        x, y = head[a], head[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(head, np.maximum(x, y), np.minimum(x, y))
        while (head[head] != head).any():
            head[:] = head[head]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition, replaced by links of each node to the smallest one it reaches there."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if links:
        a, b = (np.concatenate(side) for side in zip(*links, strict=True))
        nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        head = np.arange(len(nodes))
        merge(head, places[: len(a)], places[len(a) :])
        rest = np.flatnonzero(head != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(nodes[head[rest]])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Every linked node as ``id`` with the smallest node it can reach as ``component``.

    ``links`` has two long columns ``a`` and ``b``; self links, repeats and nulls are ignored. The
    links are packed into partitions of about ``PACKED`` and reduced there to stars. While there are
    several partitions, each round then merges every node into that neighbour (or itself) which has
    the lowest random rank. This removes a constant share of the nodes, so the rounds grow with the
    logarithm of the graph. Neighbours are reduced by an aggregate that combines before the
    shuffle, so a node with very many links costs no task more than its share.
    """
    merged = None
    for step in itertools.count():
        links = checkpointed(links.select("a", "b").where("a <> b").distinct())
        partitions = max(1, -(-links.count() // PACKED))
        links = checkpointed(links.coalesce(partitions).mapInArrow(_stars, "a long, b long"))
        if partitions == 1:
            roots = links.select("b", "b").distinct().toDF("id", "head")
            into = links.toDF("id", "head").unionByName(roots)
        else:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            rank = lambda node, step=step: F.struct(F.xxhash64(node, F.lit(step)).alias("rank"), node.alias("id"))
            lowest = both.groupBy(F.col("a").alias("id")).agg(F.min(rank(F.col("b"))).alias("near"))
            into = checkpointed(lowest.select("id", F.least("near", rank(F.col("id")))["id"].alias("head")))
        if merged is not None:
            onward = into.select(F.col("id").alias("head"), F.col("head").alias("next"))
            merged = merged.join(onward, "head", "left").select("id", F.coalesce("next", "head").alias("head"))
        elif partitions == 1:
            return into.withColumnRenamed("head", "component")
        merged = checkpointed(merged if merged is not None else into)
        if partitions == 1:
            lowest = merged.groupBy("head").agg(F.min("id").alias("component"))
            return merged.join(lowest, "head").select("id", "component")
        # Every link leads from a node to another one's head now.
        of = lambda end, into=into: into.select(F.col("id").alias(end), F.col("head").alias(f"{end}_head"))
        links = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_head").alias("a"), F.col("b_head").alias("b"))
