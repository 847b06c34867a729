"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each row.

Rows are leaves of one tree per part of the dataset; the parts' roots are the leaves of a last
tree. Every run of ``fanout`` consecutive nodes becomes the digest of their concatenated digests.
Whoever holds the root can check a single row with its proof, without the other rows.

Leaves are dealt to blocks of consecutive ones, and each block hashes its own subtree. Then blocks
form aligned groups of ``fanout`` that swap their subtrees' roots, round by round: after each round
every block knows the next ancestor and its siblings. All blocks hash the ancestors they share
again, so each has its proof up to the root without a pass back down the tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesbay.session import checkpointed

#: Leaves of a block, at most.
BLOCK = 4096
#: Siblings of one level: digests of the run's nodes before and after the proven one, side by side.
PROOF = "array<struct<before string, after string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: each its UTF-8 byte count, a colon and the text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def merkle_proofs(leaves: DataFrame, part: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """The input's columns with ``subroot`` (the part's), ``root`` (the dataset's) and ``proof``.

    Each value of column ``part`` has its own tree, whose leaves ascend by column ``order`` and
    then by digest; nulls come first. The parts' roots follow each other by the part's UTF-8
    bytes, the null part first. Nodes left over form a run of their own, even a single one; a tree
    of one leaf has that leaf as its root. Rows with equal digests may swap their proofs. An
    input column named ``subroot``, ``root`` or ``proof`` is replaced. An empty table has no root.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.struct(*kept).alias("record"), F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("digest"),
    )
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    placed = _placed(rows).withColumn("block", F.expr(f"place div {fanout**levels}"))
    placed = checkpointed(placed)
    roots = placed.select("tree", "block", "place", "places", "digest").groupBy("tree", "block").applyInArrow(
        lambda table: _block_root(table, fanout, levels), "tree string, place long, places long, digest string"
    )
    blocks = checkpointed(_swapped(roots, fanout))
    parts = blocks.where("place = 0").select("digest", F.lit("").alias("tree"), F.col("tree").alias("order"), F.lit(None).alias("record"))
    parts = _placed(parts).select("tree", "place", "places", "digest", F.col("order").alias("part"))
    tops = _swapped(parts, fanout).select(F.col("part").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("upper"))
    proofs = blocks.join(tops, "tree").select(
        "tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("proof", "upper").alias("proof")
    )
    schema = T.StructType([*rows.schema["record"].dataType.fields, *proofs.select("subroot", "root", "proof").schema.fields])
    below = placed.select("record", "tree", "block", "place", "places", "digest").groupBy("tree", "block")
    return below.cogroup(proofs.groupBy("tree", "block")).applyInArrow(lambda left, right: _proven(left, right, fanout, levels), schema)


def _placed(rows: DataFrame) -> DataFrame:
    """Each row's place among those of its tree, from 0, and how many they are.

    Rows are sorted in ranges, so a tree of any size is numbered by many tasks. A row's place
    follows from its number within its range and the tree's counts in the ranges before.
    """
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    keys = ["tree", "order", "digest", "row"]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = checkpointed(ranged.drop("row").withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)))
    counts = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    all_ranges = Window.partitionBy("tree")
    before = F.sum("rows").over(all_ranges.orderBy("range")) - F.col("rows")
    counts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(all_ranges).alias("places"))
    return ranged.join(counts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "range")


def _height(nodes: int, fanout: int) -> int:
    """Levels above ``nodes`` nodes, up to a single one."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // fanout), height + 1
    return height


def _levels(digests: list[str], fanout: int, height: int) -> list[list[str]]:
    """The given digests and the ``height`` levels above them."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _subtree(table: pa.Table, fanout: int, levels: int) -> tuple[pa.Table, list[list[str]]]:
    """The leaves of a block in order, and all levels of its subtree."""
    table = table.sort_by("place")
    leaves = table.column("places")[0].as_py()
    height = levels if leaves > fanout**levels else _height(leaves, fanout)
    return table, _levels(table.column("digest").to_pylist(), fanout, height)


def _block_root(table: pa.Table, fanout: int, levels: int) -> pa.Table:
    blocks = -(-table.column("places")[0].as_py() // fanout**levels)
    root = _subtree(table, fanout, levels)[1][-1]
    return pa.table({"tree": table.column("tree")[:1], "place": table.column("block")[:1], "places": [blocks], "digest": root})


def _swapped(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node with its tree's root as ``digest`` and the siblings on the way there as ``proof``.

    ``nodes`` has ``tree``, ``place``, ``places`` and ``digest``. A tree is filled up with empty
    places to a power of ``fanout``, so that every node has all its partners in every round; where
    a whole sibling is missing, it adds nothing to the digest.
    """
    most = nodes.agg(F.max("places")).first()[0] or 0
    rounds = _height(most, fanout)
    height = sum(((F.col("places") > fanout**level).cast("int") for level in range(rounds)), F.lit(0))
    nodes = nodes.withColumn("height", height).withColumn("proof", F.array().cast(PROOF))
    nodes = nodes.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))))
    nodes = nodes.withColumn("digest", F.when(F.col("copy") == 0, F.col("digest"))).withColumn("place", F.expr("place + copy * places")).drop("copy")
    nodes = nodes.where(F.col("place") < F.greatest(F.pow(F.lit(float(fanout)), "height"), F.lit(1.0)))
    for level in range(rounds):
        step = fanout**level
        group = Window.partitionBy("tree", F.expr(f"place div {step * fanout}"), F.expr(f"place % {step}")).orderBy("place")
        joined = lambda frame: F.array_join(F.collect_list("digest").over(frame), "")
        nodes = nodes.withColumn("before", joined(group.rowsBetween(Window.unboundedPreceding, -1)))
        nodes = nodes.withColumn("after", joined(group.rowsBetween(1, Window.unboundedFollowing)))
        run = F.concat("before", F.coalesce("digest", F.lit("")), "after")
        climbs = F.col("height") > level
        nodes = nodes.withColumn("proof", F.when(climbs, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(F.col("proof")))
        nodes = nodes.withColumn("digest", F.when(~climbs, F.col("digest")).when(run != "", F.sha2(run, 256))).drop("before", "after")
    return nodes.where("place < places").drop("height")


def _proven(table: pa.Table, above: pa.Table, fanout: int, levels: int) -> pa.Table:
    """The records of a block with their whole proofs."""
    table, tree = _subtree(table, fanout, levels)
    upper = above.column("proof")[0].as_py()
    proofs = []
    for at in range(table.num_rows):
        proof = []
        for level in tree[:-1]:
            run = at - at % fanout
            proof.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1 : run + fanout])})
            at //= fanout
        proofs.append(proof + upper)
    records = table.column("record").combine_chunks()
    records = records.chunk(0) if isinstance(records, pa.ChunkedArray) else records
    same = {name: pa.repeat(above.column(name)[0], table.num_rows) for name in ("subroot", "root")}
    proof = pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    names = [field.name for field in records.type]
    return pa.Table.from_arrays([*records.flatten(), *same.values(), proof], names=[*names, "subroot", "root", "proof"])


def presented_documents(docs: DataFrame) -> DataFrame:
    """Manifest of documents by language, checked against the ``n_chars`` that somebody presents.

    ``docs`` has the columns of a documents table and ``presented``, the number of characters that a
    holder of the document states. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings in order), ``folded_root`` (from the document as presented) and
    ``verified`` (it is the root).
    """
    digest = lambda n_chars: record_digest(*map(F.col, ("doc_id", "source", "lang")), F.col(n_chars), F.col("text"))
    leaves = docs.select("doc_id", "lang", digest("n_chars").alias("leaf"), F.when(~F.col("presented").eqNullSafe(F.col("n_chars")), digest("presented")).alias("claim"))
    found = merkle_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("claim", "leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
