"""Merkle proofs against a tree built in one go."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from seriesbay.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(nodes: list[str], at: int, fanout: int) -> tuple[str, str]:
    """The root above ``nodes``, and the siblings of node ``at`` on the way there."""
    siblings = ""
    while len(nodes) > 1:
        run = at - at % fanout
        siblings += "".join(node for i, node in enumerate(nodes[run : run + fanout]) if run + i != at)
        nodes, at = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)], at // fanout
    return nodes[0], siblings


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 9), (2, 4096)])
def test_proofs_equal_a_tree_built_in_one_go(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 1, "": 2, "B": 37, "a": 8, "ä": 19}
    rows = [(i * 3 + n, part, sha(f"{part} {n}")) for i, (part, size) in enumerate(sizes.items()) for n in range(size)]
    rows.append((None, "B", sha("without an id")))
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string").repartition(5)
    by_part = {part: [leaf for _, p, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) if p == part] for part in sizes}
    subroots = {part: climbed(nodes, 0, fanout)[0] for part, nodes in by_part.items()}
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    found = manifest.merkle_proofs(leaves, "part", "id", fanout=fanout)
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for row in found:
        _, low = climbed(by_part[row.part], by_part[row.part].index(row.leaf), fanout)
        root, high = climbed([subroots[p] for p in parts], parts.index(row.part), fanout)
        assert (row.subroot, row.root, row.folded) == (subroots[row.part], root, root)
        assert "".join(level.before + level.after for level in row.proof) == low + high


def test_presented_documents(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, presented long, root string"
    rows = [(1, "s", "en", 2, "é!", 2, "x"), (2, None, None, None, None, None, "x"), (3, "s", "en", 0, "", 1, "x"), (3, "s", "en", 0, "", 0, "x")]
    found = manifest.presented_documents(spark.createDataFrame(rows, schema)).collect()
    first = next(row for row in found if row.doc_id == 1)
    assert first.leaf == sha("1:11:s2:en1:23:é!")
    assert next(row for row in found if row.doc_id == 2).leaf == sha("1:2----")
    assert sorted((row.doc_id, row.verified) for row in found) == [(1, True), (2, True), (3, False), (3, True)]


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "id long, part string, leaf string")
    assert manifest.merkle_proofs(leaves, "part", "id").count() == 0


def test_one_row(spark):
    leaves = spark.createDataFrame([(1, None, sha("only"))], "id long, part string, leaf string")
    row = manifest.merkle_proofs(leaves, "part", "id").first()
    assert (row.subroot, row.root, row.proof) == (sha("only"), sha("only"), [])
