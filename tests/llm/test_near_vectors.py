"""The vector join against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from seriesbay.llm import near_vectors as module
from seriesbay.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def made_up_vectors() -> list:
    """Groups around centres at distances near the limit, copies, scaled copies and unusable rows."""
    random = np.random.default_rng(7)
    rows = []
    for group in range(12):
        centre = random.standard_normal(24)
        for _ in range(15):
            rows.append((centre + random.standard_normal(24) * random.choice([0.05, 0.2, 0.25])) * random.choice([1, 1e-3]))
        rows += [centre, centre, 3 * centre]
    rows += [random.standard_normal(24) for _ in range(40)] + [random.standard_normal(3) for _ in range(4)] + [np.ones(1), np.ones(1) * 2]
    usable = [[float(np.float32(x)) for x in row] for row in rows]
    return usable + [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]


def expected(rows: list) -> list:
    unit = {}
    for i, row in rows:
        if row and None not in row and np.isfinite(row).all() and np.any(row):
            unit[i] = np.array(row) / np.linalg.norm(row)
    near = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95] for i in unit}
    found = []
    for i, _ in rows:
        reached, front = {i}, [i]
        while front:
            front = [j for k in front for j in near.get(k, []) if j not in reached and not reached.add(j)]
        found.append((i, len(near.get(i, [])), min(reached), i == min(reached)))
    return sorted(found)


@pytest.mark.parametrize("group", [16384, 20])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(module, "GROUP", group)
    rows = [(i * 2, row) for i, row in enumerate(made_up_vectors())]
    found = near_vectors(spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_links_across_many_cells_are_found(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL", 1)
    random = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        # Made-up pairs just within the limit, with their differences spread over all numbers.
        one, other = random.standard_normal((2, 16))
        one /= np.linalg.norm(one)
        other -= (other @ one) * one
        rows += [one.tolist(), (0.951 * one + (1 - 0.951**2) ** 0.5 * other / np.linalg.norm(other)).tolist()]
    found = near_vectors(spark.createDataFrame([(i, row, "") for i, row in enumerate(rows)], SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == expected([(i, np.float32(row).tolist()) for i, row in enumerate(rows)])


def test_repeated_rows_and_empty_table(spark):
    vector = [1.0, 2.0]
    rows = [(1, vector, ""), (1, vector, ""), (2, vector, "")]
    assert sorted(tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()) == [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
