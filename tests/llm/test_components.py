"""Components against a plain search."""

from __future__ import annotations

import random

import pytest

from seriesbay.llm import components as module
from seriesbay.llm.components import components


@pytest.mark.parametrize("packed", [1 << 20, 60])
def test_components_of_paths_stars_and_random_links(spark, monkeypatch, packed):
    monkeypatch.setattr(module, "PACKED", packed)
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 400)] + [(7, 7), (None, 3), (500, -1)]
    links += [(pick.randrange(1000, 1300), pick.randrange(1000, 1300)) for _ in range(200)]
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    want = {}
    for node in sorted(near):
        front = [] if node in want else [node]
        while front:
            want.update(dict.fromkeys(front, node))
            front = [y for x in front for y in near[x] if y not in want]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(8))
    assert {r.id: r.component for r in found.collect()} == want
