"""Connected components against a plain union of parts."""

from __future__ import annotations

import random

import pytest

from riskloom.operators import graph


@pytest.mark.parametrize("hub_rows", [1 << 20, 4])
def test_components_equal_plain_version(spark, monkeypatch, hub_rows):
    monkeypatch.setattr(graph, "HUB_ROWS", hub_rows)
    rng = random.Random(2)
    edges = [(500, i) for i in range(501, 560)] + [(i, 999) for i in range(900, 950)]  # a smallest and a largest node in the middle
    edges += [(i, i + 1) for i in range(600, 640)] + [(555, 620), (7, 7)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    root = {n: n for e in edges for n in e}
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    found = graph.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if n != r} and len(found) == sum(n != r for n, r in root.items())
