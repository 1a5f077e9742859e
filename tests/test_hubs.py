"""Two-step reports on graphs whose paths mostly lead through hubs, against plain Python."""

import random
from collections import defaultdict

import pytest

from edgeflow.operators import audiences


def hub_graph(seed):
    """Made-up follows of 60 accounts, with repeats and self-follows; the first four are hubs."""
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(4)) for _ in range(90)] + [(rng.randrange(4), rng.randrange(60)) for _ in range(110)]
    return edges + [(rng.randrange(60), rng.randrange(60)) for _ in range(60)] + edges[:9] + [(1, 1), (30, 30)]


def followees(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    return out


@pytest.mark.parametrize("hub_paths", [40, 10**9])
def test_similar_audiences_through_hubs(spark, hub_paths):
    edges = hub_graph(5)
    fans = followees((b, a) for a, b in edges if a != b)
    expected = []
    for x in fans:
        near = [(-len(fans[x] & fans[y]) / len(fans[x] | fans[y]), y) for y in fans if y != x and fans[x] & fans[y]]
        expected += [(x, i, y, len(fans[x] & fans[y]), -s) for i, (s, y) in enumerate(sorted(near)[:4], 1)]
    found = audiences.similar_audiences(spark.createDataFrame(edges, "src long, dst long"), k=4, hub_paths=hub_paths)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
