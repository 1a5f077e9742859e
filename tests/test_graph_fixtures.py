"""Small graphs with hand-checked answers: paths, closed walks, triangles."""

import pytest

from conftest import edges_of
from edgeflow.operators import edges as ed, lists, triangles as tri

# name: (edges, paths, doubled paths, closed walks, triangles, doubled triangles)
GRAPHS = {
    "cycle": ("1,2 2,3 3,1", 3, 3, 3, 1, 1),
    "transitive": ("1,2 2,3 1,3", 1, 1, 0, 0, 0),
    "both_ways": ("1,2 2,3 3,1 2,1 3,2 1,3", 12, 18, 6, 2, 2),
    "shared_edge": ("1,2 2,3 3,1 2,4 4,1", 6, 6, 6, 2, 2),
    "parallel_edge": ("1,2 1,2 2,3 3,1", 5, 5, 6, 2, 2),
    "mutual": ("1,2 2,1", 2, 4, 0, 0, 0),
    "self_loop": ("1,1", 1, 2, 1, 0, 0),
    "three_loops": ("1,1 2,2 3,3", 3, 6, 3, 1, 2),
    "loop_and_mutual": ("1,1 1,2 2,1", 5, 8, 4, 1, 2),
    "star": ("1,9 2,9 3,9", 0, 0, 0, 0, 0),
    "hub": ("1,9 2,9 3,9 9,4 9,5", 6, 6, 0, 0, 0),
    "empty": ("", 0, 0, 0, 0, 0),
}


def _edges(spark, text):
    if not text:
        return spark.createDataFrame([], "src long, dst long")
    return edges_of(spark, text)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bounds_and_per_account(spark):
    e = edges_of(spark, "1,2 2,3 3,1 1,10 10,3 3,3")
    by_bound = {r.max_id: tuple(r)[1:] for r in tri.triangle_counts_by_bound(e, [3, 10, None]).collect()}
    assert by_bound[3] == (4, 6, 4, 1)
    assert by_bound[10] == by_bound[None] == (6, 10, 7, 2)
    per_account = dict(rows(tri.triangles_per_account(e)))
    assert per_account == {1: 2, 2: 1, 3: 3, 10: 1}
    assert sum(per_account.values()) == tri.closed_walk_count(e).first().n
    assert rows(tri.triangle_list(e)) == [(1, 2, 3), (1, 10, 3)]


def test_first_row_and_observed_count(spark):
    e = edges_of(spark, "5,1 2,9 2,3 2,3")
    assert rows(ed.first_row(e, ["src", "dst"])) == [(2, 3)]
    assert ed.first_row(e).count() == 1
    assert ed.first_row(e.where("src > 100"), ["src"]).count() == 0
    counted, seen = ed.observed_count(e)
    counted.write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 4
