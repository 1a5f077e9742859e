"""Reports on tables small enough to work out by hand."""

from datetime import datetime

import pytest

from edgeflow.operators import degrees, quality, triangles
from edgeflow.operators.events import follow_graph_changes

NOON = datetime(2024, 5, 1, 12)
FOLLOWS = "follower long, followee long, followed_at timestamp, via string"
LINES = "file string, line_no long, line string"


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def edges(spark):
    """1 follows 2 twice and 3 once; 2 follows 3; 3 follows 1 and itself."""
    return spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3)], "src long, dst long")


def test_degree_reports(edges):
    assert rows(degrees.following_count(edges)) == [(1, 3), (2, 1), (3, 2)]
    assert rows(degrees.in_degree_histogram(edges)) == [(1, 1), (2, 1), (3, 1)]
    assert rows(degrees.top_followed_accounts(edges, 2)) == [(1, 3, 3), (2, 2, 2)]


def test_paths_through_each_account(edges):
    paths = triangles.path_count_per_middle(edges).select("account", "in_degree", "out_degree", "paths")
    assert rows(paths) == [(1, 1, 3, 3), (2, 2, 1, 2), (3, 3, 2, 6)]


def test_follows_quality(spark):
    follows = [
        (1, 2, NOON, "app"),
        (1, 2, NOON, "app"),  # the same row again
        (1, 2, NOON, "web"),  # parallel
        (1, None, NOON, "app"),
        (3, 3, None, "app"),
    ]
    report = quality.follows_quality_report(spark.createDataFrame(follows, FOLLOWS)).first()
    assert report.asDict() == {
        "rows": 5, "null_followee": 1, "exact_repeats": 1, "self_follows": 1,
        "parallel_extra": 2, "null_followed_at": 1, "accounts": 3,
    }


def test_edge_files(spark):
    lines = [("a", 1, "1,2"), ("a", 2, "1,2"), ("a", 3, "1;2"), ("b", 1, "1,2"), ("b", 2, "5,6")]
    report = quality.edge_file_report(spark.createDataFrame(lines, LINES))
    assert rows(report.select("file", "lines", "well_formed", "malformed", "repeated")) == [("a", 3, 2, 1, 1), ("b", 2, 2, 0, 0)]


def test_stale_paths(spark, edges):
    lines = [("p", 1, "1,2,3"), ("p", 2, "2,1,3"), ("p", 3, "1,3,2"), ("p", 4, "1,3")]
    stale = quality.stale_paths(spark.createDataFrame(lines, LINES), edges)
    assert rows(stale) == [("p", 1, 1, 2, 3, True), ("p", 2, 2, 1, 3, False), ("p", 3, 1, 3, 2, False)]


def test_graph_changes(spark):
    follows = spark.createDataFrame([(1, 2, NOON, "app"), (1, 3, NOON, "app")], FOLLOWS)
    at = lambda minute: NOON.replace(minute=minute)
    events = [
        (1, 1, 2, "unfollow", at(1), at(1)),
        (2, 1, 3, "unfollow", at(1), at(1)),
        (3, 1, 3, "follow", at(2), at(2)),  # back again: no change
        (4, 2, 1, " Follow ", at(3), at(3)),
        (5, 2, 3, "like", at(4), at(4)),
    ]
    schema = "event_id long, follower long, followee long, action string, event_time timestamp, received_at timestamp"
    changes = follow_graph_changes(follows, spark.createDataFrame(events, schema))
    assert rows(changes) == [(1, 2, "removed"), (2, 1, "added")]
