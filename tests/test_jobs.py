"""Jobs that write files: formats, quarantine, reruns."""

import os

import pytest

from edgeflow.plans import table_jobs
from edgeflow.plans.table_jobs import clean_follow_edges_job, clean_follow_tables, token_count_job

# Export lines made up for the test, with a header, bad lines and a repeat.
LINES = [
    ("f1", 1, "follower,followee"),
    ("f1", 2, "1,2"),
    ("f1", 3, "2,3\r"),
    ("f1", 4, "3,1,2026-05-03"),
    ("f1", 5, "1,2"),
    ("f1", 6, "x,1"),
    ("f2", 1, "follower,followee"),
    ("f2", 2, "0003,2000"),
    ("f2", 3, ""),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


class Stopped(Exception):
    """A job that is stopped between writing and committing."""


def stop(*_):
    raise Stopped


def test_token_count_lines_round_trip(spark, scratch):
    # Lines made up for the test: tokens with commas, parentheses and a carriage return.
    lines = spark.createDataFrame([("(a,b) x\r",), ("x  x",), ("",)], "line string")
    counts = token_count_job(lines, f"{scratch}/tokens")
    assert sorted(tuple(r) for r in counts.collect()) == sorted([("(a,b)", 1), ("x\r", 1), ("x", 2), ("", 2)])


def test_clean_edges_after_a_stop_and_a_rerun(spark, scratch, monkeypatch):
    follows = spark.createDataFrame(
        [(1, 2, None, "web"), (1, 2, None, "ios"), (3, 3, None, None), (4, None, None, None)],
        "follower long, followee long, followed_at timestamp, via string",
    )
    base = f"{scratch}/clean"
    clean_follow_edges_job(follows, base)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table_jobs, "commit", stop)
        clean_follow_edges_job(follows.limit(0), base)
    clean, bad = clean_follow_tables(spark, base, follows.schema)
    assert [(r.src, r.dst, r.n) for r in clean.collect()] == [(1, 2, 2)] and bad.count() == 2
    more = follows.unionByName(spark.createDataFrame([(5, 6, None, None)], follows.schema))
    returned = clean_follow_edges_job(more, base)
    clean, bad = clean_follow_tables(spark, base, follows.schema)
    assert sorted(r.src for r in clean.collect()) == sorted(r.src for r in returned.collect()) == [1, 5] and bad.count() == 2
