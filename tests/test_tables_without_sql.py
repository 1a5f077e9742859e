"""Reports without a fixed answer, checked on the sf0.01 tables against brute force."""

from collections import defaultdict

import duckdb
import pytest

from edgeflow.plans import graph_queries as gq

EDGES = "SELECT DISTINCT follower AS s, followee AS d FROM follows WHERE followee IS NOT NULL"


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW follows AS SELECT * FROM read_parquet('{folder}/follows.parquet')")
    return folder, con


def test_distinct_followers_within_five_percent(spark, tables):
    folder, con = tables
    exact = dict(con.execute(f"SELECT d, count(*) FROM ({EDGES}) GROUP BY d").fetchall())
    got = {r.followee: r.followers_estimate for r in gq.distinct_followers_estimate(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantile_ranks(spark, tables):
    folder, con = tables
    counts = sorted(n for (n,) in con.execute("SELECT count(*) FROM follows WHERE followee IS NOT NULL GROUP BY followee").fetchall())
    q = gq.follower_count_quantiles(spark, folder).first()
    assert (q.accounts, q.max_followers) == (len(counts), counts[-1])
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert min(abs(r - p * len(counts)) for r in ranks) <= 0.01 * len(counts)


def test_reach_estimates(spark, tables):
    folder, con = tables
    two = dict(con.execute(
        f"WITH e AS ({EDGES}) SELECT x.s, count(DISTINCT y.d) FROM e x JOIN e y ON x.d = y.s WHERE y.d <> x.s GROUP BY x.s"
    ).fetchall())
    got2 = {r.account: r.reach_estimate for r in gq.two_hop_reach_estimate(spark, folder).collect()}
    assert set(got2) == set(two)
    assert all(abs(got2[a] - n) <= 0.05 * n for a, n in two.items())
    three = dict(con.execute(f"""WITH e AS ({EDGES}),
        r1 AS (SELECT s AS a, d AS x FROM e),
        r2 AS (SELECT DISTINCT r1.a, e.d AS x FROM r1 JOIN e ON r1.x = e.s),
        r3 AS (SELECT DISTINCT r2.a, e.d AS x FROM r2 JOIN e ON r2.x = e.s),
        u AS (SELECT * FROM r1 UNION SELECT * FROM r2 UNION SELECT * FROM r3)
        SELECT a, count(*) FROM u WHERE x <> a GROUP BY a""").fetchall())
    got3 = {r.account: r.reach_estimate for r in gq.three_hop_reach_estimate(spark, folder).collect()}
    assert set(got3) == set(three)
    assert all(abs(got3[a] - n) <= 0.1 * n for a, n in three.items())


def test_communities_match_union_find(spark, tables):
    folder, con = tables
    pairs = con.execute(f"WITH e AS ({EDGES}) SELECT x.s, x.d FROM e x JOIN e y ON x.s = y.d AND x.d = y.s WHERE x.s < x.d").fetchall()
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for x, y in pairs:
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = {r.account: r.community for r in gq.mutual_follow_communities(spark, folder).collect()}
    assert got == expected
