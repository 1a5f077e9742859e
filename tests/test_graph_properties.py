"""Operators against brute-force answers on generated multigraphs."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edgeflow.operators import degrees, triangles as tri


def brute_trace(edge_list):
    ids = sorted({v for e in edge_list for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)), dtype=np.int64)
    for s, d in edge_list:
        a[pos[s], pos[d]] += 1
    a3 = a @ a @ a
    return a, a3, ids


def skewed_graph(seed, n=40, m=220):
    """A multigraph with one hub that a third of the edges point at, plus loops and repeats."""
    rnd = random.Random(seed)
    out = []
    for _ in range(m):
        s = rnd.randrange(n)
        d = 0 if rnd.random() < 0.33 else rnd.randrange(n)
        out.append((s, d))
    out += out[: m // 20] + [(v, v) for v in range(0, n, 7)]
    out += [(d, s) for s, d in out[: m // 4]]
    return out


edge_lists = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(edge_lists)
def test_triangle_strategies_equal_trace(spark, edge_list):
    e = spark.createDataFrame(edge_list, "src long, dst long")
    if edge_list:
        a, a3, _ = brute_trace(edge_list)
        trace = int(np.trace(a3))
        doubled = trace + int(sum(a[i, i] * (a @ a)[i, i] for i in range(len(a))))
    else:
        trace = doubled = 0
    for strategy in tri.TRIANGLE_STRATEGIES:
        assert tri.triangle_count(e, strategy=strategy).first().triangles == trace // 3
    assert tri.triangle_count(e, double_round_trips=True).first().triangles == doubled // 3
    assert tri.closed_walk_count(e).first().n == trace
    reverse = e.selectExpr("dst AS src", "src AS dst")
    assert tri.triangle_count(reverse).first().triangles == trace // 3


def test_degree_estimates(spark):
    edge_list = skewed_graph(5, n=300, m=3000)
    e = spark.createDataFrame(edge_list, "src long, dst long")
    followers = defaultdict(set)
    for s, d in edge_list:
        followers[d].add(s)
    est = {r.followee: r.followers_estimate for r in degrees.distinct_followers_estimate(e).collect()}
    assert set(est) == set(followers)
    assert all(abs(est[d] - len(f)) <= 0.05 * len(f) for d, f in followers.items())
    counts = sorted(Counter(d for _, d in edge_list).values())
    q = degrees.follower_count_quantiles(e).first()
    assert (q.accounts, q.max_followers) == (len(counts), max(counts))
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert ranks and min(abs(r - p * len(counts)) for r in ranks) <= 0.01 * len(counts) + 1


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=40))
def test_bounds_never_lower_counts(spark, edge_list):
    e = spark.createDataFrame(edge_list, "src long, dst long")
    rows = sorted(
        (tuple(r) for r in tri.triangle_counts_by_bound(e, [3, 6, 9, None]).collect()),
        key=lambda r: float("inf") if r[0] is None else r[0],
    )
    for lower, higher in zip(rows, rows[1:]):
        assert all(x <= y for x, y in zip(lower[1:], higher[1:]))
    reverse = e.selectExpr("dst AS src", "src AS dst")
    for bound in (6, None):
        assert tri.triangle_count(reverse, max_id=bound).first() == tri.triangle_count(e, max_id=bound).first()


def test_sampled_triangle_estimate(spark):
    rnd = random.Random(1)
    edge_list = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(600)]
    e = spark.createDataFrame(edge_list, "src long, dst long")
    _, a3, _ = brute_trace(edge_list)
    exact = int(np.trace(a3)) / 3
    assert tri.triangle_count_estimate(e).first()[0] == int(np.trace(a3)) // 3
    estimates = [tri.triangle_count_estimate(e, 0.7, seed).first()[0] for seed in range(4)]
    assert estimates == [tri.triangle_count_estimate(e, 0.7, seed).first()[0] for seed in range(4)]
    assert abs(sum(estimates) / len(estimates) - exact) <= 0.25 * exact
