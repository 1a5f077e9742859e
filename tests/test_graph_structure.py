"""Rank, separation, cycle groups and triads against brute force on small random graphs."""

import math
import random
from itertools import combinations

import pytest

from edgeflow.operators import cycle_groups
from edgeflow.operators.components import connected_components
from edgeflow.operators.cycle_groups import follow_cycle_groups
from edgeflow.operators.influence import account_rank
from edgeflow.operators.skew import join_facts
from edgeflow.operators.triads import triad_census

EDGES = "src long, dst long"


def random_edges(seed, accounts=30, n=55):
    rng = random.Random(seed)
    rows = [(rng.randrange(accounts), rng.randrange(accounts)) for _ in range(n)]
    return rows + rows[:3]  # repeated rows


def distances(edges):
    """Fewest steps between all ordered pairs of different accounts."""
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    found = {}
    for start in out:
        seen, rim, hops = {start}, {start}, 0
        while rim:
            rim, hops = {d for v in rim for d in out.get(v, ())} - seen, hops + 1
            seen |= rim
            found |= {(start, v): hops for v in rim}
    return found


CYCLE = [(v, (v - 1) % 40) for v in range(40)]


@pytest.mark.parametrize("rows", [random_edges(1), random_edges(2, n=35), CYCLE, [(5, 5)]])
def test_cycle_groups(spark, rows):
    reached = distances(rows)
    accounts = {v for row in rows for v in row}
    expected = {v: min([v] + [u for u in accounts if (u, v) in reached and (v, u) in reached]) for v in accounts}
    got = follow_cycle_groups(spark.createDataFrame(rows, EDGES)).collect()
    assert len(got) == len(accounts) and dict(map(tuple, got)) == expected


def test_cycle_groups_with_split_hubs(spark):
    # Ten rings through account 0, and a tail that leads out of them.
    rows = [e for v in range(1, 30, 3) for e in ((0, v), (v, v + 1), (v + 1, v + 2), (v + 2, 0))] + [(0, 50), (50, 51)]
    got = follow_cycle_groups(spark.createDataFrame(rows, EDGES), hot_rows=8).collect()
    assert dict(map(tuple, got)) == dict.fromkeys(range(31), 0) | {50: 50, 51: 51}


@pytest.mark.parametrize("rows", [random_edges(7, 40, 70), random_edges(8, 60, 75) + [(v, v + 1) for v in range(60, 65)] + [(65, 60), (3, 60)], CYCLE])
def test_labels_spread_only_outside_the_busiest_group(spark, monkeypatch, rows):
    left = []
    monkeypatch.setattr(cycle_groups, "_busiest_group", lambda links, find=cycle_groups._busiest_group: left.append(find(links)) or left[0])
    reached, accounts = distances(rows), {v for row in rows for v in row}
    expected = {v: min([v] + [u for u in accounts if (u, v) in reached and (v, u) in reached]) for v in accounts}
    assert dict(map(tuple, follow_cycle_groups(spark.createDataFrame(rows, EDGES), hot_rows=8).collect())) == expected
    # The way around the long ring is left to the labels.
    assert (left[0] is None) == (rows is CYCLE)
    assert rows is CYCLE or left[0][1].count() < len({(s, d) for s, d in rows if s != d})


@pytest.mark.parametrize("hot_rows", [5, 1_000])
def test_connected_components(spark, hot_rows):
    rows = [(100, v) for v in range(60, 99)] + [(v, v + 1) for v in range(20)] + [(20, 100), (200, 201), (202, 201), (7, 7)]
    got = connected_components(spark.createDataFrame(rows, "u long, v long"), hot_rows).collect()
    assert sorted(map(tuple, got)) == [(v, 0) for v in [*range(21), *range(60, 99), 100]] + [(v, 200) for v in (200, 201, 202)]


def test_facts_of_hot_keys_are_replicated(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)], "k long, i long")
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (4, "c")], "k long, name string")
    got = join_facts(rows, facts, "k", hot_rows=10).collect()
    assert sorted(map(tuple, got)) == [(1, i, "a") for i in range(50)] + [(2, 0, "b")]


@pytest.mark.parametrize("rows", [random_edges(4), [(v, 0) for v in range(1, 20)] + [(0, 50), (50, 51)]])
def test_account_rank(spark, rows):
    pairs = {(s, d) for s, d in rows if s != d}
    accounts = {v for pair in pairs for v in pair}
    n, out = len(accounts), {v: sum(s == v for s, _ in pairs) for v in accounts}
    rank = dict.fromkeys(accounts, 1 / n)
    for _ in range(300):
        idle = sum(rank[v] for v in accounts if not out[v])
        rank = {v: 0.15 / n + 0.85 * (sum(rank[s] / out[s] for s, d in pairs if d == v) + idle / n) for v in accounts}
    got = dict(map(tuple, account_rank(spark.createDataFrame(rows, EDGES)).collect()))
    assert set(got) == accounts and math.isclose(sum(got.values()), 1, rel_tol=1e-3)
    assert all(math.isclose(got[v], rank[v], rel_tol=1e-3) for v in accounts)


PATTERNS = {
    "003": "", "012": "ab", "102": "ab ba", "021D": "ba bc", "021U": "ab cb", "021C": "ab bc",
    "111D": "ab ba cb", "111U": "ab ba bc", "030T": "ab bc ac", "030C": "ab bc ca", "201": "ab ba bc cb",
    "120D": "ba bc ac ca", "120U": "ab cb ac ca", "120C": "ab bc ac ca", "210": "ab ba bc cb ac", "300": "ab ba bc cb ac ca",
}


def shape(links):
    """The smallest of the six ways to write three accounts' links."""
    orders = ((0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0))
    return min(tuple(sorted((o[s], o[d]) for s, d in links)) for o in orders)


@pytest.mark.parametrize("rows", [random_edges(5, 12, 60), random_edges(6, 14, 30), [(1, 1)]])
def test_triad_census(spark, rows):
    names = {shape([("abc".index(s), "abc".index(d)) for s, d in links.split()]): name for name, links in PATTERNS.items()}
    pairs, accounts = set(rows), {v for row in rows for v in row} | {99}
    expected = dict.fromkeys(PATTERNS, 0)
    for three in combinations(sorted(accounts), 3):
        expected[names[shape([(i, j) for i in range(3) for j in range(3) if i != j and (three[i], three[j]) in pairs])]] += 1
    follows = spark.createDataFrame([*rows, (99, None)], "follower long, followee long")  # 99 only follows a deleted account
    assert {r.type: int(r.triads) for r in triad_census(follows).collect()} == expected
