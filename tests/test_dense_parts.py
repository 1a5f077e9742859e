"""Cores, dense blocks, rings, shared follows and phrases against brute force on small inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyspark.sql.functions as F
import pytest
from edgeflow.operators.cover import audience_cover
from edgeflow.operators.density import densest_block
from edgeflow.operators.phrases import frequent_phrases
from edgeflow.operators.shared_follows import shared_follow_periods
from edgeflow.operators.timed_cycles import timed_follow_cycles
from edgeflow.plans import token_queries as tq
from edgeflow.sources.adjacency import read_adjacency, write_adjacency

EDGES = "src long, dst long"


def random_edges(seed, accounts, n):
    rng = random.Random(seed)
    rows = [(rng.randrange(accounts), rng.randrange(accounts)) for _ in range(n)]
    return rows + rows[:3]  # repeated rows


HUB = [(0, v) for v in range(1, 40)] + [(v, v + 1) for v in range(1, 39)] + [(50, 51), (51, 52), (52, 50), (50, 52)]


@pytest.mark.parametrize("rows", [random_edges(3, 11, 40), random_edges(4, 12, 25), HUB, [(1, 1)]])
def test_densest_block(spark, rows):
    pairs = {(s, d) for s, d in rows if s != d}
    inside = lambda block: sum(s in block and d in block for s, d in pairs)
    accounts = sorted({v for pair in pairs for v in pair})
    # For the large graph the block is known: the four pairs among three accounts beat the wheel around 0.
    sets = [set(accounts)] if len(accounts) > 12 else [set(c) for n in range(1, len(accounts) + 1) for c in combinations(accounts, n)]
    best = max((inside(block) / len(block) for block in sets), default=0)
    got = {r.account: r.ties for r in densest_block(spark.createDataFrame(rows, EDGES)).collect()}
    assert got == {v: sum(v in pair and set(pair) <= set(got) for pair in pairs) for v in got}
    assert bool(got) == bool(pairs)
    if got:
        assert sum(got.values()) / 2 / len(got) >= 0.95 * best


@pytest.mark.parametrize("rows,per_round", [(random_edges(7, 12, 60), 1), (random_edges(8, 60, 300), 9), (random_edges(8, 60, 300), 1_000), (HUB, 4), ([(1, 1)], 4)])
def test_audience_cover(spark, rows, per_round):
    followers = defaultdict(set)
    for s, d in rows:
        if s != d:
            followers[d].add(s)
    want, reached = [], set()
    while len(want) < 20 and any(f - reached for f in followers.values()):
        account = min(followers, key=lambda a: (-len(followers[a] - reached), a))
        new = len(followers[account] - reached)
        reached |= followers[account]
        want.append((len(want) + 1, account, new, len(reached)))
    got = audience_cover(spark.createDataFrame(rows, EDGES), 20, per_round)
    assert sorted(map(tuple, got.collect())) == want


DAY = 86_400


def follows_at(spark, rows):
    """Follows from (event id, follower, followee, seconds)."""
    df = spark.createDataFrame(rows, "event_id long, follower long, followee long, at long")
    return df.select("event_id", "follower", "followee", F.timestamp_seconds("at").alias("event_time"))


def test_timed_follow_cycles(spark):
    rng = random.Random(5)
    # Whole days: many events at the same instant, and rings of exactly a week.
    rows = [(i, rng.randrange(7), rng.randrange(7), rng.randrange(-10, 20) * DAY) for i in range(150)]
    follows = [r for r in rows if r[1] != r[2]]
    want = {
        (x[0], y[0], z[0], x[1], y[1], z[1])
        for x in follows for y in follows if y[1] == x[2] and y[3] > x[3]
        for z in follows if z[1] == y[2] and z[2] == x[1] and y[3] < z[3] <= x[3] + 7 * DAY
    }
    got = [tuple(r)[:6] for r in timed_follow_cycles(follows_at(spark, rows + rows[:20])).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_shared_follow_periods(spark):
    # 1 and 2 are friends, and so are 1 and 3; all follow 9, and 1 and 2 follow 8 at different times.
    rows = [(1, 2, None, None), (3, 1, 5, 6), (1, 9, 0, 10), (1, 9, 20, None), (2, 9, 5, 25), (3, 9, 28, None), (1, 8, 0, 5), (2, 8, 5, 9), (1, 1, 0, 9), (2, 1, 0, 9)]
    history = spark.createDataFrame(rows, "follower long, followee long, since long, til long").select(
        "follower", "followee", F.timestamp_seconds("since").alias("valid_from"), F.timestamp_seconds("til").alias("valid_to")
    )
    got = shared_follow_periods(history, F.timestamp_seconds(F.lit(30)))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, 10.0), (1, 3, 1, 2.0)]


def test_only_accounts_that_may_be_shared_are_looked_up(spark):
    rng = random.Random(8)
    rows = sorted({(rng.randrange(12), rng.randrange(200), 0, rng.randrange(1, 9)) for _ in range(500)})
    rows = list({row[:2]: row for row in rows if row[0] != row[1]}.values())
    history = spark.createDataFrame(rows, "follower long, followee long, since long, til long").select(
        "follower", "followee", F.timestamp_seconds("since").alias("valid_from"), F.timestamp_seconds("til").alias("valid_to")
    )
    until = {row[:2]: row[3] for row in rows}
    want = {}
    for low, high in {tuple(sorted(pair)) for pair in until}:
        both = [min(til, until[high, x]) for (v, x), til in until.items() if v == low and (high, x) in until]
        if both:
            want[low, high] = (len(both), float(sum(both)))
    got = shared_follow_periods(history, F.timestamp_seconds(F.lit(9)))
    assert {(r.low, r.high): (r.shared_accounts, r.shared_seconds) for r in got.collect()} == want and want
    assert "marks" in got._jdf.queryExecution().optimizedPlan().toString()


def _tokens(line):
    return [""] if line == "" else line.rstrip(" ").split(" ") if line.rstrip(" ") else []


def _phrases(lines, least, per_mille):
    counts = Counter()
    for tokens in map(_tokens, lines):
        counts.update({tuple(tokens[i:j]) for i in range(len(tokens)) for j in range(i + 2, len(tokens) + 1)})
    return sorted((" ".join(p), len(p), n) for p, n in counts.items() if n >= least and 1000 * n >= per_mille * len(lines))


def test_frequent_phrases(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choices(["a", "b", "", "c"], k=rng.randrange(7))) for _ in range(200)]
    lines += ["x y z u v w q r s t " * 3] * 12 + ["", "  ", "once only"]  # a long line that keeps coming back
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for least, per_mille in ((10, 1), (3, 60)):
        assert sorted(map(tuple, frequent_phrases(df, least, per_mille).collect())) == _phrases(lines, least, per_mille)
    assert not frequent_phrases(df.limit(0)).collect()


def test_frequent_phrases_of_posts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = [r.line for r in spark.read.parquet(f"{folder}/post_lines.parquet").select("line").collect()]
    short = [line for line in lines if len(line) < 2_000]
    df = spark.createDataFrame([(line,) for line in short], "line string")
    assert sorted(map(tuple, frequent_phrases(df).collect())) == _phrases(short, 10, 1)
    whole = {r.phrase: r.n for r in tq.frequent_phrases(spark, folder).collect()}
    assert all(whole[p] >= n for p, _, n in _phrases(short, 10, 1) if 1000 * n >= len(lines))


def test_adjacency_brings_back_any_id(spark, scratch):
    least, most = -(2**63), 2**63 - 1
    rows = [(v, 1) for v in (least, -5, 0, 3, most, 3)] + [(least, most), (most, least), (7, 7)]
    write_adjacency(spark.createDataFrame(rows, EDGES), f"{scratch}/lists", piece=2)
    got = sorted(map(tuple, read_adjacency(spark, f"{scratch}/lists").collect()))
    assert got == [(least, 1, [most]), (1, 1, [least, -5]), (1, 2, [0, 3]), (1, 3, [most]), (most, 1, [least])]


def test_a_hub_spans_several_ranges(spark, scratch):
    rows = [(3 * v, 1) for v in range(5_000)] + [(1, v) for v in range(2, 50)]
    write_adjacency(spark.createDataFrame(rows, EDGES).repartition(8), f"{scratch}/lists")
    hub = sorted((r.piece, r.followers) for r in read_adjacency(spark, f"{scratch}/lists").where("account = 1").collect())
    assert [piece for piece, _ in hub] == [1, 2, 3, 4, 5] and [v for _, ids in hub for v in ids] == [3 * v for v in range(5_000)]
