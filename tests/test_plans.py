"""Physical plans: pushdown, pruning, join strategies, no Python rows, no products."""

from pyspark.sql import functions as F

from conftest import edges_of
from edgeflow.operators import edges as ed, influence, triangles as tri
from edgeflow.session import dealt
from edgeflow.sources.tables import read_table


import contextlib
import io


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_bound_reaches_parquet_scan(spark, data_dir):
    follows = read_table(spark, f"{data_dir}/sf0.001", "follows")
    plan = plan_of(ed.filter_max_id(ed.follow_edges(follows), 10000))
    assert "PushedFilters: [IsNotNull(followee)" in plan or "IsNotNull(followee)" in plan
    assert "LessThanOrEqual(follower,10000)" in plan and "LessThanOrEqual(followee,10000)" in plan
    assert "ReadSchema: struct<follower:bigint,followee:bigint>" in plan


def test_triangle_plans_have_no_product_or_python(spark, data_dir):
    e = ed.follow_edges(read_table(spark, f"{data_dir}/sf0.001", "follows"))
    for strategy in tri.TRIANGLE_STRATEGIES:
        df = tri.triangle_count(e, strategy=strategy)
        df.collect()
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, strategy
        assert "Python" not in plan and "ArrowEval" not in plan, strategy


def test_broadcast_needs_a_proven_size(spark):
    from edgeflow.operators.broadcast import checked_broadcast

    e = edges_of(spark, "1,2 2,3 3,1 1,3")
    assert checked_broadcast(e, max_bytes=10_000) is not None
    assert checked_broadcast(e, max_bytes=40) is None
    assert tri.triangle_count(e, strategy="broadcast").first().triangles == 1


def test_salted_join_falls_back_without_replicable_hot_keys(spark):
    from edgeflow.operators import skew

    e = edges_of(spark, " ".join(f"{i},0 0,{i}" for i in range(1, 30)))
    left = e.selectExpr("src AS a", "dst AS b")
    right = e.selectExpr("src AS b", "dst AS c")
    plain = sorted(tuple(r) for r in left.join(right, "b").collect())
    assert sorted(tuple(r) for r in skew.salted_join(left, right, "b", rows_per_task=10**9).collect()) == plain
    salted = skew.salted_join(left, right, "b", rows_per_task=7)
    assert "_salt" in plan_of(salted)
    assert sorted(tuple(r) for r in salted.collect()) == plain


def test_sorted_lines_are_numbered_in_byte_order(spark):
    lines = spark.createDataFrame([("2,1",), ("10,2",), ("1,5",), ("10,2",)], "line string")
    got = sorted(map(tuple, ed.numbered_lines(lines).collect()))
    assert got == [(1, "1,5"), (2, "10,2"), (3, "10,2"), (4, "2,1")]
    assert ed.numbered_lines(lines.limit(0)).count() == 0


def most_ends_in_a_row(rows, end, length):
    """How many different ends ``length`` neighbouring rows of a partition hold at most."""
    parts = rows.rdd.mapPartitions(lambda part: [[r[end] for r in part]]).collect()
    return max(len(set(part[i : i + length])) for part in parts for i in range(0, len(part), length) if part)


def hub_edges(spark):
    """Account 0, followed by 100 accounts and following 3,000."""
    ids = spark.range(1, 3001)
    return ids.where("id <= 100").selectExpr("id AS src", "0L AS dst").unionByName(ids.selectExpr("0L AS src", "id AS dst"))


def test_dealt_rows_are_joined_in_place(spark):
    rows = spark.range(1000).select((F.col("id") % 50).alias("k"), "id")
    facts = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    table = dealt(rows.repartition(4, "k"), "k")
    joined = table.join(facts.hint("shuffle_hash"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, joined.collect())) == sorted((i % 50, i, i % 50 * 2) for i in range(1000))
    assert not any(t.name.startswith("edgeflow_") for t in spark.catalog.listTables())


def test_ranks_are_sent_without_moving_the_edges(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(influence, "dealt", lambda df, key: tables.append(df) or dealt(df, key))
    influence.account_rank(edges_of(spark, "1,2 2,3 3,1 4,1 1,5"))
    pairs, _, *steps = tables
    assert steps and pairs.columns == ["src", "dst"]
    # The shares by source and the sums by followee; neither the edges nor the old ranks.
    assert all(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2 for df in steps)
