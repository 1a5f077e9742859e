"""Strongly connected components: accounts that all reach one another.

Every account gets a random priority.  Labels spread along the edges in both
directions until each account knows the best priority among the accounts that
reach it and among those it reaches.  Where both are the same account, it lies
on a cycle with that account, and its group is found.  Of the rest, only
accounts with equal labels can share a group, so all other edges go and the
search repeats on what is left (a colouring variant of Fleischer, Hendrickson
and Pinar, "On Identifying Strongly Connected Components in Parallel", 2000).

A label's own label is a valid shortcut, which lets labels cross long paths in
few rounds.  Each round is written to the checkpoint folder.

Most large graphs have one huge group.  There the group of the busiest account is
found first, by following the edges away from it and back to it (as in Slota,
Rajamanickam and Madduri, "BFS and Coloring-Based Parallel Algorithms for Strongly
Connected Components and Related Problems", 2014).  That sends each edge once in
each direction, and the labels only have to spread through what is left.

In a large group most accounts soon carry the same label, and hubs have many edges.
Once there are enough edges for that to matter, neither is gathered in one task
(``skew.join_facts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.skew import HOT_ROWS, join_facts, may_hold_hot_keys
from edgeflow.session import dealt, written

# Longer ways from the busiest account are left to the labels, which take shortcuts.
MOST_STEPS = 30


def _join(rows: DataFrame, facts: DataFrame, key: str, hot_rows: int | None) -> DataFrame:
    return rows.join(facts, key) if hot_rows is None else join_facts(rows, facts, key, hot_rows)


def _spread(nodes: DataFrame, links: DataFrame, hot_rows: int | None) -> DataFrame:
    """One round: labels of neighbours, then the labels of these labels."""
    keep = (lambda df: df) if hot_rows is None else written
    above = _join(links, nodes.select(F.col("v").alias("s"), "above"), "s", hot_rows).select(F.col("d").alias("v"), "above", F.lit(None).cast("long").alias("below"))
    below = _join(links, nodes.select(F.col("v").alias("d"), "below"), "d", hot_rows).select(F.col("s").alias("v"), F.lit(None).cast("long").alias("above"), "below")
    own = nodes.select("v", "above", "below")
    near = keep(own.unionByName(above).unionByName(below).groupBy("v").agg(F.min("above").alias("above"), F.min("below").alias("below")))
    far_above = nodes.select(F.col("v").alias("above"), F.col("above").alias("far_above"))
    far_below = nodes.select(F.col("v").alias("below"), F.col("below").alias("far_below"))
    was = nodes.select("v", F.struct("above", "below").alias("was"))
    after = _join(keep(_join(near, far_above, "above", hot_rows)), far_below, "below", hot_rows).join(was, "v")
    above, below = F.least("above", "far_above"), F.least("below", "far_below")
    return after.select("v", above.alias("above"), below.alias("below"), (F.struct(above, below) != F.struct("was.above", "was.below")).alias("moved"))


def _not_reached(nodes: DataFrame, links: DataFrame, start: int, key: str, other: str) -> DataFrame | None:
    """The nodes to which no way leads from ``start`` along the links from ``key`` to ``other``; ``None`` if a way is too long."""
    left = dealt(nodes.select("v", (F.col("v") == start).alias("fresh")), "v")
    for _ in range(MOST_STEPS):
        fresh = left.where("fresh").select(F.col("v").alias(key))
        met = links.join(fresh.hint("shuffle_hash"), key, "left_semi").select(F.col(other).alias("v")).distinct().withColumn("met", F.lit(True))
        left = dealt(left.where("NOT fresh").join(met, "v", "left").select("v", F.col("met").isNotNull().alias("fresh")), "v")
        if left.where("fresh").isEmpty():
            return left.select("v")
    return None


def _busiest_group(links: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """``v, root`` for the group of the busiest account, and the links that can still lie on a cycle outside it."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ahead, back = (dealt(links.repartition(parts, key), key) for key in ("s", "d"))
    n_out, n_in = ahead.groupBy(F.col("s").alias("v")).agg(F.count("*").alias("o")), back.groupBy(F.col("d").alias("v")).agg(F.count("*").alias("i"))
    nodes = dealt(n_out.join(n_in, "v", "full"), "v")
    start = nodes.agg(F.max_by("v", F.coalesce(F.col("o") * F.col("i"), F.lit(0)))).first()[0]
    unreached = _not_reached(nodes, ahead, start, "s", "d")
    unreaching = None if unreached is None else _not_reached(nodes, back, start, "d", "s")
    if unreaching is None:
        return None
    sides = unreached.withColumn("after", F.lit(False)).join(unreaching.withColumn("before", F.lit(False)), "v", "full")
    # Accounts after the group, before it and apart from it are never on one cycle.
    rest = dealt(sides.select("v", F.struct(F.coalesce("after", F.lit(True)).alias("after"), F.coalesce("before", F.lit(True)).alias("before")).alias("side")), "v")
    group = nodes.join(rest, "v", "left_anti").select("v", F.lit(start).alias("root"))
    begun = ahead.join(rest.toDF("s", "s_side").hint("shuffle_hash"), "s")
    inside = begun.join(rest.toDF("d", "d_side").hint("shuffle_hash"), "d").where(F.col("s_side") == F.col("d_side"))
    return group, written(inside.select("s", "d"))


def follow_cycle_groups(edges: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``account, group_id``: the smallest account among all that reach the account and are reached by it.

    An account on no cycle with others is its own group.  Repeated edges and
    self-follows only make their accounts appear.  Accounts and labels with more
    than ``hot_rows`` rows are split.
    """
    # The 64-bit hash of one long is a permutation: priorities never collide.
    key = lambda c: F.xxhash64(F.col(c))
    ids = written(edges.select(F.explode(F.array("src", "dst")).alias("account")).distinct().withColumn("v", key("account")))
    links = written(edges.where(F.col("src") != F.col("dst")).select(key("src").alias("s"), key("dst").alias("d")).distinct())
    found = None
    if may_hold_hot_keys(links, hot_rows):
        busiest = _busiest_group(links)
        if busiest is not None:
            found, links = busiest
    while not links.isEmpty():
        split = hot_rows if may_hold_hot_keys(links, hot_rows) else None
        nodes = links.select(F.explode(F.array("s", "d")).alias("v")).distinct()
        nodes = nodes.select("v", F.col("v").alias("above"), F.col("v").alias("below"))
        while True:
            nodes = written(_spread(nodes, links, split))
            if nodes.where("moved").isEmpty():
                break
        on_cycle = nodes.where(F.col("above") == F.col("below")).select("v", F.col("above").alias("root"))
        found = on_cycle if found is None else found.unionByName(on_cycle)
        labels = nodes.where(F.col("above") != F.col("below")).select("v", F.struct("above", "below").alias("label"))
        start = labels.select(F.col("v").alias("s"), F.col("label").alias("s_label"))
        end = labels.select(F.col("v").alias("d"), F.col("label").alias("d_label"))
        begun = _join(links, start, "s", split)
        links = written(_join(begun if split is None else written(begun), end, "d", split).where(F.col("s_label") == F.col("d_label")).select("s", "d"))
    if found is None:
        return ids.select("account", F.col("account").alias("group_id"))
    rooted = written(ids.join(found, "v", "left").select("account", F.coalesce("root", "v").alias("root")))
    least = rooted.groupBy("root").agg(F.min("account").alias("group_id"))
    split = hot_rows if may_hold_hot_keys(rooted, hot_rows) else None
    return _join(rooted, least, "root", split).select("account", "group_id")
