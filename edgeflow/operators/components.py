"""Connected components by alternating large-star and small-star rounds.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond" (SoCC 2014).  Each round is a handful of
grouped aggregations and joins over the edge list, and the number of rounds
grows with the logarithm of the component size rather than its diameter.
The edge list of every round is checkpointed into ``spark.checkpoint.dir``,
which cuts the lineage so a lost executor costs at most one round.

The smallest node of a large component soon has most of its edges.  Once the edge
list is long enough for such hubs to matter, their edges are no longer gathered in
one task (``skew.join_facts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.skew import HOT_ROWS, join_facts, may_hold_hot_keys


def _beside(rows: DataFrame, least: DataFrame, hot_rows: int | None) -> DataFrame:
    return rows.join(least, "u") if hot_rows is None else join_facts(rows, least, "u", hot_rows)


def _large_star(e: DataFrame, hot_rows: int | None) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        _beside(both, least, hot_rows)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame, hot_rows: int | None) -> DataFrame:
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = _beside(down, least, hot_rows).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to a root and each leaf has one root."""
    parents = e.select(F.col("v").alias("u")).distinct()
    leaf_is_parent = e.join(parents, "u", "left_semi").limit(1).count() > 0
    if leaf_is_parent:
        return False
    return e.groupBy("u").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(pairs: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``node, component`` for every node of the undirected ``u, v`` edge list.

    ``component`` is the smallest node id of the node's component.  Nodes with more
    than ``hot_rows`` edges are split.
    """
    e = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct().checkpoint()
    while not _is_star_forest(e):
        # A round never adds edges, so a short list has no hub in either half.
        if may_hold_hot_keys(e, hot_rows):
            e = _small_star(_large_star(e, hot_rows).checkpoint(), hot_rows).checkpoint()
        else:
            e = _small_star(_large_star(e, None), None).checkpoint()
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)
