"""Per-account neighbour lists.

One row per account holds all of its neighbours, so a hub's list is as long
as its degree; these operators are for inspection and export, and the
counting operators never build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.edges import edge_incidence


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, dsts``: every followee of each follower, ascending, repeats kept."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """``node, ins, outs``: incoming and outgoing neighbours side by side, sorted."""
    inc = edge_incidence(edges)
    return inc.groupBy("node").agg(
        F.sort_array(F.collect_list(F.when(F.col("tag") == "to", F.col("src")))).alias("ins"),
        F.sort_array(F.collect_list(F.when(F.col("tag") == "from", F.col("dst")))).alias("outs"),
    )
