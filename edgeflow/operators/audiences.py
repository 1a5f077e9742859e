"""Accounts with similar audiences: overlap of their follower sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.hubs import HUB_PATHS, find_hubs, hub_bits, shared_hubs, with_bits, without_hubs
from edgeflow.operators.skew import salted_join
from edgeflow.session import stored


def similar_audiences(edges: DataFrame, k: int = 10, hub_paths: int = HUB_PATHS) -> DataFrame:
    """``account, rank, similar_account, shared, similarity``: the k accounts with the most similar followers.

    similarity = shared followers / followers of either account.  Ties go to
    the smaller id; accounts that share no follower with any other have no
    rows.  Self-follows and repeated edges change nothing.

    Each pair of accounts meets once per shared follower, unless that follower
    is a hub, one of the few who follow very many.  Accounts that only hubs
    lead to are most similar if they have few followers, so the smallest of each
    kind, by the hubs that follow them, are enough.
    """
    pairs = stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    size = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    hubs = find_hubs(pairs, pairs, "src", paths=hub_paths)
    bits = stored(hub_bits(pairs, hubs, "dst", "src", "via"))
    known = with_bits(without_hubs(pairs, hubs, "src"), bits, "dst")
    one, other = known.select("src", F.col("dst").alias("x"), F.col("via").alias("via_x")), known.select("src", F.col("dst").alias("y"), F.col("via").alias("via_y"))
    met = salted_join(one, other, "src").where(F.col("x") < F.col("y")).select("x", "y", F.lit(1).alias("n"), shared_hubs("via_x", "via_y").alias("by_hubs"))

    # One place more than asked for, since an account is on its own kind's list.
    place = F.row_number().over(Window.partitionBy("via_y").orderBy("n", "y"))
    smallest = stored(bits.join(size, "dst").select(F.col("dst").alias("y"), F.col("via").alias("via_y"), "n").withColumn("place", place).where(F.col("place") <= k + 1).drop("place"))
    level = Window.partitionBy("via", "by_hubs").orderBy("n", "y")
    kinds = bits.select("via").distinct().crossJoin(smallest).withColumn("by_hubs", shared_hubs("via", "via_y")).where("by_hubs > 0")
    nearest = kinds.withColumn("place", F.row_number().over(level)).where(F.col("place") <= k + 1).select("via", "y", "by_hubs")
    through = bits.join(nearest, "via").where(F.col("dst") != F.col("y")).select(F.least("dst", "y").alias("x"), F.greatest("dst", "y").alias("y"), F.lit(0).alias("n"), "by_hubs")

    shared = met.unionByName(through).groupBy("x", "y").agg((F.sum("n") + F.max("by_hubs")).alias("shared"))
    sized = shared.join(size.select(F.col("dst").alias("x"), F.col("n").alias("nx")), "x").join(
        size.select(F.col("dst").alias("y"), F.col("n").alias("ny")), "y"
    )
    scored = sized.select("x", "y", "shared", (F.col("shared") / (F.col("nx") + F.col("ny") - F.col("shared"))).alias("similarity"))
    both = scored.select(
        F.inline(
            F.array(
                F.struct(F.col("x").alias("account"), F.col("y").alias("similar_account"), "shared", "similarity"),
                F.struct(F.col("y").alias("account"), F.col("x").alias("similar_account"), "shared", "similarity"),
            )
        )
    )
    w = Window.partitionBy("account").orderBy(F.col("similarity").desc(), F.col("similar_account").asc())
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("account", "rank", "similar_account", "shared", "similarity")
