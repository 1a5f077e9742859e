"""Degree statistics of the follow graph.

All counts are grouped aggregations with map-side partial aggregation, so a
celebrity account with a tenth of all edges costs one partial count per task
rather than one task holding its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.mutual import mutual_pairs


def follower_count(edges: DataFrame) -> DataFrame:
    """In-degree ``dst, n``: edge rows pointing at each followed account."""
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))


def following_count(edges: DataFrame) -> DataFrame:
    """Out-degree ``src, n``: edge rows held by each follower."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))


def distinct_followees(edges: DataFrame) -> DataFrame:
    """``dst``: every account followed at least once."""
    return edges.select("dst").distinct()


def degree_table(edges: DataFrame) -> DataFrame:
    """``account, followers, following, mutuals`` for every account on an edge.

    One union feeds one aggregation: each edge adds to its two ends, and each
    mutual pair adds one partner to both accounts.  No join is needed.
    """
    z = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    ins = edges.select(F.col("dst").alias("account"), one.alias("f"), z.alias("g"), z.alias("m"))
    outs = edges.select(F.col("src").alias("account"), z.alias("f"), one.alias("g"), z.alias("m"))
    pairs = mutual_pairs(edges)
    lows = pairs.select(F.col("low").alias("account"), z.alias("f"), z.alias("g"), one.alias("m"))
    highs = pairs.select(F.col("high").alias("account"), z.alias("f"), z.alias("g"), one.alias("m"))
    return (
        ins.unionByName(outs).unionByName(lows).unionByName(highs)
        .groupBy("account")
        .agg(F.sum("f").alias("followers"), F.sum("g").alias("following"), F.sum("m").alias("mutuals"))
    )


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """``followers, accounts``: how many accounts have each in-degree."""
    return (
        follower_count(edges)
        .groupBy(F.col("n").alias("followers"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def top_followed_accounts(edges: DataFrame, k: int = 100) -> DataFrame:
    """``rank, account, followers`` for the k most followed accounts, ties to smaller ids.

    The ordered limit plans as a per-task top-k followed by a merge of k rows
    per task (TakeOrderedAndProject), never a full sort.
    """
    top = (
        follower_count(edges)
        .select(F.col("dst").alias("account"), F.col("n").alias("followers"))
        .orderBy(F.col("followers").desc(), F.col("account").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("followers").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).alias("rank"), "account", "followers")


def follower_count_quantiles(edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``accounts, p50, p90, p99, max_followers`` over per-account follower counts.

    Quantiles come from Spark's mergeable quantile summaries (rank error at
    most ``1/accuracy`` of the population); the count and maximum are exact.
    """
    counts = follower_count(edges)
    return counts.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("n").alias("max_followers"),
    ).select(
        "accounts",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("max_followers").cast("long").alias("max_followers"),
    )


def distinct_followers_estimate(edges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``followee, followers_estimate``: HyperLogLog count of distinct followers.

    DataSketches HLL sketches stay a short list of coupons for small groups and
    grow to ``2^lg_config_k`` registers (about 0.8% error at 14) only for
    accounts with many followers, so memory follows the data, not the group count.
    """
    return edges.groupBy(F.col("dst").alias("followee")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_config_k)).cast("double").alias("followers_estimate")
    )
