"""PageRank: accounts count for more when influential accounts follow them.

Page, Brin, Motwani and Winograd, "The PageRank Citation Ranking" (1999).  An
account passes on only how much its rank has changed since it last did so, and
holds small changes back until they add up.  So accounts that have settled
send nothing, while others still move.

The edges are stored by source and stay where they are.  What a step shuffles is
one partially aggregated sum per followee, so a celebrity's followers are added
up before.  The ranks of every step are written to the checkpoint folder, so a
lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.session import dealt

DAMPING = 0.85
# The share of its rank that an account may hold back.  Changes of both signs
# are held back and later ones shrink by the damping factor on average, so the
# error stays well below 0.1%.
HELD_BACK = 1e-4


def account_rank(edges: DataFrame, damping: float = DAMPING, held_back: float = HELD_BACK) -> DataFrame:
    """``account, rank``: the PageRank of every account with an edge; ranks sum to 1.

    Repeated edges and self-follows change nothing.  Accounts that follow
    nobody hand their rank to all accounts alike.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = dealt(edges.where(F.col("src") != F.col("dst")).select("src", "dst").repartition(parts, "src").distinct(), "src")
    followers = pairs.groupBy(F.col("src").alias("v")).agg(F.count("*").alias("n_out"))
    followees = pairs.select(F.col("dst").alias("v"), F.lit(0).cast("long").alias("n_out")).distinct()
    # What idle accounts hand to all alike raises every rank by the same factor.  It is left out until the ranks are scaled.
    start = 1 / (1 - damping)
    accounts = followers.unionByName(followees).groupBy("v").agg(F.sum("n_out").alias("n_out"))
    ranks = dealt(accounts.select("v", "n_out", F.lit(1.0).alias("rank"), F.lit(start).cast("float").alias("held")), "v")
    due = (F.col("n_out") > 0) & (F.abs("held") > held_back * F.col("rank"))
    # All pass on the rank they start with, which is no change of their own.
    own = 1 - start
    while True:
        total, moving = ranks.agg(F.sum("rank"), F.max(due)).first()
        if not moving:
            return ranks.select(F.col("v").alias("account"), (F.col("rank") / F.lit(total)).alias("rank"))
        shares = ranks.where(due).select(F.col("v").alias("src"), (damping * F.col("held") / F.col("n_out")).cast("float").alias("share"))
        received = pairs.join(shares.hint("shuffle_hash"), "src").groupBy(F.col("dst").alias("v")).agg(F.sum("share").alias("received"))
        more = F.coalesce("received", F.lit(0.0))
        held = F.when(due, 0.0).otherwise(F.col("held")) + more + own
        ranks = dealt(ranks.join(received, "v", "left").select("v", "n_out", (F.col("rank") + more).alias("rank"), held.cast("float").alias("held")), "v")
        own = 0.0
