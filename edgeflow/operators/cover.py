"""Accounts whose followers together make the largest audience.

Accounts are chosen greedily: always the one with the most followers who follow
none of those chosen before.  No method that runs in reasonable time can promise
a larger audience than this one's 63% of the best (Nemhauser, Wolsey and Fisher,
1978; Feige, 1998).

An account's gain only falls as others are chosen.  So a round looks at the
accounts with the largest gains alone, and stays exact while its best one gains
more than any account left out could.  Followers who follow the same of these
accounts are counted together, and each choice subtracts only the followers that
it newly reaches.  The driver holds one number per account of the round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.session import written


def audience_cover(edges: DataFrame, size: int = 50, per_round: int = 1_000) -> DataFrame:
    """``position, account, new_followers, reached``: up to ``size`` accounts in order of choice.

    Ties go to the smaller id.  The choice ends early when no account would add a
    follower.  Repeated edges and self-follows change nothing.
    """
    spark = edges.sparkSession
    links = written(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    chosen: list[tuple[int, int, int, int]] = []
    reached = 0
    while len(chosen) < size:
        most = links.groupBy("dst").count().orderBy(F.desc("count"), "dst").limit(per_round + 1).collect()
        if not most:
            break
        gains = {r.dst: r["count"] for r in most[:per_round]}
        left_out = most[per_round]["count"] if len(most) > per_round else 0
        looked_at = F.broadcast(spark.createDataFrame([(account,) for account in gains], "dst long"))
        followed = links.join(looked_at, "dst", "left_semi").groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("followed"))
        alike = written(followed.groupBy("followed").agg(F.count("*").alias("n")))
        picked: list[int] = []
        while len(chosen) < size:
            account = min(gains, key=lambda a: (-gains[a], a))
            # The first choice of a round was compared with all accounts, ties included.
            if gains[account] <= (left_out if picked else 0):
                break
            reached += gains[account]
            chosen.append((len(chosen) + 1, account, gains[account], reached))
            new = alike.where(F.array_contains("followed", account))
            if picked:
                new = new.where(~F.arrays_overlap("followed", F.array(*map(F.lit, picked)).cast("array<bigint>")))
            for r in new.select(F.explode("followed").alias("account"), "n").groupBy("account").agg(F.sum("n").alias("n")).collect():
                gains[r.account] -= r.n
            picked.append(account)
        if len(chosen) < size:
            last = F.broadcast(spark.createDataFrame([(account,) for account in picked], "dst long"))
            links = written(links.join(links.join(last, "dst", "left_semi").select("src").distinct(), "src", "left_anti"))
    return spark.createDataFrame(chosen, "position int, account long, new_followers long, reached long")
