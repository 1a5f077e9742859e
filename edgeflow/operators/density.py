"""The accounts that follow each other most densely, with a proven bound.

The density of a set is the number of following pairs inside it per account.  Let
every pair divide one unit of load between its two accounts.  However it is
divided, no set is denser than the largest load of any account, because the pairs
inside a set load only its members.  Evening out the loads lowers that bound, and
the accounts with the highest loads form ever denser sets.  The search ends once a
set reaches the wanted share of the bound.

It starts from peeling (Bahmani, Kumar and Vassilvitskii, "Densest Subgraph in
Streaming and MapReduce", 2012): the accounts with the fewest pairs leave together,
and bear the pairs they take along.  Then an accelerated projected gradient evens
out the squared loads (Harb, Quanrud and Chekuri, "Faster and Scalable Algorithms
for Densest Subgraph and Decomposition", 2022).  Accounts with fewer pairs than the
best density found can't be in a denser set and leave at every step, so most steps
run on a small part of the graph.  Each is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.session import written

# Accounts leave while they have at most 2 * (1 + PEEL_SLACK) times the density in pairs.
PEEL_SLACK = 0.05
# Loads are told apart in steps of one percent when sets are formed.
LOAD_STEP = 1.01


def _per_account(links: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """Sums over each account's links; each sum has one term for ``u`` and one for ``v``."""
    end = lambda i, name: F.struct(F.col(name).alias("account"), *(terms[i].alias(k) for k, terms in sums.items()))
    ends = links.select(F.explode(F.array(end(0, "u"), end(1, "v"))).alias("e")).select("e.*")
    return ends.groupBy("account").agg(*(F.sum(k).alias(k) for k in sums))


def _beside(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """``links`` with each end's row of ``accounts`` as structs ``at_u`` and ``at_v``."""
    facts = F.struct(*(c for c in accounts.columns if c != "account"))
    for end in ("u", "v"):
        links = links.join(accounts.select(F.col("account").alias(end), facts.alias(f"at_{end}")), end)
    return links


def _peeled(links: DataFrame) -> tuple[DataFrame, float, DataFrame]:
    """All links with the share of load that ``u`` bears; the best density met, and the accounts that have it."""
    done, best, block, w = None, 0.0, None, F.col("w")
    while not links.isEmpty():
        accounts = written(_per_account(links, pairs=(w, w)))
        pairs, n = accounts.agg(F.sum("pairs") / 2, F.count("*")).first()
        if pairs / n > best:
            best, block = pairs / n, accounts.select("account")
        leaves = lambda end: F.col(f"at_{end}.pairs") <= 2 * (1 + PEEL_SLACK) * pairs / n
        share = F.when(leaves("u") & leaves("v"), 0.5).when(leaves("u"), 1.0).when(leaves("v"), 0.0)
        links = written(_beside(links, accounts).select("u", "v", "w", share.alias("share")))
        out = links.where("share is not null")
        done = out if done is None else done.unionByName(out)
        links = links.where("share is null").select("u", "v", "w")
    return done, best, block


def densest_block(edges: DataFrame, share_of_best: float = 0.95) -> DataFrame:
    """``account, ties`` of a set whose density is at least ``share_of_best`` of the greatest there is.

    ``ties`` counts the following pairs between the account and the others of the
    set, in both directions.  Repeated edges and self-follows change nothing;
    without other edges the result is empty.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    links = written(pairs.groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(F.count("*").alias("w")))
    if links.isEmpty():
        return links.select(F.col("u").alias("account"), F.col("w").alias("ties"))
    shares, best, block = _peeled(links)
    # share: a valid division of the load; ahead: where its momentum carries it.
    state = shares.withColumn("ahead", F.col("share"))
    bound, momentum, w = float("inf"), 1.0, F.col("w")
    split = lambda name: (w * F.col(name), w * (1 - F.col(name)))
    level = lambda load: F.floor(F.log(F.greatest(load, F.lit(1e-3))) / F.log(F.lit(LOAD_STEP)))
    while True:
        accounts = written(_per_account(state, load=split("share"), ahead=split("ahead"), pairs=(w, w)))
        state = written(_beside(state, accounts))
        # One row per percent of load, whatever the size of the graph.
        sizes = {r.level: (r.n, r.top) for r in accounts.groupBy(level(F.col("load")).alias("level")).agg(F.count("*").alias("n"), F.max("load").alias("top")).collect()}
        inside = dict(state.groupBy(level(F.least("at_u.load", "at_v.load")).alias("level")).agg(F.sum("w")).collect())
        bound = min(bound, max(top for _, top in sizes.values()))
        members = held = 0
        for lowest in sorted(sizes, reverse=True):
            members, held = members + sizes[lowest][0], held + inside.get(lowest, 0)
            if held / members > best:
                best, block = held / members, accounts.where(level(F.col("load")) >= lowest).select("account")
        if best >= share_of_best * bound:
            break
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        moved = F.col("ahead") + (F.col("at_v.ahead") - F.col("at_u.ahead")) / (F.col("at_u.pairs") + F.col("at_v.pairs"))
        new = F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved))
        stays = (F.col("at_u.pairs") >= best) & (F.col("at_v.pairs") >= best)
        carried = new + (new - F.col("share")) * ((momentum - 1) / after)
        state, momentum = state.where(stays).select("u", "v", "w", new.alias("share"), carried.alias("ahead")), after
    inner = links.join(block.withColumnRenamed("account", "u"), "u", "left_semi").join(block.withColumnRenamed("account", "v"), "v", "left_semi")
    return _per_account(inner, ties=(w, w))
