"""Phrases that keep coming back, of any length.

A phrase can only be frequent if the two phrases one token shorter inside it are
(Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).  So
each round keeps the places of frequent phrases, and joins neighbouring places
into phrases one token longer.  Since a frequent phrase occurs in a fixed share of
all lines, each round keeps few of them, however large the corpus is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.functions.tokens import split_tokens
from edgeflow.operators.broadcast import checked_broadcast
from edgeflow.session import written


def frequent_phrases(lines: DataFrame, least: int = 10, least_per_mille: int = 1) -> DataFrame:
    """``phrase, length, n``: phrases of two or more neighbouring tokens that at least ``least`` lines hold.

    They must also be in ``least_per_mille`` thousandths of all lines.  ``n`` counts
    lines: a repeated line counts each time, a phrase once per line.
    """
    # Equal lines are counted once, with their number.
    texts = written(lines.groupBy("line").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()))
    total = texts.agg(F.sum("n")).first()[0] or 0
    places = texts.select("id", "n", F.posexplode(split_tokens(F.col("line"))).alias("at", "phrase"))
    found: list[DataFrame] = []
    following = F.lead(F.struct("at", "phrase")).over(Window.partitionBy("id").orderBy("at"))
    while True:
        counts = places.select("id", "n", "phrase").distinct().groupBy("phrase").agg(F.sum("n").alias("n"))
        frequent = written(counts.where((F.col("n") >= least) & (1000 * F.col("n") >= least_per_mille * total)))
        found.append(frequent.select("phrase", F.lit(len(found) + 1).alias("length"), "n"))
        if frequent.isEmpty():
            # Single tokens are no phrases.
            return reduce(DataFrame.unionByName, found[1:] or found)
        phrases = frequent.select("phrase")
        kept = places.join(checked_broadcast(phrases) or phrases, "phrase").withColumn("next", following)
        longer = F.concat("phrase", F.lit(" "), F.substring_index("next.phrase", " ", -1))
        places = written(kept.where(F.col("next.at") == F.col("at") + 1).select("id", "n", "at", longer.alias("phrase")))
