"""Token statistics over lines of text (tokens as in ``edgeflow.functions.tokens``).

Counting is a grouped aggregation with partial aggregation in every task, so
a token that makes up a quarter of all words costs one partial count per
task.  Token comparison is byte for byte (Spark's binary string collation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.functions.tokens import split_tokens


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns plus ``token``."""
    return lines.select(*keep, F.explode(split_tokens(F.col("line"))).alias("token"))


def token_count(lines: DataFrame) -> DataFrame:
    """``token, n``: occurrences of each distinct token."""
    return tokenize(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def token_count_per_author(lines: DataFrame) -> DataFrame:
    """``author_id, token, n``: token counts split by the author of the line."""
    return tokenize(lines, ("author_id",)).groupBy("author_id", "token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(lines: DataFrame, k: int = 20) -> DataFrame:
    """``rank, token, n`` for the k most frequent tokens; ties go to the smaller token."""
    top = token_count(lines).orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).alias("rank"), "token", "n")


def distinct_token_count(lines: DataFrame) -> DataFrame:
    """``lines, tokens, distinct_tokens`` in one row.

    The number of tokens is the sum of per-line array sizes, so only the
    distinct count needs a shuffle.
    """
    per_line = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(split_tokens(F.col("line")))), F.lit(0)).cast("long").alias("tokens"),
        F.lit(None).cast("long").alias("distinct_tokens"),
    )
    distinct = token_count(lines).agg(
        F.lit(None).cast("long").alias("lines"),
        F.lit(None).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_tokens"),
    )
    return per_line.unionByName(distinct).agg(
        F.max("lines").alias("lines"), F.max("tokens").alias("tokens"), F.max("distinct_tokens").alias("distinct_tokens")
    )


def distinct_token_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``distinct_tokens_estimate``: HyperLogLog++ count of distinct tokens."""
    return tokenize(lines).agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens_estimate"))


def frequent_tokens(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``token, share`` for every token making up at least ``min_share`` of all occurrences.

    The shares are exact: a partially aggregated count per token, divided by
    the total number of tokens (a sum of per-line array sizes).
    """
    total = lines.agg(F.sum(F.size(split_tokens(F.col("line")))).alias("t")).first()["t"] or 0
    if total == 0:
        return token_count(lines).where(F.lit(False)).select("token", F.lit(0.0).alias("share"))
    return (
        token_count(lines)
        .where(F.col("n") >= F.lit(min_share * total))
        .select("token", (F.col("n") / F.lit(total)).cast("double").alias("share"))
    )
