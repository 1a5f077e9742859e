"""Data quality of the follow table, the raw edge files and stored paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.parsing import with_parsed_ids
from edgeflow.sources.lines import parse_path_lines


def follows_quality_report(follows: DataFrame) -> DataFrame:
    """One row: rows, null_followee, exact_repeats, self_follows, parallel_extra,
    null_followed_at, accounts.

    One aggregation on whole rows yields every per-row figure and the number
    of distinct rows; the distinct pairs and accounts are counted from it.
    """
    rows = follows.groupBy("follower", "followee", "followed_at", "via").agg(F.count(F.lit(1)).alias("k"))
    figures = rows.agg(
        F.sum("k").alias("rows"),
        F.sum(F.when(F.col("followee").isNull(), F.col("k")).otherwise(0)).alias("null_followee"),
        (F.sum("k") - F.count(F.lit(1))).alias("exact_repeats"),
        F.sum(F.when(F.col("follower") == F.col("followee"), F.col("k")).otherwise(0)).alias("self_follows"),
        F.sum(F.when(F.col("followee").isNotNull(), F.col("k")).otherwise(0)).alias("edge_rows"),
        F.sum(F.when(F.col("followed_at").isNull(), F.col("k")).otherwise(0)).alias("null_followed_at"),
    )
    pairs = rows.where(F.col("followee").isNotNull()).select("follower", "followee").distinct().agg(
        F.count(F.lit(1)).alias("pairs")
    )
    ids = (
        rows.select(F.col("follower").alias("id"))
        .unionByName(rows.where(F.col("followee").isNotNull()).select(F.col("followee").alias("id")))
        .distinct()
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    z = F.lit(None).cast("long")
    cols = ["rows", "null_followee", "exact_repeats", "self_follows", "edge_rows", "null_followed_at", "pairs", "accounts"]
    parts = (
        figures.select(*[F.col(c).cast("long").alias(c) if c in figures.columns else z.alias(c) for c in cols])
        .unionByName(pairs.select(*[F.col(c).cast("long").alias(c) if c in pairs.columns else z.alias(c) for c in cols]))
        .unionByName(ids.select(*[F.col(c).cast("long").alias(c) if c in ids.columns else z.alias(c) for c in cols]))
    )
    m = parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return m.select(
        "rows",
        "null_followee",
        "exact_repeats",
        "self_follows",
        (F.col("edge_rows") - F.col("pairs")).alias("parallel_extra"),
        "null_followed_at",
        "accounts",
    )


def clean_follow_edges(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine).

    clean: ``src, dst, n, first_followed_at, last_followed_at``, one row per
    following pair of distinct accounts.  quarantine: the follows rows with a
    null followee or a self-follow, unchanged.
    """
    bad = F.col("followee").isNull() | (F.col("follower") == F.col("followee"))
    clean = (
        follows.where(~bad)
        .groupBy(F.col("follower").alias("src"), F.col("followee").alias("dst"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("followed_at").alias("first_followed_at"),
            F.max("followed_at").alias("last_followed_at"),
        )
    )
    return clean, follows.where(bad)


def edge_file_report(lines: DataFrame) -> DataFrame:
    """``file, lines, well_formed, malformed, repeated`` per raw edge file.

    repeated = rows whose text equals an earlier line of the same file, that
    is each (file, line) group's size minus one.  Grouping by (file, line)
    first keeps a big file spread over many tasks.
    """
    per_text = lines.groupBy("file", "line").agg(F.count(F.lit(1)).alias("k"))
    per_text = with_parsed_ids(per_text, "line", ["src", "dst"], "ok")
    return per_text.groupBy("file").agg(
        F.sum("k").alias("lines"),
        F.sum(F.when(F.col("ok"), F.col("k")).otherwise(0)).cast("long").alias("well_formed"),
        F.sum(F.when(F.col("ok"), 0).otherwise(F.col("k"))).cast("long").alias("malformed"),
        (F.sum("k") - F.count(F.lit(1))).alias("repeated"),
    )


def stale_paths(path_lines: DataFrame, edges: DataFrame) -> DataFrame:
    """``file, line_no, a, b, c, current`` for every well-formed stored path.

    current is true when the graph still holds a->b and b->c.  Both checks
    are left joins against the distinct pairs, keyed by the pair.
    """
    paths, _ = parse_path_lines(path_lines)
    pairs = edges.select("src", "dst").distinct()
    first = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("ab"))
    second = pairs.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.lit(True).alias("bc"))
    return (
        paths.join(first, ["a", "b"], "left")
        .join(second, ["b", "c"], "left")
        .select(
            "file", "line_no", "a", "b", "c",
            (F.coalesce(F.col("ab"), F.lit(False)) & F.coalesce(F.col("bc"), F.lit(False))).alias("current"),
        )
    )
