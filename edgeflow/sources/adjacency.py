"""The follow graph stored as sorted follower lists, written as gaps.

Neighbouring ids of a sorted list lie close together, so the gaps between them are
small numbers, which Parquet's delta encoding packs into few bits.  Long lists are
cut into pieces.  To number a celebrity's followers, all edges are sorted into
ranges that may cut through its list; each range numbers its own part, and only
the parts' lengths are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeflow.session import written

PIECE = 1_000
SIGN = -(2**63)


def _gap(after: Column, before: Column) -> Column:
    """``after - before``; a gap beyond 63 bits wraps around to a negative number."""
    return F.coalesce(F.try_subtract(after, before), after.bitwiseXOR(F.lit(SIGN)) - before.bitwiseXOR(F.lit(SIGN)))


def _next(before: Column, gap: Column) -> Column:
    """The id that ``gap`` leads to."""
    return F.when(gap >= 0, before + gap).otherwise(before.bitwiseXOR(F.lit(SIGN)) + gap.bitwiseXOR(F.lit(SIGN)))


def write_adjacency(edges: DataFrame, path: str, piece: int = PIECE) -> None:
    """Write each followed account's followers, ascending, in pieces of ``piece``.

    A row holds ``account``, ``piece`` (from 1), the piece's first follower, and the
    ``gaps`` to each next one.  Repeated edges and self-follows are left out.
    ``path`` must not exist yet.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("account"), F.col("src").alias("follower")).distinct()
    ranged = written(pairs.repartitionByRange("account", "follower").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("account").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths = ranged.groupBy("account", "part").count()
    base = lengths.select("account", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("account", "part").orderBy("follower")) - 1
    placed = ranged.withColumn("place", place).join(base, ["account", "part"]).withColumn("piece", F.floor((F.col("base") + F.col("place")) / piece).cast("int") + 1)
    lists = placed.groupBy("account", "piece").agg(F.sort_array(F.collect_list("follower")).alias("ids"))
    gaps = F.zip_with(F.slice("ids", F.lit(2), F.size("ids")), F.slice("ids", F.lit(1), F.size("ids") - 1), _gap)
    # Version 2 pages hold whole numbers delta-encoded and bit-packed.
    lists.select("account", "piece", F.col("ids")[0].alias("first"), gaps.alias("gaps")).write.option("parquet.writer.version", "v2").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``account, piece, followers`` as written by ``write_adjacency``."""
    stored = spark.read.parquet(path)
    grow = lambda ids, gap: F.concat(ids, F.array(_next(F.element_at(ids, -1), gap)))
    return stored.select("account", "piece", F.aggregate("gaps", F.array("first"), grow).alias("followers"))
