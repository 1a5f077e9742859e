"""Edge-list operators.  Edges are ``src BIGINT, dst BIGINT``: src follows dst.

The graph is a multigraph: repeated rows are parallel edges and a row with
``src = dst`` is a self-follow.  Nothing here deduplicates unless its name
says so.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

# Equal rows that one row stands for, at most, where they are written out.
COPIES_AT_ONCE = 50_000


def as_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Pick two id columns as ``src, dst``, dropping rows with a null endpoint."""
    return df.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def follow_edges(follows: DataFrame) -> DataFrame:
    """The follow table as edges: follower follows followee; deleted followees dropped."""
    return as_edges(follows, "follower", "followee")


def filter_max_id(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Edges whose two ids are both at most ``max_id``; ``None`` keeps all.

    Two comparisons on stored columns, so the bound reaches a Parquet scan.
    """
    if max_id is None:
        return edges
    return edges.where((F.col("src") <= max_id) & (F.col("dst") <= max_id))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every edge turned around: followee to follower."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_incidence(edges: DataFrame) -> DataFrame:
    """Each edge twice: under ``src`` tagged ``from`` and under ``dst`` tagged ``to``."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit("from").alias("tag"), "src", "dst"),
                F.struct(F.col("dst").alias("node"), F.lit("to").alias("tag"), "src", "dst"),
            )
        )
    )


def union_edges(*edge_lists: DataFrame) -> DataFrame:
    """Bag union of edge lists; nothing is deduplicated."""
    return reduce(
        lambda a, b: a.unionByName(b), [e.select("src", "dst") for e in edge_lists]
    )


def tagged_union(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Edges keyed by source (``from``) with path endpoints keyed by end (``to``).

    Rows are ``node, tag, src, dst``; a path a->b->c becomes ``(c, 'to', a, c)``.
    """
    left = edges.select(F.col("src").alias("node"), F.lit("from").alias("tag"), "src", "dst")
    right = paths.select(
        F.col("c").alias("node"), F.lit("to").alias("tag"), F.col("a").alias("src"), F.col("c").alias("dst")
    )
    return left.unionByName(right)


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``src, dst, n``: how many parallel edge rows each pair has."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """Each following pair once."""
    return edges.select("src", "dst").distinct()


def first_edge(edges: DataFrame) -> DataFrame:
    """The edge with the smallest src and, among those, the smallest dst.

    A global minimum of a struct is one partial aggregate per task, so no
    sort of the whole edge list is needed.
    """
    least = edges.agg(F.min(F.struct("src", "dst")).alias("e"))
    return least.where(F.col("e").isNotNull()).select("e.src", "e.dst")


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Lines in byte order, duplicates kept (a range-partitioned sort)."""
    return lines.orderBy("line")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``position, line``: lines in byte order, numbered from 1 without gaps.

    Equal lines are counted first, so a very common line is one row of the sort.
    Each range of the sorted lines adds up its own counts; only these totals,
    one per range, meet in one task.
    """
    counted = lines.groupBy("line").count()
    ranged = counted.repartitionByRange("line").withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("part").agg(F.sum("count").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = ranged.withColumn("skipped", F.coalesce(F.sum("count").over(within), F.lit(0))).join(before, "part")
    first = F.col("base") + F.col("skipped") + 1
    return placed.select(F.explode(F.sequence(first, first + F.col("count") - 1)).alias("position"), "line")


def first_row(df: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """One row of ``df``: any row, or the first in ``order_by`` order.

    An ordered limit of one plans as a per-task top-1 and a merge, never a
    full sort; an empty input gives no row.
    """
    return df.limit(1) if not order_by else df.orderBy(*order_by).limit(1)


def dealt_copies(df: DataFrame, most: int = COPIES_AT_ONCE) -> DataFrame:
    """Rows that stand for ``n`` equal ones, cut into rows that stand for at most ``most`` and dealt over all tasks."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(most).cast("long")))
    cut = df.withColumn("_start", starts).withColumn("n", F.least(F.col("n") - F.col("_start"), F.lit(most)))
    return cut.drop("_start").repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def observed_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills when an action runs over it; a row with a column ``n`` counts ``n`` times.

    Counting during the pass that writes the rows reports sizes without a
    second pass; ``observation.get["n"]`` holds the count afterwards.
    """
    observation = Observation(name)
    rows = F.coalesce(F.sum("n"), F.lit(0)) if "n" in df.columns else F.count(F.lit(1))
    return df.observe(observation, rows.alias("n")), observation
