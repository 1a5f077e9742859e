"""Salted equi-joins for keys whose join output is far larger than their input.

A two-hop path join on the middle account produces in-degree times
out-degree rows per account.  One celebrity account can hold a large share
of all edges, and adaptive execution splits partitions by input size, so it
can leave one task with a small input and a huge output.  ``salted_join``
counts both sides per key, and for every hot key (more than
``rows_per_task`` output rows) splits the larger side into
``ceil(output / rows_per_task)`` salts and replicates the smaller side once
per salt.  Each (key, salt) task then produces about ``rows_per_task`` rows.
Rows keep their values, so the result is exactly the plain join.

If the joined rows themselves are stored, their order decides how much space they
take.  A hot key repeats all its right rows for every left row.  ``run`` gathers them
in short lists, and all left rows meet one list before the next.  The same
few values then follow each other closely enough to compress, however many the
key has.  Only the lists and the left rows are shuffled, and each pair of them is
unfolded where it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.broadcast import DEFAULT_MAX_BYTES, bounded_count, checked_broadcast, max_broadcast_rows
from edgeflow.session import written

# Target join output rows per task for a hot key.
DEFAULT_ROWS_PER_TASK = 20_000_000
# Rows that a key may have before a join with one row per key treats it as hot.
HOT_ROWS = 2_000_000
# So many lists are cut from the right rows that are gathered at a time; only the last can be short.
LISTS_AT_A_TIME = 64


def _salted(df: DataFrame, key: str, hot: DataFrame, split_here: str, how: str = "left") -> DataFrame:
    cols = df.columns
    tagged = df.join(hot, key, how)
    spread = F.pmod(F.xxhash64(*cols), F.col("salts"))
    copies = F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)
    salt = (
        F.when(F.col("salts").isNull(), F.array(F.lit(0).cast("long")))
        .when(F.col(split_here), F.array(spread))
        .otherwise(copies)
    )
    return tagged.select(*cols, F.explode(salt).alias("_salt"))


def _in_lists(right: DataFrame, key: str, sizes: DataFrame, run: int) -> DataFrame:
    """``key, _list``: the right rows of the keys in ``sizes`` (``key, nr``), in lists of ``run``."""
    rest = F.struct(*(c for c in right.columns if c != key))
    part = F.pmod(F.xxhash64(*right.columns), F.ceil(F.col("nr") / F.lit(run * LISTS_AT_A_TIME)))
    gathered = right.join(sizes, key).groupBy(key, part.alias("_part")).agg(F.collect_list(rest).alias("_rows"))
    starts = F.sequence(F.lit(1), F.size("_rows"), F.lit(run))
    return gathered.select(key, F.explode(F.transform(starts, lambda i: F.slice("_rows", i, run))).alias("_list"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_hot_bytes: int = DEFAULT_MAX_BYTES,
    run: int | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` with hot keys salted.

    Columns are ``key`` followed by the other columns of both sides, as in
    ``left.join(right, key)``.  The hot-key table has at most
    total output / ``rows_per_task`` rows; it is broadcast if it fits in
    ``max_hot_bytes`` and joined by shuffle otherwise.  Without hot keys the
    plain join is balanced and is used.  With ``run``, the right rows of a hot key
    come in runs of that many.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = left.select(key, one.alias("l"), zero.alias("r")).unionByName(right.select(key, zero.alias("l"), one.alias("r")))
    counts = sides.groupBy(key).agg(F.sum("l").alias("nl"), F.sum("r").alias("nr"))
    hot = counts.where(F.col("nl") * F.col("nr") > rows_per_task).select(
        key,
        F.ceil(F.col("nl") * F.col("nr") / F.lit(rows_per_task)).cast("long").alias("salts"),
        (F.col("nl") >= F.col("nr")).alias("left_split"),
        "nr",
    )
    limit = max_broadcast_rows(hot, max_hot_bytes)
    n_hot = bounded_count(hot, limit)
    if n_hot == 0:
        return left.join(right, key)
    hot = written(hot) if run else hot  # else counted again for each of its joins below
    small = F.broadcast(hot) if n_hot <= limit else hot.hint("merge")
    split_left, split_right = small.select(key, "salts", F.col("left_split").alias("_split")), small.select(key, "salts", (~F.col("left_split")).alias("_split"))
    if not run:
        return _salted(left, key, split_left, "_split").join(_salted(right, key, split_right, "_split"), [key, "_salt"]).drop("_salt")
    # The tasks read little and produce much.  With their number given, adaptive execution doesn't merge them.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = _salted(_in_lists(right, key, small.select(key, "nr"), run), key, split_right, "_split", "inner").repartition(tasks, key, "_salt")
    lhs = _salted(left, key, split_left, "_split", "inner").repartition(tasks, key, "_salt")
    # A merge join takes the lists one after the other, each with all left rows.
    met = lists.join(lhs.hint("merge"), [key, "_salt"])
    listed = met.select(*left.columns, F.inline("_list")).select(key, *(c for c in left.columns + right.columns if c != key))
    rest = small.select(key)
    return listed.unionByName(left.join(rest, key, "left_anti").join(right.join(rest, key, "left_anti"), key))


def may_hold_hot_keys(rows: DataFrame, hot_rows: int = HOT_ROWS) -> bool:
    """False if ``rows`` is too short for any key to be hot; the check stops early."""
    return bounded_count(rows, hot_rows) > hot_rows


def join_facts(rows: DataFrame, facts: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows.join(facts, key)`` for ``facts`` with one row per key, without gathering the rows of a hot key.

    At most rows / ``hot_rows`` keys are hot.  Their facts are replicated, so their
    rows stay where they are; all other rows are shuffled.  ``rows`` is read three
    times and should be stored.
    """
    hot = written(rows.groupBy(key).count().where(F.col("count") > hot_rows).select(key))
    few = None if hot.isEmpty() else checked_broadcast(hot)
    replicated = None if few is None else checked_broadcast(written(facts.join(few, key, "left_semi")))
    if replicated is None:
        return rows.join(facts, key)
    return rows.join(replicated, key).unionByName(rows.join(few, key, "left_anti").join(facts, key))
