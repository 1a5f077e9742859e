"""Ranks of all rows by a distributed radix sort.

The sort takes its keys digit by digit, the least significant first.  Every row
has a position, and a chunk is a range of positions small enough for one task.
A pass counts the digits of each chunk, turns the counts into prefix offsets
over all chunks, and moves each row to the place that its digit's offset and
its order within the chunk give.  Rows with equal digits keep their order, so
after the last digit the positions are the final ranks.

Chunks have the same size whatever the keys are, so no value is too frequent.
Each pass is written to the checkpoint folder; a lost executor costs at most
its part of one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgeflow.session import written

CHUNK_ROWS = 500_000
DIGIT_BITS = 16


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits in which values from ``low`` to ``high`` can differ, the least significant first."""
    span = high - low
    narrow = span < 2**63
    # Either way the order as an unsigned number is that of the key.
    unsigned = F.col(key) - F.lit(low) if narrow else F.col(key).bitwiseXOR(F.lit(-(2**63)))
    bits = span.bit_length() if narrow else 64
    return [F.shiftrightunsigned(unsigned, s).bitwiseAND(F.lit(2**DIGIT_BITS - 1)).cast("int") for s in range(0, bits, DIGIT_BITS)]


def _moved(rows: pa.Table, starts: pa.Table, schema: pa.Schema) -> pa.Table:
    """One counting-sort pass over a chunk: ``_at`` becomes the row's next position."""
    n, at = rows.num_rows, rows["_at"].to_numpy()
    order = np.arange(n)
    if n and at[0] >= 0:  # rows arrive in any order; their positions in the chunk have no gaps
        order[at - at.min()] = np.arange(n)
    order = order[np.argsort(rows["_digit"].to_numpy().astype(np.uint16)[order], kind="stable")]
    by_digit = np.argsort(starts["_value"].to_numpy())
    start, count = starts["_start"].to_numpy()[by_digit], starts["_count"].to_numpy()[by_digit]
    positions = np.repeat(start - np.cumsum(count) + count, count) + np.arange(n)
    sorted_rows = rows.take(pa.array(order))
    return pa.table([pa.array(positions) if name == "_at" else sorted_rows[name] for name in schema.names], schema=schema)


def _pass(rows: DataFrame, chunk: Column, digit: Column) -> DataFrame:
    dealt = rows.withColumn("_chunk", chunk).withColumn("_digit", digit)
    counts = dealt.groupBy("_chunk", "_digit").agg(F.count("*").alias("_count"))
    # At most one row per digit value, so one task can add them up.
    totals = counts.groupBy("_digit").agg(F.sum("_count").alias("_total"))
    smaller = totals.select("_digit", (F.sum("_total").over(Window.partitionBy(F.lit(0)).orderBy("_digit")) - F.col("_total")).alias("_smaller"))
    earlier = F.sum("_count").over(Window.partitionBy("_digit").orderBy("_chunk")) - F.col("_count")
    starts = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select(
        F.col("_chunk").alias("_of_chunk"), F.col("_digit").alias("_value"), "_count", (F.col("_smaller") + F.col("_earlier")).alias("_start")
    )
    schema = to_arrow_schema(rows.schema)
    move = lambda own, offsets: _moved(own, offsets, schema)
    return written(dealt.groupBy("_chunk").cogroup(starts.groupBy("_of_chunk")).applyInArrow(move, rows.schema))


def with_rank(rows: DataFrame, keys: list[str], rank_col: str = "rank", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows`` with their place, from 1 on, by ascending ``keys`` in ``rank_col``.

    ``keys`` are columns of 64-bit integers without nulls, the most important
    first.  Rows with equal keys get neighbouring ranks in any order.  An empty
    table stays empty.  A column named ``rank_col`` is replaced.
    """
    # A stored random number deals the rows to the first chunks, whatever they hold.
    placed = written(rows.drop(rank_col).withColumn("_at", -1 - F.floor(F.rand() * 2**40)))
    ends = placed.agg(F.count("*"), *(end(k) for k in keys for end in (F.min, F.max))).first()
    n, chunk = ends[0], None
    if n:
        chunk = F.pmod(F.col("_at"), F.lit(-(-n // chunk_rows)))
        digits = [d for i, k in reversed(list(enumerate(keys))) for d in _digits(k, *ends[1 + 2 * i : 3 + 2 * i])]
        # Even equal keys need one pass, which gives them positions.
        for digit in digits or [F.lit(0)]:
            placed = _pass(placed, chunk, digit)
            chunk = F.floor(F.col("_at") / chunk_rows)
    return placed.withColumn(rank_col, F.col("_at") + 1).drop("_at")
