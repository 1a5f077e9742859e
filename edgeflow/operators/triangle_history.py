"""How the number of directed follow triangles developed, month by month.

Triangles are enumerated once, over all pairs that were ever in force, and not
once per month.  Each lasts as long as its three pairs overlap, so it adds one in
the month it closes and takes one away in the month it opens again.  Running sums
of these changes give the counts at all month ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.events import utc_day
from edgeflow.operators.triangles import cycle_sides, ranked_pairs

# Stands before all months, for what began at an unknown time.
BEFORE = 0


def _month(periods: DataFrame, column: str) -> Column:
    """Months since the year 0, in UTC."""
    day = utc_day(periods, column)
    return F.year(day) * 12 + F.month(day) - 1


def _changes(sides: DataFrame, weight: int) -> DataFrame:
    """What closed walks add to the trace by month; columns ``x, y, z`` list the spans of their pairs."""
    for side in ("x", "y", "z"):
        sides = sides.withColumn(side, F.explode(side))
    # Nulls are open ends, which greatest and least pass over.
    begins = sides.select(F.greatest("x.since", "y.since", "z.since").alias("since"), F.least("x.until", "y.until", "z.until").alias("until"))
    lasting = begins.where(F.coalesce(F.col("since") < F.col("until"), F.lit(True)))
    return _steps(lasting, F.lit(0), F.lit(weight))


def _steps(spans: DataFrame, follows: Column, walks: Column) -> DataFrame:
    """``month, follows, walks``: what every span adds when it begins and takes away when it ends."""
    begin = F.struct(F.coalesce("since", F.lit(BEFORE)).alias("month"), follows.alias("follows"), walks.alias("walks"))
    end = F.struct(F.col("until").alias("month"), (-follows).alias("follows"), (-walks).alias("walks"))
    steps = spans.select(F.inline(F.array(begin, end))).where(F.col("month").isNotNull())
    return steps.groupBy("month").agg(F.sum("follows").alias("follows"), F.sum("walks").alias("walks"))


def triangle_history(periods: DataFrame) -> DataFrame:
    """``month, follows, triangles`` at the end of every UTC month in which a period begins or ends.

    ``periods`` holds ``follower, followee, valid_from, valid_to``; those of a pair
    don't overlap.  A null ``valid_from`` lies before all months, a null ``valid_to``
    after them.  ``follows`` counts the pairs in force, self-follows included, and
    ``triangles`` is their trace(A^3) div 3.
    """
    since, until = _month(periods, "valid_from"), _month(periods, "valid_to")
    spans = periods.select(F.col("follower").alias("src"), F.col("followee").alias("dst"), since.alias("since"), until.alias("until"))
    # A period that ends in the month it began in is never in force at a month's end.
    lasting = spans.where(F.coalesce(F.col("since") < F.col("until"), F.lit(True)))
    pairs = ranked_pairs(lasting.groupBy("src", "dst").agg(F.collect_list(F.struct("since", "until")).alias("w")))
    loops = pairs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("a"), F.col("w").alias("x"))
    plain = pairs.where(F.col("src") != F.col("dst"))
    there = plain.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("w").alias("y"))
    back = plain.select(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("w").alias("z"))
    cycles = cycle_sides(pairs).select(F.col("w1").alias("x"), F.col("w2").alias("y"), F.col("w3").alias("z"))
    steps = (
        _steps(spans, F.lit(1), F.lit(0))
        .unionByName(_changes(cycles, 3))
        .unionByName(_changes(there.join(loops, "a").join(back, ["a", "c"]).select("x", "y", "z"), 3))
        .unionByName(_changes(loops.select("x", F.col("x").alias("y"), F.col("x").alias("z")), 1))
    )
    # One row per calendar month.
    monthly = steps.groupBy("month").agg(F.sum("follows").alias("follows"), F.sum("walks").alias("walks"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select("month", F.sum("follows").over(so_far).alias("follows"), F.sum("walks").over(so_far).alias("walks"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return totals.where(F.col("month") > BEFORE).select(first_day.alias("month"), "follows", F.expr("walks div 3").alias("triangles"))
