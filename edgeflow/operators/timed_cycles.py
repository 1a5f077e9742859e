"""Follow rings in the order in which they form: a follows b, then b follows c, then c follows a.

A ring has three events.  It is found at its least active account, from one event
that arrives there and one that leaves, at most the given time apart; the third
must close the two.  An account so only pairs events with more active accounts,
which keeps celebrities from pairing all of their followers.  Times are cut into
spans, so the join that pairs events compares only those of neighbouring spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.events import utc_instant
from edgeflow.session import written

DAY = 86_400_000_000  # microseconds


def timed_follow_cycles(follows: DataFrame, within_days: int = 7) -> DataFrame:
    """One row per three follows a->b, b->c, c->a that happened in this order within ``within_days``.

    ``follows`` holds ``event_id, follower, followee, event_time``; an event id
    counts once, and follows of oneself are left out.  Events at the same instant
    are in no order.  Returns the three event ids, the accounts ``a, b, c``,
    ``started_at`` and ``closed_at``.
    """
    length = within_days * DAY
    instant = utc_instant("event_time") if follows.schema["event_time"].dataType.typeName() == "timestamp_ntz" else F.col("event_time")
    once = follows.where(F.col("follower") != F.col("followee")).dropDuplicates(["event_id"])
    event = F.struct(F.unix_micros(instant).alias("at"), "event_id", "event_time").alias("event")
    events = written(once.select(F.col("follower").alias("s"), F.col("followee").alias("d"), event))
    active = events.select(F.explode(F.array("s", "d")).alias("v")).groupBy("v").count()
    rank = lambda end: active.select(F.col("v").alias(end), F.struct("count", "v").alias(f"{end}_rank"))
    ranked = written(events.join(rank("s"), "s").join(rank("d"), "d").select("s", "d", "event", (F.col("s_rank") < F.col("d_rank")).alias("up")))

    span = F.floor(F.col("event.at") / F.lit(length))
    leaving = ranked.where("up").select(F.col("s").alias("v"), F.col("d").alias("to"), F.col("event").alias("out"), span.alias("span"))
    arriving = ranked.where("not up").select(F.col("d").alias("v"), F.col("s").alias("from"), F.col("event").alias("in"), F.explode(F.array(span - 1, span, span + 1)).alias("span"))
    near = F.abs(F.col("in.at") - F.col("out.at")) <= length
    halves = leaving.join(arriving, ["v", "span"]).where((F.col("to") != F.col("from")) & near)
    closing = ranked.select(F.col("s").alias("to"), F.col("d").alias("from"), F.col("event").alias("close"))
    rings = halves.join(closing, ["to", "from"])

    step = lambda event, follower: F.struct(F.col(f"{event}.at").alias("at"), F.col(follower).alias("follower"), F.col(event).alias("event"))
    # In order of time; the ring's direction then tells whether the events follow it.
    steps = F.array_sort(F.array(step("in", "from"), step("out", "v"), step("close", "to")))
    timed = rings.select("v", "from", "to", steps.alias("e")).where((F.col("e")[0]["at"] < F.col("e")[1]["at"]) & (F.col("e")[1]["at"] < F.col("e")[2]["at"]))
    a, b, c = (F.col("e")[i]["follower"] for i in range(3))
    followed = F.when(a == F.col("from"), F.col("v")).when(a == F.col("v"), F.col("to")).otherwise(F.col("from"))
    in_time = F.col("e")[2]["at"] - F.col("e")[0]["at"] <= length
    ids = [F.col("e")[i]["event"]["event_id"].alias(f"{place}_event_id") for i, place in enumerate(("first", "second", "third"))]
    ends = [F.col("e")[i]["event"]["event_time"].alias(name) for i, name in ((0, "started_at"), (2, "closed_at"))]
    return timed.where((followed == b) & in_time).select(*ids, a.alias("a"), b.alias("b"), c.alias("c"), *ends)
