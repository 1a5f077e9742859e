"""Follow/unfollow events and their merge into the follow graph.

These functions work on batch and streaming DataFrames alike, so a batch
backfill and a stream compute the same thing.

The merge is order-free: per following pair the latest valid event by
``(event_time, event_id)`` decides.  Taking a maximum is idempotent and
commutative, so a redelivered, replayed or late event can never change the
result twice, and arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_ACTIONS = ("follow", "unfollow")


def normalized_action(action: Column) -> Column:
    """The action trimmed of spaces and lower-cased."""
    return F.lower(F.trim(action))


def valid_events(events: DataFrame) -> DataFrame:
    """Events whose normalized action is ``follow`` or ``unfollow``, action normalized."""
    return events.withColumn("action", normalized_action(F.col("action"))).where(
        F.col("action").isin(*VALID_ACTIONS)
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Events with any other or a null action, unchanged."""
    return events.where(~F.coalesce(normalized_action(F.col("action")).isin(*VALID_ACTIONS), F.lit(False)))


def pair_decisions(events: DataFrame) -> DataFrame:
    """``follower, followee, last``: the latest valid event per pair.

    ``last`` is a struct ``(event_time, event_id, action)``; its maximum picks
    the latest event time with ties to the larger event id.
    """
    return (
        valid_events(events)
        .groupBy("follower", "followee")
        .agg(F.max(F.struct("event_time", "event_id", "action")).alias("last"))
    )


def start_pairs(follows: DataFrame) -> DataFrame:
    """The snapshot's following pairs: distinct, deleted followees dropped."""
    return follows.where(F.col("followee").isNotNull()).select("follower", "followee").distinct()


def merge_decisions(start: DataFrame, decisions: DataFrame) -> DataFrame:
    """``follower, followee, in_start, in_final`` for every pair in the snapshot or with events."""
    s = start.select("follower", "followee", F.lit(True).alias("in_start"))
    d = decisions.select("follower", "followee", F.col("last.action").alias("decided"))
    return s.join(d, ["follower", "followee"], "full_outer").select(
        "follower",
        "followee",
        F.coalesce(F.col("in_start"), F.lit(False)).alias("in_start"),
        F.coalesce(F.col("decided") == "follow", F.col("in_start"), F.lit(False)).alias("in_final"),
    )


def apply_follow_events(follows: DataFrame, events: DataFrame) -> DataFrame:
    """``follower, followee``: the following pairs after every event is applied."""
    merged = merge_decisions(start_pairs(follows), pair_decisions(events))
    return merged.where("in_final").select("follower", "followee")


def follow_graph_changes(follows: DataFrame, events: DataFrame) -> DataFrame:
    """``follower, followee, change``: pairs the events added or removed."""
    merged = merge_decisions(start_pairs(follows), pair_decisions(events))
    return merged.where(F.col("in_start") != F.col("in_final")).select(
        "follower", "followee", F.when(F.col("in_final"), "added").otherwise("removed").alias("change")
    )


def follower_change_counts(events: DataFrame) -> DataFrame:
    """``followee, follows, unfollows, net`` over valid events, each event_id once."""
    v = valid_events(events).dropDuplicates(["event_id"])
    return v.groupBy("followee").agg(
        F.sum((F.col("action") == "follow").cast("long")).alias("follows"),
        F.sum((F.col("action") == "unfollow").cast("long")).alias("unfollows"),
    ).withColumn("net", F.col("follows") - F.col("unfollows"))


def on_time(events: DataFrame, max_delay: str = "2 hours") -> DataFrame:
    """Events that reached the platform at most ``max_delay`` after they happened."""
    return events.where(F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay}"))


def hourly_activity(events: DataFrame) -> DataFrame:
    """``window_start, follows, unfollows`` per one-hour event-time window.

    The caller deduplicates by event_id and drops late events first.
    """
    v = valid_events(events)
    return v.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.sum((F.col("action") == "follow").cast("long")).alias("follows"),
        F.sum((F.col("action") == "unfollow").cast("long")).alias("unfollows"),
    ).select(F.col("w.start").alias("window_start"), "follows", "unfollows")


def utc_instant(column: str) -> Column:
    """The instant at which UTC clocks show the zone-less timestamp ``column``."""
    since = F.expr(f"CAST(CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return F.timestamp_micros((since * 1_000_000).cast("long"))


def utc_wall_clock(column: str) -> Column:
    """The zone-less time that UTC clocks show at the instant ``column``, to the second."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({column}))")


def utc_day(df: DataFrame, column: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.to_date(F.col(column))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def daily_net_gain(events: DataFrame) -> DataFrame:
    """``day, followee, net``: +1 per follow and -1 per unfollow, by UTC day of event time."""
    v = valid_events(events)
    day = utc_day(events, "event_time")
    return v.groupBy(day.alias("day"), "followee").agg(
        F.sum(F.when(F.col("action") == "follow", 1).otherwise(-1)).cast("long").alias("net")
    )


def top_daily(net: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, followee, net``: the k largest nets per day, ties to smaller ids."""
    w = Window.partitionBy("day").orderBy(F.col("net").desc(), F.col("followee").asc())
    return net.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", "rank", "followee", "net"
    )


HOUR = 3_600_000_000  # microseconds


def followed_hours(events: DataFrame) -> DataFrame:
    """``followee, hour, follows``: follows by other accounts per hour of event time, numbered from 1970 on.

    The caller deduplicates by event_id and drops late events first.  The hour
    is UTC's; ``event_time`` is an instant.
    """
    follows = valid_events(events).where((F.col("action") == "follow") & (F.col("follower") != F.col("followee")))
    hourly = follows.groupBy("followee", F.window("event_time", "1 hour").alias("w")).agg(F.count("*").alias("follows"))
    return hourly.select("followee", F.floor(F.unix_micros("w.start") / F.lit(HOUR)).alias("hour"), "follows")


def follow_bursts(hours: DataFrame, usual_hours: int = 168, least: int = 3, times: int = 5) -> DataFrame:
    """``followee, hour, follows, usual``: the first hour of every burst.

    In a burst hour an account gains at least ``least`` followers, and more than
    ``times`` its hourly average over the ``usual_hours`` before.  Hours that
    ``hours`` lacks count as 0.
    """
    w = Window.partitionBy("followee").orderBy("hour")
    before = F.coalesce(F.sum("follows").over(w.rangeBetween(-usual_hours, -1)), F.lit(0))
    burst = (F.col("follows") >= least) & (usual_hours * F.col("follows") > times * F.col("before"))
    judged = hours.withColumn("before", before).withColumn("burst", burst)
    goes_on = F.coalesce(F.bool_or("burst").over(w.rangeBetween(-1, -1)), F.lit(False))
    first = judged.withColumn("goes_on", goes_on).where(F.col("burst") & ~F.col("goes_on"))
    return first.select("followee", "hour", "follows", (F.col("before") / usual_hours).alias("usual"))


def countable_follows(events: DataFrame, max_delay: str = "48 hours") -> DataFrame:
    """On-time follows of other accounts: ``event_id, follower, followee, event_time``."""
    follows = valid_events(on_time(events, max_delay)).where((F.col("action") == "follow") & (F.col("follower") != F.col("followee")))
    return follows.select("event_id", "follower", "followee", "event_time")


def follow_backs(follows: DataFrame, within_days: int = 7) -> DataFrame:
    """Each follow with the first follow back at most ``within_days`` later, ties to the smaller event id.

    ``follows`` holds ``event_id, follower, followee, event_time``; an event id
    counts once.  Returns its columns with ``back_event_id`` and ``back_time``.

    The events of two accounts are cut into spans of ``within_days``.  An
    answer lies in the span of its follow or in the next one, so each event
    also stands in the span before its own, where it only answers.  Walking a
    span backwards keeps the earliest later event of each direction at hand.
    """
    day = 86_400_000_000
    instant = utc_instant("event_time") if follows.schema["event_time"].dataType.typeName() == "timestamp_ntz" else F.col("event_time")
    once = follows.dropDuplicates(["event_id"]).withColumn("at", F.unix_micros(instant))
    own = F.floor(F.col("at") / F.lit(within_days * day))
    placed = once.select("*", F.explode(F.array(own, own - 1)).alias("span")).withColumn("asks", F.col("span") == own)
    upward = F.col("follower") < F.col("followee")
    later = Window.partitionBy(F.least("follower", "followee"), F.greatest("follower", "followee"), "span").orderBy(F.col("at").desc())
    later = later.rangeBetween(Window.unboundedPreceding, -1)
    event = F.struct("at", "event_id", "event_time")
    matched = placed.withColumn("up", F.min(F.when(upward, event)).over(later)).withColumn("down", F.min(F.when(~upward, event)).over(later))
    back = F.when(upward, F.col("down")).otherwise(F.col("up"))
    answered = matched.where("asks").withColumn("back", back).where(F.col("back.at") - F.col("at") <= within_days * day)
    return answered.select(
        "event_id", "follower", "followee", "event_time", F.col("back.event_id").alias("back_event_id"), F.col("back.event_time").alias("back_time")
    )


def follow_history(follows: DataFrame, events: DataFrame) -> DataFrame:
    """``follower, followee, period, valid_from, valid_to``: when each account followed another.

    A pair of the snapshot starts out following, since its earliest
    ``followed_at``, or since an unknown time (null) if that is missing or
    later than the pair's first event.  ``valid_to`` is null while a period
    lasts.  Events that change nothing, redelivered ones among them, are
    skipped.
    """
    pair = ["follower", "followee"]
    start = follows.where(F.col("followee").isNotNull()).groupBy(*pair).agg(F.min("followed_at").alias("at"))
    first = start.select(*pair, F.lit(0).alias("step"), "at", F.lit(None).cast("long").alias("event_id"), F.lit("follow").alias("action"))
    then = valid_events(events).select(*pair, F.lit(1).alias("step"), F.col("event_time").alias("at"), "event_id", "action")
    w = Window.partitionBy(*pair).orderBy("step", "at", "event_id")
    steps = first.unionByName(then).withColumn("state", F.lag("action", 1, "unfollow").over(w)).withColumn("next", F.lead("at").over(w))
    since = F.when((F.col("step") == 0) & (F.col("at") > F.col("next")), None).otherwise(F.col("at"))
    # What is left alternates between the start and the end of a period.
    changes = steps.where(F.col("action") != F.col("state")).withColumn("until", F.lead("at").over(w))
    periods = changes.where(F.col("action") == "follow").withColumn("period", F.row_number().over(w))
    return periods.select(*pair, "period", since.alias("valid_from"), F.col("until").alias("valid_to"))
