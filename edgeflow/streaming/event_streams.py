"""Streaming jobs over follow/unfollow events.

The event logic lives in ``edgeflow.operators.events`` and is shared with
batch backfills.  Deduplication by ``event_id`` keeps one state entry per
event in the state store, partitioned by event id across executors; the
hourly job bounds that state with a watermark because events arriving more
than two hours late are dropped anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from edgeflow.operators import events as ev
from edgeflow.operators.triangles import triangle_count
from edgeflow.sources.runs import append_run, commit, new_run_id
from edgeflow.streaming.changelog import batch_writer, compact, current, latest_snapshot, read_batches


@dataclass
class StreamRun:
    """Where a streaming job keeps its state and outputs."""

    checkpoint: str
    output: str


def start_query(df: DataFrame, run: StreamRun, write, mode: str, available_now: bool) -> StreamingQuery:
    """Start ``df`` into ``write`` per micro-batch: until caught up, or every 10 seconds."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finish_query(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for a caught-up run to end and raise its failure, if any."""
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---- clean event table ------------------------------------------------------

def dedup_events_stream(events: DataFrame, run: StreamRun, quarantine: str, available_now: bool = True) -> StreamingQuery:
    """Append each event once, action normalized; unknown actions to ``quarantine`` once each."""
    once = events.dropDuplicates(["event_id"])
    write = batch_writer({run.output: ev.valid_events, quarantine: ev.invalid_events})
    return finish_query(start_query(once, run, write, "append", available_now), available_now)


def clean_events(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """The clean event table written by ``dedup_events_stream``."""
    return read_batches(spark, run.output, schema).drop("batch_id")


# ---- running follower change ------------------------------------------------

def follower_count_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Running follows, unfollows and net per followee, updated each micro-batch."""
    counts = ev.follower_change_counts(events)
    write = batch_writer({run.output: lambda b: b})
    return finish_query(start_query(counts, run, write, "update", available_now), available_now)


COUNT_SCHEMA = StructType().add("followee", "long").add("follows", "long").add("unfollows", "long").add("net", "long")


def follower_counts(spark: SparkSession, run: StreamRun, table_dir: str | None = None) -> DataFrame:
    """Current ``followee, follows, unfollows, net`` (from the compacted table at ``table_dir``, if given)."""
    return current(spark, run.output, COUNT_SCHEMA, ["followee"], ["follows", "unfollows", "net"], table_dir)


def compact_follower_counts(spark: SparkSession, run: StreamRun, table_dir: str) -> None:
    """Fold the counts written so far into a snapshot table."""
    compact(spark, run.output, COUNT_SCHEMA, ["followee"], ["follows", "unfollows", "net"], table_dir)


# ---- hourly activity ----------------------------------------------------------

def hourly_activity_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Hourly follow/unfollow counts, each window written once when it is complete.

    Events more than two hours late are dropped by a row filter.  The
    watermark trails the latest event time by those two hours, so it never
    drops an on-time event and closes a window once no on-time event can
    still reach it.
    """
    wall_clock = events.schema["event_time"].dataType.typeName() == "timestamp_ntz"
    if wall_clock:
        # Watermarks need instants.  The wall-clock times are UTC, whatever the
        # session time zone, and windows turn back into such times at the end.
        events = events.withColumn("event_time", ev.utc_instant("event_time")).withColumn("received_at", ev.utc_instant("received_at"))
    fresh = ev.on_time(events).withWatermark("event_time", "2 hours").dropDuplicates(["event_id", "event_time"])
    hourly = ev.hourly_activity(fresh)
    if wall_clock:
        hourly = hourly.withColumn("window_start", ev.utc_wall_clock("window_start"))
    write = batch_writer({run.output: lambda b: b})
    return finish_query(start_query(hourly, run, write, "append", available_now), available_now)


HOURLY_SCHEMA = StructType().add("window_start", "timestamp").add("follows", "long").add("unfollows", "long")


def hourly_windows(spark: SparkSession, run: StreamRun, events: DataFrame | None = None) -> DataFrame:
    """Completed windows written by the stream.

    A bounded input ends with its last windows still open, since no later
    event moves the watermark past them.  Given the same ``events`` as a
    batch, they are closed here by the same aggregation, limited to windows
    the stream has not written.
    """
    done = read_batches(spark, run.output, HOURLY_SCHEMA).drop("batch_id")
    if events is None:
        return done
    # Windows close in time order, so only events after the last written
    # window can fall in an open one; the time filter reaches the scan.
    last_done = done.agg(F.max("window_start")).first()[0]
    if last_done is not None:
        events = events.where(F.col("event_time") >= F.lit(last_done) + F.expr("INTERVAL 1 HOUR"))
    fresh = ev.on_time(events).dropDuplicates(["event_id"])
    tail = ev.hourly_activity(fresh).join(done.select("window_start"), "window_start", "left_anti")
    return done.unionByName(tail)


# ---- bursts of follows ----------------------------------------------------------

BURST_HISTORY = 169  # hours before an hour that decide whether a burst begins in it
FOLLOWED_SCHEMA = StructType().add("followee", "long").add("hour", "long").add("follows", "long")
BURST_SCHEMA = StructType([*FOLLOWED_SCHEMA, StructField("usual", DoubleType())])


def _instants(events: DataFrame) -> DataFrame:
    """Events with wall-clock times, which are UTC, turned into instants."""
    if events.schema["event_time"].dataType.typeName() != "timestamp_ntz":
        return events
    return events.withColumns({name: ev.utc_instant(name) for name in ("event_time", "received_at")})


def follow_bursts_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append an alarm for the first hour of each burst as soon as that hour is complete.

    Spark's state holds the open hours only.  Complete ones go to a table, from
    which each micro-batch reads the week before its own hours.
    """
    spark, hours_table = events.sparkSession, f"{run.output}-hours"
    fresh = ev.on_time(_instants(events)).withWatermark("event_time", "2 hours").dropDuplicates(["event_id", "event_time"])

    def alarms(batch: DataFrame) -> DataFrame:
        # The batch's own hours are in the table by now.
        first, last = batch.agg(F.min("hour"), F.max("hour")).first()
        recent = read_batches(spark, hours_table, FOLLOWED_SCHEMA).drop("batch_id")
        found = ev.follow_bursts(recent.where(F.col("hour").between((first or 0) - BURST_HISTORY, last or 0)))
        return found.join(batch.select("followee", "hour"), ["followee", "hour"], "left_semi")

    write = batch_writer({hours_table: lambda batch: batch, run.output: alarms})
    return finish_query(start_query(ev.followed_hours(fresh), run, write, "append", available_now), available_now)


def follow_bursts(spark: SparkSession, run: StreamRun, events: DataFrame | None = None) -> DataFrame:
    """``followee, hour_start, follows, usual`` for every alarm so far.

    The last hours of a bounded input stay open, since no later event completes
    them.  Given the same ``events`` as a batch, they are judged here.
    """
    found = read_batches(spark, run.output, BURST_SCHEMA).drop("batch_id")
    start = F.timestamp_micros(F.col("hour") * ev.HOUR)
    if events is not None:
        wall_clock = events.schema["event_time"].dataType.typeName() == "timestamp_ntz"
        done = read_batches(spark, f"{run.output}-hours", FOLLOWED_SCHEMA).drop("batch_id")
        last = done.agg(F.max("hour")).first()[0]
        late = _instants(events)
        if last is not None:
            late = late.where(F.unix_micros("event_time") >= (last + 1) * ev.HOUR)
            done = done.where(F.col("hour") > last - BURST_HISTORY)
        tail = ev.follow_bursts(done.unionByName(ev.followed_hours(ev.on_time(late).dropDuplicates(["event_id"]))))
        found = found.unionByName(tail if last is None else tail.where(F.col("hour") > last))
        found = found.withColumn("hour_start", start)
        start = ev.utc_wall_clock("hour_start") if wall_clock else F.col("hour_start")
    return found.select("followee", start.alias("hour_start"), "follows", "usual")


# ---- daily trending -------------------------------------------------------------

def daily_net_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Net follower gain per (UTC day, followee), updated each micro-batch."""
    once = ev.valid_events(events).dropDuplicates(["event_id"])
    net = ev.daily_net_gain(once)
    write = batch_writer({run.output: lambda b: b})
    return finish_query(start_query(net, run, write, "update", available_now), available_now)


NET_SCHEMA = StructType().add("day", "date").add("followee", "long").add("net", "long")


def trending_accounts(spark: SparkSession, run: StreamRun, k: int = 10, table_dir: str | None = None) -> DataFrame:
    """``day, rank, followee, net``: the k largest current nets per day."""
    net = current(spark, run.output, NET_SCHEMA, ["day", "followee"], ["net"], table_dir)
    return ev.top_daily(net, k)


def compact_daily_net(spark: SparkSession, run: StreamRun, table_dir: str) -> None:
    """Fold the daily nets written so far into a snapshot table."""
    compact(spark, run.output, NET_SCHEMA, ["day", "followee"], ["net"], table_dir)


# ---- follow backs -----------------------------------------------------------------

def countable_follows_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append the on-time follows of every micro-batch.

    No state is needed: redelivered events are written again and counted once by the reader.
    """
    write = batch_writer({run.output: ev.countable_follows})
    return finish_query(start_query(events, run, write, "append", available_now), available_now)


def follow_backs(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """Each follow written so far with the first follow back within seven days; ``schema`` is that of the events."""
    kept = StructType([schema[name] for name in ("event_id", "follower", "followee", "event_time")])
    return ev.follow_backs(read_batches(spark, run.output, kept).drop("batch_id"))


# ---- merge into the follow graph ----------------------------------------------

def pair_decisions_stream(events: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, the latest valid event per pair, written by batch.

    No state is needed: the decision of a pair is a maximum, so replayed or
    redelivered events leave it unchanged.
    """
    write = batch_writer({run.output: ev.pair_decisions})
    return finish_query(start_query(events, run, write, "append", available_now), available_now)


DECISION_SCHEMA = (
    StructType()
    .add("follower", "long")
    .add("followee", "long")
    .add("last", StructType().add("event_time", "timestamp").add("event_id", "long").add("action", "string"))
)


PAIR_TABLE_COLUMNS = ["follower", "followee", "in_start", "last"]


def _merged_pairs(spark: SparkSession, follows: DataFrame, run: StreamRun, table_dir: str | None, upto: int | None):
    base, done = latest_snapshot(spark, table_dir)
    if base is not None:
        base = base.select(*PAIR_TABLE_COLUMNS)
    else:
        base = ev.start_pairs(follows).select(
            "follower", "followee", F.lit(True).alias("in_start"), F.lit(None).cast(DECISION_SCHEMA["last"].dataType).alias("last")
        )
    batches = read_batches(spark, run.output, DECISION_SCHEMA).where(F.col("batch_id") > done)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    fresh = batches.groupBy("follower", "followee").agg(F.max("last").alias("new_last"))
    merged = base.join(fresh, ["follower", "followee"], "full_outer").select(
        "follower",
        "followee",
        F.coalesce(F.col("in_start"), F.lit(False)).alias("in_start"),
        F.greatest(F.col("last"), F.col("new_last")).alias("last"),
    )
    return merged


def compact_pairs(spark: SparkSession, follows: DataFrame, run: StreamRun, table_dir: str) -> None:
    """Merge the decisions written so far into the follow pair table, by pair.

    The pair table keeps, per pair, whether it was in the snapshot and its
    latest decision.  Each compaction appends a new committed run holding the
    merged table and the last batch folded in; nothing is deleted.
    """
    batches = read_batches(spark, run.output, DECISION_SCHEMA)
    upto = batches.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    run_id = new_run_id()
    append_run(_merged_pairs(spark, follows, run, table_dir, upto), table_dir, run_id)
    commit(spark, f"{table_dir}/_runs", spark.range(1).select(F.lit(run_id).alias("run"), F.lit(upto).alias("upto_batch")))


def current_pairs(spark: SparkSession, follows: DataFrame, run: StreamRun, table_dir: str | None = None) -> DataFrame:
    """The follow pair set now: the pair table (or the snapshot) merged by pair with newer decisions."""
    merged = _merged_pairs(spark, follows, run, table_dir, None)
    keep = F.coalesce(F.col("last.action") == "follow", F.col("in_start"))
    return merged.where(keep).select("follower", "followee")


def current_triangle_count(spark: SparkSession, follows: DataFrame, run: StreamRun, table_dir: str | None = None) -> DataFrame:
    """Directed triangles of the current pair set, each pair one edge."""
    pairs = current_pairs(spark, follows, run, table_dir)
    return triangle_count(pairs.select(F.col("follower").alias("src"), F.col("followee").alias("dst")))
