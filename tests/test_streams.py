"""Streaming jobs: restarts from a checkpoint, redelivered files, replays."""

import pyspark.sql.functions as F

from edgeflow.operators import events as ev
from edgeflow.sources.tables import stream_table
from edgeflow.streaming import event_streams as es
from edgeflow.streaming.token_streams import compact_token_counts, token_count_stream, token_counts

SCHEMA = "event_id long, follower long, followee long, action string, event_time timestamp_ntz, received_at timestamp_ntz"

# Events made up for the test: a redelivery, an odd action, a late arrival and a tie.
EVENTS = [
    (1, 10, 20, "follow", "2026-07-01 10:00:00", "2026-07-01 10:00:01"),
    (2, 11, 20, "FOLLOW ", "2026-07-01 10:30:00", "2026-07-01 10:30:02"),
    (3, 10, 20, "unfollow", "2026-07-01 11:05:00", "2026-07-01 11:05:01"),
    (4, 12, 21, "block", "2026-07-01 11:10:00", "2026-07-01 11:10:01"),
    (5, 13, 21, "follow", "2026-07-01 09:00:00", "2026-07-01 14:00:00"),
    (6, 1, 2, "unfollow", "2026-07-02 08:00:00", "2026-07-02 08:00:00"),
    (7, 1, 2, "follow", "2026-07-02 08:00:00", "2026-07-02 08:00:01"),
    (8, 14, 22, None, "2026-07-02 09:00:00", "2026-07-02 09:00:00"),
]


def events_df(spark, rows):
    df = spark.createDataFrame(rows, "event_id long, follower long, followee long, action string, event_time string, received_at string")
    return df.select(
        "event_id", "follower", "followee", "action",
        F.col("event_time").cast("timestamp_ntz").alias("event_time"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def land(spark, folder, name, rows):
    events_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/follow_events.parquet")


def test_event_streams_survive_restart_and_redelivery(spark, scratch):
    src = f"{scratch}/landing"
    land(spark, src, "a", EVENTS[:4])
    runs = {k: es.StreamRun(f"{scratch}/{k}/ckpt", f"{scratch}/{k}/out") for k in ("dedup", "count", "pairs", "daily", "hourly")}

    def run_all():
        stream = stream_table(spark, src, "follow_events")
        es.dedup_events_stream(stream, runs["dedup"], f"{scratch}/dedup/quarantine")
        es.follower_count_stream(stream_table(spark, src, "follow_events"), runs["count"])
        es.pair_decisions_stream(stream_table(spark, src, "follow_events"), runs["pairs"])
        es.daily_net_stream(stream_table(spark, src, "follow_events"), runs["daily"])
        es.hourly_activity_stream(stream_table(spark, src, "follow_events"), runs["hourly"])

    follows = spark.createDataFrame([(10, 20), (1, 2), (5, 6), (5, None)], "follower long, followee long")
    run_all()
    es.compact_pairs(spark, follows, runs["pairs"], f"{scratch}/pair_table")
    # A second file: new events plus a redelivery of events 1 and 2.
    land(spark, src, "b", EVENTS[4:] + EVENTS[:2])
    run_all()
    run_all()  # nothing new: a restart must change nothing

    whole = events_df(spark, EVENTS)
    clean = es.clean_events(spark, runs["dedup"], whole.schema)
    assert sorted(r.event_id for r in clean.collect()) == [1, 2, 3, 5, 6, 7]
    assert {r.action for r in clean.collect()} == {"follow", "unfollow"}
    quarantine = spark.read.parquet(f"{scratch}/dedup/quarantine")
    assert sorted(r.event_id for r in quarantine.collect()) == [4, 8]

    counts = {r.followee: (r.follows, r.unfollows, r.net) for r in es.follower_counts(spark, runs["count"]).collect()}
    assert counts == {20: (2, 1, 1), 21: (1, 0, 1), 2: (1, 1, 0)}
    es.compact_follower_counts(spark, runs["count"], f"{scratch}/count_table")
    folded = es.follower_counts(spark, runs["count"], f"{scratch}/count_table").collect()
    assert {r.followee: (r.follows, r.unfollows, r.net) for r in folded} == counts

    pairs = {tuple(r) for r in es.current_pairs(spark, follows, runs["pairs"]).collect()}
    assert pairs == {(11, 20), (13, 21), (1, 2), (5, 6)}
    assert pairs == {tuple(r) for r in ev.apply_follow_events(follows, whole).collect()}
    # The pair table folded in the first file only; newer batches merge on read.
    assert {tuple(r) for r in es.current_pairs(spark, follows, runs["pairs"], f"{scratch}/pair_table").collect()} == pairs
    es.compact_pairs(spark, follows, runs["pairs"], f"{scratch}/pair_table")
    assert {tuple(r) for r in es.current_pairs(spark, follows, runs["pairs"], f"{scratch}/pair_table").collect()} == pairs

    daily = {(str(r.day), r.rank, r.followee, r.net) for r in es.trending_accounts(spark, runs["daily"]).collect()}
    assert daily == {("2026-07-01", 1, 20, 1), ("2026-07-01", 2, 21, 1), ("2026-07-02", 1, 2, 0)}

    hourly = {(str(r.window_start), r.follows, r.unfollows) for r in es.hourly_windows(spark, runs["hourly"], whole).collect()}
    assert hourly == {
        ("2026-07-01 10:00:00", 2, 0),
        ("2026-07-01 11:00:00", 0, 1),
        ("2026-07-02 08:00:00", 1, 1),
    }


def test_token_stream_counts_every_line_once(spark, scratch):
    src = f"{scratch}/posts"
    schema = "post_id long, line_no int, author_id long, line string"
    spark.createDataFrame([(1, 1, 7, "a b"), (1, 2, 7, "a")], schema).write.parquet(f"{src}/post_lines.parquet")
    run = es.StreamRun(f"{scratch}/t/ckpt", f"{scratch}/t/out")
    token_count_stream(stream_table(spark, src, "post_lines"), run)
    compact_token_counts(spark, run, f"{scratch}/t/table")
    spark.createDataFrame([(2, 1, 8, "b  c"), (1, 2, 7, "a")], schema).write.mode("append").parquet(f"{src}/post_lines.parquet")
    token_count_stream(stream_table(spark, src, "post_lines"), run)
    token_count_stream(stream_table(spark, src, "post_lines"), run)
    got = {r.token: r.n for r in token_counts(spark, run).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "": 1}
    assert {r.token: r.n for r in token_counts(spark, run, f"{scratch}/t/table").collect()} == got
    compact_token_counts(spark, run, f"{scratch}/t/table")
    assert {r.token: r.n for r in token_counts(spark, run, f"{scratch}/t/table").collect()} == got


def _stop_before_log(run):
    """Take back Spark's record that the last micro-batch is done, as a stop right after its write would leave it."""
    import glob
    import os

    last = max(glob.glob(f"{run.checkpoint}/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    for file in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        if os.path.exists(file):
            os.remove(file)


def _lose_a_file(run):
    """Leave the last attempt half written and unrecorded, as a stop during its write would."""
    import glob
    import os

    for file in glob.glob(f"{run.output}/_attempts/*.parquet"):
        os.remove(file)
    parts = sorted(glob.glob(f"{run.output}/batch_id=*/attempt=*/*.parquet"))
    for file in parts[1:]:
        os.remove(file)


def test_streams_restart_after_a_stop_at_any_moment(spark, scratch):
    whole = events_df(spark, EVENTS)
    follows = spark.createDataFrame([(10, 20), (1, 2), (5, 6)], "follower long, followee long")
    jobs = {
        "clean": (lambda s, r: es.dedup_events_stream(s, r, f"{r.output}-bad"), lambda r: es.clean_events(spark, r, whole.schema)),
        "count": (es.follower_count_stream, lambda r: es.follower_counts(spark, r)),
        "daily": (es.daily_net_stream, lambda r: es.trending_accounts(spark, r)),
        "hourly": (es.hourly_activity_stream, lambda r: es.hourly_windows(spark, r, whole)),
        "pairs": (es.pair_decisions_stream, lambda r: es.current_pairs(spark, follows, r)),
    }
    for stop in ("written", "half written"):
        for name, (job, result) in jobs.items():
            got = {}
            for way in ("whole", "stopped"):
                src, run = f"{scratch}/{stop}/{name}/{way}", es.StreamRun(f"{scratch}/{stop}/{name}/{way}-ckpt", f"{scratch}/{stop}/{name}/{way}-out")
                land(spark, src, "a", EVENTS[:5])
                job(stream_table(spark, src, "follow_events"), run)
                if way == "stopped":
                    _stop_before_log(run)
                    if stop == "half written":
                        _lose_a_file(run)
                land(spark, src, "b", EVENTS[5:] + EVENTS[:2])
                job(stream_table(spark, src, "follow_events"), run)
                got[way] = sorted(map(str, result(run).collect()))
            assert got["whole"] and got["stopped"] == got["whole"], (stop, name)


def test_hours_are_utc_in_any_session_time_zone(spark, scratch):
    results = []
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            src, run = f"{scratch}/{zone}", es.StreamRun(f"{scratch}/{zone}-ckpt", f"{scratch}/{zone}-out")
            land(spark, src, "a", EVENTS)
            es.hourly_activity_stream(stream_table(spark, src, "follow_events"), run)
            rows = es.hourly_windows(spark, run, events_df(spark, EVENTS)).select(F.col("window_start").cast("string"), "follows", "unfollows")
            results.append(sorted(map(tuple, rows.collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] and all(row[0].endswith(":00:00") for row in results[0])


def test_backlog_is_read_in_bounded_batches(spark, scratch):
    for part in (EVENTS[:3], EVENTS[3:6], EVENTS[6:]):
        land(spark, scratch, "backlog", part)
    run = es.StreamRun(f"{scratch}/ckpt", f"{scratch}/out")
    es.follower_count_stream(stream_table(spark, scratch, "follow_events", 1), run)
    assert spark.read.parquet(f"{scratch}/out/_attempts").select("batch_id").distinct().count() >= 3
    counts = {r.followee: (r.follows, r.unfollows, r.net) for r in es.follower_counts(spark, run).collect()}
    assert counts == {20: (2, 1, 1), 21: (1, 0, 1), 2: (1, 1, 0)}


def test_follow_backs_across_batches_stops_and_redeliveries(spark, scratch):
    # Events made up for the test: an answer that arrives first, an exact tie, one after more than seven days, a late one.
    first = [
        (1, 1, 2, "follow", "2026-07-01 10:00:00", "2026-07-01 10:00:00"),
        (5, 2, 1, "follow", "2026-07-03 10:00:00", "2026-07-03 10:00:00"),
        (6, 3, 4, "follow", "2026-07-01 10:00:00", "2026-07-01 10:00:00"),
        (7, 5, 6, "follow", "2026-07-01 10:00:00", "2026-07-01 10:00:00"),
        (9, 7, 7, "follow", "2026-07-01 10:00:00", "2026-07-01 10:00:00"),
    ]
    second = [
        first[0],
        (4, 2, 1, " Follow", "2026-07-03 10:00:00", "2026-07-04 10:00:00"),
        (2, 2, 1, "unfollow", "2026-07-02 10:00:00", "2026-07-02 10:00:00"),
        (3, 2, 1, "follow", "2026-07-02 10:00:00", "2026-07-05 10:00:00"),
        (8, 4, 3, "follow", "2026-07-08 10:00:00", "2026-07-08 10:00:00"),
        (10, 6, 5, "follow", "2026-07-08 10:00:01", "2026-07-08 10:00:01"),
    ]
    run = es.StreamRun(f"{scratch}/ckpt", f"{scratch}/out")
    for name, rows in (("a", first), ("b", second), ("c", first[:2])):
        land(spark, f"{scratch}/landing", name, rows)
        es.countable_follows_stream(stream_table(spark, f"{scratch}/landing", "follow_events"), run)
    got = es.follow_backs(spark, run, events_df(spark, first).schema).select("event_id", "back_event_id").collect()
    assert sorted(map(tuple, got)) == [(1, 4), (6, 8)]


def test_follow_history_by_hand(spark):
    # Rows made up for the test: a known start, a start after the first event, a deleted followee, events that change nothing.
    follows = spark.sql("""SELECT * FROM VALUES (1L, 2L, TIMESTAMP_NTZ '2026-06-01 00:00:00'), (1L, 2L, NULL), (3L, 4L, TIMESTAMP_NTZ '2026-08-01 00:00:00'),
      (5L, CAST(NULL AS BIGINT), NULL) AS t(follower, followee, followed_at)""")
    at = lambda day: f"2026-07-0{day} 00:00:00"
    steps = [(1, 1, 2, "follow", 1), (2, 1, 2, "unfollow", 2), (2, 1, 2, "unfollow", 2), (3, 1, 2, "follow", 3), (4, 3, 4, "unfollow", 1), (5, 8, 9, "unfollow", 1),
             (6, 8, 9, "follow", 2), (7, 8, 9, "unfollow", 2), (8, 8, 9, "block", 3)]
    events = events_df(spark, [(i, a, b, action, at(day), at(day)) for i, a, b, action, day in steps])
    got = ev.follow_history(follows, events).collect()
    short = lambda t: t and f"{t:%m-%d}"
    assert sorted((r.follower, r.period, short(r.valid_from), short(r.valid_to)) for r in got) == [
        (1, 1, "06-01", "07-02"), (1, 2, "07-03", None), (3, 1, None, "07-01"), (8, 1, "07-02", "07-02"),
    ]


def test_follow_bursts_are_raised_once_their_hour_is_complete(spark, scratch):
    # Events made up for the test: a usual rate, a burst of two hours, another one after it, a late event and a self-follow.
    def follows(first_id, hour, n, followee=9):
        at = f"2026-07-{1 + hour // 24:02d} {hour % 24:02d}:30:00"
        return [(first_id + i, 100 + i, followee, "Follow ", at, at) for i in range(n)]

    late = (90, 5, 9, "follow", "2026-07-03 02:10:00", "2026-07-03 05:00:00")
    first = follows(1, 0, 2) + follows(10, 50, 4) + follows(20, 51, 9) + follows(95, 53, 1, followee=7) + [late, (91, 9, 9, "follow", late[4], late[4])]
    second = first[:3] + follows(40, 60, 3) + follows(50, 61, 1, followee=8) + follows(60, 100, 5, followee=8)
    want = [(8, "2026-07-05 04:00:00", 5, 1 / 168), (9, "2026-07-03 02:00:00", 4, 2 / 168), (9, "2026-07-03 12:00:00", 3, 15 / 168)]
    for way in ("whole", "written", "half written"):
        src, run = f"{scratch}/{way}", es.StreamRun(f"{scratch}/{way}-ckpt", f"{scratch}/{way}-out")
        land(spark, src, "a", first)
        es.follow_bursts_stream(stream_table(spark, src, "follow_events"), run)
        # Later hours are still open, but the alarm for the burst's first hour is out.
        assert [r.follows for r in es.follow_bursts(spark, run).collect()] == [4]
        if way != "whole":
            _stop_before_log(run)
        if way == "half written":
            _lose_a_file(run)
        land(spark, src, "b", second)
        es.follow_bursts_stream(stream_table(spark, src, "follow_events"), run)
        got = es.follow_bursts(spark, run, events_df(spark, first + second)).collect()
        assert sorted((r.followee, str(r.hour_start), r.follows, r.usual) for r in got) == want, way
