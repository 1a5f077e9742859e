"""Reports over the follow/unfollow event stream, one function per report.

Each runs its streaming job over the event table until every event present
has been processed, then reads the job's output table.  Outputs and
checkpoints go to fresh folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import shared_follows, timed_cycles
from edgeflow.operators import triangle_history as months
from edgeflow.operators.events import follow_graph_changes as graph_changes
from edgeflow.operators.events import valid_events
from edgeflow.plans.table_jobs import follow_history_job
from edgeflow.session import fresh_folder
from edgeflow.sources.tables import read_table, stream_table
from edgeflow.streaming import event_streams as es

# Valid events in DuckDB SQL: each event_id once, action trimmed and lower-cased.
EVENTS_CTE = """ev AS (SELECT DISTINCT ON (event_id) event_id, follower, followee, lower(trim(action)) AS action, event_time, received_at
  FROM follow_events),
ok AS (SELECT * FROM ev WHERE action IN ('follow', 'unfollow'))"""

FINAL_PAIRS_CTE = """st AS (SELECT DISTINCT follower, followee FROM follows WHERE followee IS NOT NULL),
la AS (SELECT follower, followee, action FROM (SELECT *, row_number() OVER (PARTITION BY follower, followee
  ORDER BY event_time DESC, event_id DESC) AS rn FROM ok) WHERE rn = 1),
fin AS (SELECT follower, followee FROM st WHERE NOT EXISTS
  (SELECT 1 FROM la WHERE la.follower = st.follower AND la.followee = st.followee)
  UNION SELECT follower, followee FROM la WHERE action = 'follow')"""


def _run(spark: SparkSession, label: str) -> es.StreamRun:
    out = fresh_folder(spark, label)
    return es.StreamRun(checkpoint=f"{out}/checkpoint", output=f"{out}/table")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "follow_events")


def dedup_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clean event table: each valid event once, action normalized."""
    run = _run(spark, "dedup_follow_events")
    es.dedup_events_stream(_events(spark, folder), run, f"{run.output}-quarantine")
    schema = read_table(spark, folder, "follow_events").schema
    return es.clean_events(spark, run, schema).select(
        "event_id", "follower", "followee", "action", "event_time", "received_at"
    )


DEDUP_FOLLOW_EVENTS_SQL = f"WITH {EVENTS_CTE}\nSELECT event_id, follower, followee, action, event_time, received_at FROM ok"


def follower_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running net follower change per followee."""
    run = _run(spark, "follower_count_stream")
    es.follower_count_stream(_events(spark, folder), run)
    return es.follower_counts(spark, run)


FOLLOWER_COUNT_STREAM_SQL = f"""WITH {EVENTS_CTE}
SELECT followee, count(*) FILTER (WHERE action = 'follow') AS follows, count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
  count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM ok GROUP BY followee"""


def follow_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly follow and unfollow counts, late events dropped."""
    run = _run(spark, "follow_activity_hourly")
    es.hourly_activity_stream(_events(spark, folder), run)
    return es.hourly_windows(spark, run, read_table(spark, folder, "follow_events"))


FOLLOW_ACTIVITY_HOURLY_SQL = f"""WITH {EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start,
  count(*) FILTER (WHERE action = 'follow') AS follows, count(*) FILTER (WHERE action = 'unfollow') AS unfollows
FROM ok WHERE received_at <= event_time + INTERVAL 2 HOUR GROUP BY 1"""


def trending_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the ten followees with the largest net gain."""
    run = _run(spark, "trending_accounts_daily")
    es.daily_net_stream(_events(spark, folder), run)
    return es.trending_accounts(spark, run, 10)


TRENDING_ACCOUNTS_DAILY_SQL = f"""WITH {EVENTS_CTE},
d AS (SELECT CAST(event_time AS DATE) AS day, followee, sum(CASE WHEN action = 'follow' THEN 1 ELSE -1 END)::BIGINT AS net
  FROM ok GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY net DESC, followee) AS INTEGER) AS rank, followee, net FROM d)
SELECT day, rank, followee, net FROM r WHERE rank <= 10"""


def apply_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """The following pairs after the event stream is merged into the snapshot."""
    run = _run(spark, "apply_follow_events")
    follows = read_table(spark, folder, "follows")
    es.pair_decisions_stream(_events(spark, folder), run)
    es.compact_pairs(spark, follows, run, f"{run.output}-pairs")
    return es.current_pairs(spark, follows, run, f"{run.output}-pairs")


APPLY_FOLLOW_EVENTS_SQL = f"WITH {EVENTS_CTE}, {FINAL_PAIRS_CTE}\nSELECT follower, followee FROM fin"


def follow_graph_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs the event stream added to or removed from the snapshot."""
    return graph_changes(read_table(spark, folder, "follows"), read_table(spark, folder, "follow_events"))


FOLLOW_GRAPH_CHANGES_SQL = f"""WITH {EVENTS_CTE}, {FINAL_PAIRS_CTE}
SELECT follower, followee, 'added' AS change FROM (SELECT * FROM fin EXCEPT SELECT * FROM st)
UNION ALL SELECT follower, followee, 'removed' AS change FROM (SELECT * FROM st EXCEPT SELECT * FROM fin)"""


def triangle_count_after_events(spark: SparkSession, folder: str) -> DataFrame:
    """Directed triangles of the follow graph after all events, kept current by the stream."""
    run = _run(spark, "triangle_count_after_events")
    follows = read_table(spark, folder, "follows")
    es.pair_decisions_stream(_events(spark, folder), run)
    es.compact_pairs(spark, follows, run, f"{run.output}-pairs")
    return es.current_triangle_count(spark, follows, run, f"{run.output}-pairs")


TRIANGLE_COUNT_AFTER_EVENTS_SQL = f"""WITH {EVENTS_CTE}, {FINAL_PAIRS_CTE}
SELECT count(*) // 3 AS triangles FROM fin x JOIN fin y ON x.followee = y.follower
JOIN fin z ON z.follower = y.followee AND z.followee = x.follower"""


def follow_backs(spark: SparkSession, folder: str) -> DataFrame:
    """Follows that were returned within seven days, with the first follow back."""
    run = _run(spark, "follow_backs")
    es.countable_follows_stream(_events(spark, folder), run)
    return es.follow_backs(spark, run, read_table(spark, folder, "follow_events").schema)


FOLLOW_BACKS_SQL = f"""WITH {EVENTS_CTE},
f AS (SELECT * FROM ok WHERE action = 'follow' AND follower <> followee AND received_at <= event_time + INTERVAL 48 HOUR)
SELECT x.event_id, x.follower, x.followee, x.event_time,
  arg_min(y.event_id, (y.event_time, y.event_id)) AS back_event_id, min(y.event_time) AS back_time
FROM f x JOIN f y ON y.follower = x.followee AND y.followee = x.follower
  AND y.event_time > x.event_time AND y.event_time <= x.event_time + INTERVAL 7 DAY
GROUP BY ALL"""


def follow_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every period during which one account followed another."""
    out = fresh_folder(spark, "follow_history")
    return follow_history_job(read_table(spark, folder, "follows"), read_table(spark, folder, "follow_events"), f"{out}/periods")


FOLLOW_HISTORY_SQL = f"""WITH {EVENTS_CTE},
st AS (SELECT follower, followee, min(followed_at) AS since FROM follows WHERE followee IS NOT NULL GROUP BY ALL),
fe AS (SELECT follower, followee, min(event_time) AS first_event FROM ok GROUP BY ALL),
al AS (SELECT follower, followee, 0 AS k, CASE WHEN since > first_event THEN NULL ELSE since END AS moment, 0 AS event_id, 'follow' AS action
    FROM st LEFT JOIN fe USING (follower, followee)
  UNION ALL SELECT follower, followee, 1, event_time, event_id, action FROM ok),
ch AS (SELECT * FROM (SELECT *, lag(action, 1, 'unfollow') OVER (PARTITION BY follower, followee ORDER BY k, moment, event_id) AS before FROM al)
  WHERE action <> before),
pe AS (SELECT *, lead(moment) OVER (PARTITION BY follower, followee ORDER BY k, moment, event_id) AS until FROM ch)
SELECT follower, followee, CAST(row_number() OVER (PARTITION BY follower, followee ORDER BY k, moment, event_id) AS INTEGER) AS period,
  moment AS valid_from, until AS valid_to FROM pe WHERE action = 'follow'"""


def triangle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Follows and directed follow triangles at the end of every month."""
    return months.triangle_history(follow_history(spark, folder))


TRIANGLE_HISTORY_SQL = f"""WITH h AS ({FOLLOW_HISTORY_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', t) AS DATE) AS month
  FROM (SELECT valid_from AS t FROM h UNION ALL SELECT valid_to FROM h) WHERE t IS NOT NULL),
f AS (SELECT DISTINCT month, follower AS s, followee AS d FROM m JOIN h
  ON (valid_from IS NULL OR valid_from < month + INTERVAL 1 MONTH) AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)),
n AS (SELECT month, count(*) AS follows FROM f GROUP BY month),
w AS (SELECT month, count(*) AS walks FROM f x JOIN f y USING (month) JOIN f z USING (month)
  WHERE x.d = y.s AND y.d = z.s AND z.d = x.s GROUP BY month)
SELECT month, coalesce(follows, 0) AS follows, coalesce(walks, 0) // 3 AS triangles FROM m LEFT JOIN n USING (month) LEFT JOIN w USING (month)"""


def timed_follow_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Follow rings as they formed: a follows b, then b follows c, then c follows a, within a week."""
    follows = valid_events(read_table(spark, folder, "follow_events")).where(F.col("action") == "follow")
    return timed_cycles.timed_follow_cycles(follows)


TIMED_FOLLOW_CYCLES_SQL = f"""WITH {EVENTS_CTE},
f AS (SELECT event_id, follower AS s, followee AS d, event_time AS t FROM ok WHERE action = 'follow' AND follower <> followee)
SELECT x.event_id AS first_event_id, y.event_id AS second_event_id, z.event_id AS third_event_id, x.s AS a, y.s AS b, z.s AS c,
  x.t AS started_at, z.t AS closed_at
FROM f x JOIN f y ON y.s = x.d AND y.t > x.t JOIN f z ON z.s = y.d AND z.d = x.s AND z.t > y.t AND z.t <= x.t + INTERVAL 7 DAY"""


def shared_follow_periods(spark: SparkSession, folder: str) -> DataFrame:
    """How long any two friends followed the same accounts at the same time."""
    follows, events = read_table(spark, folder, "follows"), read_table(spark, folder, "follow_events")
    last = [df.agg(F.max(c)).first()[0] for df, c in ((follows, "followed_at"), (events, "event_time"))]
    latest = max((t for t in last if t is not None), default=None)
    until = F.lit(latest).cast(events.schema["event_time"].dataType)
    return shared_follows.shared_follow_periods(follow_history(spark, folder), until)


SHARED_FOLLOW_PERIODS_SQL = f"""WITH h AS ({FOLLOW_HISTORY_SQL}),
x AS (SELECT greatest((SELECT max(followed_at) FROM follows), (SELECT max(event_time) FROM follow_events)) AS latest),
fr AS (SELECT DISTINCT least(follower, followee) AS low, greatest(follower, followee) AS high FROM h WHERE follower <> followee),
s AS (SELECT follower, followee, valid_from AS f, coalesce(valid_to, latest) AS t FROM h, x WHERE valid_from IS NOT NULL)
SELECT low, high, count(DISTINCT a.followee) AS shared_accounts,
  sum(epoch_us(least(a.t, b.t)) - epoch_us(greatest(a.f, b.f))) / 1000000 AS shared_seconds
FROM fr JOIN s a ON a.follower = low JOIN s b ON b.follower = high AND b.followee = a.followee
WHERE a.followee NOT IN (low, high) AND least(a.t, b.t) > greatest(a.f, b.f) GROUP BY low, high"""


def follow_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms for accounts that gain followers far faster than usual, one per burst."""
    run = _run(spark, "follow_bursts")
    es.follow_bursts_stream(_events(spark, folder), run)
    return es.follow_bursts(spark, run, read_table(spark, folder, "follow_events"))


FOLLOW_BURSTS_SQL = f"""WITH {EVENTS_CTE},
n AS (SELECT followee, date_trunc('hour', event_time) AS h, count(*) AS n FROM ok
  WHERE action = 'follow' AND follower <> followee AND received_at <= event_time + INTERVAL 2 HOUR GROUP BY ALL),
u AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY followee ORDER BY h RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS week FROM n),
b AS (SELECT * FROM u WHERE n >= 3 AND 168 * n > 5 * week)
SELECT followee, h AS hour_start, n AS follows, week / 168 AS usual FROM b
WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.followee = b.followee AND p.h = b.h - INTERVAL 1 HOUR)"""
