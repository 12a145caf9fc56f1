"""Web traffic operators measured from the event stream: sessions, channels, funnel, new vs returning.

Sessions are gaps-and-islands over each user's events: a ``lag`` marks where
a gap of at least the session timeout starts a new session and a running sum
numbers them. Ordering happens per (user, time bucket), and buckets are
stitched through a small per-(user, bucket) summary, so one very active user
is spread over many tasks; per-session results then group by (user, session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root


FUNNEL_STAGES = ["view", "click", "purchase"]


def sessionize(events: DataFrame, gap_minutes: float = 30.0, bucket_minutes: int = 60) -> DataFrame:
    """Events with their user's ``session_no`` (1, 2, ...) after dropping rows without time or user and exact repeats.

    A new session starts at a user's first event and after any gap of at least
    ``gap_minutes``. To keep a very active user from landing in one task, events
    are ordered within (user, time bucket) partitions only. A one-row-per
    (user, bucket) summary then stitches the buckets: the first event of a
    bucket starts a session if the user's previous event (the last one of an
    earlier bucket) is at least a gap before it, and each bucket's session
    numbers are offset by the starts in the user's earlier buckets. The
    summary's per-user window holds one row per active bucket, not per event.
    """
    gap = int(gap_minutes * 60 * 1_000_000)
    bucket_us = int(bucket_minutes) * 60 * 1_000_000
    ev = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).dropDuplicates()
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts").cast("timestamp_ntz"))
    ev = ev.withColumn("_bucket", F.floor(micros / F.lit(bucket_us)).cast("bigint"))
    w = Window.partitionBy("user_id", "_bucket").orderBy("ts", "event_id")
    prev = F.lag("ts").over(w)
    local_start = prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev, F.col("ts")) >= F.lit(gap))
    ev = ev.withColumn("_first_in_bucket", prev.isNull()).withColumn("_local_start", local_start.cast("int"))
    ev = ev.withColumn("_local_no", F.sum("_local_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = ev.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"), F.sum("_local_start").alias("_inner_starts")
    )
    u = Window.partitionBy("user_id").orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(u)
    opens = (prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("_first_ts")) >= F.lit(gap))).cast("int")
    summary = summary.withColumn("_opens", opens).withColumn("_starts", F.col("_opens") + F.col("_inner_starts"))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(u.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("user_id", "_bucket", "_opens", "_offset")
    out = ev.join(summary, ["user_id", "_bucket"])
    session_no = F.col("_offset") + F.col("_opens") + F.col("_local_no")
    return out.withColumn("session_no", session_no.cast("bigint")).drop(
        "_bucket", "_first_in_bucket", "_local_start", "_local_no", "_opens", "_offset"
    )


def sessions(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """One row per session: start, events, channel of the first event, purchase flag."""
    ev = sessionize(events, gap_minutes)
    first = F.min(F.struct("ts", "event_id", F.get_json_object("props", "$.k").alias("k")))
    return ev.groupBy("user_id", "session_no").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("event_type") == "purchase").alias("ordered"),
    ).select(
        "user_id", "session_no", F.col("_first.ts").alias("start"), "events", "ordered",
        F.coalesce(F.col("_first.k"), F.lit("unknown")).alias("channel"),
    )


def channel_conversion(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    s = sessions(events, gap_minutes)
    agg = s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("ordered").alias("orders"), F.count_if(F.col("events") == 1).alias("_b")
    )
    return agg.select(
        "channel", F.col("sessions").cast("bigint"), F.col("orders").cast("bigint"),
        (100.0 * F.col("orders") / F.col("sessions")).alias("conversion_pct"),
        (100.0 * F.col("_b") / F.col("sessions")).alias("bounce_pct"),
    )


def conversion_funnel(events: DataFrame, gap_minutes: float = 240.0, stages: list[str] | None = None) -> DataFrame:
    """Sessions reaching each stage in order (a later event of the next stage), as a share of all sessions.

    A session reaches a stage at the first event of that stage after it reached
    the one before. Only that place is kept per session, so a session may have
    any number of events.
    """
    stages = stages or FUNNEL_STAGES
    session = ["user_id", "session_no"]
    checkpoint_root(events.sparkSession)
    ev = sessionize(events, gap_minutes).select(*session, "event_type", F.struct("ts", "event_id").alias("place")).checkpoint()
    first = F.min(F.when(F.col("event_type") == stages[0], F.col("place")))
    reached = ev.groupBy(*session).agg(first.alias("s0"))
    for i, stage in enumerate(stages[1:], 1):
        later = ev.where(F.col("event_type") == stage).join(reached.select(*session, f"s{i - 1}"), session).where(F.col("place") > F.col(f"s{i - 1}"))
        reached = reached.join(later.groupBy(*session).agg(F.min("place").alias(f"s{i}")), session, "left")
    agg = reached.agg(F.count(F.lit(1)).alias("_all"), *[F.count(f"s{i}").alias(f"s{i}") for i in range(len(stages))])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(f"s{i}").cast("bigint").alias("sessions"))
        for i, s in enumerate(stages)
    ])
    out = agg.select("_all", F.inline(rows))
    return out.select(
        "stage_no", "stage", "sessions",
        F.when(F.col("_all") > 0, 100.0 * F.col("sessions") / F.col("_all")).otherwise(F.lit(0.0)).alias("share_pct"),
    )


def new_returning_sessions(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    s = sessions(events, gap_minutes)
    is_new = F.col("session_no") == 1
    return s.groupBy(F.to_date("start").alias("day")).agg(
        F.count_if(is_new).cast("bigint").alias("new_sessions"), F.count_if(~is_new).cast("bigint").alias("returning_sessions")
    )


# Expected-result SQL (DuckDB dialect) over the raw ``events`` table, used to test the jobs above.
_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
),
sessions AS (
  SELECT user_id, session_no, min(ts) AS start, count(*) AS events, bool_or(event_type = 'purchase') AS ordered,
         coalesce(first(json_extract_string(props, '$.k') ORDER BY ts, event_id), 'unknown') AS channel
  FROM numbered GROUP BY user_id, session_no
)
"""

CHANNEL_CONVERSION_SQL = _SESSIONS_SQL + """
SELECT channel, count(*) AS sessions, count(*) FILTER (WHERE ordered) AS orders,
       100.0 * count(*) FILTER (WHERE ordered) / count(*) AS conversion_pct,
       100.0 * count(*) FILTER (WHERE events = 1) / count(*) AS bounce_pct
FROM sessions GROUP BY channel
"""

NEW_RETURNING_SESSIONS_SQL = _SESSIONS_SQL + """
SELECT CAST(start AS DATE) AS day, count(*) FILTER (WHERE session_no = 1) AS new_sessions,
       count(*) FILTER (WHERE session_no > 1) AS returning_sessions
FROM sessions GROUP BY 1
"""
