"""Incremental sessionization of editor activity without a watermark.

Spark's session windows either drop late events or rewrite all sessions in every batch, and they put all
of an editor's events into one task. Instead, events are assigned to time buckets (`slot`) as wide as the
session gap. An editor's events in the same bucket always share a session, so sessions are built by merging
buckets, of which each editor has at most 48 per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.operators.events import extract_events
from shelfstream.operators.groups import salted_join
from shelfstream.operators.messages import deduplicate_messages
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_subscription
from shelfstream.sources.scratch import materialize
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load

GAP_MICROS = 30 * 60 * 1_000_000
SESSION_KEY = ["initiated_by", "session_start"]


def edit_sessions(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `edit_sessions_job`."""
    schema = (
        "initiated_by STRING, session_start TIMESTAMP, session_end TIMESTAMP, event_count BIGINT, "
        "brand_count BIGINT"
    )
    return KeyedTable(
        spark, f"{output}/sessions", schema, SESSION_KEY, looked_up_by=["initiated_by"]
    )


def _time_bucket(timestamp_col: str) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(GAP_MICROS))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval (`first`, `last`) to a session, adding `session_start`, `session_end` and `is_touched`."""
    editor_window = Window.partitionBy("initiated_by").orderBy(
        "first", "last", "is_new"
    )
    max_prior_end = F.max(F.unix_micros("last")).over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = max_prior_end.isNull() | (
        F.unix_micros("first") - max_prior_end > GAP_MICROS
    )
    by_session = Window.partitionBy(*SESSION_KEY)
    return (
        intervals.withColumn("opens", starts_session)
        .withColumn(
            "session_start",
            F.max(F.when(F.col("opens"), F.col("first"))).over(editor_window),
        )
        .withColumns(
            {
                "session_end": F.max("last").over(by_session),
                "is_touched": F.max("is_new").over(by_session),
            }
        )
    )


def build_session_upserts(
    new_events: DataFrame, sessions: DataFrame, activity: KeyedTable
) -> DataFrame:
    """Return the sessions created, extended or merged by new events, plus tombstones for superseded sessions.

    `activity` must hold every event exactly once, including the new ones. Only affected sessions are recomputed.
    """
    new_intervals = new_events.groupBy("initiated_by", "slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.lit(True).alias("is_new"),
    )
    existing_intervals = sessions.select(
        "initiated_by", "session_start", "session_end", F.lit(False)
    )
    intervals = new_intervals.select("initiated_by", "first", "last", "is_new").union(
        existing_intervals
    )
    affected = materialize(_merge_intervals(intervals).filter("is_touched"))

    buckets = F.sequence(
        _time_bucket("session_start"), _time_bucket("session_end"), F.lit(GAP_MICROS)
    )
    session_buckets = (
        affected.select(*SESSION_KEY, "session_end")
        .distinct()
        .withColumn("slot", F.explode(buckets))
    )
    bucket_events = activity.read(among=session_buckets.select("slot").distinct())
    recomputed = (
        salted_join(
            bucket_events,
            session_buckets,
            ["initiated_by", "slot"],
            spread_by="message_id",
        )
        .groupBy(*SESSION_KEY, "session_end")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("brand_id").alias("brand_count"),
        )
        .withColumn("is_deleted", F.lit(False))
    )
    tombstones = affected.filter(
        ~F.col("is_new") & (F.col("first") != F.col("session_start"))
    ).select(
        "initiated_by",
        F.col("first").alias("session_start"),
        F.lit(True).alias("is_deleted"),
    )
    return recomputed.unionByName(tombstones, allowMissingColumns=True)


def edit_sessions_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Maintain a table of each editor's sessions. A gap of more than 30 minutes starts a new session."""
    table = edit_sessions(spark, output)
    schema = "slot BIGINT, message_id STRING, initiated_by STRING, brand_id STRING"
    activity = KeyedTable(
        spark,
        f"{output}/activity",
        schema,
        ["slot", "message_id"],
        looked_up_by=["slot"],
    )

    def process_batch(batch: Batch) -> None:
        activity.upsert(deduplicate_messages(batch.rows), batch.number)
        sessions = table.read(
            before=batch.number, among=batch.rows.select("initiated_by").distinct()
        )
        table.upsert(
            build_session_upserts(batch.rows, sessions, activity), batch.number
        )

    events = extract_events(
        read_subscription(spark, topic, pace.limit),
        "initiated_by",
        "event_time",
        "brand_id",
    )
    editor_events = events.filter(F.col("initiated_by").isNotNull()).withColumn(
        "slot", _time_bucket("event_time")
    )
    incremental_load(editor_events, process_batch, f"{output}/_checkpoint", pace)
