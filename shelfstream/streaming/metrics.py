"""Streaming metrics for a topic.

No watermark is used, so late rows always update their window. The number of windows grows with
elapsed time rather than message volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json_text import is_json_object
from shelfstream.operators.events import extract_events
from shelfstream.operators.messages import with_payload
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_subscription
from shelfstream.streaming.copies import aggregate_deduplicated
from shelfstream.streaming.runner import AVAILABLE_NOW, Pace, upsert_writer

LATENESS_THRESHOLD = timedelta(minutes=10)

# A window is flagged when its malformed rows both reach the minimum count and exceed the percentage threshold.
ALERT_MIN_REJECTED = 3
ALERT_PERCENT = 10


def hourly_events(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `hourly_events_job`."""
    schema = (
        "hour_start TIMESTAMP, source_system STRING, event_count BIGINT, late_count BIGINT, "
        "retried_count BIGINT, replay_count BIGINT"
    )
    return KeyedTable(spark, f"{output}/hours", schema, ["hour_start", "source_system"])


def _count_events_by_hour(events: DataFrame) -> DataFrame:
    return events.groupBy(
        F.date_trunc("hour", "event_time").alias("hour_start"), "source_system"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(
            F.col("publish_time") > F.col("event_time") + F.lit(LATENESS_THRESHOLD)
        ).alias("late_count"),
        F.count_if(F.col("retry_count") > 0).alias("retried_count"),
        F.count_if("is_replay").alias("replay_count"),
    )


def hourly_events_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Maintain event counts by source system and event-time hour."""
    messages = read_subscription(spark, topic, pace.limit)
    events = extract_events(
        messages, "event_time", "source_system", "retry_count", "is_replay"
    )
    aggregate_deduplicated(
        events, _count_events_by_hour, hourly_events(spark, output), pace
    )


def reject_rate_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `reject_rate_job`."""
    schema = "window_start TIMESTAMP, row_count BIGINT, rejected BIGINT, reject_rate DOUBLE, is_alert BOOLEAN"
    return KeyedTable(spark, f"{output}/windows", schema, ["window_start"])


def reject_rate_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Track the malformed row rate over one-hour sliding windows and flag those that breach the alert thresholds."""
    row_count = F.col("row_count")
    rejected_count = F.col("rejected")
    window_metrics = (
        with_payload(read_subscription(spark, topic, pace.limit))
        .select("publish_time", is_json_object(F.col("payload")).alias("is_object"))
        .groupBy(F.window("publish_time", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_object")).alias("rejected"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "reject_rate": rejected_count / row_count,
                "is_alert": (rejected_count >= ALERT_MIN_REJECTED)
                & (rejected_count * 100 > row_count * ALERT_PERCENT),
            }
        )
    )
    pace.run(upsert_writer(window_metrics, reject_rate_table(spark, output)))
