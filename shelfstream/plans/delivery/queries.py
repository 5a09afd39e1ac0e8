"""Queries over deliveries, subscriptions and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.jobs import retries
from shelfstream.operators.deliveries import DELIVERY_KEY
from shelfstream.operators.messages import attribute, with_payload
from shelfstream.plans.delivery import live_feed, reports
from shelfstream.sources.readers import load_table, load_tables, table_path
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.streaming import timeouts


def redeliver_failed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry each subscription's unacknowledged messages and report which recovered and which still fail."""
    unacked = retries.find_unacked_messages(
        *load_tables(spark, data_dir, "deliveries", "inbound_messages")
    )
    retried = retries.redeliver_failed(unacked, resolve_output_folder(spark, output))
    return retried.select(*DELIVERY_KEY, "attempt", "result", "last_delivered_at")


def dead_letter_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move messages that exhausted their delivery attempts to a dead-letter topic and return its contents."""
    tables = load_tables(
        spark, data_dir, "deliveries", "subscriptions", "inbound_messages"
    )
    dead_letters = retries.send_dead_letters(
        *tables, f"{resolve_output_folder(spark, output)}/dead_letters"
    )
    return with_payload(dead_letters).select(
        attribute("deadLetterSubscription").alias("subscription_name"),
        F.col("source_message_id").alias("message_id"),
        attribute("deadLetterAttempts").cast("bigint").alias("attempts"),
        F.col("publish_time").alias("dead_at"),
        attribute("deadLetterReason").alias("reason"),
        "payload",
    )


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's backlog size and the publish time of its oldest unacknowledged message."""
    return reports.backlog(
        *load_tables(spark, data_dir, "subscriptions", "inbound_messages", "deliveries")
    )


def delivery_attempt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of delivery attempts per subscription, to help choose a retry limit."""
    return reports.attempt_histogram(load_table(spark, data_dir, "deliveries"))


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publish-to-acknowledgement latency percentiles for each subscription."""
    return reports.ack_latency(
        *load_tables(spark, data_dir, "inbound_messages", "deliveries")
    )


def stream_ack_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the message and delivery streams and report messages not acknowledged within ten minutes."""
    output = resolve_output_folder(spark, output)
    input_paths = [
        table_path(data_dir, name)
        for name in ("inbound_messages", "deliveries", "subscriptions")
    ]
    timeouts.ack_timeouts_job(spark, *input_paths, output)
    return timeouts.read_timeouts(spark, output, ended=True)


def live_feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages each live feed client receives while connected."""
    return live_feed.compute_session_totals(
        *load_tables(spark, data_dir, "feed_sessions", "inbound_messages")
    )
