"""Queries that consume the inbound topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.jobs import archive, retries
from shelfstream.operators.fields import with_fields
from shelfstream.operators.messages import attribute, message_size, with_payload
from shelfstream.plans.messaging.feeds import LIVE_FEED, feed_folders, received
from shelfstream.sources.readers import load_table, read_output, table_path
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.sources.topics import DERIVED_MESSAGE_SCHEMA
from shelfstream.streaming import consumers, subscriptions

TAIL_START = datetime(2025, 3, 10, tzinfo=UTC)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the topic with its decoded payload and routing attributes."""
    return with_payload(load_table(spark, data_dir, "inbound_messages")).select(
        "message_id",
        "publish_time",
        "payload",
        F.coalesce(
            F.is_valid_utf8(F.col("message_data").cast("string")), F.lit(True)
        ).alias("is_valid_utf8"),
        message_size().alias("byte_count"),
        attribute("eventType").alias("event_type"),
        attribute("source").alias("source"),
        F.greatest(F.size("attributes"), F.lit(0)).alias("attribute_count"),
    )


def read_topic_since(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = TAIL_START,
) -> DataFrame:
    """Stream the payloads published at or after `since`."""
    output = resolve_output_folder(spark, output)
    consumers.tail_topic_job(
        spark, table_path(data_dir, "inbound_messages"), since, output
    )
    return read_output(spark, f"{output}/messages", consumers.PAYLOAD_SCHEMA)


def read_subscriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out pending messages to each subscription and return the delivered copies."""
    output = resolve_output_folder(spark, output)
    topic = table_path(data_dir, "inbound_messages")
    cursors = table_path(data_dir, "subscriptions")
    subscriptions.serve_subscriptions_job(spark, topic, cursors, output)
    copies = subscriptions.read_copies(spark, output)
    return copies.select(
        "subscription_name",
        "message_id",
        "publish_time",
        message_size().alias("byte_count"),
    )


def subscribe_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver parseable payloads to three feeds, nack the rest, and return the messages per destination."""
    output = resolve_output_folder(spark, output)
    topic = table_path(data_dir, "inbound_messages")
    feeds = feed_folders(output)
    retry_queue = subscriptions.subscribe_job(
        spark, topic, LIVE_FEED, list(feeds.values()), output
    )
    return received(feeds, retry_queue).drop("attempt")


def relay_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay messages with uppercased payloads and return the outbound topic."""
    out_topic = f"{resolve_output_folder(spark, output)}/outbound"
    consumers.relay_job(
        spark, table_path(data_dir, "inbound_messages"), "relay", out_topic
    )
    return with_payload(read_output(spark, out_topic, DERIVED_MESSAGE_SCHEMA)).select(
        "source_message_id",
        "message_id",
        "payload",
        F.size("attributes").alias("attribute_count"),
    )


def stream_route_by_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route messages by event type and return daily row and byte counts per route."""
    routes_path = f"{resolve_output_folder(spark, output)}/routes"
    consumers.route_by_type_job(
        spark, table_path(data_dir, "inbound_messages"), routes_path
    )
    return (
        read_output(spark, routes_path, MESSAGE_SCHEMA)
        .groupBy(
            consumers.routing_key().alias("route"),
            F.to_date("publish_time").alias("publish_day"),
        )
        .agg(F.count("*").alias("row_count"), F.sum(message_size()).alias("byte_count"))
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream by event ID and return the outbound topic."""
    output = resolve_output_folder(spark, output)
    consumers.dedupe_events_job(
        spark, table_path(data_dir, "inbound_messages"), f"{output}/outbound", output
    )
    forwarded = with_payload(
        read_output(spark, f"{output}/outbound", consumers.FORWARDED_EVENT_SCHEMA)
    )
    return forwarded.select("message_id", "event_id", "publish_time", "payload")


def repair_wrapped_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover events that were batched in arrays or encoded as strings, and return the retry topic."""
    output = resolve_output_folder(spark, output)
    messages = load_table(spark, data_dir, "inbound_messages")
    repaired = retries.repair_wrapped_payloads(
        messages, f"{output}/retry", f"{output}/quarantine"
    )
    return with_fields(
        with_payload(repaired), "payload", "event_id", "brand_id"
    ).select(
        F.col("source_message_id").alias("message_id"),
        attribute("itemNumber").cast("int").alias("item_number"),
        attribute("layers").cast("int").alias("layers"),
        "event_id",
        "brand_id",
        "payload",
    )


def compact_topic_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the topic into deduplicated daily partitions and archive those older than a week.

    Return the message, byte and dropped row counts per tier and day.
    """
    messages = load_table(spark, data_dir, "inbound_messages")
    compacted = archive.compact_topic(
        messages, f"{resolve_output_folder(spark, output)}/topic"
    )
    output_counts = compacted.groupBy("tier", "publish_day").agg(
        F.count("*").alias("message_count"), F.sum(message_size()).alias("byte_count")
    )
    input_counts = archive.with_tier(messages).groupBy("tier", "publish_day").count()
    return output_counts.join(input_counts, ["tier", "publish_day"]).select(
        *output_counts.columns,
        (F.col("count") - F.col("message_count")).alias("dropped_rows"),
    )
