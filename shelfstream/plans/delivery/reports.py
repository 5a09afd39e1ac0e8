"""Subscription backlog, delivery attempt and latency reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.instants import millis_between
from shelfstream.operators.deliveries import (
    DELIVERY_KEY,
    ack_time,
    count_attempts_per_message,
    is_ack,
)
from shelfstream.operators.messages import (
    ARRIVAL_ORDER,
    attribute,
    message_size,
    fan_out_messages,
)

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def backlog(
    subscriptions: DataFrame, messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count the messages routed to each subscription and summarize those still unacknowledged."""
    headers = messages.select(
        *ARRIVAL_ORDER,
        attribute("eventType").alias("event_type"),
        message_size().alias("size")
    )
    ack_status = deliveries.groupBy(DELIVERY_KEY).agg(F.max(is_ack()).alias("acked"))
    is_unacked = ~F.col("acked").eqNullSafe(True)
    totals = (
        fan_out_messages(headers.distinct(), subscriptions)
        .join(ack_status, DELIVERY_KEY, "left")
        .groupBy("subscription_name")
        .agg(
            F.count("*").alias("owed"),
            F.count_if(is_unacked).alias("backlog"),
            F.count_if(F.col("acked").isNull()).alias("never_delivered"),
            F.sum(F.when(is_unacked, F.col("size"))).alias("backlog_bytes"),
            F.min(F.when(is_unacked, F.col("publish_time"))).alias(
                "oldest_publish_time"
            ),
        )
    )
    return (
        subscriptions.select("subscription_name")
        .join(totals, "subscription_name", "left")
        .fillna(0)
    )


def attempt_histogram(deliveries: DataFrame) -> DataFrame:
    """Count messages and their acknowledgement outcomes by subscription and number of delivery attempts."""
    histogram = (
        count_attempts_per_message(deliveries)
        .groupBy("subscription_name", "attempts")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("acks") >= 1).alias("acknowledged"),
            F.count_if(F.col("acks") >= 2).alias("acknowledged_again"),
        )
    )
    window = Window.partitionBy("subscription_name")
    message_total = F.sum("message_count")
    cumulative_share = message_total.over(
        window.orderBy("attempts")
    ) / message_total.over(window)
    return histogram.withColumn("cumulative_share", cumulative_share)


def ack_latency(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the latency from publish to first acknowledgement, per subscription."""
    published = messages.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time")
    )
    first_acks = (
        deliveries.filter(is_ack())
        .groupBy(DELIVERY_KEY)
        .agg(F.min(ack_time()).alias("acked_at"))
    )
    percentiles = F.percentile_approx(
        millis_between("publish_time", "acked_at"), list(LATENCY_PERCENTILES.values())
    )
    percentile_cols = [
        percentiles[i].alias(name) for i, name in enumerate(LATENCY_PERCENTILES)
    ]
    latencies = first_acks.join(published, "message_id")
    return latencies.groupBy("subscription_name").agg(
        F.count("*").alias("message_count"), *percentile_cols
    )
