"""Operators on the broker's log of delivery attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERY_KEY = ["subscription_name", "message_id"]


def is_ack() -> Column:
    """Return whether a delivery was acknowledged. A delivery with no response counts as failed."""
    return F.col("outcome").eqNullSafe("ack")


def ack_time() -> Column:
    """Return the acknowledgement timestamp, or null if the delivery was not acknowledged."""
    return F.when(is_ack(), F.coalesce("settled_at", "delivered_at"))


def count_attempts_per_message(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and compute `attempts`, `acks` and `last_delivered_at` per subscription and message."""
    return (
        deliveries.select(
            "delivery_id", *DELIVERY_KEY, "delivered_at", is_ack().alias("is_ack")
        )
        .distinct()
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("is_ack").alias("acks"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def find_unacknowledged(deliveries: DataFrame) -> DataFrame:
    """Return the rows of `count_attempts_per_message` for which every delivery attempt failed."""
    return (
        count_attempts_per_message(deliveries).filter(F.col("acks") == 0).drop("acks")
    )
