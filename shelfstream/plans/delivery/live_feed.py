"""Per-session delivery metrics for live feed clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.messages import check_syntax, message_size
from shelfstream.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)

MAX_TIMESTAMP = 2**63 - 1


def compute_session_totals(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the count, total bytes, and first and last ids of the messages published during each session.

    To avoid a range join, session boundaries are interleaved with the messages in time order. A session's
    totals are the difference between the running totals at its end and its start.
    """
    feed = (
        check_syntax(messages)
        .filter("is_accepted")
        .select(
            F.unix_micros("publish_time").alias("at"),
            "message_id",
            message_size().alias("size"),
        )
        .distinct()
    )
    start = F.unix_micros("connected_at")
    end = F.greatest(
        start, F.coalesce(F.unix_micros("disconnected_at"), F.lit(MAX_TIMESTAMP))
    )
    boundaries = sessions.select(
        "session_id", F.explode(F.array(start, end)).alias("at")
    )
    message = F.when(F.col("message_id").isNotNull(), F.struct("at", "message_id"))
    # Boundary rows have a null message id, so they sort before messages with the same timestamp.
    running_totals = with_running_aggregates(
        feed.unionByName(boundaries, allowMissingColumns=True),
        keys=[],
        order=["at", "message_id", "session_id"],
        messages=sum_before(F.col("message_id").isNotNull().cast("bigint")),
        bytes=sum_before("size"),
        previous=max_before(message),
        following=min_after(message),
    )
    message_count = F.max("messages") - F.min("messages")
    return (
        running_totals.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            message_count.alias("message_count"),
            (F.max("bytes") - F.min("bytes")).alias("byte_count"),
            F.when(message_count > 0, F.min("following")["message_id"]).alias(
                "first_message_id"
            ),
            F.when(message_count > 0, F.max("previous")["message_id"]).alias(
                "last_message_id"
            ),
        )
    )
