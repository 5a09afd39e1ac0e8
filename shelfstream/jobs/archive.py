"""Compact a topic's files and archive messages older than the retention period."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.key_filters import deduplicate_with_counts
from shelfstream.operators.messages import ARRIVAL_ORDER
from shelfstream.sources.writers import replace_table

DEFAULT_RETENTION = timedelta(days=7)


def with_tier(
    messages: DataFrame,
    retention: timedelta = DEFAULT_RETENTION,
    topic: DataFrame | None = None,
) -> DataFrame:
    """Add `publish_day` and `tier`: "archive" if past retention relative to the topic's latest message, else "live"."""
    max_publish_time = (
        (messages if topic is None else topic).select(F.max("publish_time")).scalar()
    )
    tier = F.when(
        F.col("publish_time") < max_publish_time - F.lit(retention), "archive"
    ).otherwise("live")
    return messages.withColumns(
        {"tier": tier, "publish_day": F.to_date("publish_time")}
    )


def compact_topic(
    messages: DataFrame, table: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Deduplicate messages, write them partitioned by tier and day, and return the written table.

    Rebalancing writes a small partition as one file and splits a large one into many, each sorted by time. This is
    the only shuffle for messages that have no duplicates.
    """
    deduplicated = deduplicate_with_counts(messages, ["message_id"]).drop("copies")
    rebalanced = with_tier(deduplicated, retention, topic=messages).hint(
        "rebalance", "tier", "publish_day"
    )
    compacted = rebalanced.sortWithinPartitions("tier", "publish_day", *ARRIVAL_ORDER)
    return replace_table(compacted, table, ["tier", "publish_day"])
