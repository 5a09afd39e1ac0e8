"""Reporting on messages delivered to consumers of the live feed subscription."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.key_filters import deduplicate_with_counts
from shelfstream.operators.messages import with_payload
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.readers import read_output
from shelfstream.streaming.nacks import RetryQueue
from shelfstream.streaming.subscriptions import DELIVERED_MESSAGE_SCHEMA

LIVE_FEED = "live-feed"
FEEDS = ("feed_1", "feed_2", "feed_3")

# Maps a text column to the value shown in a report.
Summary = Callable[[Column], Column]


def in_full(text: Column) -> Column:
    return text


def feed_folders(output: Place) -> dict[str, Endpoint]:
    return {feed: Endpoint.of(output) / feed for feed in FEEDS}


def received(
    feeds: dict[str, Endpoint], retry_queue: RetryQueue, summarize: Summary = in_full
) -> DataFrame:
    """Return the copy count and payload per destination, message and attempt.

    The destination is a feed, or "nacked" for messages awaiting retry. `summarize` is applied to the payload before
    rows are counted. If it returns a numeric column, each feed is read only once.
    """
    columns = [
        "message_id",
        F.col("attempt").cast("int"),
        summarize(F.col("payload")).alias("payload"),
    ]
    deliveries = with_payload(retry_queue.waiting()).select(
        F.lit("nacked").alias("destination"), *columns
    )
    for name, folder in feeds.items():
        deliveries = deliveries.union(
            read_output(retry_queue.spark, folder, DELIVERED_MESSAGE_SCHEMA).select(
                F.lit(name), *columns
            )
        )
    deduplicated = deduplicate_with_counts(
        deliveries, ["destination", "message_id", "attempt"]
    )
    return deduplicated.select(
        "destination", "message_id", "copies", "attempt", "payload"
    )
