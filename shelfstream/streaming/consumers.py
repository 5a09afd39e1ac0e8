"""Jobs that consume a topic and forward its messages downstream."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.text import folder_name
from shelfstream.operators.events import with_event_fields
from shelfstream.operators.groups import first_by, filter_new_keys
from shelfstream.operators.messages import (
    ARRIVAL_ORDER,
    attribute,
    with_payload,
    uppercase_payloads,
)
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import (
    Source,
    read_input,
    read_subscription,
    read_topic,
)
from shelfstream.sources.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.scratch import cached
from shelfstream.sources.topics import write_topic
from shelfstream.sources.writers import append_batch
from shelfstream.streaming.arrival import arrival_order_writer
from shelfstream.streaming.copies import SeenMessages, first_copies
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load

PAYLOAD_SCHEMA = "message_id STRING, publish_time TIMESTAMP, payload STRING"
FORWARDED_EVENT_SCHEMA = f"{MESSAGE_SCHEMA}, event_id STRING"

# Cannot collide with an event type's folder name, because plain names start with a letter or digit.
FALLBACK_ROUTE = "-unrouted"


def tail_topic_job(
    spark: SparkSession,
    topic: str,
    since: datetime,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Copy payloads published at or after `since` to `output/messages`, dropping their attributes."""
    messages = with_payload(read_topic(spark, topic, since, pace.limit))
    writer = messages.select(
        "message_id", "publish_time", "payload"
    ).writeStream.format("parquet")
    pace.run(
        writer.options(
            path=f"{output}/messages", checkpointLocation=f"{output}/_checkpoint"
        )
    )


def relay_job(
    spark: SparkSession,
    topic: Source,
    subscription: str,
    out_topic: Place,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Relay a subscription to another topic, uppercasing payloads and dropping attributes."""

    def process_batch(batch: Batch) -> None:
        write_topic(batch.rows, out_topic, subscription, batch.name)

    payloads = with_payload(read_subscription(spark, topic, pace.limit)).select(
        *ARRIVAL_ORDER, "payload"
    )
    checkpoint = f"{Endpoint.of(out_topic)}/_checkpoints/{subscription}"
    incremental_load(
        uppercase_payloads(payloads), process_batch, checkpoint, pace, cache=False
    )


def routing_key() -> Column:
    """Return the `eventType` attribute unchanged, or null if it is missing or empty."""
    return F.nullif(attribute("eventType"), F.lit(""))


def route_by_type_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Route messages to one topic per routing key, `output/route=<event type>`, without parsing payloads."""

    def process_batch(batch: Batch) -> None:
        append_batch(batch.rows, output, batch.name, folder_by="route")

    route = F.coalesce(folder_name(routing_key()), F.lit(FALLBACK_ROUTE))
    routed = read_subscription(spark, topic, pace.limit).withColumn("route", route)
    incremental_load(routed, process_batch, f"{output}/_checkpoint", pace, cache=False)


def dedupe_events_job(
    spark: SparkSession,
    topic: str,
    out_topic: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Forward only the first event for each event id, no matter how late its duplicates arrive.

    A keyed table tracks the forwarded keys. Spark's built-in deduplication is unsuitable because it keeps an
    arbitrary row within a batch rather than the first. Malformed messages go to `output/quarantine`.
    """
    dedup_key = F.coalesce(
        F.concat(F.lit("event:"), "event_id"), F.concat(F.lit("message:"), "message_id")
    )
    forwarded = KeyedTable(
        spark, f"{output}/forwarded", "identity STRING", ["identity"]
    )
    quarantined = SeenMessages(spark, f"{output}/_checkpoint")

    def process_batch(batch: Batch) -> None:
        with cached(with_event_fields(batch.rows, "event_id")) as parsed:
            events = parsed.filter("is_object").select(
                *MESSAGE_COLUMNS, "event_id", dedup_key.alias("identity")
            )
            existing_keys = forwarded.read(
                before=batch.number, among=events.select("identity").distinct()
            )
            deduplicated = first_by(events, ["identity"], ARRIVAL_ORDER)
            append_batch(
                filter_new_keys(deduplicated, existing_keys, ["identity"]),
                out_topic,
                batch.name,
            )
            forwarded.upsert(
                read_input(spark, f"{out_topic}/batch={batch.name}", forwarded.schema),
                batch.number,
            )
            malformed = parsed.filter(~F.col("is_object")).select(MESSAGE_COLUMNS)
            seen_ids = quarantined.note(malformed, batch.number)
            append_batch(
                first_copies(malformed, seen_ids), f"{output}/quarantine", batch.name
            )

    pace.run(
        arrival_order_writer(spark, topic, process_batch, f"{output}/_checkpoint", pace)
    )
