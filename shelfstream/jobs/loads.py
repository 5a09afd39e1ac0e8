"""One-off loads into a collection: backfills after an outage and ingestion of non-standard JSON payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.events import extract_events
from shelfstream.operators.fields import with_fields
from shelfstream.operators.groups import first_by
from shelfstream.operators.messages import (
    ARRIVAL_ORDER,
    empty_attributes,
    normalize_lenient_json,
    join_messages,
)
from shelfstream.sources.collections import Collection
from shelfstream.sources.scratch import cached, materialize, materialize_as_table


def backfill_missing_events(messages: DataFrame, collection: Collection) -> DataFrame:
    """Try to insert the earliest message for each event ID missing from the collection, and return the outcomes."""
    topic_events = extract_events(messages, "event_id", "brand_id").filter(
        F.col("event_id").isNotNull()
    )
    stored_ids = (
        with_fields(collection.documents(), "body", "event_id")
        .select("event_id")
        .distinct()
    )
    missing = materialize(
        first_by(topic_events, ["event_id"], ARRIVAL_ORDER).join(
            stored_ids, "event_id", "left_anti"
        )
    )
    with cached(join_messages(missing.select("message_id"), messages)) as to_insert:
        collection.insert_documents(to_insert)
    return missing.join(
        collection.outcomes().select("message_id", "outcome"), "message_id"
    )


def load_lenient_json(requests: DataFrame, collection: Collection) -> DataFrame:
    """Insert the requests as documents, and return the collection's outcomes with each request's `dialects`."""
    raw_messages = requests.select(
        F.col("request_id").cast("string").alias("message_id"),
        F.col("received_at").alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.col("payload").cast("binary").alias("message_data"),
        empty_attributes().alias("attributes"),
    )
    with cached(normalize_lenient_json(raw_messages)) as messages:
        collection.insert_documents(messages)
        message_dialects = materialize_as_table(
            messages.select("message_id", "dialects").dropna()
        )
    columns = {
        "request_id": F.col("message_id").try_cast("bigint"),
        "dialects": F.coalesce("dialects", F.array()),
    }
    return (
        collection.outcomes()
        .join(message_dialects, "message_id", "left")
        .withColumns(columns)
    )
