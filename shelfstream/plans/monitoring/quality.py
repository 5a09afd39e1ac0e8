"""Data quality checks for messages published to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.instants import millis_between
from shelfstream.functions.json_text import (
    canonical_json,
    is_deliverable,
    is_json_object,
)
from shelfstream.functions.text import split_once
from shelfstream.operators.events import extract_brand_events, events, with_event_fields
from shelfstream.operators.fields import (
    evaluate_once,
    parse_object_trees,
    tree_field,
    tree_findings,
)
from shelfstream.operators.groups import salted_join
from shelfstream.operators.messages import (
    ARRIVAL_ORDER,
    attribute,
    message_text,
    join_messages,
)
from shelfstream.operators.ordered import max_before, with_running_aggregates
from shelfstream.operators.requests import bind_events, require_event_type
from shelfstream.sources.scratch import materialize


def find_routing_mismatches(messages: DataFrame) -> DataFrame:
    """Return events whose `eventType` attribute does not exactly match the event type in their payload."""
    attribute_type = attribute("eventType")
    payload_type = F.col("event_type")
    problem = (
        F.when(attribute_type.isNull(), "no_attribute")
        .when(payload_type.isNull(), "no_payload_type")
        .otherwise("different")
    )
    return (
        with_event_fields(messages, "event_type")
        .filter(F.col("is_object") & ~attribute_type.eqNullSafe(payload_type))
        .select(
            "message_id",
            problem.alias("problem"),
            attribute_type.alias("attribute_type"),
            payload_type.alias("payload_type"),
            attribute("source").alias("source"),
        )
        .distinct()
    )


def find_duplicate_event_ids(messages: DataFrame) -> DataFrame:
    """Return each duplicate event ID with its number of distinct brand states.

    Canonicalizing the brand JSON is expensive, so it is done only for events with a duplicate ID.
    """
    event_metadata = materialize(
        events(messages, "event_id", "is_replay")
        .drop("publish_time")
        .dropna(subset="event_id")
    )
    duplicate_ids = (
        event_metadata.groupBy("event_id")
        .count()
        .filter(F.col("count") > 1)
        .select("event_id")
    )
    duplicate_events = salted_join(
        event_metadata, duplicate_ids, ["event_id"], spread_by="message_id"
    )
    brand_json = F.coalesce(canonical_json(message_text(), "brand"), F.lit("null"))
    variant_count = F.count_distinct("variant")
    return (
        join_messages(duplicate_events, messages, variant=F.sha2(brand_json, 256))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("is_replay").alias("replay_count"),
            variant_count.alias("variant_count"),
            (variant_count > 1).alias("is_conflict"),
            F.min_by("message_id", F.struct(*ARRIVAL_ORDER)).alias("first_message_id"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count schema violations per event version, JSON path and problem, with first and last seen times."""
    version = tree_field("event_version").as_string()
    problem, json_path = split_once(F.col("finding"), " ")
    return (
        parse_object_trees(messages, message_text())
        .transform(evaluate_once, findings=tree_findings())
        .select(
            *ARRIVAL_ORDER,
            version.alias("event_version"),
            F.explode("findings").alias("finding")
        )
        .distinct()
        .groupBy(
            "event_version", json_path.alias("json_path"), problem.alias("problem")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def count_validation_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by source and by their publish, ingest and subscriber validation outcomes."""
    payloads = messages.select(
        "message_id",
        attribute("source").alias("source"),
        message_text().alias("payload"),
    )
    return (
        require_event_type(bind_events(payloads))
        .transform(evaluate_once, ingest_accepts=is_json_object(F.col("payload")))
        .select(
            "message_id",
            "source",
            F.col("status_code").alias("publish_status"),
            "ingest_accepts",
            (F.col("ingest_accepts") | is_deliverable(F.col("payload"))).alias(
                "subscribe_accepts"
            ),
        )
        .distinct()
        .groupBy("source", "publish_status", "ingest_accepts", "subscribe_accepts")
        .agg(
            F.count("*").alias("message_count"),
            F.min("message_id").alias("example_message_id"),
        )
    )


def find_out_of_order_events(messages: DataFrame) -> DataFrame:
    """Return events that arrived after an event with a later event time for the same brand."""
    brand_events = extract_brand_events(messages, "is_replay")
    lag_ms = millis_between("event_time", "newest_seen").alias("behind_ms")
    return (
        with_running_aggregates(
            brand_events,
            ["brand_id"],
            ARRIVAL_ORDER,
            newest_seen=max_before("event_time"),
        )
        .filter(F.col("event_time") < F.col("newest_seen"))
        .select(
            "message_id", "brand_id", "event_time", "newest_seen", lag_ms, "is_replay"
        )
    )
