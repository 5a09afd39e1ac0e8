"""Queries that run a single job step, for testing a change or tracing a row through the pipeline.

Each query is named after the step it runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.binding import CONVERTED_FIELDS, DEFAULTS, get_event_field
from shelfstream.functions.text import byte_count
from shelfstream.operators import changes, documents, messages, requests
from shelfstream.operators.messages import attribute
from shelfstream.plans.defaults import COLLECTION, DATABASE, LATER_COPY_TIME
from shelfstream.sources import topics
from shelfstream.sources.collections import Collection
from shelfstream.sources.readers import (
    load_table,
    read_output,
    read_subscription,
    table_path,
)
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.scratch import materialize, resolve_output_folder
from shelfstream.streaming import change_feed
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Sink, incremental_load


def _load_bound_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.bind_events(load_table(spark, data_dir, "publish_requests"))


def _load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_requests = requests.screen_requests(
        load_table(spark, data_dir, "publish_requests")
    )
    return requests.attach_attributes(validated_requests.filter(requests.is_accepted()))


def _select_routing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "message_id",
        "publish_time",
        attribute("eventType").alias("event_type"),
        attribute("source").alias("source"),
    )


def _select_payloads(df: DataFrame) -> DataFrame:
    return messages.with_payload(df).select("message_id", "publish_time", "payload")


def _stream_payloads(
    spark: SparkSession, data_dir: str, sink: Sink, output: str
) -> None:
    topic = read_subscription(
        spark, table_path(data_dir, "inbound_messages"), AVAILABLE_NOW.limit
    )
    incremental_load(
        _select_payloads(topic), sink, f"{output}/_checkpoint", cache=False
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in which publishing defaults a field to false or zero, per source system and field."""
    filled_requests = requests.fill_defaults(
        _load_bound_requests(spark, data_dir).withColumn("given", F.col("event"))
    )
    defaulted_fields = [
        F.when(
            get_event_field("given", field).isNull()
            & get_event_field("event", field).isNotNull(),
            field.column,
        )
        for field in CONVERTED_FIELDS
        if field.data_type in DEFAULTS
    ]
    return (
        filled_requests.withColumn(
            "field", F.explode(F.array_compact(F.array(*defaulted_fields)))
        )
        .groupBy(requests.bound_field("source_system").alias("source_system"), "field")
        .agg(F.count("*").alias("request_count"))
    )


def require_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status code for each request without publishing it."""
    return requests.require_event_type(_load_bound_requests(spark, data_dir)).select(
        "request_id", "status_code"
    )


def attach_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message ID and routing attributes that each accepted request would be published with."""
    return _select_routing_columns(_load_accepted_requests(spark, data_dir))


def publish_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append accepted requests to a topic without writing receipts, and return the topic's routing columns."""
    topic_path = f"{resolve_output_folder(spark, output)}/topic"
    topics.publish_messages(_load_accepted_requests(spark, data_dir), topic_path)
    return _select_routing_columns(read_output(spark, topic_path, MESSAGE_SCHEMA))


def publish_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt that each accepted request would get."""
    return requests.build_publish_receipts(_load_accepted_requests(spark, data_dir))


def classify_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error record for each rejected request, including its payload."""
    validated_requests = requests.require_event_type(
        _load_bound_requests(spark, data_dir)
    )
    return requests.classify_rejects(validated_requests.filter(~requests.is_accepted()))


def split_ack_nack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether a subscriber would ack or nack each row of the topic."""
    acked, nacked = messages.split_ack_nack(
        messages.check_syntax(load_table(spark, data_dir, "inbound_messages"))
    )
    return acked.select("message_id", F.lit("ack").alias("outcome")).union(
        nacked.select("message_id", F.lit("nack"))
    )


def fan_out(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fan out the topic's payloads to two consumer folders and return row and byte counts per consumer."""
    output = resolve_output_folder(spark, output)
    consumer_paths = [f"{output}/consumer={name}" for name in ("a", "b")]
    _stream_payloads(
        spark,
        data_dir,
        lambda batch: topics.fan_out(batch.rows, consumer_paths, batch.name),
        output,
    )
    return (
        read_output(spark, output, "payload STRING, consumer STRING")
        .groupBy("consumer")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(byte_count(F.col("payload"))).alias("byte_count"),
        )
    )


def uppercase_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's payloads in uppercase, as the relay would forward them."""
    return messages.uppercase_payloads(
        _select_payloads(load_table(spark, data_dir, "inbound_messages"))
    )


def write_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mirror the topic's payloads to another topic, dropping attributes, and return the mirrored messages."""
    mirror_path = f"{resolve_output_folder(spark, output)}/mirror"

    def forward_batch(batch: Batch) -> None:
        topics.write_topic(
            batch.rows, mirror_path, writer="mirror", batch_name=batch.name
        )

    _stream_payloads(spark, data_dir, forward_batch, mirror_path)
    return messages.with_payload(
        read_output(spark, mirror_path, MESSAGE_SCHEMA)
    ).select("message_id", "payload", F.size("attributes").alias("attribute_count"))


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each message parses as a JSON object, along with any document ID it supplies."""
    parsed = documents.parse_documents(load_table(spark, data_dir, "inbound_messages"))
    return parsed.select(
        "message_id", "publish_time", "is_object", "supplied_id"
    ).distinct()


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied or generated document ID that each message's insert would use."""
    valid_documents = (
        parse_documents(spark, data_dir).filter("is_object").drop("is_object")
    )
    return documents.assign_document_ids(valid_documents, f"{DATABASE}.{COLLECTION}")


def reject_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that the collection would reject for a duplicate document ID."""
    existing = documents.filter_collection(
        load_table(spark, data_dir, "stored_documents"), DATABASE, COLLECTION
    )
    _, conflicts = documents.reject_duplicate_ids(
        materialize(assign_document_ids(spark, data_dir)), existing
    )
    return conflicts.select("message_id", "doc_id")


def insert_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the collection from the topic alone, and list its documents."""
    collection = Collection(
        spark, resolve_output_folder(spark, output), DATABASE, COLLECTION
    )
    collection.insert_documents(load_table(spark, data_dir, "inbound_messages"))
    return collection.documents().select("doc_id", "inserted_at", "message_id")


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC read events for the store's initial snapshot."""
    return changes.cdc_snapshot(load_table(spark, data_dir, "stored_documents")).drop(
        "change_seq"
    )


def cdc_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored documents as inserts and return the CDC create events."""
    changes_path = f"{resolve_output_folder(spark, output)}/changes"
    change_feed.follow_inserts_job(
        spark, table_path(data_dir, "stored_documents"), "store", changes_path
    )
    return change_feed.read_change_messages(spark, changes_path).select(
        "topic", "doc_id", "op", "ts_ms"
    )


def cdc_updates_deletes(
    spark: SparkSession, data_dir: str, taken_at: datetime = LATER_COPY_TIME
) -> DataFrame:
    """Diff the store's initial and later snapshots and count the CDC events per collection and operation."""
    old = load_table(spark, data_dir, "stored_documents")
    new = load_table(spark, data_dir, "later_documents")
    events = changes.cdc_updates_deletes(old, new, F.lit(taken_at))
    return events.groupBy("ns", "op").agg(F.count("*").alias("event_count"))


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic and ordering key for each change log entry."""
    change_log = changes.filter_changes(
        load_table(spark, data_dir, "change_log")
    ).dropDuplicates(["change_seq"])
    return changes.cdc_route(changes.cdc_log_events(change_log)).select(
        attribute("changeSeq").cast("bigint").alias("change_seq"),
        attribute("topic").alias("topic"),
        "ordering_key",
        attribute("op").alias("op"),
    )
