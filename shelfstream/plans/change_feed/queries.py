"""Queries that publish, replay and audit the store's changes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.jobs.publish import read_receipts
from shelfstream.operators.changes import DEFAULT_PREFIX, cdc_route, cdc_updates_deletes
from shelfstream.operators.documents import DOCUMENT_KEY
from shelfstream.operators.fields import (
    field_text,
    parse_fields,
    parsed_field,
    with_fields,
)
from shelfstream.operators.groups import filter_new_keys
from shelfstream.plans.change_feed import audits, history
from shelfstream.plans.defaults import COLLECTION, DATABASE, LATER_COPY_TIME
from shelfstream.sources.collections import replace_collections
from shelfstream.sources.readers import load_table, load_tables, read_output, table_path
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.scratch import materialize_as_table, resolve_output_folder
from shelfstream.sources.writers import append_batch, replace_table
from shelfstream.streaming import change_feed, replicas, warehouse

STORE_AND_LOG = ("stored_documents", "change_log")
RESTORE_POINT = datetime(2025, 3, 17, tzinfo=UTC)


def _store_and_log_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in STORE_AND_LOG]


def cdc_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish a store snapshot followed by its change log as CDC messages, and return those messages."""
    topics_dir = f"{resolve_output_folder(spark, output)}/changes"
    change_feed.cdc_job(spark, *_store_and_log_paths(data_dir), topics_dir)
    messages = with_fields(
        change_feed.read_change_messages(spark, topics_dir),
        "after",
        "brand_id",
        "status",
    )
    has_after = F.col("after").isNotNull().alias("has_after")
    return messages.select(
        "topic",
        "doc_id",
        "change_seq",
        "op",
        "ts_ms",
        has_after,
        "brand_id",
        "status",
        "payload",
    )


def request_to_change_feed_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run requests through the topic and collection into the change feed, and link each change to its request."""
    output = resolve_output_folder(spark, output)
    requests_path = table_path(data_dir, "publish_requests")
    collection = change_feed.request_to_change_feed_job(
        spark, requests_path, output, DATABASE, COLLECTION
    )
    lineage = read_receipts(spark, f"{output}/publish").join(
        collection.documents(), "message_id"
    )
    messages = change_feed.read_change_messages(spark, f"{output}/changes")
    event_fields = ["event_id", "event_type"]
    brand_fields = ["brand_id", "business_priority", "quality_rating"]
    changes = parse_fields(
        messages, "after", "event_timestamp", *event_fields, *brand_fields
    ).select(
        "topic",
        "op",
        "doc_id",
        *[parsed_field(name).alias(name) for name in event_fields],
        field_text("event_timestamp").alias("timestamp_text"),
        *[parsed_field(name).alias(name) for name in brand_fields],
    )
    return changes.join(lineage, "doc_id").select("request_id", *changes.columns)


def cdc_diff_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot_time: datetime = LATER_COPY_TIME,
) -> DataFrame:
    """Derive change events by diffing two store snapshots, to capture unlogged writes."""
    initial_snapshot, later_snapshot = load_tables(
        spark, data_dir, "stored_documents", "later_documents"
    )
    events = materialize_as_table(
        cdc_updates_deletes(initial_snapshot, later_snapshot, F.lit(snapshot_time))
    )
    topics_dir = f"{resolve_output_folder(spark, output)}/changes"
    unpublished = filter_new_keys(
        cdc_route(events),
        read_output(spark, topics_dir, MESSAGE_SCHEMA),
        ["message_id"],
        rising="publish_time",
    )
    append_batch(unpublished, topics_dir, folder_by="topic")
    topic = F.concat(F.lit(f"{DEFAULT_PREFIX}."), "ns")
    return events.select(
        *DOCUMENT_KEY, "op", topic.alias("topic"), F.col("body").alias("after_body")
    )


def change_feed_to_warehouse_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the collection's change topic into typed tables and return each document with its markets."""
    output = resolve_output_folder(spark, output)
    change_feed.cdc_job(spark, *_store_and_log_paths(data_dir), f"{output}/changes")
    topic_path = f"{output}/changes/topic={DEFAULT_PREFIX}.{DATABASE}.{COLLECTION}"
    documents, markets = warehouse.change_feed_to_warehouse_job(
        spark, topic_path, f"{output}/warehouse"
    ).read()
    return documents.join(markets, "doc_id", "left").select(
        "doc_id",
        F.zeroifnull("market_number").alias("market_number"),
        *(
            "op",
            "change_seq",
            "ts_ms",
            *warehouse.DOCUMENT_FIELDS,
            "country",
            "currency",
        ),
    )


def cdc_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change stream into the initial store snapshot and return the replica."""
    output = resolve_output_folder(spark, output)
    replicas.replica_job(spark, *_store_and_log_paths(data_dir), output)
    return replicas.read_replica(spark, output)


def cdc_live_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain document counts per collection and brand status from the change stream."""
    output = resolve_output_folder(spark, output)
    replicas.live_counts_job(spark, *_store_and_log_paths(data_dir), output)
    return replicas.live_counts(spark, output).read()


def collection_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore the store to a point in time from the initial snapshot and the change log."""
    restored = history.store_as_of(*load_tables(spark, data_dir, *STORE_AND_LOG), as_of)
    return replace_collections(
        restored, f"{resolve_output_folder(spark, output)}/documents"
    )


def document_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of all document versions and their validity periods."""
    versions = history.build_version_history(
        *load_tables(spark, data_dir, *STORE_AND_LOG)
    )
    return replace_table(versions, f"{resolve_output_folder(spark, output)}/history")


def cdc_compact_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the log to the latest effective change per document, keeping tombstones."""
    compacted = history.compact_log(load_table(spark, data_dir, "change_log"))
    return replace_collections(compacted, f"{resolve_output_folder(spark, output)}/log")


def cdc_field_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields each update added, removed or changed, reconstructing the before images the log lacks."""
    return history.compute_update_deltas(*load_tables(spark, data_dir, *STORE_AND_LOG))


def cdc_replica_audit(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = LATER_COPY_TIME
) -> DataFrame:
    """Replay the log onto the initial snapshot and list differences from the later snapshot."""
    return audits.find_replay_differences(
        *load_tables(spark, data_dir, *STORE_AND_LOG, "later_documents"), snapshot_time
    )


def cdc_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid change sequences, which indicate lost or incomplete events."""
    return audits.find_sequence_faults(*load_tables(spark, data_dir, *STORE_AND_LOG))


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily change volume and capture lag per collection."""
    return audits.summarize_capture_lag(load_table(spark, data_dir, "change_log"))
