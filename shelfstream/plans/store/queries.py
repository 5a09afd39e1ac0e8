"""Queries that load, read, clean and audit the document store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json_text import count_root_keys, count_values
from shelfstream.jobs import cleaning, loads, transfer
from shelfstream.operators import documents
from shelfstream.operators.fields import with_fields
from shelfstream.plans.defaults import COLLECTION, DATABASE, LATER_COPY_TIME
from shelfstream.plans.store import audits, wrappers
from shelfstream.sources.collections import Collection
from shelfstream.sources.endpoints import MARKER, Endpoint
from shelfstream.sources.readers import load_table, table_path
from shelfstream.sources.scratch import materialize_as_table, resolve_output_folder
from shelfstream.sources.topics import publish_messages
from shelfstream.streaming import change_feed, ingest

SCANNED_FIELDS = [
    "event_id",
    "event_type",
    "event_timestamp",
    "brand_id",
    "display_name",
    "business_priority",
    "quality_rating",
]


def _load_products(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return documents.filter_collection(
        load_table(spark, data_dir, table), DATABASE, COLLECTION
    )


def _run_ingest(
    spark: SparkSession, data_dir: str, output: str | None, streaming: bool
) -> Collection:
    topic = table_path(data_dir, "inbound_messages")
    snapshot = table_path(data_dir, "stored_documents")
    return ingest.ingest_job(
        spark,
        topic,
        resolve_output_folder(spark, output),
        DATABASE,
        COLLECTION,
        streaming,
        snapshot,
    )


def ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into the collection and return each message's outcome."""
    return (
        _run_ingest(spark, data_dir, output, streaming=True)
        .outcomes()
        .drop("publish_time")
    )


def ingest_batch_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch load the topic's backlog into the collection and return the collection's documents."""
    collection = _run_ingest(spark, data_dir, output, streaming=False)
    return with_fields(collection.documents(), "body", "brand_id").select(
        F.when(F.col("message_id").isNull(), "existing")
        .otherwise("message")
        .alias("origin"),
        F.coalesce("message_id", "doc_id").alias("origin_id"),
        "doc_id",
        "inserted_at",
        "brand_id",
        "body",
    )


def object_store_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the topic, collection and change feed on storage without directory renames, and return the CDC events.

    Seed the collection from a snapshot and start its change feed, then publish and ingest the backlog and let the feed
    catch up. Each document has one row: `r` if it came from the snapshot, or `c` with its message ID if ingested.
    """
    root = Endpoint(resolve_output_folder(spark, output), commit=MARKER)
    topic = root / "inbound"
    store = root / "store"
    changes = root / "changes"
    Collection(spark, store, DATABASE, COLLECTION).start_from(
        load_table(spark, data_dir, "stored_documents")
    )
    change_feed.snapshot_then_follow_job(spark, store, DATABASE, COLLECTION, changes)
    publish_messages(load_table(spark, data_dir, "inbound_messages"), topic)
    collection = ingest.ingest_job(spark, topic, store, DATABASE, COLLECTION)
    change_feed.snapshot_then_follow_job(spark, store, DATABASE, COLLECTION, changes)
    cdc_events = change_feed.read_change_messages(spark, changes).select("doc_id", "op")
    return cdc_events.join(collection.documents(), "doc_id").select(
        "doc_id", "op", "message_id", "inserted_at", "body"
    )


def ingest_lenient_dialects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load lenient JSON requests into a collection as strict JSON and return each request's outcome and dialects."""
    collection = Collection(
        spark, resolve_output_folder(spark, output), DATABASE, COLLECTION
    )
    outcomes = loads.load_lenient_json(
        load_table(spark, data_dir, "publish_requests"), collection
    )
    return with_fields(outcomes, "body", "event_id", "brand_id").select(
        "request_id", "outcome", "dialects", "doc_id", "event_id", "brand_id", "body"
    )


def backfill_missing_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic into the collection, inserting only missing events."""
    collection = Collection(
        spark, resolve_output_folder(spark, output), DATABASE, COLLECTION
    )
    collection.start_from(load_table(spark, data_dir, "later_documents"))
    outcomes = loads.backfill_missing_events(
        load_table(spark, data_dir, "inbound_messages"), collection
    )
    return outcomes.select(
        "event_id", "message_id", "publish_time", "outcome", "brand_id"
    )


def scan_collection(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    collection: str = COLLECTION,
) -> DataFrame:
    """Run a full scan of one collection and extract typed fields from its documents."""
    store = load_table(spark, data_dir, "stored_documents")
    return documents.scan_collection(store, database, collection, *SCANNED_FIELDS)


def first_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the first document of every collection."""
    return documents.get_first_documents(
        load_table(spark, data_dir, "stored_documents")
    )


def export_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every collection as JSON Lines and return each document's exported line."""
    exported = materialize_as_table(
        transfer.build_export_lines(load_table(spark, data_dir, "stored_documents"))
    )
    transfer.write_export(exported, resolve_output_folder(spark, output))
    line = F.col("json_line")
    deduplicated_json = F.to_json(F.try_parse_json(line))
    return (
        exported.filter(F.col("id_added").isNotNull())
        .select("ns", "doc_id", "json_line", "id_added")
        .withColumns(
            {
                "root_key_count": count_root_keys(line),
                "value_count": count_values(deduplicated_json),
            }
        )
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that the collection rejects for a duplicate ID, and whether content would be lost."""
    messages = load_table(spark, data_dir, "inbound_messages")
    return audits.find_id_conflicts(
        messages, _load_products(spark, data_dir, "stored_documents")
    )


def remove_double_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicates that retried inserts created under new IDs, and return the outcome for each document."""
    return cleaning.remove_double_inserts(
        load_table(spark, data_dir, "later_documents"),
        resolve_output_folder(spark, output),
    )


def decode_extended_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Extended JSON wrappers for object IDs, dates, longs and decimals into typed values."""
    return wrappers.decode_wrappers(load_table(spark, data_dir, "later_documents"))


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's JSON paths, their types and their frequencies."""
    return audits.profile_json_paths(load_table(spark, data_dir, "later_documents"))


def reconcile_topic_collection(
    spark: SparkSession, data_dir: str, until: datetime = LATER_COPY_TIME
) -> DataFrame:
    """Reconcile the topic and collection by event ID to find missing, duplicated or externally inserted events."""
    messages = load_table(spark, data_dir, "inbound_messages").filter(
        F.col("publish_time") < F.lit(until)
    )
    return audits.reconcile(
        messages, _load_products(spark, data_dir, "later_documents")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily ingestion latency from the topic to the collection."""
    messages = load_table(spark, data_dir, "inbound_messages")
    return audits.compute_insert_latency(
        messages, _load_products(spark, data_dir, "change_log")
    )
