"""Change data capture (CDC) jobs that publish a store's changes as messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfstream.operators.changes import (
    DEFAULT_PREFIX,
    cdc_inserts,
    cdc_log_events,
    cdc_route,
    cdc_snapshot,
    cdc_snapshot_or_insert,
    filter_changes,
)
from shelfstream.operators.fields import evaluate_once
from shelfstream.operators.messages import attribute, with_payload
from shelfstream.sources.collections import Collection
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.journals import Journal
from shelfstream.sources.readers import Source, read_input, read_output, read_stream
from shelfstream.sources.schemas import CHANGE_SCHEMA, DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from shelfstream.sources.writers import append_batch, numbered_run
from shelfstream.streaming.copies import SeenMessages, first_copies
from shelfstream.streaming.ingest import ingest_writer
from shelfstream.streaming.publishing import publish_writer
from shelfstream.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    Pace,
    StreamGroup,
    batch_writer,
    incremental_load,
)


def _checkpoint(topics: Place, feed: str) -> str:
    return f"{Endpoint.of(topics)}/_checkpoints/{feed}"


def cdc_job(
    spark: SparkSession,
    store: Source,
    log: Source,
    topics: Place,
    prefix: str = DEFAULT_PREFIX,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish a store's change feed to one topic per collection, `topics/topic=<prefix>.<ns>`.

    The first run publishes a snapshot of all documents. After that, each change log entry is published
    exactly once, even if it arrives late or is redelivered.
    """
    snapshot = cdc_route(
        cdc_snapshot(read_input(spark, store, DOCUMENT_SCHEMA)), prefix
    )
    append_batch(snapshot, topics, f"{prefix}-snapshot", folder_by="topic")
    checkpoint = _checkpoint(topics, prefix)
    seen = SeenMessages(spark, Endpoint.of(topics).parquet_at(checkpoint))

    def process_batch(batch: Batch) -> None:
        messages = first_copies(batch.rows, seen.note(batch.rows, batch.number))
        append_batch(messages, topics, batch.name, folder_by="topic")

    changes = cdc_log_events(
        filter_changes(read_stream(spark, log, CHANGE_SCHEMA, pace.limit))
    )
    incremental_load(cdc_route(changes, prefix), process_batch, checkpoint, pace)


def _events_writer(
    events: DataFrame, feed: str, topics: Place, prefix: str
) -> DataStreamWriter:
    def process_batch(batch: Batch) -> None:
        append_batch(batch.rows, topics, batch.name, folder_by="topic")

    return batch_writer(
        cdc_route(events, prefix),
        process_batch,
        _checkpoint(topics, f"{prefix}.{feed}"),
        cache=False,
    )


def _inserts_writer(
    spark: SparkSession,
    documents: Place,
    feed: str,
    topics: Place,
    prefix: str,
    pace: Pace,
) -> DataStreamWriter:
    return _events_writer(
        cdc_inserts(read_stream(spark, documents, DOCUMENT_SCHEMA, pace.limit)),
        feed,
        topics,
        prefix,
    )


def snapshot_then_follow_job(
    spark: SparkSession,
    store: Place,
    database: str,
    collection: str,
    topics: Place,
    prefix: str = DEFAULT_PREFIX,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish a change feed for a live collection: an initial snapshot, then every subsequent insert.

    The first run records the collection's offset. A single stream reads all documents and uses that offset to classify
    each as a snapshot row or an insert, so there are no gaps or overlaps. Ingestion can continue concurrently.
    A large snapshot is published in bounded batches and resumes after a restart like any other backlog.
    """
    source = Collection(spark, store, database, collection)
    snapshot_offset = Journal(
        spark, _checkpoint(topics, f"{prefix}.{source.namespace}/snapshot")
    ).first(source.position())
    events = cdc_snapshot_or_insert(
        source.follow(pace.limit), F.col("batch") <= snapshot_offset
    )
    pace.run(_events_writer(events, source.namespace, topics, prefix))


def follow_inserts_job(
    spark: SparkSession,
    documents: Place,
    feed: str,
    topics: Place,
    prefix: str = DEFAULT_PREFIX,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish a change message for every row of an insert-only document table.

    `feed` identifies the job's checkpoint, so that multiple tables can publish to the same topics.
    """
    pace.run(_inserts_writer(spark, documents, feed, topics, prefix, pace))


@contextmanager
def _build_pipeline_writers(
    requests: Place, output: Endpoint, target: Collection, prefix: str, pace: Pace
) -> Iterator[list]:
    """Yield the publish, ingest and CDC stream writers. Each stage reads the previous stage's output folder."""
    spark = target.spark
    topic = output / "inbound"
    documents = target.path("documents")
    for folder in (topic, documents):
        Folder(spark, folder).create()
    with numbered_run(spark, f"{output}/publish") as run_number:
        yield [
            publish_writer(
                spark, requests, topic, output / "publish", run_number, pace
            ),
            ingest_writer(topic, target, pace),
            _inserts_writer(
                spark, documents, target.namespace, output / "changes", prefix, pace
            ),
        ]


def request_to_change_feed_job(
    spark: SparkSession,
    requests: Place,
    output: Place,
    database: str,
    collection: str,
    prefix: str = DEFAULT_PREFIX,
    pace: Pace = AVAILABLE_NOW,
) -> Collection:
    """Publish requests, ingest the topic into a collection and publish that collection's inserts.

    The stages share only the folders under `output`, and each resumes independently after a restart. With a trigger
    interval they run concurrently, and if one fails the others are stopped.
    """
    output = Endpoint.of(output)
    target = Collection(spark, output / "store", database, collection)
    with _build_pipeline_writers(requests, output, target, prefix, pace) as writers:
        pace.run_chain(writers)
    return target


@contextmanager
def running_architecture(
    spark: SparkSession,
    requests: Place,
    output: Place,
    database: str,
    collection: str,
    pace: Pace,
) -> Iterator[StreamGroup]:
    """Run the stages of `request_to_change_feed_job` in the background and stop them on exit."""
    if pace.interval is None:
        raise ValueError("stages that keep running need a pace with an interval")
    output = Endpoint.of(output)
    target = Collection(spark, output / "store", database, collection)
    with _build_pipeline_writers(
        requests, output, target, DEFAULT_PREFIX, pace
    ) as writers, pace.started(*writers) as streams:
        yield streams
        streams.raise_failure()


def read_change_messages(spark: SparkSession, topics: Place) -> DataFrame:
    """Read messages from CDC topics and flatten their envelopes into columns."""
    envelope = F.from_json(
        "payload", "key STRING, op STRING, after STRING, ts_ms BIGINT"
    )
    return evaluate_once(
        with_payload(read_output(spark, topics, MESSAGE_SCHEMA)), envelope=envelope
    ).select(
        attribute("topic").alias("topic"),
        F.col("envelope.key").alias("doc_id"),
        attribute("changeSeq").cast("bigint").alias("change_seq"),
        "envelope.op",
        "envelope.ts_ms",
        "envelope.after",
        "payload",
    )
