"""Jobs that ingest a topic into a collection, a raw table or the warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from shelfstream.layout import FIELDS, TIMESTAMP, SCALAR_FIELDS, STRING, record
from shelfstream.operators.events import with_event_fields
from shelfstream.operators.messages import keep_content_where, normalize_lenient_json
from shelfstream.sources.collections import Collection
from shelfstream.sources.endpoints import Place
from shelfstream.sources.readers import (
    Source,
    read_input,
    read_output,
    read_subscription,
)
from shelfstream.sources.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.writers import append_batch, numbered_run
from shelfstream.streaming.arrival import arrival_order_writer
from shelfstream.streaming.copies import SeenMessages, first_copies
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load

RAW_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, run_number INT"
WAREHOUSE_EVENT_SCHEMA = record(
    message_id=STRING,
    event_day=DateType(),
    publish_time=TIMESTAMP,
    **{name: FIELDS[name].data_type for name in SCALAR_FIELDS},
)


def _prepare_messages(
    messages: DataFrame, since: datetime | None, lenient: bool
) -> DataFrame:
    messages = (
        messages
        if since is None
        else messages.filter(F.col("publish_time") >= F.lit(since))
    )
    return normalize_lenient_json(messages) if lenient else messages


def ingest_writer(
    topic: Source,
    target: Collection,
    pace: Pace,
    since: datetime | None = None,
    lenient: bool = False,
) -> DataStreamWriter:
    """Build the stream writer for `ingest_job`."""

    def process_batch(batch: Batch) -> None:
        target.insert_documents(_prepare_messages(batch.rows, since, lenient))

    return arrival_order_writer(
        target.spark, topic, process_batch, target.path("_checkpoint"), pace
    )


def ingest_job(
    spark: SparkSession,
    topic: Source,
    store: Place,
    database: str,
    collection: str,
    streaming: bool = True,
    initial_copy: Source | None = None,
    since: datetime | None = None,
    lenient: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> Collection:
    """Load a topic into a schemaless, insert-only collection, in streaming or batch mode.

    Malformed messages and duplicate ids are quarantined. `initial_copy` is a document table used to seed the
    collection, and `since` excludes messages published before it. With `lenient`, objects in the store's
    shell syntax are also accepted and stored as strict JSON.

    `topic` may be a caller-supplied stream. Id conflicts are then resolved batch by batch, in arrival order within each.
    """
    target = Collection(spark, store, database, collection)
    if initial_copy is not None:
        target.start_from(read_input(spark, initial_copy, DOCUMENT_SCHEMA))
    if streaming:
        pace.run(ingest_writer(topic, target, pace, since, lenient))
    else:
        target.insert_documents(
            _prepare_messages(read_input(spark, topic, MESSAGE_SCHEMA), since, lenient)
        )
    return target


def raw_load_job(
    spark: SparkSession,
    topic: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    on_written: Callable[[Batch], None] | None = None,
) -> None:
    """Append rows not committed by earlier runs to `output/messages`, tagged with the run number.

    `on_written` is called for each batch once its rows are visible. If it fails, the batch stays
    uncommitted, and the next run retries the callback without writing the rows again.
    """
    with numbered_run(spark, output) as run_number:

        def process_batch(batch: Batch) -> None:
            append_batch(
                batch.rows.withColumn("run_number", F.lit(run_number)),
                f"{output}/messages",
                batch.name,
            )
            if on_written is not None:
                on_written(batch)

        messages = read_subscription(spark, topic, pace.limit)
        incremental_load(
            messages, process_batch, f"{output}/_checkpoint", pace, cache=False
        )


def read_raw_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages loaded by `raw_load_job`."""
    return read_output(spark, f"{output}/messages", RAW_MESSAGE_SCHEMA)


def warehouse_events_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Load deduplicated events into `output/events`, a flat, typed table partitioned by `event_day`.

    Late events are appended to their own partition. Messages that are not JSON objects go to `output/quarantine`.
    """
    table = f"{output}/events"
    quarantine = f"{output}/quarantine"
    checkpoint = f"{output}/_checkpoint"
    seen = SeenMessages(spark, checkpoint)
    parsed = with_event_fields(
        read_subscription(spark, topic, pace.limit), "event_time", *SCALAR_FIELDS
    )
    pruned = keep_content_where(parsed, ~F.col("is_object"))

    def process_batch(batch: Batch) -> None:
        seen_ids = seen.note(batch.rows, batch.number)
        valid = batch.rows.filter("is_object").withColumn(
            "event_day", F.to_date("event_time")
        )
        events = first_copies(valid.select(WAREHOUSE_EVENT_SCHEMA.names), seen_ids)
        append_batch(
            events.repartitionByRange("event_day", "message_id"),
            table,
            batch.name,
            folder_by="event_day",
        )
        malformed = batch.rows.filter(~F.col("is_object")).select(MESSAGE_COLUMNS)
        append_batch(first_copies(malformed, seen_ids), quarantine, batch.name)

    incremental_load(pruned, process_batch, checkpoint, pace)


def read_warehouse_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events loaded by `warehouse_events_job`. Filtering on `event_day` enables partition pruning."""
    return read_output(spark, f"{output}/events", WAREHOUSE_EVENT_SCHEMA)
