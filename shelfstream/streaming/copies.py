"""Streaming deduplication of redelivered messages, no matter how late they arrive.

Without a watermark, Spark's built-in streaming deduplication keeps every id in state indefinitely and shuffles all
duplicates of a message to one task. Here, each batch is deduplicated with an aggregation, which drops duplicates
before the shuffle, and ids from earlier batches are stored in a narrow table. Duplicates share a publish time, so that
table is partitioned by publish date and each batch reads only the matching partitions. Its small files are compacted
as it grows. The job's output is never rewritten, so downstream streams see each row once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfstream.operators.groups import broadcast_if_small
from shelfstream.operators.messages import ARRIVAL_ORDER, deduplicate_messages
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_stream
from shelfstream.sources.writers import append_batch
from shelfstream.streaming.runner import Batch, Pace, batch_writer, upsert_writer


class SeenMessages:
    """A stream's deduplication state. It is stored with the checkpoint because it is versioned by batch number."""

    def __init__(self, spark: SparkSession, checkpoint: Place):
        schema = "publish_time TIMESTAMP, message_id STRING"
        self._table = KeyedTable(
            spark, Endpoint.of(checkpoint) / "seen", schema, ARRIVAL_ORDER, by_day=True
        )

    def note(self, messages: DataFrame, batch_number: int) -> DataFrame:
        """Record a batch's messages and return the ids of those already seen in an earlier batch."""
        keys = messages.select(ARRIVAL_ORDER).distinct()
        self._table.upsert(keys, batch_number)
        seen_ids = self._table.read(before=batch_number, among=keys).select(
            "message_id"
        )
        return (
            seen_ids
            if self._table.latest_version(before=batch_number) < 0
            else broadcast_if_small(seen_ids)
        )


def first_copies(messages: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Deduplicate messages and drop those whose id is in `seen_ids`."""
    return (
        deduplicate_messages(messages)
        .join(seen_ids, "message_id", "left_anti")
        .select(messages.columns)
    )


def deduplicating_writer(stream: DataFrame, table: str) -> DataStreamWriter:
    """Build a stream writer that appends each message to a table exactly once."""
    checkpoint = f"{table}/_checkpoint"
    seen = SeenMessages(stream.sparkSession, checkpoint)

    def process_batch(batch: Batch) -> None:
        append_batch(
            first_copies(batch.rows, seen.note(batch.rows, batch.number)),
            table,
            batch.name,
        )

    return batch_writer(stream, process_batch, checkpoint)


def aggregate_deduplicated(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    pace: Pace,
) -> None:
    """Deduplicate a stream, aggregate it and upsert the results into a table."""
    deduplicated_path = f"{table.path}/counted"
    Folder(table.spark, deduplicated_path).create()
    deduplicated = read_stream(table.spark, deduplicated_path, stream.schema)
    pace.run_chain(
        [
            deduplicating_writer(stream, deduplicated_path),
            upsert_writer(aggregate(deduplicated), table),
        ]
    )
