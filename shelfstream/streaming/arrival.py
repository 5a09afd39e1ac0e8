"""Arrival-order backlog processing for streams with first-write-wins semantics.

A topic's file order does not reliably reflect message order, so all pending files are read as a single backlog. For a
caller-supplied stream, each micro-batch is a backlog. A backlog that exceeds the batch size limit is range-partitioned
by publish time and message id into chunks of similar byte size, each processed and checkpointed separately.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfstream.operators.groups import ROW_OVERHEAD_BYTES
from shelfstream.operators.messages import ARRIVAL_ORDER, message_size
from shelfstream.operators.ordered import sum_before, with_running_aggregates
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.readers import Source, read_input, read_subscription
from shelfstream.sources.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.scratch import working_folder
from shelfstream.sources.writers import write_once
from shelfstream.streaming.runner import Batch, Pace, Sink, batch_writer

# Batch numbers for the chunks of backlog N start at N times this value.
_BATCH_NUMBERS_PER_BACKLOG = 10**9


def _estimated_row_bytes() -> Column:
    return message_size() + ROW_OVERHEAD_BYTES


def _estimate_chunk_count(backlog: DataFrame, pace: Pace) -> int:
    """Estimate the number of chunks from file metadata, or from row sizes if there is no file metadata."""
    if "file_path" not in backlog.columns:
        return math.ceil(
            (backlog.select(F.sum(_estimated_row_bytes())).first()[0] or 0)
            / pace.max_bytes
        )
    split_bytes = (
        backlog.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    if (
        not pace.max_files
        and backlog.rdd.getNumPartitions() * split_bytes <= pace.max_bytes
    ):
        return 1
    num_files, total_bytes = (
        backlog.select("file_path", "file_size")
        .distinct()
        .select(F.count("*"), F.sum("file_size"))
        .first()
    )
    return math.ceil(
        num_files / pace.max_files
        if pace.max_files
        else (total_bytes or 0) / pace.max_bytes
    )


def _arrival_position(micros: Column, message_id: Column) -> Column:
    """Build a sort key for arrival order."""
    return F.struct(
        micros.cast("bigint").alias("micros"),
        message_id.cast("string").alias("message_id"),
    )


def _message_position() -> Column:
    return _arrival_position(F.unix_micros("publish_time"), F.col("message_id"))


def _get_chunk_boundaries(
    messages: DataFrame, num_chunks: int, table: Place
) -> list[Row]:
    """Return each chunk's lower bound. The bounds are saved so that a restart produces the same chunks."""
    if not Folder(messages.sparkSession, table).exists():
        sizes = messages.groupBy(ARRIVAL_ORDER).agg(
            F.sum(_estimated_row_bytes()).alias("weight")
        )
        cumulative = with_running_aggregates(
            sizes, [], ARRIVAL_ORDER, earlier=sum_before("weight")
        )
        chunk_id = F.floor(
            F.col("earlier") / cumulative.select(F.sum("weight")).scalar() * num_chunks
        )
        boundaries = (
            cumulative.withColumn("lot", chunk_id)
            .groupBy("lot")
            .agg(F.min(_message_position()).alias("start"))
        )
        write_once(boundaries.select("lot", "start.*"), table)
    return sorted(
        read_input(
            messages.sparkSession, table, "lot BIGINT, micros BIGINT, message_id STRING"
        ).collect()
    )


def _chunk_index(boundaries: Sequence[Row]) -> Column:
    """Build an expression that finds each message's chunk by binary search over the boundaries."""
    if len(boundaries) <= 1:
        return F.lit(boundaries[0].lot if boundaries else 0)
    left = boundaries[: len(boundaries) // 2]
    right = boundaries[len(boundaries) // 2 :]
    in_left_half = _message_position() < _arrival_position(
        F.lit(right[0].micros), F.lit(right[0].message_id)
    )
    return F.when(in_left_half, _chunk_index(left)).otherwise(_chunk_index(right))


def arrival_order_writer(
    spark: SparkSession, topic: Source, sink: Sink, checkpoint: Place, pace: Pace
) -> DataStreamWriter:
    """Build a stream writer that delivers each backlog of a topic to the sink as batches in arrival order."""
    checkpoint = Endpoint.of(checkpoint)

    def process_backlog(backlog: Batch) -> None:
        messages = backlog.rows.select(MESSAGE_COLUMNS)
        num_chunks = _estimate_chunk_count(backlog.rows, pace)
        base_number = backlog.number * _BATCH_NUMBERS_PER_BACKLOG
        progress_dir = f"{checkpoint}/backlogs/{backlog.number}"
        # A retry reuses the original decision on whether to split, even if the trigger policy has changed.
        unsplit_marker = Folder(spark, f"{progress_dir}/whole")
        boundaries_dir = Folder(spark, f"{progress_dir}/cuts")
        if unsplit_marker.exists() or (num_chunks <= 1 and not boundaries_dir.exists()):
            unsplit_marker.create()
            sink(Batch(messages, base_number, backlog.name))
            return
        chunk_col = _chunk_index(
            _get_chunk_boundaries(
                messages,
                max(num_chunks, 2),
                checkpoint.parquet_at(f"{progress_dir}/cuts"),
            )
        )
        with working_folder(spark) as temp_dir:
            messages.withColumn("lot", chunk_col).write.parquet(
                f"{temp_dir}/lots", partitionBy="lot"
            )
            completed = Folder(spark, progress_dir).partitions("done")
            for chunk_id in sorted(
                map(
                    int,
                    set(Folder(spark, f"{temp_dir}/lots").partitions("lot")).difference(
                        completed
                    ),
                )
            ):
                chunk_df = read_input(
                    messages.sparkSession,
                    f"{temp_dir}/lots/lot={chunk_id}",
                    MESSAGE_SCHEMA,
                )
                sink(
                    Batch(
                        chunk_df, base_number + chunk_id, f"{backlog.name}-{chunk_id}"
                    )
                )
                Folder(spark, f"{progress_dir}/done={chunk_id}").create()

    is_file_stream = (
        not isinstance(topic, DataFrame) and not Endpoint.of(topic).by_marker
    )
    metadata_columns = (
        ["_metadata.file_path", "_metadata.file_size"] if is_file_stream else []
    )
    stream = read_subscription(spark, topic).select(*MESSAGE_COLUMNS, *metadata_columns)
    return batch_writer(stream, process_backlog, checkpoint.path, cache=False)
