"""Utilities for running streaming queries in micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import RateLimit
from shelfstream.sources.scratch import cached

MAX_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class StreamGroup:
    """A group of running streaming queries. Every method raises if any query has failed."""

    queries: list[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries have terminated."""
        active = self.queries
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]

    def catch_up(self) -> None:
        """Block until each query in turn has processed all available input, leaving the queries running."""
        for query in self.queries:
            # Call twice: the first call may be satisfied by a source poll that started before it.
            query.processAllAvailable()
            query.processAllAvailable()

    def raise_failure(self) -> None:
        for error in filter(None, (query.exception() for query in self.queries)):
            raise error


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    Without an `interval`, such as "1 minute", the job processes the available input and stops. A backlog is split
    into micro-batches capped at `max_files` if set, or `max_bytes` otherwise, so a failure replays only one batch.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = MAX_BATCH_BYTES

    @property
    def limit(self) -> RateLimit:
        return (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )

    @contextmanager
    def started(self, *writers: DataStreamWriter) -> Iterator[StreamGroup]:
        """Start the queries concurrently and stop them all when the context exits."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with ExitStack() as cleanup:
            streams = StreamGroup([])
            for writer in writers:
                streams.queries.append(writer.trigger(**trigger).start())
                cleanup.callback(streams.queries[-1].stop)
            yield streams

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. If one fails, the others are stopped."""
        with self.started(*writers) as streams:
            streams.wait()

    def run_chain(self, writers: Sequence[DataStreamWriter]) -> None:
        """Run a chain of queries in which each reads the output of the previous one."""
        for stage in [writers] if self.interval else [[writer] for writer in writers]:
            self.run(*stage)


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class _DeferredTriggerPolicy(Pace):
    """A trigger policy that collects a job's stream writers instead of running them."""

    writers: list[DataStreamWriter] = field(default_factory=list)

    def run(self, *writers: DataStreamWriter) -> None:
        self.writers.extend(writers)


@contextmanager
def running(pace: Pace, *jobs: Callable[..., object]) -> Iterator[StreamGroup]:
    """Run the jobs' queries concurrently in the background and stop them when the context exits.

    Each job must be callable with `pace` as its only argument.
    """
    deferred_policy = _DeferredTriggerPolicy(**asdict(pace))
    for job in jobs:
        job(pace=deferred_policy)
    with pace.started(*deferred_policy.writers) as streams:
        yield streams
        streams.raise_failure()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure it is replayed with the same rows, number and name.

    `number` is positive and increasing. `name` is also unique across streams, so several can share an output.
    """

    rows: DataFrame
    number: int
    name: str


Sink = Callable[[Batch], None]


def batch_writer(
    stream: DataFrame, sink: Sink, checkpoint: str, cache: bool = True
) -> DataStreamWriter:
    """Build a stream writer that passes each micro-batch to `sink`. Disable `cache` when rereading is cheaper.

    A batch is committed only after the sink returns and may be replayed, so the sink must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df) if cache else nullcontext():
            sink(Batch(batch_df, batch_id + 1, f"{query_id}-{batch_id + 1}"))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def incremental_load(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    cache: bool = True,
) -> None:
    """Run the stream into `sink`, resuming from the checkpoint's last committed batch."""
    pace.run(batch_writer(stream, sink, checkpoint, cache))


def upsert_writer(aggregate: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a stream writer that upserts each batch's updated aggregate rows into `table`."""

    def upsert_batch(batch: Batch) -> None:
        if table.has_version(batch.number):
            # A replayed batch skips the write, but its rows must still be computed to advance the aggregation state.
            batch.rows.write.format("noop").mode("append").save()
        table.upsert(batch.rows, batch.number)

    return batch_writer(
        aggregate, upsert_batch, f"{table.path}/_checkpoint", cache=False
    ).outputMode("update")
