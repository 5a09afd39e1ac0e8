"""Fan-out delivery of batches to multiple consumers, any of which may fail."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.writers import append_batch
from shelfstream.streaming.runner import Batch, Sink

log = logging.getLogger(__name__)

# A folder to append to, or a callable that processes a batch and raises on failure. Redelivered rows keep the same
# batch name, so a callable can use the name as an idempotency key.
Consumer = Place | Sink
Consumers = Sequence[Consumer] | Mapping[str, Consumer]

# Error messages stored with failed rows are truncated to this length. The full error is logged.
MAX_ERROR_LENGTH = 500


def folder_consumer(destination: Place) -> Sink:
    """Return a consumer that idempotently appends each batch to a folder."""

    def process_batch(batch: Batch) -> None:
        try:
            append_batch(batch.rows, destination, batch.name)
        except Exception:
            # Storage may report a failure even though the rename succeeded.
            if not Folder(
                batch.rows.sparkSession,
                Endpoint.of(destination) / f"batch={batch.name}",
            ).exists():
                raise

    return process_batch


def resolve_consumers(spark: SparkSession, consumers: Consumers) -> dict[str, Sink]:
    """Return sinks keyed by names stable across runs. In a list, folders are named by path, callables by position."""
    if not isinstance(consumers, Mapping):
        consumers = {
            (
                f"consumer {index}"
                if callable(consumer)
                else Folder(spark, consumer).qualified()
            ): consumer
            for index, consumer in enumerate(consumers, 1)
        }
    return {
        name: consumer if callable(consumer) else folder_consumer(consumer)
        for name, consumer in consumers.items()
    }


def dispatch_batch(batch: Batch, consumers: Mapping[str, Sink]) -> dict[str, str]:
    """Deliver a batch to all consumers concurrently, one thread each, and return any errors by consumer name."""
    spark, errors = batch.rows.sparkSession, {}
    with ThreadPoolExecutor(max(len(consumers), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(sink), batch)
            for name, sink in consumers.items()
        }
    for name, future in futures.items():
        try:
            future.result()
        except Exception as error:
            log.warning("%s did not take batch %s", name, batch.name, exc_info=error)
            errors[name] = f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
    return errors
