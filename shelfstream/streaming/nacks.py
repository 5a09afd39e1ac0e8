"""Retry queue and backoff schedule for a subscription's unacknowledged messages."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.journals import Journal
from shelfstream.sources.markers import resolve
from shelfstream.sources.readers import as_struct, read_folders
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.writers import write_once

# `delivery` is null for rows that failed validation. Otherwise it names the batch the row was dispatched in, and
# `errors` maps each consumer that has yet to receive it to its error. Rows with a null `due_at` are due immediately.
NACKED_MESSAGE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, subscription_name STRING, attempt BIGINT, delivery STRING, errors MAP<STRING, STRING>, "
    "due_at TIMESTAMP"
)


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff: the delay starts at `first` and doubles with each further attempt, capped at `longest`."""

    first: timedelta
    longest: timedelta = timedelta(days=1)

    def due_at(self, now: datetime, attempt: Column) -> Column:
        seconds = F.least(
            self.first.total_seconds() * F.pow(2, attempt - 1),
            F.lit(self.longest.total_seconds()),
        )
        return F.timestamp_millis(
            F.unix_millis(F.lit(now)) + F.round(seconds * 1000).cast("bigint")
        )


class Retry(NamedTuple):
    """A retry's number, the last committed batch at its start (`reach`), and its due and deferred partitions."""

    number: int
    reach: int
    due: list[str]
    later: list[str]


@dataclass(frozen=True)
class RetryQueue:
    """A subscription's pending messages, partitioned by the batch or retry that wrote them and by due time.

    The stream writes to `nacked/batch=N/due=T`. A retry first journals the partitions it will process, and finishes
    by writing the rows that failed again to `waiting/version=N/due=T`. Partitions that are not yet due are neither
    read nor rewritten.
    """

    spark: SparkSession
    output: Place
    subscription: str

    @property
    def folder(self) -> Endpoint:
        return Endpoint.of(self.output) / self.subscription

    @property
    def _retries(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_retries")

    def last_retry(self) -> int:
        """Return the number of the last completed retry."""
        return Folder(self.spark, self.folder / "waiting").last_number("version")

    def last_batch(self) -> int:
        """Return the number of the last micro-batch committed to the queue."""
        return Folder(self.spark, self.folder / "nacked").last_number("batch")

    def _lots(self, last_retry: int, last_batch: int) -> list[str]:
        previous = (
            Retry(*self._retries.read(last_retry))
            if last_retry
            else Retry(0, 0, [], [])
        )
        batch_dirs = [
            f"nacked/batch={number}"
            for number in range(previous.reach + 1, last_batch + 1)
        ]
        return previous.later + [
            f"{parent_dir}/due={due}"
            for parent_dir in [f"waiting/version={last_retry}", *batch_dirs]
            for due in Folder(
                self.spark, resolve(self.spark, self.folder / parent_dir)
            ).partitions("due")
        ]

    def read(self, partitions: list[str]) -> DataFrame:
        return read_folders(self.spark, self.folder, partitions, NACKED_MESSAGE_SCHEMA)

    def waiting(self) -> DataFrame:
        """Return the messages not yet delivered to every consumer, each with its latest `attempt`."""
        return self.read(self._lots(self.last_retry(), self.last_batch()))

    def begin_retry(self, now: datetime) -> Retry:
        """Journal the partitions for the next retry, or reuse the entry left by an interrupted run."""
        retry = Retry(self.last_retry() + 1, self.last_batch(), [], [])
        if self._retries.last_number() < retry.number:
            for partition in self._lots(retry.number - 1, retry.reach):
                is_due = int(partition.rpartition("=")[2]) <= now.timestamp() * 1000
                (retry.due if is_due else retry.later).append(partition)
            self._retries.write(retry.number, retry)
        return Retry(*self._retries.read(retry.number))

    def _write(self, df: DataFrame, folder: str) -> None:
        with_due = df.select(
            *as_struct(NACKED_MESSAGE_SCHEMA).names,
            F.zeroifnull(F.unix_millis("due_at")).alias("due"),
        )
        write_once(with_due, self.folder / folder, ["due"])

    def settle_batch(self, batch_number: int, unacknowledged: DataFrame) -> None:
        self._write(unacknowledged, f"nacked/batch={batch_number}")

    def end_retry(self, retry: Retry, unacknowledged: DataFrame) -> None:
        self._write(unacknowledged, f"waiting/version={retry.number}")
