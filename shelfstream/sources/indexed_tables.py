"""Append-only tables with indexes that support lookups without a full table scan."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfstream.sources import keyed_tables
from shelfstream.sources.endpoints import Endpoint
from shelfstream.sources.folders import Folder
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.markers import resolve
from shelfstream.sources.readers import (
    RateLimit,
    as_struct,
    read_folders,
    read_output,
    read_stream_with_paths,
)
from shelfstream.sources.writers import write_once


@dataclass(frozen=True)
class IndexedTable:
    """A single-writer table with batches numbered from 1 and a narrow index per set of lookup columns.

    Indexes are updated lazily, when a lookup finds them too far behind, so a failure cannot leave them inconsistent.
    Until then, the few unindexed batches are scanned directly. With `eager`, every lookup brings its index up to date.
    """

    spark: SparkSession
    endpoint: Endpoint
    schema: str
    eager: bool = False
    _indexes: dict[str, KeyedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if the table has never been written."""
        return Folder(self.spark, self.endpoint).last_number("batch")

    def read(self) -> DataFrame:
        return read_output(self.spark, self.endpoint, self.schema)

    def follow(self, rate_limit: RateLimit) -> DataFrame:
        """Stream all existing and new rows, each with its `batch` number."""
        Folder(self.spark, self.endpoint).create()
        df = read_stream_with_paths(self.spark, self.endpoint, self.schema, rate_limit)
        batch_number = F.regexp_extract("file_path", r".*/batch=(\d+)(?:/|$)", 1).cast(
            "bigint"
        )
        return df.withColumn("batch", batch_number).drop("file_path")

    def append(
        self,
        df: DataFrame,
        batch_number: int | None = None,
        partition_by: list[str] | None = None,
    ) -> None:
        """Append a batch. The write is idempotent when `batch_number` is given."""
        write_once(
            df,
            self.endpoint / f"batch={batch_number or self.last_batch() + 1}",
            partition_by,
        )

    def _index(self, columns: list[str]) -> KeyedTable:
        """Return the index on `columns`, partitioned by date if the first column is a timestamp."""
        path = f"{self.endpoint}_by_{'_'.join(columns)}"
        fields = as_struct(self.schema)
        schema = ", ".join(
            f"{name} {fields[name].dataType.simpleString()}" for name in columns
        )
        by_day = fields[columns[0]].dataType == TimestampType()
        index = KeyedTable(
            self.spark, self.endpoint.parquet_at(path), schema, columns, by_day=by_day
        )
        return self._indexes.setdefault(path, index)

    def values(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys in `keys_df` that exist in the table. The result may also include other existing keys."""
        index = self._index(keys_df.columns)
        merge_width = keyed_tables.MERGE_WIDTH
        unindexed_batches = range(
            max(index.latest_version(), 0) + 1, self.last_batch() + 1
        )
        folders = [f"batch={batch_number}" for batch_number in unindexed_batches]
        unindexed_df = read_folders(
            self.spark, self.endpoint, folders, index.schema
        ).dropna()
        sizes = (
            Folder(self.spark, resolve(self.spark, self.endpoint / folder)).size()
            for folder in folders
        )
        if (
            len(unindexed_batches) < (1 if self.eager else merge_width)
            and sum(sizes) < merge_width * keyed_tables.BUCKET_BYTES
        ):
            return index.read(among=keys_df.distinct()).union(unindexed_df)
        index.upsert(unindexed_df.distinct(), unindexed_batches[-1])
        return index.read(among=keys_df.distinct())
