"""Parquet tables that support streaming upserts by key."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.groups import last_by, null_safe_filter_join
from shelfstream.sources.endpoints import Endpoint
from shelfstream.sources.folders import Folder
from shelfstream.sources.journals import Journal
from shelfstream.sources.markers import resolve
from shelfstream.sources.readers import as_struct, empty_dataframe
from shelfstream.sources.scratch import materialize
from shelfstream.sources.writers import write_once

# Approximate maximum size of a compacted bucket. A key lookup reads one bucket per segment.
BUCKET_BYTES = 64 << 20
# Number of similarly sized segments that triggers compaction.
MERGE_WIDTH = 8


class _VersionRange(NamedTuple):
    """A segment with the latest row per key for versions `first` to `last`. `buckets` is 0 if uncompacted."""

    first: int
    last: int
    buckets: int = 0
    size: int = 0

    @property
    def folder(self) -> str:
        compacted_path = f"merged/span={self.first}-{self.last}-{self.buckets}"
        return compacted_path if self.buckets else f"upserts/version={self.last}"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where each micro-batch reads and writes only data relevant to its keys.

    Upserts are stored as segments and merged by size-tiered compaction, so each row is rewritten a logarithmic
    number of times. A journal records the few segments that make up each version, and only those are ever listed.
    Versions are micro-batch numbers, so a retried batch reads the same rows and its writes are idempotent.

    Rows are sorted and hash-bucketed by `looked_up_by`, which defaults to `keys`. With `by_day`, they are instead
    partitioned by the date of the first lookup column, which must be a timestamp.
    """

    spark: SparkSession
    path: str | Endpoint
    schema: str
    keys: Sequence[str]
    looked_up_by: Sequence[str] | None = None
    by_day: bool = False
    # Segments are immutable, so their files are listed only once in a stream's lifetime.
    _scans: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def start_from(self, rows: DataFrame) -> None:
        """Bootstrap the table with its initial rows before the first batch. Later calls are no-ops."""
        self.upsert(rows, 0)

    def has_version(self, version: int) -> bool:
        return Folder(
            self.spark, f"{self.path}/{_VersionRange(version, version).folder}"
        ).exists()

    def latest_version(self, before: int | None = None) -> int:
        """Return the latest version (earlier than `before`, if given), or -1 if there is none."""
        return max((segment.last for segment in self._spans(before)), default=-1)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `among` holds the `looked_up_by` values to filter on. Only the matching partitions are read.
        """
        segments = self._spans(before)
        for folder in self._scans.keys() - {segment.folder for segment in segments}:
            del self._scans[folder]
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        df = self._overlay(segments) if among is None else self._newest(segments, among)
        return df.filter(~F.col("is_deleted")).select(as_struct(self.schema).names)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert one row per key. A true value in the optional `is_deleted` column deletes the key."""
        entry = self._journal.last_number()
        segments = self._spans_of(entry)
        if segments and segments[0].last >= version:
            return
        is_deleted = (
            F.col("is_deleted") if "is_deleted" in rows.columns else F.lit(False)
        )
        upserts_df = rows.select(
            *as_struct(self.schema).names, is_deleted.alias("is_deleted")
        )
        self._journal.write(
            entry + 1,
            self._merged_if_due(
                [self._write(upserts_df, _VersionRange(version, version)), *segments]
            ),
        )

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_spans")

    @property
    def _lookup(self) -> Sequence[str]:
        return self.looked_up_by or self.keys

    def _spans_of(self, entry: int) -> list[_VersionRange]:
        return (
            [_VersionRange(*segment) for segment in self._journal.read(entry)]
            if entry
            else []
        )

    def _spans(self, before: int | None) -> list[_VersionRange]:
        """Return the segments of the latest version (earlier than `before`, if given), newest first."""
        last_entry = self._journal.last_number()
        # Fast path: a batch needs the latest version, or the previous one if it has already written its own.
        for entry in (last_entry, last_entry - 1):
            segments = self._spans_of(entry)
            if before is None or not segments or segments[0].last < before:
                return segments
        return self._spans_of(
            bisect_left(
                range(1, last_entry),
                before,
                key=lambda entry: self._spans_of(entry)[0].last,
            )
        )

    def _partitioning(self, segment: _VersionRange) -> dict[str, Column]:
        """Return a segment's partition column name and expression, or an empty dict if unpartitioned."""
        fields = as_struct(self.schema)
        key_cols = [F.col(key).cast(fields[key].dataType) for key in self._lookup]
        if self.by_day:
            return {
                "day": F.to_date(F.coalesce(key_cols[0], F.timestamp_seconds(F.lit(0))))
            }
        return (
            {"bucket": F.pmod(F.xxhash64(*key_cols), F.lit(segment.buckets))}
            if segment.buckets > 1
            else {}
        )

    def _write(self, rows: DataFrame, segment: _VersionRange) -> _VersionRange:
        path = Endpoint.of(self.path) / segment.folder
        partitioning = self._partitioning(segment)
        if partitioning or segment.buckets:
            rows = rows.withColumns(partitioning).hint("rebalance", *partitioning)
            rows = rows.sortWithinPartitions(*partitioning, *self._lookup)
        write_once(rows, path, list(partitioning) or None)
        return segment._replace(
            size=Folder(self.spark, resolve(self.spark, path)).size()
        )

    def _touched(
        self, segments: list[_VersionRange], among: DataFrame
    ) -> DataFrame | None:
        """Return the key count and range of `among` per finest-grained partition, or None if unpartitioned.

        The result is materialized because Spark does not prune partitions when the other join side reads a cache.
        """
        partitioning = self._partitioning(
            max(segments, key=lambda segment: segment.buckets)
        )
        aggs = [
            F.count("*").alias("hits"),
            F.min(self._lookup[0]).alias("low"),
            F.max(self._lookup[0]).alias("high"),
        ]
        return (
            materialize(
                among.withColumns(partitioning).groupBy(*partitioning).agg(*aggs)
            )
            if partitioning
            else None
        )

    def _rows_of(
        self, segment: _VersionRange, key_stats_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a segment, pruning partitions and row groups with `key_stats_df` if given."""
        if segment.folder not in self._scans:
            schema = f"{self.schema}, is_deleted BOOLEAN, {'day DATE' if self.by_day else 'bucket BIGINT'}"
            endpoint = resolve(self.spark, Endpoint.of(self.path) / segment.folder)
            self._scans[segment.folder] = self.spark.read.schema(schema).parquet(
                endpoint.path
            )
        df = self._scans[segment.folder]
        if key_stats_df is not None and (self.by_day or segment.buckets > 1):
            # Bucket counts are powers of two, so a modulo maps a finer bucket to this segment's bucket.
            partition_col = (
                F.col("day")
                if self.by_day
                else (F.col("bucket") % segment.buckets).alias("bucket")
            )
            # Dynamic partition pruning needs a join side that is both filtered and broadcast.
            partitions_df = key_stats_df.filter(F.col("hits") > 0).select(partition_col)
            df = df.join(F.broadcast(partitions_df), partitions_df.columns, "left_semi")
            if segment.size > BUCKET_BYTES:
                key = F.col(self._lookup[0])
                bounds = (F.min("low"), F.max("high"))
                df = df.filter(
                    key.isNull()
                    | key.between(
                        *[key_stats_df.select(bound).scalar() for bound in bounds]
                    )
                )
        return df.select(*as_struct(self.schema).names, "is_deleted")

    def _newest(
        self, segments: list[_VersionRange], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        key_stats_df = None if among is None else self._touched(segments, among)
        dfs = [
            self._rows_of(segment, key_stats_df).withColumn(
                "version", F.lit(segment.last)
            )
            for segment in segments
        ]
        df = reduce(DataFrame.union, dfs)
        df = (
            df
            if among is None
            else null_safe_filter_join(df, among, among.columns, "left_semi")
        )
        return (last_by(df, self.keys, ["version"]) if len(segments) > 1 else df).drop(
            "version"
        )

    def _overlay(self, segments: list[_VersionRange]) -> DataFrame:
        """Return every key's latest row, including tombstones, without aggregating the oldest (largest) segment."""
        *newer, oldest = segments
        if not newer:
            return self._rows_of(oldest)
        upserts_df = self._newest(newer)
        return null_safe_filter_join(
            self._rows_of(oldest), upserts_df, self.keys, "left_anti"
        ).unionByName(upserts_df)

    def _merged_if_due(self, segments: list[_VersionRange]) -> list[_VersionRange]:
        """Compact the newest similarly sized segments if there are enough or one is too large to stay unbucketed."""
        candidates = []
        total_bytes = 0
        should_compact = False
        for segment in segments:
            if candidates and segment.size > 2 * total_bytes:
                break
            candidates.append(segment)
            total_bytes += segment.size
            should_compact |= len(candidates) >= MERGE_WIDTH or (
                segment.size > 2 * BUCKET_BYTES and not (segment.buckets or self.by_day)
            )
        if not should_compact:
            return segments
        compacted = _VersionRange(
            candidates[-1].first,
            candidates[0].last,
            1 << (total_bytes // BUCKET_BYTES).bit_length(),
        )
        df = self._overlay(candidates).filter(
            ~F.col("is_deleted") | F.lit(candidates != segments)
        )
        return [self._write(df, compacted), *segments[len(candidates) :]]
