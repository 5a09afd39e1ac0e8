"""Pack many small records into a few compressed rows for shuffling.

Spark's per-row overhead exceeds the 10 to 40 bytes of a posting or a word pair. Each task therefore sends all its
records for a shard as one row, and the receiving task unpacks them into a NumPy array.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from shelfstream.llm.arrays import run_offsets
from shelfstream.session import get_shuffle_partitions

PACKED_SCHEMA = "shard LONG, records BINARY"

# With at least this many records, a separate entropy coding table per byte position is worth its overhead.
_MIN_RECORDS_FOR_SEPARATE_BLOCKS = 256


def make_records(dtype: np.dtype, **columns: np.ndarray | int | float) -> np.ndarray:
    """Build a structured array. The first column determines its length, and omitted fields default to 0."""
    records = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Grouping bytes by position makes small numbers compress well."""
    record_bytes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.dtype.itemsize)
    )
    byte_planes = np.ascontiguousarray(record_bytes.T)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    blocks = (
        byte_planes
        if len(records) >= _MIN_RECORDS_FOR_SEPARATE_BLOCKS
        else [byte_planes.ravel()]
    )
    compressed = [
        compressor.compress(block) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in blocks
    ]
    return b"".join([*compressed, compressor.flush()])


def unpack(blobs: Iterable[pa.Scalar], dtype: np.dtype | type) -> np.ndarray:
    """Decompress packed blobs and concatenate their records in order."""
    record_size = np.dtype(dtype).itemsize
    byte_planes = [
        np.frombuffer(zstandard.decompress(blob.as_buffer()), np.uint8).reshape(
            record_size, -1
        )
        for blob in blobs
    ]
    record_bytes = np.empty(
        (sum(part.shape[1] for part in byte_planes), record_size), np.uint8
    )
    if byte_planes:
        np.concatenate([part.T for part in byte_planes], out=record_bytes)
    return record_bytes.view(dtype).ravel()


def partition_records(
    records: np.ndarray, shard_ids: np.ndarray, sort_keys: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per shard, stably sorted by the optional small-integer `sort_keys`."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.lexsort([shard_ids] if sort_keys is None else [sort_keys, shard_ids])
    records, shard_ids = records.take(order), shard_ids[order]
    offsets = run_offsets(shard_ids)
    blobs = [pack(records[start:end]) for start, end in zip(offsets, offsets[1:])]
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int64),
            "records": pa.array(blobs, pa.binary()),
        }
    )


def shard_count(spark: SparkSession, num_records: int, records_per_shard: int) -> int:
    """Return a shard count high enough to limit shard size and use all shuffle partitions."""
    return max(
        math.ceil(num_records / records_per_shard), get_shuffle_partitions(spark)
    )


def group_by_shard(df: DataFrame, num_shards: int, *keys: str) -> GroupedData:
    """Group by shard, with one shard per partition. Packed rows are small, so Spark would otherwise coalesce partitions."""
    sharded = df.withColumn("shard", df["shard"].cast("int"))
    return sharded.repartitionById(num_shards, "shard").groupBy("shard", *keys)
