"""Marker-based commit protocol for storage without atomic folder renames.

Data files stay in the hidden folder of their write attempt. Instead of renaming that folder, a commit writes a small
marker file at the target path that points to it. Readers find data through the markers, so batches become visible
atomically and output from failed attempts is never read. The storage only needs atomic single-file writes.
"""

import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.endpoints import RENAME, Endpoint, Place
from shelfstream.sources.folders import Folder, write_atomic

# Pickle the file readers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Both fields refer to the same folder: `folder` is for Spark and `uri` is for PyArrow.
_MARKER_SCHEMA = "folder STRING, uri STRING"
_MARKER_OPTIONS = {"recursiveFileLookup": True, "mode": "FAILFAST"}

_ARROW_BATCH_SIZE = 2_048


def new_attempt_folder(parent: str) -> str:
    """Return a unique hidden path for a write attempt. Spark infers an `_attempt` column, which no table uses."""
    return f"{parent}/_data/_attempt={uuid.uuid4()}"


def write_commit_marker(
    spark: SparkSession, data_location: Place, target: Endpoint
) -> None:
    """Commit a fully written folder by creating a marker at `target`, unless one already exists."""
    if not Folder(spark, target).exists():
        folder = Folder(spark, data_location)
        write_atomic(
            spark,
            target.path,
            json.dumps({"folder": folder.qualified(), "uri": folder.uri()}),
        )


def resolve(spark: SparkSession, endpoint: Endpoint) -> Endpoint:
    """Resolve a committed folder or its subfolder to its physical location. Return other endpoints unchanged."""
    if endpoint.by_marker:
        parent, slash, name = endpoint.path.rpartition("/")
        for marker, suffix in (
            (Folder(spark, parent or "."), slash + name),
            (Folder(spark, endpoint), ""),
        ):
            if marker.is_file():
                return replace(
                    endpoint,
                    path=json.loads(marker.read_text())["folder"] + suffix,
                    commit=RENAME,
                )
    return endpoint


def read_committed(
    spark: SparkSession, table: Endpoint, schema: StructType
) -> DataFrame | None:
    """Read all committed batches under a folder, or return None if there are none.

    Collects one path per batch to the driver for Spark's file index. Partition columns remain available for pruning.
    """
    markers_df = spark.read.load(table.path, "json", _MARKER_SCHEMA, **_MARKER_OPTIONS)
    folders = sorted(row.folder for row in markers_df.select("folder").collect())
    scans = [
        spark.read.load(
            list(attempts), table.format, schema, basePath=base, **table.read_options
        ).select(schema.names)
        for base, attempts in groupby(
            folders, lambda folder: folder.rpartition("/_attempt=")[0]
        )
    ]
    return reduce(DataFrame.union, scans) if scans else None


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow file system and path."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + colon + rest)


def _list_files(markers: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for marker in (row for batch in markers for row in batch.to_pylist()):
        fs, folder = resolve_uri(marker["uri"])
        entries = fs.get_file_info(FileSelector(folder, recursive=True))
        if files := [
            entry.path
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(("_", "."))
        ]:
            yield pa.RecordBatch.from_pylist(
                [{**marker, "file": file} for file in files]
            )


def _read_files(
    files: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in files for row in batch.to_pylist()):
        fs, _ = resolve_uri(file["uri"])
        with pq.ParquetFile(
            file["file"], filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as parquet_file:
            available_cols = [
                name for name in schema.names if name in parquet_file.schema_arrow.names
            ]
            for data_batch in parquet_file.iter_batches(
                _ARROW_BATCH_SIZE, columns=available_cols, use_threads=False
            ):
                columns = {
                    name: (
                        data_batch[name].cast(dtype)
                        if name in available_cols
                        else pa.nulls(len(data_batch), dtype)
                    )
                    for name, dtype in zip(schema.names, schema.types)
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "file_path": pa.repeat(file["file_path"], len(data_batch)),
                    }
                )


def read_committed_stream(
    spark: SparkSession,
    table: Endpoint,
    schema: StructType,
    options: Mapping[str, object],
) -> DataFrame:
    """Stream existing and newly committed rows, each with the `file_path` of its marker.

    Spark's file source streams the markers using `options`, so a micro-batch contains only complete batches. The
    referenced data files are distributed across tasks and read with PyArrow.
    """
    if table.format != "parquet":
        raise ValueError(
            f"of the tables that commit by marker only Parquet ones can be followed, not {table.format}"
        )
    markers_df = spark.readStream.load(
        table.path, "json", _MARKER_SCHEMA, **{**options, **_MARKER_OPTIONS}
    )
    files_df = markers_df.select("uri", "_metadata.file_path").mapInArrow(
        _list_files, "uri STRING, file_path STRING, file STRING"
    )
    arrow_schema = to_arrow_schema(schema)
    output_schema = StructType([*schema, StructField("file_path", StringType())])
    repartitioned_df = files_df.repartition(get_shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(
        lambda batches: _read_files(batches, arrow_schema), output_schema
    )
