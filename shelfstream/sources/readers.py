"""Batch and streaming reads. Schemas are always declared, never inferred."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.session import configure
from shelfstream.sources import schemas
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.markers import read_committed_stream, read_committed, resolve

# A file location, or a caller-supplied DataFrame from any Spark source with the declared columns.
Source = Place | DataFrame

RateLimit = Mapping[str, int]
NO_RATE_LIMIT: RateLimit = {}

# Marker size does not reflect batch size, so byte-based rate limits fall back to this many markers per micro-batch.
MARKERS_PER_BATCH = 64

# Raise `maxFileAge` because by default Spark ignores files over a week older than the newest it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`. It may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def _cast_to_schema(
    df: DataFrame, schema: StructType | str, streaming: bool
) -> DataFrame:
    fields = as_struct(schema)
    if df.isStreaming != streaming:
        raise ValueError(
            f"this input must be a {'streaming' if streaming else 'batch'} DataFrame"
        )
    if missing := [name for name in fields.names if name not in df.columns]:
        raise ValueError(f"the given DataFrame lacks the columns {', '.join(missing)}")
    configure(df.sparkSession)
    return df.select([F.col(field.name).cast(field.dataType) for field in fields])


def read_input(
    spark: SparkSession, source: Source, schema: StructType | str
) -> DataFrame:
    """Read a batch input with the given schema. The input must exist."""
    if isinstance(source, DataFrame):
        return _cast_to_schema(source, schema, streaming=False)
    endpoint = resolve(spark, Endpoint.of(source))
    if endpoint.by_marker:
        df = read_committed(configure(spark), endpoint, as_struct(schema))
        return empty_dataframe(spark, schema) if df is None else df
    df = configure(spark).read.load(
        endpoint.path, endpoint.format, schema, **endpoint.read_options
    )
    return df.select(as_struct(schema).names)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from `data_dir`."""
    return read_input(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it can be eliminated."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return configure(spark).range(1).select(columns).limit(0)


def read_output(
    spark: SparkSession, table: Place, schema: StructType | str
) -> DataFrame:
    """Read a table that a job appends to, or return an empty DataFrame if it has not been written yet."""
    return (
        read_input(spark, table, schema)
        if Folder(spark, table).exists()
        else empty_dataframe(spark, schema)
    )


def read_folders(
    spark: SparkSession, table: Endpoint, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given folders of a table without listing the others."""
    if not folders:
        return empty_dataframe(spark, schema)
    paths = [resolve(spark, table / folder).path for folder in folders]
    options = {"recursiveFileLookup": True, **table.read_options}
    return configure(spark).read.load(paths, table.format, schema, **options)


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType | str,
    rate_limit: RateLimit = NO_RATE_LIMIT,
) -> DataFrame:
    """Stream an endpoint's files, oldest first, or cast a caller-supplied streaming DataFrame to `schema`.

    `rate_limit` holds the file source options that cap the size of a micro-batch.
    """
    if isinstance(source, DataFrame):
        return _cast_to_schema(source, schema, streaming=True)
    endpoint = Endpoint.of(source)
    if endpoint.by_marker:
        return read_stream_with_paths(spark, endpoint, schema, rate_limit).drop(
            "file_path"
        )
    options = {**_FILE_SOURCE_OPTIONS, **rate_limit, **endpoint.read_options}
    if Folder(spark, endpoint).is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        parent, slash, name = endpoint.path.rpartition("/")
        endpoint = endpoint.at(f"{parent}{slash}{{{name}}}")
    return configure(spark).readStream.load(
        endpoint.path, endpoint.format, schema, **options
    )


def read_stream_with_paths(
    spark: SparkSession,
    table: Endpoint,
    schema: StructType | str,
    rate_limit: RateLimit,
) -> DataFrame:
    """Stream a table with a `file_path` column: each row's data file, or its marker for marker-based commits."""
    if not table.by_marker:
        return read_stream(spark, table, schema, rate_limit).select(
            "*", "_metadata.file_path"
        )
    marker_limit = (
        {"maxFilesPerTrigger": rate_limit.get("maxFilesPerTrigger", MARKERS_PER_BATCH)}
        if rate_limit
        else NO_RATE_LIMIT
    )
    return read_committed_stream(
        configure(spark),
        table,
        as_struct(schema),
        {**_FILE_SOURCE_OPTIONS, **marker_limit},
    )


def read_subscription(
    spark: SparkSession, topic: Source, rate_limit: RateLimit = NO_RATE_LIMIT
) -> DataFrame:
    """Stream a topic, including its backlog. The consuming query's checkpoint tracks the offset."""
    return read_stream(spark, topic, schemas.MESSAGE_SCHEMA, rate_limit)


def read_topic(
    spark: SparkSession,
    topic: Source,
    since: datetime,
    rate_limit: RateLimit = NO_RATE_LIMIT,
) -> DataFrame:
    """Stream the messages published to a topic at or after `since`."""
    return read_subscription(spark, topic, rate_limit).filter(
        F.col("publish_time") >= F.lit(since)
    )
