"""Publish requests as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import VariantType

from shelfstream.functions.json_values import Json
from shelfstream.jobs.publish import Publisher
from shelfstream.layout import record
from shelfstream.operators.fields import parse_object
from shelfstream.operators.groups import first_by
from shelfstream.operators.requests import DEFAULT_SOURCE
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.readers import read_stream
from shelfstream.sources.schemas import REQUEST_SCHEMA
from shelfstream.sources.writers import append_batch, numbered_run
from shelfstream.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    Pace,
    batch_writer,
    incremental_load,
)

REQUEST_COLUMNS = ["request_id", "received_at", "payload"]


def _parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a request, keeping the raw text of malformed lines in `bad_line`."""
    parsed = parse_object(
        lines, F.col("value"), record(**dict.fromkeys(REQUEST_COLUMNS, VariantType()))
    )
    request_id, received_at, payload = (
        Json(F.col("parsed")[name]) for name in REQUEST_COLUMNS
    )
    fields = [request_id.as_long(), received_at.as_instant(), payload.as_string()]
    is_valid = (
        fields[0].isNotNull()
        & fields[1].isNotNull()
        & (fields[2].isNotNull() | ~payload.is_present())
    )
    return parsed.select(*fields, F.when(~is_valid, F.col("value"))).toDF(
        *REQUEST_COLUMNS, "bad_line"
    )


def publish_writer(
    spark: SparkSession,
    requests: Place,
    topic: Place,
    output: str | Endpoint,
    run_number: int,
    pace: Pace,
) -> DataStreamWriter:
    """Build a stream writer that publishes the rows appended to a requests table."""
    publisher = Publisher(spark, topic, output, run_number)
    stream = read_stream(spark, requests, REQUEST_SCHEMA, pace.limit)
    return batch_writer(
        stream,
        lambda batch: publisher.publish(batch.rows),
        f"{output}/_checkpoint",
        cache=False,
    )


def publish_landed_files_job(
    spark: SparkSession,
    landing: str,
    topic: str,
    output: str,
    source: str = DEFAULT_SOURCE,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish requests from a folder of JSON Lines files; a restart reads only new files.

    Each line must be an object with an integer `request_id`, a timestamp `received_at`, and a string or null
    `payload`. Malformed lines go to `output/quarantine`. Duplicate requests are published only once.
    """
    lines = _parse_request_lines(
        read_stream(spark, Endpoint(landing, "text"), "value STRING", pace.limit)
    )
    with numbered_run(spark, output) as run_number:
        publisher = Publisher(spark, topic, output, run_number, source)

        def publish_batch(batch: Batch) -> None:
            is_malformed = F.col("bad_line").isNotNull()
            append_batch(
                batch.rows.filter(is_malformed).select("bad_line"),
                f"{output}/quarantine",
                batch.name,
            )
            requests = batch.rows.filter(~is_malformed).select(REQUEST_COLUMNS)
            publisher.publish(
                first_by(requests, ["request_id"], ["received_at", "payload"])
            )

        incremental_load(lines, publish_batch, f"{output}/_checkpoint", pace)
