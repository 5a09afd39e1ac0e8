"""Publish requests to a topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.groups import filter_new_keys
from shelfstream.operators.requests import (
    DEFAULT_SOURCE,
    OK,
    attach_attributes,
    bind_events,
    check_rules,
    classify_rejects,
    build_publish_receipts,
    require_event_type,
    screen_requests,
)
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.indexed_tables import IndexedTable
from shelfstream.sources.journals import Journal
from shelfstream.sources.markers import resolve
from shelfstream.sources.readers import Source, as_struct, read_input, read_output
from shelfstream.sources.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import commit, numbered_run, replace_table, write_once

RECEIPT_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, status_code INT, result STRING, message_id STRING, "
    "run_number INT"
)
ERROR = (
    "request_id BIGINT, status_code INT, error_code STRING, error_message STRING, error_time TIMESTAMP, "
    "error_path STRING, details ARRAY<STRING>, payload STRING, run_number INT"
)
# A request in message format. For rejected requests, `message_data` holds the original payload.
_VALIDATED_REQUEST_SCHEMA = f"{MESSAGE_SCHEMA}, request_id BIGINT, status_code INT"


def read_receipts(spark: SparkSession, output: Place) -> DataFrame:
    """Return one row per published request, with its message ID."""
    return read_output(spark, Endpoint.of(output) / "receipts", RECEIPT_SCHEMA)


def read_errors(spark: SparkSession, output: Place) -> DataFrame:
    """Return one row per rejected request, with its payload."""
    return read_output(spark, Endpoint.of(output) / "errors", ERROR)


def read_responses(spark: SparkSession, output: Place) -> DataFrame:
    """Return the union of receipts and errors, with one row per processed request."""
    errors = read_errors(spark, output).drop("payload", "details")
    errors = errors.withColumn("received_at", F.col("error_time")).withColumnRenamed(
        "error_code", "result"
    )
    return read_receipts(spark, output).unionByName(errors, allowMissingColumns=True)


class Publisher:
    """Writes either a message and a receipt or an error record for each request, exactly once.

    Each batch is parsed in a single pass and written to a hidden staging directory, partitioned by status code. The
    partition of accepted requests is then committed as a topic batch. Receipts are built from its small columns, and
    errors from the other partitions. Errors are written last and act as the batch's completion marker; an incomplete
    batch is finished before the next one starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Place,
        output: Place,
        run_number: int,
        source: str = DEFAULT_SOURCE,
    ):
        output = Endpoint.of(output)
        self._spark = spark
        self._topic = Endpoint.of(topic)
        self._source = source
        self._run = {"run_number": F.lit(run_number)}
        self._receipts = IndexedTable(spark, output / "receipts", RECEIPT_SCHEMA)
        self._errors = IndexedTable(spark, output / "errors", ERROR)
        # Publisher ID that distinguishes this output's batches from those of other writers to the topic.
        self._name = Journal(spark, f"{output}/_publisher").first(uuid.uuid4().hex)

    def publish(self, requests: DataFrame) -> None:
        """Publish the requests that do not yet have a receipt or an error record."""
        batch_id = self._errors.last_batch() + 1
        if Folder(self._spark, self._outcomes(batch_id)).exists():
            self._answer(batch_id)
            batch_id += 1
        ids = requests.select("request_id")
        pending = filter_new_keys(
            requests,
            self._receipts.values(ids).union(self._errors.values(ids)),
            ids.columns,
        )
        validated = attach_attributes(screen_requests(pending), self._source).select(
            as_struct(_VALIDATED_REQUEST_SCHEMA).names
        )
        write_once(validated, self._outcomes(batch_id), ["status_code"])
        self._answer(batch_id)

    def _outcomes(self, batch_id: int) -> Endpoint:
        return self._topic / f"_outcomes/{self._name}-{batch_id}"

    def _requests_in(self, folder: Endpoint) -> DataFrame:
        rows = read_output(self._spark, folder, _VALIDATED_REQUEST_SCHEMA)
        return rows.withColumns(
            {
                "received_at": F.col("publish_time"),
                "payload": F.col("message_data").cast("string"),
            }
        )

    def _answer(self, batch_id: int) -> None:
        staging_dir = self._outcomes(batch_id)
        published_dir = self._topic / f"batch={self._name}-{batch_id}"
        accepted_dir = resolve(self._spark, staging_dir) / f"status_code={OK}"
        if Folder(self._spark, accepted_dir).exists():
            commit(self._spark, accepted_dir, published_dir)
        messages = self._requests_in(published_dir).withColumn("status_code", F.lit(OK))
        self._receipts.append(
            build_publish_receipts(messages).withColumns(self._run), batch_id
        )
        rejected = self._requests_in(staging_dir).filter(F.col("status_code") != OK)
        self._errors.append(classify_rejects(rejected).withColumns(self._run), batch_id)


def publish_job(
    spark: SparkSession,
    requests: Source,
    topic: Place,
    output: Place,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Publish a table of raw requests as normalized messages, with a receipt or an error for each."""
    with numbered_run(spark, Endpoint.of(output).path) as run_number:
        Publisher(spark, topic, output, run_number, source).publish(
            read_input(spark, requests, REQUEST_SCHEMA)
        )


def validate_requests(requests: DataFrame, output: str) -> DataFrame:
    """Write requests that pass all validation rules to `output/valid`, ready for publishing.

    Invalid requests are written as error records to `output/quarantine`, and that table is returned.
    """
    with cached(
        check_rules(require_event_type(bind_events(requests))).drop("event")
    ) as validated:
        is_valid = F.array_size("details").eqNullSafe(0)
        replace_table(
            validated.filter(is_valid).select(requests.columns), f"{output}/valid"
        )
        return replace_table(
            classify_rejects(validated.filter(~is_valid)), f"{output}/quarantine"
        )
