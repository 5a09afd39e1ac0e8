"""Queries over pending publish requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json_text import count_values
from shelfstream.jobs import publish
from shelfstream.operators import requests
from shelfstream.operators.events import with_event_fields
from shelfstream.operators.fields import field_text, parse_fields, parsed_field
from shelfstream.operators.messages import attribute
from shelfstream.plans.publishing import reports
from shelfstream.sources.readers import load_table, read_input, table_path
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.scratch import resolve_output_folder

BOUND_COLUMNS = [
    "event_id",
    "event_type",
    "event_timestamp",
    "brand_id",
    "legal_name",
    "is_exclusive",
    "is_custom_fit_supported",
    "business_priority",
    "quality_rating",
    "introduced_date",
    "sunset_planned",
    "segments",
    "market_count",
    "supports_made_to_measure",
    "supports_alterations",
    "average_alteration_time_days",
    "store_count",
    "online_only_sku_percentage",
    "made_to_order_enabled",
    "retry_count",
    "is_replay",
]


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "publish_requests")


def publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the requests and return each one's receipt and message, or its error."""
    output = resolve_output_folder(spark, output)
    topic = f"{output}/topic"
    publish.publish_job(spark, table_path(data_dir, "publish_requests"), topic, output)
    messages = with_event_fields(
        read_input(spark, topic, MESSAGE_SCHEMA), "event_id"
    ).select(
        "message_id",
        attribute("eventType").alias("event_type"),
        attribute("source").alias("source"),
        "event_id",
    )
    published = publish.read_receipts(spark, output).join(messages, "message_id")
    failed = publish.read_errors(spark, output).withColumnRenamed(
        "error_code", "result"
    )
    return published.unionByName(failed, allowMissingColumns=True).select(
        "request_id",
        "status_code",
        "result",
        *messages.columns,
        "error_message",
        "error_time",
        "error_path",
    )


def bind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind each request to the event schema, coercing scalars and filling defaults."""
    market_count = F.array_size(requests.bound_field("supported_markets"))
    columns = [
        (market_count if name == "market_count" else requests.bound_field(name)).alias(
            name
        )
        for name in BOUND_COLUMNS
    ]
    events = requests.fill_defaults(
        requests.bind_events(_load_requests(spark, data_dir))
    )
    return events.select(
        "request_id", F.col("event").isNotNull().alias("is_bound"), *columns
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accepted requests to the wire format."""
    accepted = requests.screen_requests(_load_requests(spark, data_dir)).filter(
        requests.is_accepted()
    )
    return parse_fields(accepted, "payload", "event_timestamp", "display_name").select(
        "request_id",
        "payload",
        field_text("event_timestamp").alias("timestamp_text"),
        count_values(F.col("payload")).alias("value_count"),
        parsed_field("display_name").alias("display_name"),
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split requests into valid and quarantined sets, and return the rule violations of each invalid request."""
    quarantined = publish.validate_requests(
        _load_requests(spark, data_dir), resolve_output_folder(spark, output)
    )
    invalid = quarantined.filter(F.col("error_code") == requests.INVALID.error_code)
    return invalid.select(
        "request_id", "error_code", "status_code", "error_message", "details"
    )


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly publish volume, failures and payload sizes."""
    return reports.compute_hourly_metrics(_load_requests(spark, data_dir))


def bind_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why requests were rejected as malformed, since the error record omits the cause."""
    return reports.count_failure_causes(_load_requests(spark, data_dir))


def stale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests older than the latest event already published for the same brand."""
    return reports.compute_staleness(
        _load_requests(spark, data_dir), load_table(spark, data_dir, "inbound_messages")
    )
