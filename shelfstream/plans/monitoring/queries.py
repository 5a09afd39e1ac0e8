"""Queries that monitor messages published to the topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.plans.monitoring import flows, quality, sketches
from shelfstream.sources.readers import load_table, table_path
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.streaming import metrics, sessions


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inbound_messages")


def attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose routing attribute does not match their payload."""
    return quality.find_routing_mismatches(_load_messages(spark, data_dir))


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and flag those reused for different content."""
    return quality.find_duplicate_event_ids(_load_messages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields and type mismatches per event version, and when each first appeared."""
    return quality.detect_schema_drift(_load_messages(spark, data_dir))


def compare_schema_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of typed, schemaless and syntax-only validation."""
    return quality.count_validation_outcomes(_load_messages(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after a newer event of the same brand."""
    return quality.find_out_of_order_events(_load_messages(spark, data_dir))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace's time range, distinct ID counts, retries and replays."""
    return flows.summarize_traces(_load_messages(spark, data_dir))


def event_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into business flows by shared trace and correlation IDs."""
    return flows.assign_business_flows(_load_messages(spark, data_dir))


def approx_active_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brands edited per day and over a rolling seven-day window."""
    return sketches.estimate_active_brands(_load_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot ordering keys that would overload a single consumer."""
    return sketches.find_hot_keys(_load_messages(spark, data_dir))


def stream_hourly_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events per source system and hour, updating past hours when late events arrive."""
    output = resolve_output_folder(spark, output)
    metrics.hourly_events_job(spark, table_path(data_dir, "inbound_messages"), output)
    return metrics.hourly_events(spark, output).read()


def stream_reject_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the rate of malformed messages over a one-hour sliding window and flag elevated rates."""
    output = resolve_output_folder(spark, output)
    metrics.reject_rate_job(spark, table_path(data_dir, "inbound_messages"), output)
    return metrics.reject_rate_table(spark, output).read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize events by editor to audit each editor's volume of changes."""
    output = resolve_output_folder(spark, output)
    sessions.edit_sessions_job(spark, table_path(data_dir, "inbound_messages"), output)
    return sessions.edit_sessions(spark, output).read()
