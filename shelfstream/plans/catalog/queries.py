"""Queries over the brand catalog derived from the topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.plans.catalog import duplicates, history, overview
from shelfstream.sources.readers import load_table, read_output, table_path
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.sources.writers import replace_table
from shelfstream.streaming import brands


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inbound_messages")


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current brands by every combination of category, ownership and status."""
    return overview.summary(_load_messages(spark, data_dir))


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active brands per country and channel, with country and overall totals."""
    return overview.compute_market_coverage(_load_messages(spark, data_dir))


def top_brands_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated active brands in each country."""
    return overview.get_top_rated_brands(_load_messages(spark, data_dir), places=10)


def localization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries where a brand sells without complete localized marketing text."""
    return overview.find_localization_gaps(_load_messages(spark, data_dir))


def brand_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of brand statuses, using event time to sequence late arrivals."""
    periods = history.build_status_periods(_load_messages(spark, data_dir))
    return replace_table(
        periods, f"{resolve_output_folder(spark, output)}/status_history"
    )


def brand_market_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive when brands entered and left countries by diffing full-state events."""
    return history.find_market_changes(_load_messages(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brands by status at the end of each day, forward-filling each brand's latest state."""
    return history.count_daily_statuses(_load_messages(spark, data_dir))


def stream_current_brands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each brand's latest state by streaming from the topic."""
    output = resolve_output_folder(spark, output)
    brands.current_brands_job(spark, table_path(data_dir, "inbound_messages"), output)
    return brands.brand_state_table(spark, output).read()


def stream_status_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an alert for each brand status transition and return the alerts."""
    output = resolve_output_folder(spark, output)
    topic_path = table_path(data_dir, "inbound_messages")
    registry_path = table_path(data_dir, "brand_registry")
    brands.status_alerts_job(
        spark, topic_path, registry_path, f"{output}/alerts", output
    )
    alerts = read_output(spark, f"{output}/alerts", brands.STATUS_ALERT)
    return alerts.select(
        "message_id", "brand_id", "event_time", "old_status", "new_status"
    )


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand ids that belong to the same business, based on shared enterprise codes."""
    return duplicates.find_identity_groups(_load_messages(spark, data_dir))


def similar_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate brands whose names are identical or within edit distance 2."""
    return duplicates.find_similar_names(_load_messages(spark, data_dir))
