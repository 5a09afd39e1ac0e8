"""Queries that train and apply models on the topic and its deliveries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.events import current_brands
from shelfstream.plans.models.anomalies import score_anomalies
from shelfstream.plans.models.categories import FEATURE_FIELDS, predict_categories
from shelfstream.plans.models.delivery_risk import score_failure_risk
from shelfstream.plans.models.load_forecast import forecast_hourly_load
from shelfstream.plans.models.profiles import assign_clusters
from shelfstream.sources.readers import load_table, load_tables

OPERATING_FIELDS = [
    "store_count",
    "online_only_sku_percentage",
    "average_alteration_time_days",
]
NUM_CLUSTERS = 5

SCORING_START = datetime(2025, 3, 27, tzinfo=UTC)
FORECAST_START = datetime(2025, 3, 24, tzinfo=UTC)
FORECAST_HOURS = 168


def predict_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every brand, to fill in missing categories and cross-check existing ones."""
    messages = load_table(spark, data_dir, "inbound_messages")
    return predict_categories(
        current_brands(messages, "brand_category", *FEATURE_FIELDS)
    )


def cluster_brand_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brands into five operating profiles by store count, online-only share and alteration time."""
    brands = current_brands(
        load_table(spark, data_dir, "inbound_messages"), *OPERATING_FIELDS
    )
    return assign_clusters(
        brands.select("brand_id", *OPERATING_FIELDS).dropna(),
        OPERATING_FIELDS,
        NUM_CLUSTERS,
    )


def flag_unusual_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event against its source system's history and list its anomalous features."""
    return score_anomalies(load_table(spark, data_dir, "inbound_messages"))


def predict_delivery_failure(
    spark: SparkSession, data_dir: str, start: datetime = SCORING_START
) -> DataFrame:
    """Score the failure risk of first delivery attempts at or after `start`, per message and subscription."""
    return score_failure_risk(
        *load_tables(spark, data_dir, "deliveries", "inbound_messages"), start
    )


def forecast_topic_load(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly message volume from the history before `start`."""
    return forecast_hourly_load(
        load_table(spark, data_dir, "inbound_messages"), start, FORECAST_HOURS
    )
