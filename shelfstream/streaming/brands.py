"""Streaming jobs that track each brand's state from a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.events import EVENT_ORDER, extract_events
from shelfstream.operators.groups import last_by
from shelfstream.operators.messages import ARRIVAL_ORDER, attribute_map
from shelfstream.operators.ordered import min_before, with_running_aggregates
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_input, read_subscription
from shelfstream.sources.schemas import BRAND_SCHEMA, MESSAGE_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import append_batch
from shelfstream.streaming.arrival import arrival_order_writer
from shelfstream.streaming.copies import aggregate_deduplicated
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace

STATE_FIELDS = ["display_name", "status", "business_priority", "quality_rating"]

# An alert is a message whose payload fields are also exposed as columns.
STATUS_ALERT = f"{MESSAGE_SCHEMA}, brand_id STRING, event_time TIMESTAMP, old_status STRING, new_status STRING"


def brand_state_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `current_brands_job`."""
    schema = (
        "brand_id STRING, message_id STRING, event_time TIMESTAMP, display_name STRING, status STRING, "
        "business_priority INT, quality_rating DOUBLE, event_count BIGINT"
    )
    return KeyedTable(spark, f"{output}/brands", schema, ["brand_id"])


def _get_latest_states(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("brand_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, *STATE_FIELDS)).alias("last"),
            F.count("*").alias("event_count"),
        )
        .select("brand_id", "last.*", "event_count")
    )


def current_brands_job(
    spark: SparkSession, topic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Maintain a table of each brand's latest state. Late events are counted but never overwrite newer state."""
    events = extract_events(
        read_subscription(spark, topic, pace.limit),
        "brand_id",
        "event_time",
        *STATE_FIELDS,
    )
    aggregate_deduplicated(
        events.filter(F.col("brand_id").isNotNull()),
        _get_latest_states,
        brand_state_table(spark, output),
        pace,
    )


def filter_in_order_events(events: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return events newer than all earlier arrivals for their brand, each with the `old_status` it replaces.

    A brand's prior state sorts first because its arrival-order columns are null. The current state at any
    point is the preceding row with the latest event time, with ties broken by earliest arrival.
    """
    precedence = F.struct(
        F.col("event_time").isNull(),
        -F.unix_micros("event_time"),
        *ARRIVAL_ORDER,
        "event_time",
        "status",
    )
    combined = events.unionByName(prior_state, allowMissingColumns=True)
    is_newer = F.coalesce(
        F.col("event_time") > F.col("standing.event_time"), F.lit(True)
    )
    return (
        with_running_aggregates(
            combined, ["brand_id"], ARRIVAL_ORDER, standing=min_before(precedence)
        )
        .filter(F.col("message_id").isNotNull() & is_newer)
        .select(*events.columns, F.col("standing.status").alias("old_status"))
    )


def _build_alert_messages(updates: DataFrame) -> DataFrame:
    payload_columns = [
        "brand_id",
        "event_time",
        "old_status",
        F.col("status").alias("new_status"),
    ]
    payload = F.to_json(
        F.struct(*payload_columns),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return updates.filter(~F.col("status").eqNullSafe(F.col("old_status"))).select(
        "message_id",
        "publish_time",
        F.col("brand_id").alias("ordering_key"),
        payload.cast("binary").alias("message_data"),
        attribute_map(eventType=F.lit("STATUS_ALERT")).alias("attributes"),
        *payload_columns,
    )


def status_alerts_job(
    spark: SparkSession,
    topic: str,
    registry: str,
    out_topic: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Publish an alert whenever a brand's status changes, using the brand registry as the initial state."""
    schema = "brand_id STRING, event_time TIMESTAMP, status STRING"
    status_table = KeyedTable(spark, f"{output}/statuses", schema, ["brand_id"])
    status_table.start_from(
        read_input(spark, registry, BRAND_SCHEMA).select(
            "brand_id", "event_time", "status"
        )
    )

    def process_batch(batch: Batch) -> None:
        parsed = extract_events(batch.rows, "brand_id", "event_time", "status").dropna(
            subset=["brand_id", "status"]
        )
        with cached(parsed.distinct()) as events:
            prior_state = status_table.read(
                before=batch.number, among=events.select("brand_id").distinct()
            )
            with cached(filter_in_order_events(events, prior_state)) as updates:
                append_batch(_build_alert_messages(updates), out_topic, batch.name)
                status_table.upsert(
                    last_by(updates, ["brand_id"], ["event_time"]), batch.number
                )

    pace.run(
        arrival_order_writer(spark, topic, process_batch, f"{output}/_checkpoint", pace)
    )
