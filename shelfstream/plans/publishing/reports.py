"""Dry-run reports on publish requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import byte_count
from shelfstream.operators.events import extract_brand_events
from shelfstream.operators.ordered import (
    max_before,
    sum_before,
    with_running_aggregates,
)
from shelfstream.operators.requests import (
    MALFORMED,
    OK,
    MISSING_EVENT_TYPE,
    bind_events,
    bound_field,
    explain_bind_failures,
    require_event_type,
)
from shelfstream.sources.scratch import materialize


def compute_hourly_metrics(requests: DataFrame) -> DataFrame:
    """Compute hourly request counts by status, error rates and payload sizes."""
    status = F.col("status_code")
    payload_size = byte_count(F.col("payload"))
    return (
        require_event_type(bind_events(requests))
        .groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(status == OK).alias("published"),
            F.count_if(status == MALFORMED.status_code).alias("malformed"),
            F.count_if(status == MISSING_EVENT_TYPE.status_code).alias("untyped"),
            (F.count_if(status != OK) / F.count("*")).alias("error_rate"),
            F.sum(payload_size).alias("byte_count"),
            F.max(payload_size).alias("max_bytes"),
        )
    )


def count_failure_causes(requests: DataFrame) -> DataFrame:
    """Count binding failures per day and cause, with a sample request ID. A request may have several causes."""
    failed_requests = (
        bind_events(requests).filter(F.col("event").isNull()).drop("event")
    )
    return (
        explain_bind_failures(failed_requests)
        .withColumn("cause", F.explode("causes"))
        .groupBy(F.to_date("received_at").alias("request_day"), "cause")
        .agg(
            F.count("*").alias("request_count"),
            F.min("request_id").alias("example_request_id"),
        )
    )


def compute_staleness(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Flag stale requests by comparing each with its brand's events on the topic as of the time it was received.

    Requests without a brand or timestamp are skipped. Requests and events are unioned into one timeline per brand
    to avoid a many-to-many join.
    """
    request_events = bind_events(requests).select(
        bound_field("brand_id").alias("brand_id"),
        F.col("received_at").alias("at"),
        "request_id",
        bound_field("event_timestamp").alias("event_timestamp"),
    )
    topic_events = extract_brand_events(messages).withColumnRenamed(
        "publish_time", "at"
    )
    # Topic events have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_running_aggregates(
        materialize(
            request_events.dropna().unionByName(topic_events, allowMissingColumns=True)
        ),
        keys=["brand_id"],
        order=["at", "request_id", "message_id"],
        known_events=sum_before(F.col("message_id").isNotNull().cast("bigint")),
        known_time=max_before("event_time"),
    )
    is_stale = F.coalesce(F.col("known_time") > F.col("event_timestamp"), F.lit(False))
    return timeline.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "brand_id",
        "event_timestamp",
        "known_events",
        "known_time",
        is_stale.alias("is_stale"),
    )
