"""Grouping of related events by trace and correlation ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import has_content
from shelfstream.operators.components import connected_components
from shelfstream.operators.events import events
from shelfstream.operators.groups import salted_join
from shelfstream.operators.messages import ARRIVAL_ORDER
from shelfstream.sources.scratch import materialize


def summarize_traces(messages: DataFrame) -> DataFrame:
    """Return one row per trace ID with its time range and event statistics."""
    return (
        events(
            messages,
            "trace_id",
            "event_id",
            "brand_id",
            "correlation_id",
            "event_type",
            "retry_count",
            "is_replay",
        )
        .filter(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("event_id").alias("event_id_count"),
            F.count_distinct("brand_id").alias("brand_count"),
            F.count_distinct("correlation_id").alias("correlation_count"),
            F.min("publish_time").alias("started_at"),
            F.max("publish_time").alias("ended_at"),
            F.min_by("event_type", F.struct(*ARRIVAL_ORDER)).alias("first_event_type"),
            F.max("retry_count").alias("max_retry_count"),
            (F.count_if("is_replay") > 0).alias("has_replay"),
        )
    )


def _node_id(prefix: str, id_column: str) -> Column:
    """Build a graph node ID, prefixed to avoid collisions between ID types. Return null for a blank ID."""
    return F.when(has_content(F.col(id_column)), F.concat(F.lit(prefix), id_column))


def assign_business_flows(messages: DataFrame) -> DataFrame:
    """Assign each event to a flow, defined as a connected component of trace and correlation IDs.

    IDs are the graph's nodes and events are its edges, so a hot ID adds edges without generating all event pairs.
    """
    edge_columns = [
        _node_id("t", "trace_id").alias("a"),
        _node_id("c", "correlation_id").alias("b"),
    ]
    edges = materialize(
        events(messages, "trace_id", "correlation_id").select(
            *ARRIVAL_ORDER, *edge_columns
        )
    )
    components = connected_components(edges.select("a", "b").dropna())
    event_nodes = edges.select(
        *ARRIVAL_ORDER,
        F.coalesce("a", "b", F.concat(F.lit("m"), "message_id")).alias("node")
    )
    event_components = salted_join(
        event_nodes, components, ["node"], spread_by="message_id", how="left"
    )
    flow_events = materialize(
        event_components.select(
            *ARRIVAL_ORDER, F.coalesce("component", "node").alias("flow")
        )
    )
    flows = flow_events.groupBy("flow").agg(
        F.min("message_id").alias("flow_id"),
        F.count("*").alias("flow_size"),
        F.min("publish_time").alias("flow_start"),
    )
    return salted_join(flow_events, flows, ["flow"], spread_by="message_id").drop(
        "flow", "publish_time"
    )
