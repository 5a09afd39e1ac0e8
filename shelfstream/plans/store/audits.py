"""Audits that profile the document store and reconcile it against the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.instants import millis_between
from shelfstream.functions.json_text import json_fingerprint
from shelfstream.functions.json_trees import PATH_COUNTS_SCHEMA, count_paths
from shelfstream.operators.changes import filter_changes, is_insert
from shelfstream.operators.documents import parse_documents
from shelfstream.operators.events import extract_events, events
from shelfstream.operators.fields import with_fields
from shelfstream.operators.groups import broadcast_if_small, first_by, salted_join
from shelfstream.operators.messages import ARRIVAL_ORDER, message_text
from shelfstream.operators.ordered import (
    exact_percentiles,
    max_before,
    with_running_aggregates,
)
from shelfstream.sources.scratch import materialize


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Compute the value count, document count and document share per collection, JSON path and type."""
    profile = (
        documents.select("ns", "body")
        .mapInArrow(count_paths, PATH_COUNTS_SCHEMA)
        .groupBy("ns", "json_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("document_count").alias("document_count"),
        )
    )
    share = F.col("document_count") / F.col("count")
    collection_sizes = broadcast_if_small(documents.groupBy("ns").count())
    return profile.join(collection_sizes, "ns").select(
        *profile.columns, share.alias("document_share")
    )


def find_id_conflicts(messages: DataFrame, collection: DataFrame) -> DataFrame:
    """Find messages whose supplied ID is already in use, and flag whether their JSON matches the existing document."""
    candidates = materialize(
        parse_documents(messages)
        .filter(F.col("supplied_id").isNotNull())
        .select(
            F.col("supplied_id").alias("doc_id"),
            *ARRIVAL_ORDER,
            json_fingerprint(message_text()).alias("content")
        )
        .distinct()
    )
    matching_documents = collection.join(
        candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    stored = matching_documents.select(
        "doc_id", json_fingerprint(F.col("body")).alias("content")
    )
    # Stored documents have null arrival order columns, so they sort before all messages.
    originals = first_by(
        candidates.unionByName(stored, allowMissingColumns=True),
        ["doc_id"],
        ARRIVAL_ORDER,
    ).select(
        "doc_id",
        F.col("message_id").alias("holder_message_id"),
        F.col("content").alias("held"),
    )
    return (
        salted_join(candidates, originals, ["doc_id"], spread_by="message_id")
        .filter(~F.col("message_id").eqNullSafe(F.col("holder_message_id")))
        .select(
            "message_id",
            "doc_id",
            "holder_message_id",
            (F.col("content") == F.col("held")).alias("same_content"),
        )
    )


def reconcile(messages: DataFrame, collection: DataFrame) -> DataFrame:
    """Compare message and document counts per event ID and assign a reconciliation status."""
    stored = with_fields(collection, "body", "event_id").select("event_id", "doc_id")
    message_count = F.count("message_id")
    document_count = F.count("doc_id")
    status = (
        F.when(document_count == 0, "not_stored")
        .when(message_count == 0, "not_on_topic")
        .when(document_count > message_count, "stored_too_often")
        .otherwise("ok")
    )
    return (
        events(messages, "event_id")
        .unionByName(stored, allowMissingColumns=True)
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            message_count.alias("message_count"),
            document_count.alias("document_count"),
            status.alias("verdict"),
        )
    )


def compute_insert_latency(messages: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency from an event's latest prior publication to its insert.

    Inserts and messages are unioned into one timeline per event ID, which avoids join fan-out for frequently
    resent events.
    """
    inserts = with_fields(
        filter_changes(change_log).filter(is_insert()), "full_document", "event_id"
    ).select("event_id", F.col("changed_at").alias("at"), "change_seq")
    published = (
        extract_events(messages, "event_id")
        .dropna()
        .withColumn("at", F.col("publish_time"))
        .drop("message_id")
    )
    # Messages have a null change_seq, so they sort before inserts with the same timestamp.
    timeline = with_running_aggregates(
        inserts.unionByName(published, allowMissingColumns=True).distinct(),
        keys=["event_id"],
        order=["at", "change_seq"],
        last_sent=max_before("publish_time"),
    )
    histogram = materialize(
        timeline.filter(F.col("change_seq").isNotNull())
        .groupBy(
            F.to_date("at").alias("insert_day"),
            millis_between("last_sent", "at").alias("value"),
        )
        .agg(F.count("*").alias("frequency"))
    )
    totals = histogram.groupBy("insert_day").agg(
        F.sum("frequency").alias("insert_count"),
        F.sum(
            F.when(F.col("value").isNotNull(), F.col("frequency")).otherwise(0)
        ).alias("matched"),
        F.max("value").alias("max_ms"),
    )
    percentiles = exact_percentiles(histogram, ["insert_day"], p50_ms=50, p99_ms=99)
    return totals.join(percentiles, "insert_day", "left").select(
        "insert_day", "insert_count", "matched", "p50_ms", "p99_ms", "max_ms"
    )
