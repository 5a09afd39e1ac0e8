"""Completeness, consistency and latency audits for the change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.instants import millis_between
from shelfstream.operators.changes import (
    filter_changes,
    changed_documents_filter,
    compare_bodies,
    digest,
    is_delete,
    is_effective,
    is_insert,
    is_update,
    get_latest_writes,
    build_timeline,
)
from shelfstream.operators.documents import DOCUMENT_KEY
from shelfstream.operators.ordered import (
    exact_percentiles,
    max_before,
    with_running_aggregates,
)
from shelfstream.sources.scratch import materialize

# Polling interval of the change log. A change with a longer capture lag counts as delayed.
POLL_INTERVAL_MS = 1_000


def find_replay_differences(
    initial_snapshot: DataFrame,
    log: DataFrame,
    later_snapshot: DataFrame,
    snapshot_time: datetime,
) -> DataFrame:
    """Replay the log onto the initial snapshot up to `snapshot_time` and diff the result against the later snapshot.

    The log is replayed on digests first, then on full bodies only for documents whose digests differ.
    """
    prior_changes = log.filter(F.col("changed_at") < F.lit(snapshot_time))
    replayed = get_latest_writes(
        build_timeline(initial_snapshot, prior_changes).withColumn(
            "full_document", digest("full_document")
        )
    )
    tables = initial_snapshot, prior_changes, later_snapshot
    mismatch_filter = changed_documents_filter(
        replayed, later_snapshot.withColumn("body", digest("body")), *tables
    )
    initial_docs, changes, later_docs = map(mismatch_filter.passing, tables)
    differences = compare_bodies(
        get_latest_writes(build_timeline(initial_docs, changes)), later_docs
    )
    finding = (
        F.when(F.col("before_body").isNull(), "missing_in_replica")
        .when(F.col("after_body").isNull(), "only_in_replica")
        .otherwise("different")
    )
    return differences.select(
        *DOCUMENT_KEY, finding.alias("finding"), "last_change_seq"
    )


def find_sequence_faults(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Find inserts of existing documents, updates or deletes of missing ones, and changes that lack a required body."""
    writes = build_timeline(documents, log).select(
        *DOCUMENT_KEY, "change_seq", "op_type", is_effective().alias("is_whole")
    )
    previous = max_before(F.struct("change_seq", is_delete().alias("is_delete")))
    doc_exists = F.col("previous.is_delete").eqNullSafe(False)
    fault = (
        F.when(is_insert() & doc_exists, "insert_of_existing")
        .when(is_update() & ~doc_exists, "update_of_missing")
        .when(is_delete() & ~doc_exists, "delete_of_missing")
        .when(~F.col("is_whole"), "no_document")
    )
    return (
        with_running_aggregates(
            writes.distinct(), DOCUMENT_KEY, ["change_seq"], previous=previous
        )
        .withColumns(
            {"fault": fault, "previous_change_seq": F.col("previous.change_seq")}
        )
        .filter(F.col("fault").isNotNull())
        .select("change_seq", *DOCUMENT_KEY, "fault", "previous_change_seq")
    )


def summarize_capture_lag(log: DataFrame) -> DataFrame:
    """Compute change counts by operation and the exact p95 and maximum capture lag, per collection and day."""
    group_cols = ["ns", "change_day"]
    lags = filter_changes(log).select(
        "change_seq",
        "ns",
        "op_type",
        F.to_date("changed_at").alias("change_day"),
        millis_between("changed_at", "captured_at").alias("value"),
    )
    conditions = {
        "inserts": is_insert(),
        "updates": is_update(),
        "deletes": is_delete(),
        "slow_changes": F.col("value") > POLL_INTERVAL_MS,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    histogram = materialize(
        lags.distinct()
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("frequency"), *counts)
    )
    sums = [F.sum(name).alias(name) for name in conditions]
    totals = histogram.groupBy(group_cols).agg(
        *sums, F.max("value").alias("max_lag_ms")
    )
    percentiles = exact_percentiles(histogram, group_cols, p95_lag_ms=95)
    return totals.join(percentiles, group_cols, "left").select(
        *group_cols, *conditions, "p95_lag_ms", "max_lag_ms"
    )
