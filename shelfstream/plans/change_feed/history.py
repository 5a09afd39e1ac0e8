"""Document history, reconstructed from a store snapshot and the subsequent change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.json_trees import diff_fields
from shelfstream.operators.changes import (
    body_after,
    filter_changes,
    is_delete,
    is_effective,
    is_update,
    build_timeline,
)
from shelfstream.operators.documents import DOCUMENT_KEY
from shelfstream.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)


def _with_body(
    df: DataFrame, writes: DataFrame, seq_col: str, output_col: str
) -> DataFrame:
    """Add the document body after the write identified by `seq_col`; a null sequence number means the snapshot row.

    Ordering writes only requires their sequence numbers, so the bodies are joined last.
    """
    # Wrap the sequence number in an array to make the join null-safe.
    join_keys = [*DOCUMENT_KEY, "version"]
    bodies = writes.select(
        *DOCUMENT_KEY,
        F.array("change_seq").alias("version"),
        F.col("full_document").alias(output_col),
    )
    return (
        df.withColumn("version", F.array(seq_col))
        .join(bodies.dropDuplicates(join_keys), join_keys)
        .drop("version")
    )


def store_as_of(documents: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the documents that existed at `as_of`, with their write times and whether they changed later."""
    is_later = F.col("change_seq").isNotNull() & (F.col("changed_at") >= F.lit(as_of))
    write = F.struct(
        "change_seq",
        F.col("changed_at").alias("written_at"),
        body_after().alias("body"),
    )
    return (
        build_timeline(documents, log)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.max(F.when(~is_later & is_effective(), write)).alias("last"),
            F.max(is_later).alias("changed_later"),
        )
        .filter(F.col("last.body").isNotNull())
        .select(*DOCUMENT_KEY, "last.written_at", "changed_later", "last.body")
    )


def build_version_history(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Return every document version with its version number, validity period and closing operation."""
    writes = build_timeline(documents, log).filter(is_effective())
    versions = with_running_aggregates(
        writes.drop("full_document").distinct(),
        keys=DOCUMENT_KEY,
        order=["change_seq"],
        earlier_versions=sum_before((~is_delete()).cast("int")),
        following=min_after(F.struct("change_seq", "changed_at", "op_type")),
    )
    return _with_body(
        versions.filter(~is_delete()), writes, "change_seq", "body"
    ).select(
        *DOCUMENT_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_number"),
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        F.col("following.op_type").alias("closed_by"),
        "body",
    )


def compute_update_deltas(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Return the JSON paths each update added, removed or changed, relative to the previous document body."""
    writes = build_timeline(documents, log).filter(is_effective())
    updates = with_running_aggregates(
        writes.select(*DOCUMENT_KEY, "change_seq", "op_type").distinct(),
        keys=DOCUMENT_KEY,
        order=["change_seq"],
        previous=max_before(F.struct("change_seq", is_delete().alias("is_delete"))),
    ).filter(is_update() & ~F.col("previous.is_delete"))
    with_before_image = _with_body(updates, writes, "previous.change_seq", "old")
    return (
        _with_body(with_before_image, writes.filter(is_update()), "change_seq", "new")
        .filter(F.col("old") != F.col("new"))
        .select("change_seq", *DOCUMENT_KEY, F.inline(diff_fields("old", "new")))
        .select(
            "change_seq", "json_path", *DOCUMENT_KEY, "delta", "old_text", "new_text"
        )
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Keep each document's latest effective change, including deletes, and count the changes dropped."""
    changes = filter_changes(log)
    change_record = F.struct(
        "change_seq", "op_type", "changed_at", body_after().alias("full_document")
    )
    latest_changes = (
        changes.filter(is_effective())
        .groupBy(DOCUMENT_KEY)
        .agg(F.max(change_record).alias("last"))
    )
    dropped_counts = changes.groupBy(DOCUMENT_KEY).agg(
        (F.count_distinct("change_seq") - 1).alias("dropped_changes")
    )
    return latest_changes.join(dropped_counts, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "last.*", "dropped_changes"
    )
