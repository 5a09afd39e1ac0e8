"""Change data capture (CDC) operators for a store's change log and the events published from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.json_text import equal_as_json
from shelfstream.functions.text import folder_name, split_once
from shelfstream.operators.documents import DOCUMENT_KEY, export_documents
from shelfstream.operators.groups import last_by
from shelfstream.operators.key_filters import KeyFilter, ListFilter, build_key_filter
from shelfstream.operators.messages import attribute_map
from shelfstream.sources.scratch import materialize

# CDC operation codes for writes and snapshot reads.
OPS = {"insert": "c", "update": "u", "replace": "u", "delete": "d"}
SNAPSHOT_OP = "r"
DEFAULT_PREFIX = "cdc"


def is_insert() -> Column:
    return F.col("op_type") == "insert"


def is_delete() -> Column:
    return F.col("op_type").eqNullSafe("delete")


def is_update() -> Column:
    """Return whether a change is an update or a replace. Both are treated as updates."""
    return F.col("op_type").isin("update", "replace")


def is_effective() -> Column:
    """Return whether a change determines the document's new state: it is a delete or has a `full_document`."""
    return is_delete() | F.col("full_document").isNotNull()


def body_after() -> Column:
    """Return the document body after a change, or null for a delete."""
    return F.when(~is_delete(), F.col("full_document"))


def filter_changes(change_log: DataFrame) -> DataFrame:
    """Filter the change log to document writes, without deduplicating."""
    return change_log.filter(F.col("doc_id").isNotNull() & F.col("op_type").isin(*OPS))


def get_latest_writes(changes: DataFrame) -> DataFrame:
    """Return each document's latest effective change as `last_change_seq` and `body` (null for a delete)."""
    writes = changes.filter(is_effective()).select(
        *DOCUMENT_KEY,
        F.col("change_seq").alias("last_change_seq"),
        body_after().alias("body"),
    )
    return last_by(writes, DOCUMENT_KEY, ["last_change_seq"])


def build_timeline(documents: DataFrame, change_log: DataFrame) -> DataFrame:
    """Union the changes with the stored documents, which become initial writes with null `change_seq` and `op_type`."""
    initial_writes = documents.select(
        *DOCUMENT_KEY,
        F.col("inserted_at").alias("changed_at"),
        F.col("body").alias("full_document"),
    )
    return (
        filter_changes(change_log)
        .drop("captured_at")
        .unionByName(initial_writes, allowMissingColumns=True)
    )


def digest(body_col: str) -> Column:
    """Return the first 16 bytes of the body's SHA-256, to be shuffled in place of the full body."""
    return F.unhex(F.substring(F.sha2(body_col, 256), 1, 32))


def changed_documents_filter(
    old_digests: DataFrame, new_digests: DataFrame, *tables: DataFrame
) -> KeyFilter | ListFilter:
    """Build a key filter on `tables` for the documents whose digest, stored in `body`, differs between snapshots."""
    old_df = old_digests.select(*DOCUMENT_KEY, F.col("body").alias("old_digest"))
    joined_df = old_df.join(
        new_digests.select(*DOCUMENT_KEY, "body"), DOCUMENT_KEY, "full"
    )
    changed_keys = joined_df.filter(
        ~F.col("old_digest").eqNullSafe(F.col("body"))
    ).select(DOCUMENT_KEY)
    return build_key_filter(materialize(changed_keys), DOCUMENT_KEY, *tables)


def compare_bodies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the documents whose `before_body` and `after_body` differ as JSON. Null means the document is absent."""
    before = F.col("before_body")
    after = F.col("after_body")
    is_equal = (
        F.when(before.isNull(), after.isNull())
        .when(after.isNull(), False)
        .otherwise(equal_as_json(before, after))
    )
    return (
        old_df.withColumnRenamed("body", "before_body")
        .join(
            new_df.select(*DOCUMENT_KEY, F.col("body").alias("after_body")),
            DOCUMENT_KEY,
            "full",
        )
        .filter(~is_equal)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Run `compare_bodies` on full snapshots, joining digests first to avoid shuffling most unchanged bodies."""
    key_filter = changed_documents_filter(
        *[df.withColumn("body", digest("body")) for df in (old_df, new_df)],
        old_df,
        new_df,
    )
    return compare_bodies(key_filter.passing(old_df), key_filter.passing(new_df))


def _to_change_events(
    df: DataFrame, op: Column, changed_at: Column, body: Column, change_seq: Column
) -> DataFrame:
    return df.select(
        *DOCUMENT_KEY,
        change_seq.cast("bigint").alias("change_seq"),
        op.alias("op"),
        changed_at.alias("changed_at"),
        body.alias("body"),
    )


def cdc_snapshot(documents: DataFrame) -> DataFrame:
    """Return a read event for each document in the initial snapshot."""
    return _to_change_events(
        documents, F.lit(SNAPSHOT_OP), F.col("inserted_at"), F.col("body"), F.lit(None)
    )


def cdc_inserts(documents: DataFrame) -> DataFrame:
    """Return a create event for each document in an insert-only collection."""
    return cdc_snapshot(documents).withColumn("op", F.lit(OPS["insert"]))


def cdc_snapshot_or_insert(documents: DataFrame, in_snapshot: Column) -> DataFrame:
    """Return read events for documents in the initial snapshot and create events for the rest."""
    op = F.when(in_snapshot, SNAPSHOT_OP).otherwise(OPS["insert"])
    return _to_change_events(
        documents, op, F.col("inserted_at"), F.col("body"), F.lit(None)
    )


def cdc_log_events(changes: DataFrame) -> DataFrame:
    """Convert each change log row to a change event."""
    op = F.coalesce(
        *[
            F.when(F.col("op_type") == op_type, op_code)
            for op_type, op_code in OPS.items()
        ]
    )
    return _to_change_events(
        changes, op, F.col("changed_at"), body_after(), F.col("change_seq")
    )


def cdc_updates_deletes(
    old_df: DataFrame, new_df: DataFrame, snapshot_time: Column
) -> DataFrame:
    """Derive change events by diffing a snapshot against a newer one taken at `snapshot_time`."""
    op = (
        F.when(F.col("before_body").isNull(), OPS["insert"])
        .when(F.col("after_body").isNull(), OPS["delete"])
        .otherwise(OPS["update"])
    )
    return _to_change_events(
        diff_snapshots(old_df, new_df),
        op,
        snapshot_time,
        F.col("after_body"),
        F.lit(None),
    )


def cdc_route(change_events: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Convert change events to messages, with `topic` set to the folder name for `prefix.database.collection`."""
    topic = F.concat(F.lit(f"{prefix}."), "ns")
    database, collection = split_once(F.col("ns"), ".")
    source = F.struct(
        F.lit(prefix).alias("name"),
        database.alias("db"),
        collection.alias("collection"),
        (F.col("op") == SNAPSHOT_OP).alias("snapshot"),
    )
    payload = F.struct(
        F.col("doc_id").alias("key"),
        "op",
        F.lit(None).cast("string").alias("before"),
        F.col("json_line").alias("after"),
        source.alias("source"),
        F.unix_millis("changed_at").alias("ts_ms"),
    )
    event_key = F.to_json(F.struct(topic, "doc_id", "change_seq", "op", "changed_at"))
    return export_documents(change_events).select(
        F.substring(F.sha2(event_key, 256), 1, 32).alias("message_id"),
        F.col("changed_at").alias("publish_time"),
        F.col("doc_id").alias("ordering_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("message_data"),
        attribute_map(topic=topic, op=F.col("op"), changeSeq=F.col("change_seq")).alias(
            "attributes"
        ),
        folder_name(topic).alias("topic"),
    )
