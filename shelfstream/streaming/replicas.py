"""Tables maintained incrementally from a store's change log (CDC)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.changes import filter_changes, get_latest_writes
from shelfstream.operators.documents import DOCUMENT_KEY
from shelfstream.operators.fields import with_fields
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_input, read_stream
from shelfstream.sources.schemas import CHANGE_SCHEMA, DOCUMENT_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load


def _replica_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "ns STRING, doc_id STRING, last_change_seq BIGINT, body STRING"
    return KeyedTable(spark, f"{output}/replica", schema, DOCUMENT_KEY)


def _contributions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of per-document contributions to the counts, which is all that is needed to retract them."""
    schema = (
        "ns STRING, doc_id STRING, last_change_seq BIGINT, status STRING, document_count BIGINT, "
        "priority_sum BIGINT"
    )
    return KeyedTable(spark, f"{output}/shares", schema, DOCUMENT_KEY)


def live_counts(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `live_counts_job`."""
    schema = "ns STRING, status STRING, document_count BIGINT, priority_sum BIGINT"
    return KeyedTable(spark, f"{output}/counts", schema, ["ns", "status"])


def _read_initial_snapshot(spark: SparkSession, store: str) -> DataFrame:
    null_change_seq = F.lit(None).cast("bigint").alias("last_change_seq")
    return read_input(spark, store, DOCUMENT_SCHEMA).select(
        *DOCUMENT_KEY, null_change_seq, "body"
    )


def _apply_change_log(
    table: KeyedTable,
    log: str,
    output: str,
    pace: Pace,
    merge: Callable[[DataFrame, Batch], None],
) -> None:
    """Call `merge` with each batch's writes that are newer than the existing row, which is attached as `replaced`.

    Deleted documents are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def process_batch(batch: Batch) -> None:
        existing = table.read(
            before=batch.number, among=batch.rows.select(DOCUMENT_KEY).distinct()
        )
        previous = existing.select(*DOCUMENT_KEY, F.struct("*").alias("replaced"))
        is_newer = F.coalesce(
            F.col("last_change_seq") > F.col("replaced.last_change_seq"), F.lit(True)
        )
        merge(
            get_latest_writes(batch.rows)
            .join(previous, DOCUMENT_KEY, "left")
            .filter(is_newer),
            batch,
        )

    changes = filter_changes(read_stream(table.spark, log, CHANGE_SCHEMA, pace.limit))
    incremental_load(changes, process_batch, f"{output}/_checkpoint", pace)


def replica_job(
    spark: SparkSession, store: str, log: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Maintain a replica: load an initial snapshot of the store, then upsert changes from the log as they arrive."""
    replica = _replica_table(spark, output)
    replica.start_from(_read_initial_snapshot(spark, store))
    _apply_change_log(
        replica,
        log,
        output,
        pace,
        lambda writes, batch: replica.upsert(writes, batch.number),
    )


def read_replica(spark: SparkSession, output: str) -> DataFrame:
    """Return the replica's current documents, excluding tombstones."""
    return _replica_table(spark, output).read().filter(F.col("body").isNotNull())


def _with_contribution(documents: DataFrame) -> DataFrame:
    contribution = {
        "document_count": F.col("body").isNotNull().cast("bigint"),
        "priority_sum": F.zeroifnull("business_priority").cast("bigint"),
    }
    typed = with_fields(documents, "body", "status", "business_priority")
    return typed.withColumns(contribution).drop(
        "body", "is_object", "business_priority"
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("ns", "status").agg(
        F.sum("document_count").alias("document_count"),
        F.sum("priority_sum").alias("priority_sum"),
    )


def live_counts_job(
    spark: SparkSession, store: str, log: str, output: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Incrementally maintain document counts per collection and brand status from the change log.

    Each write adds the document's new contribution and retracts its previous one, avoiding a full recount.
    """
    contributions = _contributions_table(spark, output)
    counts = live_counts(spark, output)
    contributions.start_from(_with_contribution(_read_initial_snapshot(spark, store)))
    counts.start_from(_sum_contributions(contributions.read(before=1)))

    def merge_counts(writes: DataFrame, batch: Batch) -> None:
        with cached(_with_contribution(writes)) as updates:
            previous = counts.read(before=batch.number)
            retractions = updates.filter(F.col("replaced").isNotNull()).select(
                "ns",
                "replaced.status",
                -F.col("replaced.document_count"),
                -F.col("replaced.priority_sum"),
            )
            totals = _sum_contributions(
                previous.union(updates.select(previous.columns)).union(retractions)
            )
            counts.upsert(
                totals.withColumn("is_deleted", F.col("document_count") == 0),
                batch.number,
            )
            contributions.upsert(updates, batch.number)

    _apply_change_log(contributions, log, output, pace, merge_counts)
