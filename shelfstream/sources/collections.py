"""Insert-only collections of schemaless documents."""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.text import folder_name
from shelfstream.operators.documents import (
    assign_document_ids,
    filter_collection,
    parse_documents,
    reject_duplicate_ids,
)
from shelfstream.operators.groups import filter_new_keys
from shelfstream.operators.messages import deduplicate_messages, message_text
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.indexed_tables import IndexedTable
from shelfstream.sources.readers import RateLimit
from shelfstream.sources.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import replace_table

# `message_id` and `supplied_id` are null for documents loaded from the initial snapshot.
STORED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, message_id STRING, supplied_id STRING"
CONFLICT_SCHEMA = f"{MESSAGE_SCHEMA}, supplied_id STRING"
TABLE_SCHEMAS = {
    "documents": STORED_DOCUMENT_SCHEMA,
    "conflicts": CONFLICT_SCHEMA,
    "rejected": MESSAGE_SCHEMA,
}


@dataclass(frozen=True)
class Collection:
    """A collection stored as the `documents`, `conflicts` and `rejected` tables under `store/database/name`.

    Each incoming message is written to exactly one table, so together they track which messages have been
    processed. Concurrent writers are not supported.
    """

    spark: SparkSession
    store: Place
    database: str
    name: str

    @property
    def namespace(self) -> str:
        return f"{self.database}.{self.name}"

    def path(self, table: str) -> Endpoint:
        return Endpoint.of(self.store) / f"{self.database}/{self.name}/{table}"

    @cached_property
    def _tables(self) -> dict[str, IndexedTable]:
        return {
            name: IndexedTable(self.spark, self.path(name), schema)
            for name, schema in TABLE_SCHEMAS.items()
        }

    def position(self) -> int:
        """Return the number of document batches inserted so far."""
        return self._tables["documents"].last_batch()

    def follow(self, rate_limit: RateLimit) -> DataFrame:
        """Stream all documents, each with the number of the `batch` that inserted it."""
        return self._tables["documents"].follow(rate_limit)

    def documents(self) -> DataFrame:
        return self._tables["documents"].read()

    def conflicts(self) -> DataFrame:
        """Return messages that were not inserted because their document ID already existed."""
        return self._tables["conflicts"].read()

    def rejected(self) -> DataFrame:
        """Return messages that are not JSON objects, including their raw bytes."""
        return self._tables["rejected"].read()

    def outcomes(self) -> DataFrame:
        """Return the outcome of each processed message: stored, conflict or rejected."""
        stored_df = self.documents().filter(F.col("message_id").isNotNull())
        dfs_by_outcome = {
            "stored": stored_df.withColumnRenamed("inserted_at", "publish_time"),
            "conflict": self.conflicts(),
            "rejected": self.rejected(),
        }
        labeled_dfs = [
            df.withColumn("outcome", F.lit(outcome))
            for outcome, df in dfs_by_outcome.items()
        ]
        outcomes_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
        )
        return outcomes_df.select(
            "message_id", "publish_time", "outcome", "supplied_id", "doc_id", "body"
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Bootstrap this collection from a store snapshot, unless it has already been written to."""
        if not self.position():
            null_ids = dict.fromkeys(
                ["message_id", "supplied_id"], F.lit(None).cast("string")
            )
            self._tables["documents"].append(
                filter_collection(snapshot_df, self.database, self.name).withColumns(
                    null_ids
                )
            )

    def _handled(self, messages_df: DataFrame) -> DataFrame:
        """Return already processed message IDs. Duplicates share a publish time, so only those dates are scanned."""
        time_cols = {
            "documents": "inserted_at",
            "conflicts": "publish_time",
            "rejected": "publish_time",
        }
        processed_dfs = [
            self._tables[name].values(
                messages_df.select(F.col("publish_time").alias(time_col), "message_id")
            )
            for name, time_col in time_cols.items()
        ]
        return reduce(DataFrame.union, processed_dfs).select("message_id")

    def insert_documents(self, messages_df: DataFrame) -> None:
        """Insert one document per new message; existing documents are never updated.

        Messages already in any of the three tables are skipped, making this idempotent. After a failure
        between writes, a retry completes the remaining work with the same outcomes.
        """
        pending_df = filter_new_keys(
            deduplicate_messages(messages_df),
            self._handled(messages_df),
            ["message_id"],
            grouped=True,
        )
        with cached(parse_documents(pending_df)) as parsed_df:
            # This write populates the cache once, before both sides of a join read it concurrently.
            self._tables["rejected"].append(
                parsed_df.filter(~F.col("is_object")).select(MESSAGE_COLUMNS)
            )
            candidates_df = assign_document_ids(
                parsed_df.filter("is_object"), self.namespace
            )
            new_df, conflicts_df = reject_duplicate_ids(
                candidates_df,
                self._tables["documents"].values(candidates_df.select("doc_id")),
            )
            documents_df = new_df.select(
                "doc_id",
                "ns",
                F.col("publish_time").alias("inserted_at"),
                message_text().alias("body"),
                "message_id",
                "supplied_id",
            )
            self._tables["documents"].append(documents_df)
            self._tables["conflicts"].append(
                conflicts_df.select(*MESSAGE_COLUMNS, "supplied_id")
            )


def with_collection_folder(df: DataFrame) -> DataFrame:
    """Add a `collection` column holding the partition folder name for each row's `ns`."""
    return df.withColumn("collection", folder_name(F.col("ns")))


def replace_collections(df: DataFrame, table: str) -> DataFrame:
    """Overwrite a table partitioned by collection, then read it back."""
    return replace_table(with_collection_folder(df), table, ["collection"]).drop(
        "collection"
    )
