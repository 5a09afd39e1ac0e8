"""Typed warehouse tables of documents and their markets, maintained from a CDC topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shelfstream.functions.json_values import Json
from shelfstream.layout import record
from shelfstream.operators.changes import OPS
from shelfstream.operators.fields import parse_object, with_fields
from shelfstream.operators.groups import last_by
from shelfstream.operators.messages import attribute, keep_content_where, message_text
from shelfstream.sources.endpoints import Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_output, read_subscription
from shelfstream.sources.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import append_batch
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load

DOCUMENT_FIELDS = [
    "event_id",
    "brand_id",
    "status",
    "business_priority",
    "quality_rating",
]

_DOCUMENT_SCHEMA = (
    "doc_id STRING, op STRING, change_seq BIGINT, ts_ms BIGINT, event_id STRING, brand_id STRING, status STRING, "
    "business_priority INT, quality_rating DOUBLE, market_count INT"
)
_MARKET_SCHEMA = "doc_id STRING, market_number INT, country STRING, currency STRING"
_ENVELOPE_SCHEMA = record(
    **dict.fromkeys(["key", "op", "after", "ts_ms"], VariantType())
)


def _parse_changes(messages: DataFrame) -> DataFrame:
    """Parse change messages into typed columns. Only invalid messages get a `problem` and keep their raw bytes."""
    key, op, after, ts_ms = (
        Json(F.col("parsed")[name]) for name in _ENVELOPE_SCHEMA.names
    )
    parsed = parse_object(messages, message_text(), _ENVELOPE_SCHEMA).select(
        *MESSAGE_COLUMNS,
        key.as_string().alias("doc_id"),
        op.as_string().alias("op"),
        attribute("changeSeq").try_cast("bigint").alias("change_seq"),
        ts_ms.as_long().alias("ts_ms"),
        F.when(op.as_string() != OPS["delete"], after.as_string()).alias("after"),
    )
    reject_reason = F.when(
        F.col("doc_id").isNull() | F.col("op").isNull(), "unreadable"
    ).when(F.col("after").isNull() & (F.col("op") != OPS["delete"]), "no document")
    typed = with_fields(
        parsed.withColumn("problem", reject_reason),
        "after",
        *DOCUMENT_FIELDS,
        "supported_markets",
    )
    return keep_content_where(
        typed.drop("after", "is_object"), F.col("problem").isNotNull()
    )


@dataclass(frozen=True)
class ChangeWarehouse:
    """The warehouse tables under `path`.

    Each batch writes markets before documents, so readers use the documents table's version for a consistent view.
    """

    spark: SparkSession
    path: str

    @property
    def _documents(self) -> KeyedTable:
        """The documents table. Deletes are kept as tombstones, so a late-arriving older change cannot undo them."""
        return KeyedTable(
            self.spark, f"{self.path}/documents", _DOCUMENT_SCHEMA, ["doc_id"]
        )

    @property
    def _markets(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/markets",
            _MARKET_SCHEMA,
            ["doc_id", "market_number"],
        )

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the documents and their markets as of the same batch."""
        before = self._documents.latest_version() + 1
        return self._documents.read(before).filter(
            F.col("op") != OPS["delete"]
        ), self._markets.read(before)

    def set_aside(self) -> DataFrame:
        """Return the quarantined messages that could not be applied, with the reason in `problem`."""
        return read_output(
            self.spark, f"{self.path}/set_aside", f"{MESSAGE_SCHEMA}, problem STRING"
        )

    def apply(self, batch: Batch) -> None:
        is_valid = F.col("problem").isNull()
        invalid = batch.rows.filter(~is_valid).select(*MESSAGE_COLUMNS, "problem")
        append_batch(invalid, f"{self.path}/set_aside", batch.name)
        latest = last_by(
            batch.rows.filter(is_valid).drop(*MESSAGE_COLUMNS),
            ["doc_id"],
            ["change_seq", "ts_ms"],
        )
        # Snapshot records have no sequence number, and nulls sort first in a struct, so they precede any change.
        sort_key = F.struct("change_seq", "ts_ms")
        existing = self._documents.read(batch.number, among=latest.select("doc_id"))
        previous = existing.select(
            "doc_id",
            sort_key.alias("old_rank"),
            F.col("market_count").alias("old_count"),
        )
        newer = latest.join(previous, "doc_id", "left").filter(
            F.coalesce(sort_key > F.col("old_rank"), F.lit(True))
        )
        with cached(
            newer.withColumn(
                "market_count", F.zeroifnull(F.array_size("supported_markets"))
            )
        ) as updates:
            market_numbers = F.array_remove(
                F.sequence(F.lit(0), F.greatest("market_count", "old_count")), 0
            )
            market = F.get("supported_markets", F.col("market_number") - 1)
            markets = updates.withColumn(
                "market_number", F.explode(market_numbers)
            ).withColumns(
                {
                    "country": market["country"],
                    "currency": market["currency"],
                    "is_deleted": F.col("market_number") > F.col("market_count"),
                }
            )
            self._markets.upsert(markets, batch.number)
            self._documents.upsert(updates, batch.number)


def change_feed_to_warehouse_job(
    spark: SparkSession, topic: Place, warehouse: str, pace: Pace = AVAILABLE_NOW
) -> ChangeWarehouse:
    """Maintain typed tables of a collection's documents and their markets from its CDC topic.

    For each document, the message with the highest sequence number takes precedence, regardless of arrival order.
    """
    tables = ChangeWarehouse(spark, warehouse)
    if not Folder(spark, topic).exists():
        # A collection's topic does not exist until its first change is published.
        Folder(spark, topic).create()
    changes = _parse_changes(read_subscription(spark, topic, pace.limit))
    incremental_load(changes, tables.apply, f"{warehouse}/_checkpoint", pace)
    return tables
