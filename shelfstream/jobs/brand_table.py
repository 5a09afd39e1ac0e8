"""Upsert the latest events from the topic into the brand table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.events import EVENT_ORDER, with_event_fields
from shelfstream.operators.groups import last_by
from shelfstream.operators.messages import deduplicate_messages, keep_content_where
from shelfstream.sources.schemas import MESSAGE_COLUMNS
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import replace_table

BRAND_FIELDS = [
    "event_id",
    "event_time",
    "display_name",
    "brand_category",
    "status",
    "business_priority",
    "quality_rating",
]


def merge_brands(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the registry and record each brand's `action`. Only a strictly newer event replaces a row."""
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            F.col("new").isNull()
            | (F.col("new.event_time") <= F.col("old.event_time")),
            "kept",
        )
        .otherwise("updated")
    )
    return (
        registry.select("brand_id", F.struct(*BRAND_FIELDS).alias("old"))
        .join(
            updates.select("brand_id", F.struct(*BRAND_FIELDS).alias("new")),
            "brand_id",
            "full",
        )
        .withColumn("action", action)
        .withColumn(
            "row",
            F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new")),
        )
        .select("brand_id", "action", "row.*")
    )


def upsert_brands(registry: DataFrame, messages: DataFrame, output: str) -> DataFrame:
    """Merge each brand's latest event into the registry and write the result as a new version of `output/brands`.

    Messages that are not events or have no brand ID are quarantined in `output/set_aside`.
    """
    has_brand = F.col("brand_id").isNotNull()
    parsed = with_event_fields(messages, "brand_id", *BRAND_FIELDS)
    with cached(keep_content_where(parsed, ~has_brand)) as rows:
        replace_table(
            deduplicate_messages(rows.filter(~has_brand).select(MESSAGE_COLUMNS)),
            f"{output}/set_aside",
        )
        updates = rows.filter(has_brand).select(
            "brand_id", "message_id", "publish_time", *BRAND_FIELDS
        )
        return replace_table(
            merge_brands(registry, last_by(updates, ["brand_id"], EVENT_ORDER)),
            f"{output}/brands",
        )
