"""Operators on brand events, which are messages whose payload is a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.fields import with_fields
from shelfstream.operators.groups import last_by
from shelfstream.operators.messages import ARRIVAL_ORDER, message_text

EVENT_ORDER = ["event_time", *ARRIVAL_ORDER]


def with_event_fields(messages: DataFrame, *names: str) -> DataFrame:
    """Add `is_object` and the requested fields. `event_time` is the event timestamp, falling back to publish time."""
    fields = dict.fromkeys(
        "event_timestamp" if name == "event_time" else name for name in names
    )
    parsed = with_fields(messages, message_text(), *fields)
    if "event_time" in names:
        return parsed.withColumn(
            "event_time", F.coalesce("event_timestamp", "publish_time")
        )
    return parsed


def extract_events(messages: DataFrame, *names: str) -> DataFrame:
    """Return the arrival order columns and requested fields of every event, including redeliveries."""
    return (
        with_event_fields(messages, *names)
        .filter("is_object")
        .select("message_id", "publish_time", *names)
    )


def events(messages: DataFrame, *names: str) -> DataFrame:
    """Return deduplicated events. Payloads are parsed first, so only the requested fields are shuffled."""
    return extract_events(messages, *names).distinct()


def extract_brand_events(messages: DataFrame, *names: str) -> DataFrame:
    """Return deduplicated events with a non-null `brand_id`, including `event_time` and the requested fields."""
    return events(messages, "brand_id", "event_time", *names).filter(
        F.col("brand_id").isNotNull()
    )


def current_brands(messages: DataFrame, *names: str) -> DataFrame:
    """Return each brand's latest event by `EVENT_ORDER`, which is a full snapshot of the brand's state."""
    brand_events = extract_events(messages, "brand_id", "event_time", *names).filter(
        F.col("brand_id").isNotNull()
    )
    return last_by(brand_events, ["brand_id"], EVENT_ORDER)


def market_countries() -> Column:
    """Return the distinct countries in `supported_markets`, or null if that column is null."""
    return F.array_distinct(F.array_compact(F.col("supported_markets.country")))
