"""Operators on the messages of a topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.dialects import (
    detect_dialects,
    take_first_object,
    tokenize_shell_json,
    to_strict_json,
)
from shelfstream.functions.json_text import is_deliverable, is_json_object
from shelfstream.functions.text import byte_count, decode_utf8, root_upper
from shelfstream.operators.fields import evaluate_once
from shelfstream.operators.groups import broadcast_if_small
from shelfstream.operators.key_filters import KeyFilter
from shelfstream.sources.scratch import materialize

ARRIVAL_ORDER = ["publish_time", "message_id"]
CONTENT_COLUMNS = ["ordering_key", "message_data", "attributes"]


def message_text() -> Column:
    """Decode the message data as UTF-8. The result is never null."""
    return decode_utf8(F.col("message_data"))


def message_size() -> Column:
    """Return the size of the message data in bytes, or 0 if there is no data."""
    return byte_count(F.col("message_data"))


def attribute(key: str) -> Column:
    """Return a routing attribute, or null if the key or the attribute map is missing."""
    return F.try_element_at("attributes", F.lit(key))


def empty_attributes() -> Column:
    return F.create_map().cast("map<string, string>")


def attribute_map(**values: Column) -> Column:
    """Build an attribute map from the given values, cast to strings."""
    return F.create_map(
        *[
            part
            for key, value in values.items()
            for part in (F.lit(key), value.cast("string"))
        ]
    )


def add_attributes(messages: DataFrame, **values: Column) -> DataFrame:
    """Add or overwrite the given attributes, preserving all others."""
    other_attributes = F.map_filter(
        F.coalesce("attributes", empty_attributes()), lambda key, _: ~key.isin(*values)
    )
    return messages.withColumn(
        "attributes", F.map_concat(other_attributes, attribute_map(**values))
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add `payload`, the message data decoded as text."""
    return messages.withColumn("payload", message_text())


def normalize_lenient_json(messages: DataFrame) -> DataFrame:
    """Rewrite shell-notation objects as strict JSON and list the non-standard syntax used in `dialects`.

    Strict JSON objects skip the slower lenient parser and are left unchanged. Unparseable data is also unchanged.
    """
    tokens = F.col("tokens")
    object_tokens = F.col("used")
    strict_json = F.col("rewritten")
    parsed = (
        evaluate_once(
            messages,
            tokens=F.when(
                ~is_json_object(message_text()), tokenize_shell_json(message_text())
            ),
        )
        .transform(evaluate_once, used=take_first_object(tokens))
        .transform(evaluate_once, rewritten=to_strict_json(object_tokens))
        .transform(
            evaluate_once,
            dialects=F.when(
                is_json_object(strict_json), detect_dialects(tokens, object_tokens)
            ),
        )
    )
    data = F.when(F.col("dialects").isNotNull(), strict_json.cast("binary")).otherwise(
        F.col("message_data")
    )
    return parsed.withColumn("message_data", data).select(*messages.columns, "dialects")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries from a batch. Most duplicates are removed before the shuffle, however many there are."""
    return messages.dropDuplicates(["message_id"])


def keep_content_where(messages: DataFrame, condition: Column) -> DataFrame:
    """Null out the content columns of rows that do not match `condition`, to reduce shuffle and cache size."""
    return messages.withColumns(
        {name: F.when(condition, F.col(name)) for name in CONTENT_COLUMNS}
    )


def join_messages(
    rows: DataFrame, messages: DataFrame, how: str = "inner", **derived: Column
) -> DataFrame:
    """Join a batch of rows to messages on `message_id`. If given, `derived` columns replace the message content.

    The topic is Bloom-filtered during the scan, so few unmatched messages are shuffled.
    """
    rows = materialize(rows)
    candidates = KeyFilter(rows, ["message_id"]).passing(messages)
    if derived:
        candidates = candidates.withColumns(derived).select(*ARRIVAL_ORDER, *derived)
    return rows.join(deduplicate_messages(candidates), "message_id", how)


def check_syntax(messages: DataFrame) -> DataFrame:
    """Add `is_accepted`, which is true if a subscriber can parse the payload. Fields are not validated."""
    return messages.withColumn("is_accepted", is_deliverable(message_text()))


def split_ack_nack(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into acked payloads to forward and nacked messages with all their original columns."""
    acked = with_payload(checked.filter("is_accepted")).drop(*CONTENT_COLUMNS)
    return acked.drop("is_accepted"), checked.filter(~F.col("is_accepted")).drop(
        "is_accepted"
    )


def uppercase_payloads(messages: DataFrame) -> DataFrame:
    """Convert the entire payload to uppercase, including keys and literals."""
    return messages.withColumn("payload", root_upper(F.col("payload")))


def matches_subscription(start_time: Column, event_type: Column) -> Column:
    """Return whether the message matches a subscription's start time and optional event type filter."""
    return (F.col("publish_time") >= start_time) & (
        event_type.isNull() | (attribute("eventType") == event_type)
    )


def fan_out_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one copy of each message per matching subscription, tagged with `subscription_name`.

    `messages` must have an `event_type` column. Each message is exploded into two join keys, its event type
    and null (for unfiltered subscriptions), so the match can run as an equi-join.
    """
    join_keys = F.array_distinct(F.array("event_type", F.lit(None)))
    subscription_filters = subscriptions.select(
        "subscription_name", "start_time", F.col("event_type").alias("wanted")
    )
    is_match = F.col("offered").eqNullSafe(F.col("wanted")) & (
        F.col("publish_time") >= F.col("start_time")
    )
    return (
        messages.withColumn("offered", F.explode(join_keys))
        .join(broadcast_if_small(subscription_filters), is_match)
        .select("subscription_name", *messages.columns)
    )
