"""Redeliver, dead-letter and repair messages that consumers failed to process."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.json_text import is_json_object
from shelfstream.functions.json_trees import wrapped_objects
from shelfstream.operators.deliveries import DELIVERY_KEY, find_unacknowledged
from shelfstream.operators.fields import with_fields
from shelfstream.operators.groups import broadcast_if_small, last_by
from shelfstream.operators.messages import (
    add_attributes,
    check_syntax,
    deduplicate_messages,
    with_payload,
    join_messages,
)
from shelfstream.sources.readers import read_output
from shelfstream.sources.schemas import MESSAGE_COLUMNS
from shelfstream.sources.scratch import cached
from shelfstream.sources.topics import DERIVED_MESSAGE_SCHEMA, append_if_absent
from shelfstream.sources.writers import replace_table

DEFAULT_MAX_ATTEMPTS = 5


def find_unacked_messages(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each subscription's delivered but unacknowledged messages, with the latest `attempt` number.

    The message columns are null if the message is no longer in the topic.
    """
    unacked = find_unacknowledged(deliveries).withColumnRenamed("attempts", "attempt")
    return join_messages(unacked, messages, "left")


def redeliver_failed(
    failed: DataFrame,
    output: str,
    handler: Callable[[DataFrame], DataFrame] = check_syntax,
) -> DataFrame:
    """Retry failed messages, and return each with its incremented `attempt` and its `result`.

    `failed` comes from `find_unacked_messages` or from a subscriber's quarantine. `handler` must add `is_accepted`.
    Recovered messages are appended unchanged to `output/recovered`, without duplicates. The rest overwrite
    `output/failed`, ready for the next retry.
    """
    result = (
        F.when(F.col("publish_time").isNull(), "expired")
        .when(F.col("is_accepted"), "recovered")
        .otherwise("failed")
    )
    processed = handler(last_by(failed, DELIVERY_KEY, ["attempt"]))
    retried = processed.withColumns(
        {"attempt": F.col("attempt") + 1, "result": result}
    ).drop("is_accepted")
    with cached(retried):
        is_recovered = F.col("result") == "recovered"
        append_if_absent(
            retried.filter(is_recovered), f"{output}/recovered", DELIVERY_KEY
        )
        still_failing = replace_table(retried.filter(~is_recovered), f"{output}/failed")
    return read_output(
        failed.sparkSession, f"{output}/recovered", retried.schema
    ).unionByName(still_failing)


def send_dead_letters(
    deliveries: DataFrame, subscriptions: DataFrame, messages: DataFrame, topic: str
) -> DataFrame:
    """Append messages that exhausted a subscription's delivery attempts to a dead-letter topic, and return that topic.

    Each dead letter keeps its original data and attributes, and uses its last delivery time as its publish time.
    """
    max_attempts = F.coalesce("max_attempts", F.lit(DEFAULT_MAX_ATTEMPTS))
    exhausted = (
        find_unacknowledged(deliveries)
        .join(
            broadcast_if_small(
                subscriptions.select("subscription_name", "max_attempts")
            ),
            "subscription_name",
        )
        .filter(F.col("attempts") >= max_attempts)
    )
    annotated = add_attributes(
        check_syntax(join_messages(exhausted, messages)),
        deadLetterSubscription=F.col("subscription_name"),
        deadLetterAttempts=F.col("attempts"),
        deadLetterReason=F.when(F.col("is_accepted"), "consumer_failed").otherwise(
            "unreadable"
        ),
    )
    dead_letters = annotated.withColumns(
        {
            "source_message_id": annotated["message_id"],
            "message_id": F.concat_ws(
                ":", F.url_encode("subscription_name"), "message_id"
            ),
            "publish_time": F.col("last_delivered_at"),
        }
    )
    with cached(dead_letters.select(*MESSAGE_COLUMNS, "source_message_id")) as rows:
        append_if_absent(rows, topic, ["message_id"])
    return read_output(messages.sparkSession, topic, DERIVED_MESSAGE_SCHEMA)


def repair_wrapped_payloads(
    messages: DataFrame, retry_topic: str, quarantine: str
) -> DataFrame:
    """Extract events wrapped in JSON arrays or strings, publish them to the retry topic, and return that topic.

    Only payloads that are not already JSON objects are unwrapped. Those that yield no objects are quarantined.
    """
    rejected = deduplicate_messages(
        with_payload(messages).filter(~is_json_object(F.col("payload")))
    )
    with cached(
        rejected.withColumn("objects", wrapped_objects("payload")).drop("payload")
    ) as unwrapped:
        exploded = unwrapped.select(
            F.col("message_id").alias("source_message_id"),
            "publish_time",
            "attributes",
            F.posexplode("objects").alias("position", "found"),
        )
        item_number = F.col("position") + 1
        repaired = add_attributes(
            with_fields(exploded, "found.payload", "event_type", "brand_id"),
            eventType=F.col("event_type"),
            itemNumber=item_number,
            layers=F.col("found.layers"),
        ).withColumns(
            {
                "message_id": F.concat_ws("#", "source_message_id", item_number),
                "ordering_key": F.col("brand_id"),
                "message_data": F.col("found.payload").cast("binary"),
            }
        )
        append_if_absent(
            repaired.select(*MESSAGE_COLUMNS, "source_message_id"),
            retry_topic,
            ["message_id"],
        )
        append_if_absent(
            unwrapped.filter(F.size("objects") == 0).select(MESSAGE_COLUMNS),
            quarantine,
            ["message_id"],
        )
    return read_output(messages.sparkSession, retry_topic, DERIVED_MESSAGE_SCHEMA)
