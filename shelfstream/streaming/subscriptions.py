"""Durable subscriptions: topic fan-out, delivery to consumers, and retries of failed deliveries."""

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.text import folder_name
from shelfstream.operators.deliveries import DELIVERY_KEY
from shelfstream.operators.groups import broadcast_if_small, filter_new_keys
from shelfstream.operators.messages import (
    attribute,
    check_syntax,
    deduplicate_messages,
    fan_out_messages,
    with_payload,
)
from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.indexed_tables import IndexedTable
from shelfstream.sources.readers import Source, as_struct, read_input, read_subscription
from shelfstream.sources.schemas import MESSAGE_SCHEMA, SUBSCRIPTION_SCHEMA
from shelfstream.sources.scratch import materialize, working_folder
from shelfstream.sources.writers import (
    current_version_path,
    list_versions,
    write_version,
)
from shelfstream.streaming.deliveries import (
    Consumers,
    resolve_consumers,
    dispatch_batch,
)
from shelfstream.streaming.nacks import NACKED_MESSAGE_SCHEMA, Backoff, RetryQueue
from shelfstream.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    Pace,
    Sink,
    incremental_load,
)

MESSAGE_COPY_SCHEMA = f"{MESSAGE_SCHEMA}, subscription_name STRING, subscription STRING"
DELIVERED_MESSAGE_SCHEMA = (
    "message_id STRING, publish_time TIMESTAMP, attempt BIGINT, payload STRING"
)

# Adds an `is_accepted` column to messages.
Validator = Callable[[DataFrame], DataFrame]
Clock = Callable[[], datetime]
# Delivery name -> failed consumer -> error.
Failures = dict[str, dict[str, str]]


def _copies_table(spark: SparkSession, output: str) -> IndexedTable:
    return IndexedTable(
        spark, Endpoint(f"{output}/copies"), MESSAGE_COPY_SCHEMA, eager=True
    )


def read_copies(
    spark: SparkSession, output: str, subscription: str | None = None
) -> DataFrame:
    """Read the copies written by `serve_subscriptions_job`, optionally pruned to one subscription's partitions."""
    copies = _copies_table(spark, output).read()
    selected = (
        copies
        if subscription is None
        else copies.filter(F.col("subscription") == folder_name(F.lit(subscription)))
    )
    return selected.drop("subscription")


def serve_subscriptions_job(
    spark: SparkSession,
    topic: Place,
    subscriptions: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Fan out a topic, writing a copy of each message for every matching subscription.

    Subscriptions at the same offset share a single pass over the topic. Those added or changed since the last run
    are backfilled together first. Redeliveries are deduplicated against an index organized by publish date.
    """
    table = _copies_table(spark, output)

    def fan_out(messages: DataFrame, cursors: DataFrame) -> None:
        matched = fan_out_messages(
            deduplicate_messages(messages).withColumn(
                "event_type", attribute("eventType")
            ),
            cursors,
        )
        missing = filter_new_keys(
            matched,
            table.values(matched.select("publish_time", *DELIVERY_KEY)),
            DELIVERY_KEY,
        )
        copies = missing.drop("event_type").withColumn(
            "subscription", folder_name(F.col("subscription_name"))
        )
        table.append(copies, partition_by=["subscription"])

    cursors = materialize(read_input(spark, subscriptions, SUBSCRIPTION_SCHEMA))
    state_path = f"{output}/served"
    if list_versions(spark, state_path):
        changed = cursors.subtract(
            read_input(
                spark, current_version_path(spark, state_path), SUBSCRIPTION_SCHEMA
            )
        )
        if (
            start_micros := changed.select(F.min(F.unix_micros("start_time"))).first()[
                0
            ]
        ) is not None:
            backlog = read_input(spark, topic, MESSAGE_SCHEMA)
            fan_out(
                backlog.filter(
                    F.col("publish_time") >= F.timestamp_micros(F.lit(start_micros))
                ),
                changed,
            )
    write_version(cursors, state_path)
    messages = read_subscription(spark, topic, pace.limit)
    incremental_load(
        messages,
        lambda batch: fan_out(batch.rows, cursors),
        f"{output}/_checkpoint",
        pace,
        cache=False,
    )


def _now() -> datetime:
    return datetime.now(UTC)


def _select_payloads(accepted: DataFrame) -> DataFrame:
    return with_payload(accepted).select(as_struct(DELIVERED_MESSAGE_SCHEMA).names)


def _assign_delivery(validated: DataFrame, delivery_name: str) -> DataFrame:
    return validated.withColumn(
        "delivery", F.when(F.col("is_accepted"), delivery_name)
    ).drop("is_accepted")


def _get_unacknowledged(
    attempts: DataFrame, failures: Failures, backoff: Backoff | None, now: datetime
) -> DataFrame:
    """Return the rows that failed validation or delivery to any consumer, with their `errors` and `due_at`."""
    failed = {delivery: errors for delivery, errors in failures.items() if errors}
    error_map = F.from_json(
        F.lit(json.dumps(failed)), "MAP<STRING, MAP<STRING, STRING>>"
    )
    errors = attempts.sparkSession.range(1, numPartitions=1).select(
        F.explode(error_map).alias("delivery", "errors")
    )
    joined = attempts.drop("errors").join(
        broadcast_if_small(errors) if failed else errors.limit(0), "delivery", "left"
    )
    due_at = (
        F.lit(None).cast("timestamp")
        if backoff is None
        else backoff.due_at(now, F.col("attempt"))
    )
    return joined.filter(
        F.col("delivery").isNull() | F.col("errors").isNotNull()
    ).withColumn("due_at", due_at)


def subscribe_job(
    spark: SparkSession,
    topic: Source,
    subscription: str,
    consumers: Consumers,
    output: Place,
    pace: Pace = AVAILABLE_NOW,
    check: Validator = check_syntax,
    backoff: Backoff | None = None,
    clock: Clock = _now,
) -> RetryQueue:
    """Deliver every valid payload to each consumer, and queue rejected or undelivered messages for retry.

    A consumer is a folder or a function. A failing consumer does not block the others or stop the stream; its rows
    stay queued with the error until they are delivered. The retry queue and checkpoint are stored under
    `output/subscription`. With a `backoff`, queued rows are not retried until their delay has elapsed.
    """
    queue = RetryQueue(spark, output, subscription)
    sinks = resolve_consumers(spark, consumers)

    def deliver(batch: Batch) -> None:
        # Skip a batch that was committed to the queue but not checkpointed; the retry job now handles it.
        if batch.number <= queue.last_batch():
            return
        first_attempt = {
            "subscription_name": F.lit(subscription),
            "attempt": F.lit(1).cast("bigint"),
        }
        attempts = _assign_delivery(batch.rows.withColumns(first_attempt), batch.name)
        accepted = attempts.filter(F.col("delivery").isNotNull())
        # count() populates the batch's cache once, before the consumers read it concurrently.
        errors = (
            dispatch_batch(replace(batch, rows=_select_payloads(accepted)), sinks)
            if accepted.count()
            else {}
        )
        queue.settle_batch(
            batch.number,
            _get_unacknowledged(attempts, {batch.name: errors}, backoff, clock()),
        )

    incremental_load(
        check(read_subscription(spark, topic, pace.limit)),
        deliver,
        f"{queue.folder}/_checkpoint",
        pace,
    )
    return queue


def _redeliver(
    attempts: DataFrame, sinks: Mapping[str, Sink], retry_number: int
) -> Failures:
    """Send each delivery, oldest first, to its pending consumers. Consumers missing from `sinks` keep their errors."""
    deliveries = attempts.filter(F.col("delivery").isNotNull()).groupBy("delivery")
    summary = deliveries.agg(
        F.any_value("errors").alias("errors"), F.min("publish_time").alias("since")
    )
    failures = {}
    for name, errors in summary.orderBy("since", "delivery").drop("since").collect():
        pending_sinks = {
            consumer: sink
            for consumer, sink in sinks.items()
            if errors is None or consumer in errors
        }
        retained_errors = {
            consumer: error
            for consumer, error in (errors or {}).items()
            if consumer not in sinks
        }
        batch = Batch(
            _select_payloads(attempts.filter(F.col("delivery") == name)),
            retry_number,
            name,
        )
        failures[name] = retained_errors | dispatch_batch(batch, pending_sinks)
    return failures


def retry_nacked_job(
    spark: SparkSession,
    subscription: str,
    consumers: Consumers,
    output: Place,
    check: Validator = check_syntax,
    backoff: Backoff | None = None,
    clock: Clock = _now,
) -> RetryQueue:
    """Retry a subscription's queued messages that are due.

    Rejected rows are revalidated. Failed deliveries are resent only to the consumers that failed, with their original
    batch grouping and names. The next call resumes an interrupted retry without delivering duplicates. Safe to run
    while the subscription's stream is active.
    """
    queue = RetryQueue(spark, output, subscription)
    retry = queue.begin_retry(clock())
    queue_id = hashlib.sha256(
        Folder(spark, queue.folder).qualified().encode()
    ).hexdigest()[:16]
    due = queue.read(retry.due).withColumn("attempt", F.col("attempt") + 1)
    was_rejected = F.col("delivery").isNull()
    validated = _assign_delivery(
        check(due.filter(was_rejected)), f"retry-{queue_id}-{retry.number}"
    ).select(due.columns)
    with working_folder(spark) as staging_dir:
        validated.union(due.filter(~was_rejected)).write.parquet(
            f"{staging_dir}/offered", partitionBy="delivery"
        )
        attempts = read_input(spark, f"{staging_dir}/offered", NACKED_MESSAGE_SCHEMA)
        failures = _redeliver(
            attempts, resolve_consumers(spark, consumers), retry.number
        )
        queue.end_retry(
            retry, _get_unacknowledged(attempts, failures, backoff, clock())
        )
    return queue
