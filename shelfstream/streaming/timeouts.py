"""Detect acknowledgement timeouts by matching the message stream with the delivery stream.

A stream-stream outer join needs watermarks, which would drop late rows and delay the newest messages.
Instead, both streams are written to a narrow fact table, and each batch re-evaluates the (subscription,
message) pairs it affects. The result therefore does not depend on which stream is ahead.

An unacknowledged message stays in the `waiting` table until the streams have passed its deadline, and
only then moves to `alerts`. An on-time acknowledgement that arrives late retracts the alert.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.deliveries import DELIVERY_KEY, ack_time
from shelfstream.operators.groups import salted_join
from shelfstream.operators.messages import attribute, fan_out_messages
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_input, read_stream, read_subscription
from shelfstream.sources.schemas import DELIVERY_SCHEMA, SUBSCRIPTION_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, incremental_load

ACK_DEADLINE = timedelta(minutes=10)

# Each fact is either an expected delivery with its deadline, or a single delivery attempt.
FACT_SCHEMA = (
    "subscription_name STRING, message_id STRING, deadline TIMESTAMP, delivery_id BIGINT, delivered_at TIMESTAMP, "
    "acked_at TIMESTAMP"
)


def _tables(spark: SparkSession, output: str) -> list[KeyedTable]:
    """Return the `waiting` and `alerts` tables."""
    schema = "subscription_name STRING, message_id STRING, deadline TIMESTAMP, attempts BIGINT"
    return [
        KeyedTable(spark, f"{output}/{name}", schema, DELIVERY_KEY)
        for name in ("waiting", "alerts")
    ]


def read_timeouts(
    spark: SparkSession, output: str, as_of: datetime | None = None, ended: bool = False
) -> DataFrame:
    """Return the expected deliveries that were not acknowledged by their deadline.

    Event time does not advance on idle streams. Pass `as_of` to also include pending messages with a deadline before
    that time, or set `ended` to include all of them when no more input will arrive.
    """
    tables = _tables(spark, output)
    committed_version = min(table.latest_version() for table in tables)
    pending, alerts = (table.read(before=committed_version + 1) for table in tables)
    return alerts.unionByName(
        pending.filter(F.lit(ended) | (F.col("deadline") < F.lit(as_of)))
    )


def _batch_watermark(batch_df: DataFrame) -> Column:
    """Return the slower stream's latest event time in a batch. A stream with no rows is treated as caught up."""
    return batch_df.select(
        F.least(F.max("publish_time"), F.max("delivered_at"))
    ).scalar()


def _write_deadline_results(results: DataFrame, batch: Batch, output: str) -> None:
    """Update `waiting` and `alerts` with a batch's deadline check results and any newly expired pending messages."""
    pending, alerts = _tables(results.sparkSession, output)
    is_due = F.col("deadline") < _batch_watermark(batch.rows)
    is_on_time = F.col("is_on_time")
    expired = (
        pending.read(before=batch.number)
        .filter(is_due)
        .join(results, DELIVERY_KEY, "left_anti")
    )
    existing_alerts = alerts.read(
        before=batch.number, among=results.filter(~is_on_time).select(DELIVERY_KEY)
    )
    updates = (
        results.unionByName(expired.withColumn("is_on_time", F.lit(False)))
        .join(
            existing_alerts.select(*DELIVERY_KEY, F.lit(True).alias("was_due")),
            DELIVERY_KEY,
            "left",
        )
        .withColumn("is_due", F.coalesce("was_due", is_due))
    )
    with cached(updates):
        pending.upsert(
            updates.withColumn("is_deleted", is_on_time | F.col("is_due")), batch.number
        )
        alert_updates = updates.filter(is_on_time | F.col("is_due"))
        alerts.upsert(alert_updates.withColumn("is_deleted", is_on_time), batch.number)


def check_deadlines(facts: DataFrame) -> DataFrame:
    """Compute `attempts` up to the deadline and `is_on_time` per expected delivery. `facts` must be deduplicated."""
    deadline = F.col("deadline")
    deadlines = facts.filter(deadline.isNotNull()).select(*DELIVERY_KEY, "deadline")
    return (
        salted_join(
            facts.drop("deadline"), deadlines, DELIVERY_KEY, spread_by="delivery_id"
        )
        .groupBy(*DELIVERY_KEY, "deadline")
        .agg(
            F.count_if(F.col("delivered_at") <= deadline).alias("attempts"),
            (F.count_if(F.col("acked_at") <= deadline) > 0).alias("is_on_time"),
        )
    )


def ack_timeouts_job(
    spark: SparkSession,
    topic: str,
    deliveries: str,
    subscriptions: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain an alert table of messages that a subscription has not acknowledged within ten minutes.

    Subscriptions are reloaded for each batch, so a new subscription is monitored from the time it is added.
    """
    messages = read_subscription(spark, topic, pace.limit).select(
        "message_id", "publish_time", attribute("eventType").alias("event_type")
    )
    attempts = read_stream(spark, deliveries, DELIVERY_SCHEMA, pace.limit).select(
        *DELIVERY_KEY, "delivery_id", "delivered_at", ack_time().alias("acked_at")
    )
    facts = KeyedTable(
        spark,
        f"{output}/facts",
        FACT_SCHEMA,
        [*DELIVERY_KEY, "delivery_id"],
        looked_up_by=DELIVERY_KEY,
    )

    def process_batch(batch: Batch) -> None:
        is_attempt = F.col("delivery_id").isNotNull()
        published = batch.rows.filter(~is_attempt).select(messages.columns)
        expected = fan_out_messages(
            published, read_input(spark, subscriptions, SUBSCRIPTION_SCHEMA)
        ).select(
            *DELIVERY_KEY,
            (F.col("publish_time") + F.lit(ACK_DEADLINE)).alias("deadline"),
        )
        batch_attempts = batch.rows.filter(is_attempt).select(attempts.columns)
        with cached(
            expected.unionByName(batch_attempts, allowMissingColumns=True).distinct()
        ) as new_facts:
            facts.upsert(new_facts, batch.number)
            with cached(
                facts.read(among=new_facts.select(DELIVERY_KEY).distinct())
            ) as affected_facts:
                with cached(check_deadlines(affected_facts)) as results:
                    _write_deadline_results(results, batch, output)

    incremental_load(
        messages.unionByName(attempts, allowMissingColumns=True),
        process_batch,
        f"{output}/_checkpoint",
        pace,
    )
