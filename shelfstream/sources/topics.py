"""Topic writers. A topic is an append-only folder of messages that supports multiple writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.groups import filter_new_keys
from shelfstream.operators.messages import empty_attributes
from shelfstream.sources.endpoints import Place
from shelfstream.sources.readers import read_output
from shelfstream.sources.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS
from shelfstream.sources.writers import append_batch

# A derived message also records the id of its source message.
DERIVED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, source_message_id STRING"


def append_if_absent(
    df: DataFrame, table: Place, keys: Sequence[str], rising: str | None = None
) -> None:
    """Append only rows whose keys are not already in the table, making retries idempotent."""
    append_batch(
        filter_new_keys(
            df, read_output(df.sparkSession, table, df.schema), keys, rising
        ),
        table,
    )


def publish_messages(messages: DataFrame, topic: Place) -> None:
    """Append messages and their attributes to a topic, skipping message ids that are already published."""
    append_if_absent(
        messages.select(MESSAGE_COLUMNS), topic, ["message_id"], rising="message_id"
    )


def write_topic(
    payloads: DataFrame, topic: Place, writer: str, batch_name: str
) -> None:
    """Append payloads to a topic without attributes, prefixing each source message id with the writer's name."""
    messages = payloads.select(
        F.concat(F.lit(f"{writer}:"), "message_id").alias("message_id"),
        "publish_time",
        F.lit(None).cast("string").alias("ordering_key"),
        F.col("payload").cast("binary").alias("message_data"),
        empty_attributes().alias("attributes"),
        F.col("message_id").alias("source_message_id"),
    )
    append_batch(messages, topic, batch_name)


def fan_out(payloads: DataFrame, consumers: Sequence[Place], batch_name: str) -> None:
    """Append the same batch to every consumer's folder. Retries skip consumers that already have it."""
    for consumer in consumers:
        append_batch(payloads, consumer, batch_name)
