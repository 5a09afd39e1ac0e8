"""Tests for jobs using caller-supplied streams, consumers and collections. All messages and outages are synthetic."""

import json
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfstream.cli import build_parser
from shelfstream.plans.messaging.feeds import feed_folders, received
from shelfstream.sources.collections import Collection
from shelfstream.sources.readers import read_input, read_output, read_subscription
from shelfstream.sources.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from shelfstream.streaming import change_feed, consumers, ingest
from shelfstream.streaming.deliveries import dispatch_batch
from shelfstream.streaming.nacks import Backoff, RetryQueue
from shelfstream.streaming.runner import Batch, Pace, running
from shelfstream.streaming.subscriptions import (
    DELIVERED_MESSAGE_SCHEMA,
    retry_nacked_job,
    subscribe_job,
)
from tests.builders import add_file, at, document, message
from tests.test_long_streams import corrupt
from tests.test_restarts import OutageInjector
from tests.test_streams import collect_sorted_rows


class RecordingConsumer:
    """Test consumer that records rows by batch name and can be configured to fail before or after the write."""

    def __init__(self, failure_stage: str | None = None):
        self.fails = failure_stage
        self.calls = 0
        self.batches = {}

    def __call__(self, batch: Batch) -> None:
        self.calls += 1
        if self.fails != "before":
            self.batches.setdefault(
                batch.name, collect_sorted_rows(batch.rows, "message_id", "attempt")
            )
        if self.fails:
            raise ConnectionError(f"failed {self.fails} the write")

    @property
    def rows(self) -> list[tuple]:
        return sorted(row for rows in self.batches.values() for row in rows)


def test_failed_deliveries_are_nacked_and_retried_without_duplicates(spark, tmp_path):
    add_file(
        tmp_path,
        "inbound_messages",
        [message("1", 0, {}, source="a")] * 2 + [message("2", 0, "[]")],
    )
    topic = add_file(tmp_path, "inbound_messages", [message("3", 1, {})])
    sinks = {
        "sound": RecordingConsumer(),
        "down": RecordingConsumer("before"),
        "unsure": RecordingConsumer("after"),
    }
    retry_queue = subscribe_job(
        spark, topic, "shop", sinks, str(tmp_path), Pace(max_files=1)
    )
    errors = {
        "down": "ConnectionError: failed before the write",
        "unsure": "ConnectionError: failed after the write",
    }
    pending_df = (
        retry_queue.waiting()
        .orderBy("message_id")
        .select("message_data", "attributes", "attempt", "errors")
    )
    duplicate_row = (b"{}", {"source": "a"}, 1, errors)
    assert pending_df.collect() == [
        duplicate_row,
        duplicate_row,
        (b"[]", {}, 1, None),
        (b"{}", {}, 1, errors),
    ]

    sinks["unsure"].fails = sinks["down"].fails = None
    retry_nacked_job(
        spark,
        "shop",
        {name: sinks[name] for name in ("sound", "unsure")},
        str(tmp_path),
    )
    still_pending = {
        (row.message_id, row.attempt, *(row.errors or ()))
        for row in retry_queue.waiting().collect()
    }
    assert still_pending == {("1", 2, "down"), ("2", 2), ("3", 2, "down")}
    retry_nacked_job(spark, "shop", sinks, str(tmp_path))
    assert collect_sorted_rows(retry_queue.waiting(), "message_id", "attempt") == [
        ("2", 3)
    ]
    assert sinks["sound"].rows == sinks["unsure"].rows == [("1", 1), ("1", 1), ("3", 1)]
    assert (sinks["down"].rows, sinks["sound"].calls) == (
        [("1", 3), ("1", 3), ("3", 3)],
        2,
    )


def test_replayed_nacked_batch_is_deferred_to_retry_job(spark, tmp_path, monkeypatch):
    topic = add_file(tmp_path, "inbound_messages", [message("1", 0, {})])
    blocked_path = tmp_path / "feed"
    consumer = RecordingConsumer("before")
    blocked_path.write_text("a file where the consumer's folder should be")
    job_args = ("shop", [str(blocked_path), consumer], f"{tmp_path}/output")
    OutageInjector(monkeypatch).writes_left[f"{tmp_path}/output"] = 1
    with pytest.raises(StreamingQueryException):
        subscribe_job(spark, topic, *job_args)
    blocked_path.unlink()
    consumer.fails = None
    assert len(subscribe_job(spark, topic, *job_args).waiting().first().errors) == 2
    assert retry_nacked_job(spark, *job_args).waiting().isEmpty()
    assert (
        collect_sorted_rows(
            read_output(spark, str(blocked_path), DELIVERED_MESSAGE_SCHEMA),
            "message_id",
            "attempt",
        )
        == consumer.rows
        == [("1", 2)]
    )


def test_hanging_consumer_does_not_block_other_consumers(spark):
    delivered = Event()

    def hang_then_fail(batch: Batch) -> None:
        raise TimeoutError(delivered.wait(60))

    errors = dispatch_batch(
        Batch(spark.range(1), 1, "only"),
        {"slow": hang_then_fail, "quick": lambda batch: delivered.set()},
    )
    assert errors == {"slow": "TimeoutError: True"}


def test_retry_with_backoff_reads_only_due_rows(spark, tmp_path):
    job_args = ("shop", [RecordingConsumer()], str(tmp_path))
    backoff = Backoff(timedelta(minutes=10), timedelta(minutes=30))
    for minute in (0, 100):
        topic = add_file(
            tmp_path, "inbound_messages", [message(str(minute), minute, "[]")]
        )
        subscribe_job(
            spark, topic, *job_args, backoff=backoff, clock=partial(at, minute)
        )
    [not_due_file] = tmp_path.glob("shop/nacked/batch=2/*/*.parquet")
    original_bytes = not_due_file.read_bytes()
    corrupt([not_due_file])
    for minute in (9, 10, 29, 30):
        retry_nacked_job(spark, *job_args, backoff=backoff, clock=partial(at, minute))
    not_due_file.write_bytes(original_bytes)
    pending = (
        RetryQueue(spark, str(tmp_path), "shop")
        .waiting()
        .orderBy("due_at")
        .select("attempt", "due_at")
        .toArrow()
    )
    assert pending.to_pylist() == [
        {"attempt": 3, "due_at": at(60)},
        {"attempt": 1, "due_at": at(110)},
    ]
    assert len(list(tmp_path.glob("shop/waiting/*/*/*.parquet"))) == 2


def test_payload_sizes_are_computed_in_one_scan_per_feed(spark, tmp_path, monkeypatch):
    unique_messages = [
        message("empty", 1, None),
        message("broken", 2, b"\xff"),
        message("wide", 3, '{"ß":1}'),
    ]
    topic = add_file(
        tmp_path,
        "inbound_messages",
        [message("twice", 0, {}), message(None, 4, "null")] * 2 + unique_messages,
    )
    feeds = feed_folders(str(tmp_path))
    retry_queue = subscribe_job(spark, topic, "shop", feeds, str(tmp_path))
    baseline_rows = (
        received(feeds, retry_queue)
        .withColumn("payload", F.octet_length("payload"))
        .collect()
    )

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    sizes_df = received(feeds, retry_queue, F.octet_length)
    assert (
        sizes_df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        == len(feeds) + 1
    )
    accepted = [
        ("twice", 2, 1, 2),
        (None, 2, 1, 4),
        ("empty", 1, 1, 0),
        ("wide", 1, 1, 8),
    ]
    expected = [
        ("nacked", "broken", 1, 1, 3),
        *[(feed, *row) for feed in feeds for row in accepted],
    ]
    assert Counter(sizes_df.collect()) == Counter(baseline_rows) == Counter(expected)


def test_cli_parses_consumers_and_backoff():
    options = [
        "--subscription",
        "shop",
        "--consumers",
        "a",
        "b",
        "--output",
        "out",
        "--backoff",
        "1.5,60",
    ]
    parsed = build_parser().parse_args(["retry-nacked", *options])
    assert (parsed.consumers, parsed.backoff) == (
        ["a", "b"],
        Backoff(timedelta(seconds=1.5), timedelta(minutes=1)),
    )


def test_jobs_support_non_file_streaming_source(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=4, numPartitions=1)
        .load()
    )
    descending_time_expr = "timestamp_seconds(100 - value)"
    topic_df = rate_df.selectExpr(
        "value AS message_id",
        f"{descending_time_expr} AS publish_time",
        "NULL AS ordering_key",
        "to_json(struct(value % 3 AS _id)) AS message_data",
        "NULL AS attributes",
        "'clashing' AS file_path",
    )
    changes_df = rate_df.selectExpr(
        "value % 6 AS change_seq",
        "'db.c' AS ns",
        "'a' AS doc_id",
        "'delete' AS op_type",
    )
    changes_df = changes_df.selectExpr(
        "*",
        "timestamp_seconds(0) AS changed_at",
        "NULL AS captured_at",
        "NULL AS full_document",
    )
    documents_df = read_input(
        spark,
        add_file(tmp_path, "stored_documents", [document("a", {})]),
        DOCUMENT_SCHEMA,
    )
    consumer = RecordingConsumer()
    jobs = [
        partial(ingest.ingest_job, spark, topic_df, f"{tmp_path}/store", "db", "c"),
        partial(subscribe_job, spark, topic_df, "shop", [consumer], str(tmp_path)),
        partial(consumers.relay_job, spark, topic_df, "relay", f"{tmp_path}/outbound"),
        partial(
            change_feed.cdc_job, spark, documents_df, changes_df, f"{tmp_path}/changes"
        ),
    ]
    for trigger_policy in (Pace(max_bytes=150), Pace()):
        with running(trigger_policy, *jobs) as streams:
            streams.wait()
    outcomes = collect_sorted_rows(
        Collection(spark, f"{tmp_path}/store", "db", "c").outcomes(),
        "message_id",
        "outcome",
    )
    assert outcomes == [
        (str(n), "stored" if n in (1, 2, 3) else "conflict") for n in range(8)
    ]
    assert (
        len(consumer.rows)
        == read_output(spark, f"{tmp_path}/outbound", MESSAGE_SCHEMA).count()
        == 8
    )
    assert collect_sorted_rows(
        change_feed.read_change_messages(spark, f"{tmp_path}/changes"), "op"
    ) == [("d",)] * 6 + [("r",)]


def test_read_subscription_rejects_batch_dataframe_or_missing_columns(spark):
    with pytest.raises(ValueError, match="must be a streaming"):
        read_subscription(spark, spark.range(1))
    with pytest.raises(ValueError, match="lacks the columns message_id, publish_time"):
        read_subscription(spark, spark.readStream.format("rate").load())


def test_interrupted_snapshot_resumes_with_original_cutoff(
    spark, tmp_path, monkeypatch
):
    collection_args = (f"{tmp_path}/batch=9/store", "catalog_db", "products")
    changes_path = f"{tmp_path}/changes"
    collection = Collection(spark, *collection_args)
    run_change_feed = partial(
        change_feed.snapshot_then_follow_job,
        spark,
        *collection_args,
        changes_path,
        pace=Pace(max_files=1),
    )

    def insert_document(doc_id: str, minute: int) -> None:
        topic = add_file(
            tmp_path / doc_id,
            "inbound_messages",
            [message(doc_id, minute, {"_id": doc_id})],
        )
        collection.insert_documents(read_input(spark, topic, MESSAGE_SCHEMA))

    collection.start_from(
        read_input(
            spark,
            add_file(tmp_path, "stored_documents", [document("old", {})]),
            DOCUMENT_SCHEMA,
        )
    )
    insert_document("held", 999)
    OutageInjector(monkeypatch).writes_left[changes_path] = 3
    with pytest.raises(StreamingQueryException):
        run_change_feed()
    insert_document("late", -999)
    for _ in range(2):
        run_change_feed()
    payloads = [
        json.loads(text)
        for (text,) in collect_sorted_rows(
            change_feed.read_change_messages(spark, changes_path), "payload"
        )
    ]
    published = [
        (payload["key"], payload["op"], payload["source"]["snapshot"])
        for payload in payloads
    ]
    assert published == [("held", "r", True), ("late", "c", False), ("old", "r", True)]
