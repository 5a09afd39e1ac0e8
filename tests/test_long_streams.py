"""Tests that per-batch cost does not grow with the stream's history.

All messages are synthetic, and files are deliberately corrupted to verify that they are never read.
"""

import json
from collections import Counter
from pathlib import Path

import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.sql import functions as F

from shelfstream.jobs.publish import Publisher, read_responses
from shelfstream.operators.changes import (
    changed_documents_filter,
    digest,
    diff_snapshots,
)
from shelfstream.sources import keyed_tables
from shelfstream.sources.collections import Collection
from shelfstream.sources.folders import Folder
from shelfstream.sources.journals import Journal
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_input, read_output, read_subscription
from shelfstream.sources.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.streaming.arrival import arrival_order_writer
from shelfstream.streaming.copies import deduplicating_writer
from shelfstream.streaming.runner import AVAILABLE_NOW, Batch, Pace, batch_writer
from tests.builders import add_file, event, message, request

MINUTES_PER_DAY = 24 * 60


def corrupt(files: list[Path]) -> None:
    assert files
    for file in files:
        file.write_bytes(b"no Parquet")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 21])
def test_finds_last_batch_number_without_directory_listing(spark, tmp_path, count):
    for batch_number in range(1, count + 1):
        Path(tmp_path, f"batch={batch_number}").mkdir()
    assert Folder(spark, str(tmp_path)).last_number("batch") == count


def test_first_journal_entry_is_not_overwritten(spark, tmp_path):
    assert [
        Journal(spark, str(tmp_path)).first({"größe": size}) for size in (1, 2)
    ] == [{"größe": 1}] * 2


def test_planning_py4j_calls_stay_roughly_constant_as_versions_grow(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    keys_df = spark.range(3)
    call_counts = Counter()
    table.start_from(spark.range(2))
    entry = Path(tmp_path, "_spans", "entry=1").read_text()
    original_send = ClientServerConnection.send_command

    def count_and_send(connection: ClientServerConnection, command: str) -> str:
        call_counts[num_versions, scenario] += command.startswith("c")
        return original_send(connection, command)

    assert table.read(among=keys_df).count() == 2
    for num_versions in (50, 5_000):
        for version in range(2, num_versions + 1):
            Path(tmp_path, "_spans", f"entry={version}").write_text(entry)
            Path(tmp_path, "upserts", f"version={version}").mkdir(exist_ok=True)
        with monkeypatch.context() as patch:
            patch.setattr(ClientServerConnection, "send_command", count_and_send)
            for scenario in ("after a stop", "running"):
                table.read(before=num_versions + 1, among=keys_df)
    assert 0 < call_counts[5_000, "running"] <= call_counts[50, "running"]
    assert call_counts[5_000, "after a stop"] < 1.5 * call_counts[50, "after a stop"]


def test_lookup_uses_dynamic_partition_pruning_without_collect(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    keys_df = spark.range(7, 8)
    table.start_from(spark.range(20_000))
    [span_dir] = Path(tmp_path, "merged").glob("span=*")
    target_bucket = (
        f"bucket={spark.read.parquet(str(span_dir)).filter('id = 7').first().bucket}"
    )
    corrupt(
        [
            file
            for file in tmp_path.rglob("*.parquet")
            if file.parent.name != target_bucket
        ]
    )
    with cached(keys_df), monkeypatch.context() as patch:
        patch.setattr(type(keys_df), "collect", None)
        assert table.read(among=keys_df).toArrow().to_pydict() == {"id": [7]}


def test_deduplication_prunes_day_partitions_and_emits_each_row_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 2)
    table, consumed_ids = f"{tmp_path}/distinct", []
    Path(table).mkdir()

    def consume_batch(batch: Batch) -> None:
        consumed_ids.extend(row.message_id for row in batch.rows.collect())

    def run_pipeline(*minutes: int) -> None:
        topic = add_file(
            tmp_path,
            "inbound_messages",
            [message(str(minute), minute, {}) for minute in minutes],
        )
        consumer = batch_writer(
            read_subscription(spark, table),
            consume_batch,
            f"{tmp_path}/follower",
            cache=False,
        )
        AVAILABLE_NOW.run_chain(
            [deduplicating_writer(read_subscription(spark, topic), table), consumer]
        )

    run_pipeline(0, 0, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)
    run_pipeline(1, MINUTES_PER_DAY, MINUTES_PER_DAY + 1, 2 * MINUTES_PER_DAY + 1)
    state_dir = Path(table, "_checkpoint", "seen")
    merged_partitions = sorted(
        file.parent.name for file in state_dir.glob("merged/*/*/*.parquet")
    )
    assert merged_partitions == ["day=2025-03-03", "day=2025-03-04", "day=2025-03-05"]
    monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 8)
    corrupt(
        [
            *state_dir.glob("upserts/*/*/*.parquet"),
            *state_dir.glob("merged/*/day=2025-03-04/*.parquet"),
        ]
    )
    run_pipeline(-400 * MINUTES_PER_DAY, 0, 2, 2 * MINUTES_PER_DAY + 1)
    assert sorted(map(int, consumed_ids)) == [
        -400 * MINUTES_PER_DAY,
        0,
        1,
        2,
        MINUTES_PER_DAY,
        MINUTES_PER_DAY + 1,
        2 * MINUTES_PER_DAY,
        2 * MINUTES_PER_DAY + 1,
    ]


def test_same_timestamp_backlog_is_split_into_ordered_batches_of_similar_byte_size(
    spark, tmp_path
):
    messages = [
        message(f"{i:03}", 0, "x" * (5_000 if i < 80 else 500)) for i in range(800)
    ]
    topic = [
        add_file(tmp_path, "inbound_messages", messages[start::8]) for start in range(8)
    ][0]
    batches = []

    def record_batch(batch: Batch) -> None:
        batches.append(
            sorted(batch.rows.select("message_id", F.length("message_data")).collect())
        )

    trigger_policy = Pace(max_files=1)
    trigger_policy.run(
        arrival_order_writer(
            spark, topic, record_batch, f"{tmp_path}/checkpoint", trigger_policy
        )
    )
    batch_sizes = [sum(size for _, size in batch_rows) for batch_rows in batches]
    assert len(batches) == 8 and max(batch_sizes) < 1.2 * min(batch_sizes)
    assert [message_id for batch_rows in batches for message_id, _ in batch_rows] == [
        row["message_id"] for row in messages
    ]


def test_publish_reads_each_request_once_without_caching(spark, tmp_path, monkeypatch):
    rows = [
        request(1, event()),
        request(2, event(eventType=None)),
        request(3, "{"),
        request(4, None),
    ]
    requests_df = read_input(
        spark, add_file(tmp_path, "publish_requests", rows), REQUEST_SCHEMA
    )
    publisher = Publisher(spark, f"{tmp_path}/topic", str(tmp_path), run_number=1)
    original_move_to = Folder.move_to

    def move_and_corrupt_input(folder: Folder, path: str) -> None:
        original_move_to(folder, path)
        corrupt(list(tmp_path.glob("publish_requests.parquet/*")))

    monkeypatch.setattr(Folder, "move_to", move_and_corrupt_input)
    monkeypatch.setattr(type(requests_df), "persist", None)
    publisher.publish(requests_df)
    responses_df = read_responses(spark, str(tmp_path)).select(
        "request_id", "status_code"
    )
    assert sorted(responses_df.collect()) == [(1, 200), (2, 500), (3, 400), (4, 400)]
    [published] = read_output(spark, f"{tmp_path}/topic", MESSAGE_SCHEMA).collect()
    assert json.loads(published.message_data) == event()


def test_insert_reads_input_once_and_skips_processed_messages(spark, tmp_path):
    collection = Collection(spark, str(tmp_path), "db", "items")
    read_count = spark.sparkContext.accumulator(0)
    initial_messages = [
        message("1", 0, {"_id": "a"}),
        message("2", 1, {"_id": "a"}),
        message("3", 2, "[]"),
    ]
    new_messages = [
        message("4", -1, {"_id": "a"}),
        message("5", 3, {"_id": "b"}),
        message("6", 4, None),
        message(None, 5, "{"),
    ]

    def count_read(row: dict) -> dict:
        read_count.add(1)
        return row

    for batch in (initial_messages, [], (initial_messages + new_messages) * 2):
        read_count.value = 0
        collection.insert_documents(
            spark.createDataFrame(
                spark.sparkContext.parallelize(batch).map(count_read), MESSAGE_SCHEMA
            )
        )
        assert read_count.value == len(batch)
    outcomes = {
        "stored": ["1", "5"],
        "conflict": ["2", "4"],
        "rejected": ["3", "6", None],
    }
    expected = [
        (message_id, outcome) for outcome, ids in outcomes.items() for message_id in ids
    ]
    assert Counter(
        collection.outcomes().select("message_id", "outcome").collect()
    ) == Counter(expected)


def test_snapshot_diff_compares_only_bodies_with_changed_text(spark):
    def make_snapshot(start_id: int, value_expr: str):
        columns = [
            "'db.c' AS ns",
            "string(id) AS doc_id",
            f"concat('{{\"n\":', {value_expr}, '}}') AS body",
        ]
        return spark.range(start_id, start_id + 5_000).selectExpr(*columns)

    old_df = make_snapshot(0, "id")
    new_df = make_snapshot(
        1, "CASE id WHEN 7 THEN '8' WHEN 9 THEN ' 9.0' ELSE string(id) END"
    )
    change_filter = changed_documents_filter(
        *[df.withColumn("body", digest("body")) for df in (old_df, new_df)]
    )
    assert change_filter.passing(old_df.union(new_df)).count() == 6
    assert sorted(row.doc_id for row in diff_snapshots(old_df, new_df).collect()) == [
        "0",
        "5000",
        "7",
    ]
