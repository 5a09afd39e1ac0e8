"""Tests that marker commits are atomic per batch and never rename a directory. All rows and outages are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfstream.jobs.publish import read_responses
from shelfstream.plans.store.queries import object_store_job
from shelfstream.sources import keyed_tables
from shelfstream.sources.endpoints import MARKER, Endpoint
from shelfstream.sources.folders import Folder
from shelfstream.sources.indexed_tables import IndexedTable
from shelfstream.sources.readers import read_input, read_output, read_stream
from shelfstream.sources.schemas import MESSAGE_SCHEMA
from shelfstream.sources.topics import publish_messages
from shelfstream.sources.writers import append_batch
from shelfstream.streaming import change_feed, consumers
from shelfstream.streaming.ingest import ingest_job
from shelfstream.streaming.runner import Pace, incremental_load
from shelfstream.streaming.subscriptions import (
    DELIVERED_MESSAGE_SCHEMA,
    retry_nacked_job,
    subscribe_job,
)
from tests.builders import add_file, event, message, request
from tests.results import assert_matches_reference_sql, collect_rows
from tests.test_restarts import OUTAGE, OutageInjector


@pytest.fixture(autouse=True)
def storage_without_folder_renames(monkeypatch):
    original_move_to = Folder.move_to

    def move_file_only(source: Folder, path: str) -> None:
        assert source.is_file(), f"a folder was renamed to {path}"
        original_move_to(source, path)

    monkeypatch.setattr(Folder, "move_to", move_file_only)


def make_marker_endpoint(
    base_dir: Path, name: str, file_format: str = "parquet"
) -> Endpoint:
    return Endpoint(f"{base_dir}/{name}", file_format, commit=MARKER)


def values(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def fail_append_before_marker(df, table: Endpoint, batch_name: str) -> None:
    def raise_outage(source: Folder, path: str) -> None:
        raise OSError(OUTAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match=OUTAGE):
        patch.setattr(Folder, "move_to", raise_outage)
        append_batch(df, table, batch_name)


def test_readers_see_complete_batches_exactly_once_and_ignore_failed_writes(
    spark, tmp_path
):
    table = make_marker_endpoint(tmp_path, "a table")
    batches = []

    def consume_new_batches() -> None:
        stream_df = read_stream(
            spark, table, "id BIGINT, absent STRING", Pace(max_files=1).limit
        )
        incremental_load(
            stream_df,
            lambda batch: batches.append(values(batch.rows, "*")),
            f"{tmp_path}/cursor",
        )

    fail_append_before_marker(spark.range(0, 6, 1, 3), table, "first")
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3
    consume_new_batches()
    assert batches == [] and read_output(spark, table, "id BIGINT").collect() == []
    for _ in range(2):
        append_batch(spark.range(0, 6, 1, 3), table, "first")
    consume_new_batches()
    fail_append_before_marker(spark.range(50, 60), table, "abandoned")
    append_batch(spark.range(6, 9, 1, 2), table, "second")
    append_batch(spark.range(0), table, "empty")
    consume_new_batches()
    assert sorted(batches) == [
        [],
        [(n, None) for n in range(6)],
        [(n, None) for n in range(6, 9)],
    ]
    assert values(read_output(spark, table, "id BIGINT"), "id") == [
        (n,) for n in range(9)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitioned_write_completes_on_retry_and_supports_pruning(
    spark, tmp_path, monkeypatch, capsys, file_format
):
    table = make_marker_endpoint(tmp_path, "routes", file_format)
    schema = "id BIGINT, route STRING"
    rows = [(1, "a"), (2, "b/c 100%"), (3, "b/c 100%")]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    OutageInjector(monkeypatch).run_through(
        lambda: append_batch(df, table, "one", folder_by="route"), table.path
    )
    append_batch(df.filter("id = 1"), table, "two", folder_by="route")
    written_df = read_output(spark, table, schema)
    assert values(written_df, "id", "route") == [(1, "a"), *rows]
    written_df.filter("route = 'a'").explain("formatted")
    assert "PartitionFilters: [isnotnull(route" in capsys.readouterr().out
    assert values(read_output(spark, table / "route=a", "id BIGINT"), "id") == [
        (1,),
        (1,),
    ]


def test_index_is_written_merged_and_read_with_marker_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 2)
    table = IndexedTable(
        spark, make_marker_endpoint(tmp_path, "ids"), "id BIGINT", eager=True
    )
    for batch_index in range(2):
        table.append(spark.range(10 * batch_index, 10 * batch_index + 10, 1, 1))
        assert (
            values(table.values(spark.range(5, 40, 10)), "id")
            == [(5,), (15,)][: batch_index + 1]
        )
    assert [
        path.is_file() for path in Path(tmp_path, "ids_by_id", "merged").glob("span=*")
    ] == [True]


def test_marker_committed_topic_supports_relay_subscription_and_batched_ingest(
    spark, tmp_path
):
    messages = [
        message("2", 1, {"_id": "a", "n": 2}),
        message("1", 0, {"_id": "a"}),
        message("3", 2, "broken"),
    ]
    topic, output, feed, state = (
        make_marker_endpoint(tmp_path, name)
        for name in ("topic", "out", "feed", "state")
    )
    messages_df = read_input(
        spark, add_file(tmp_path, "inbound_messages", messages), MESSAGE_SCHEMA
    )
    for _ in range(2):
        publish_messages(
            messages_df.withColumn(
                "attributes", F.create_map(F.lit("source"), F.lit("shop"))
            ),
            topic,
        )

    consumers.relay_job(spark, topic, "relay", output)
    assert values(read_output(spark, output, MESSAGE_SCHEMA), "message_id") == [
        ("relay:1",),
        ("relay:2",),
        ("relay:3",),
    ]

    subscribe_job(spark, topic, "shop", [feed], state)
    pending_df = retry_nacked_job(spark, "shop", [feed], state).waiting()
    assert values(pending_df, "message_id", "attempt", "attributes") == [
        ("3", 2, {"source": "shop"})
    ]
    assert values(read_output(spark, feed, DELIVERED_MESSAGE_SCHEMA), "message_id") == [
        ("1",),
        ("2",),
    ]

    collection = ingest_job(
        spark,
        topic,
        make_marker_endpoint(tmp_path, "store"),
        "db",
        "items",
        pace=Pace(max_bytes=100),
    )
    outcomes = values(collection.outcomes(), "message_id", "outcome")
    assert outcomes == [("1", "stored"), ("2", "conflict"), ("3", "rejected")]
    assert [path.is_file() for path in Path(tmp_path, "store").rglob("cuts")] == [True]


def test_requests_reach_change_feed_exactly_once_across_outages(
    spark, tmp_path, monkeypatch
):
    requests_path = add_file(
        tmp_path, "publish_requests", [request(1, event()), request(2, "broken")]
    )
    output = make_marker_endpoint(tmp_path, "live")
    OutageInjector(monkeypatch).run_through(
        lambda: change_feed.request_to_change_feed_job(
            spark, requests_path, output, "db", "items"
        ),
        output.path,
    )
    assert values(
        read_responses(spark, output / "publish"), "request_id", "status_code"
    ) == [(1, 200), (2, 400)]
    assert values(
        change_feed.read_change_messages(spark, output / "changes"), "topic", "op"
    ) == [("cdc.db.items", "c")]


def test_object_store_job_does_not_rename_directories(spark, odd_dir):
    assert_matches_reference_sql(
        collect_rows(object_store_job(spark, odd_dir)), object_store_job, odd_dir
    )


def test_rejects_invalid_endpoint_config(spark, tmp_path):
    with pytest.raises(ValueError, match="commit"):
        Endpoint.of({"path": "somewhere", "commit": "hope"})
    with pytest.raises(ValueError, match="only Parquet"):
        read_stream(spark, make_marker_endpoint(tmp_path, "table", "json"), "id BIGINT")
