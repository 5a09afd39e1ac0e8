"""Test that the output tables written by queries are complete and have the expected contents."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfstream.jobs import brand_table, cleaning, transfer
from shelfstream.operators.changes import get_latest_writes, build_timeline
from shelfstream.plans.registry import discover_queries
from shelfstream.sources.readers import load_table, load_tables
from shelfstream.sources.schemas import MESSAGE_COLUMNS
from shelfstream.sources.writers import current_version_path
from shelfstream.streaming.consumers import routing_key
from tests.results import assert_same_rows, collect_rows, select

QUERIES = discover_queries()


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Run a query on the edge-case tables, writing its output to the test's temporary directory."""
    return lambda name: QUERIES[name](spark, odd_dir, str(tmp_path))


@pytest.fixture
def current(spark, tmp_path):
    return lambda table: spark.read.parquet(
        current_version_path(spark, f"{tmp_path}/{table}")
    )


@pytest.fixture
def assert_holds_messages(odd_dir):
    """Assert that a DataFrame contains exactly the given messages, including payload bytes and attributes."""

    def assert_messages_match(df, from_clause: str) -> None:
        expected = select(
            odd_dir, f"SELECT {', '.join(MESSAGE_COLUMNS)} FROM {from_clause}"
        )
        assert_same_rows(collect_rows(df.select(MESSAGE_COLUMNS)), expected)

    return assert_messages_match


def test_each_request_is_either_valid_or_quarantined(run, current, odd_dir):
    run("validate_requests")
    written_rows = [
        row
        for table in ("valid", "quarantine")
        for row in collect_rows(current(table)["request_id", "payload"])
    ]
    assert_same_rows(
        written_rows,
        select(odd_dir, "SELECT request_id, payload FROM publish_requests"),
    )


@pytest.mark.parametrize("name", ["warehouse_events", "stream_dedupe_events"])
def test_malformed_messages_are_quarantined(
    spark, run, tmp_path, assert_holds_messages, name
):
    run(name)
    assert_holds_messages(
        spark.read.parquet(f"{tmp_path}/quarantine"), "messages WHERE NOT is_object"
    )


def test_routing_partitions_by_route_and_preserves_rows(
    spark, run, tmp_path, assert_holds_messages
):
    run("stream_route_by_type")
    routed_df = spark.read.parquet(f"{tmp_path}/routes")
    assert_holds_messages(routed_df, "inbound_messages")
    partition_values, routing_keys = zip(
        *routed_df.select("route", routing_key()).distinct().collect()
    )
    assert len(set(partition_values)) == len(set(routing_keys)) == len(routing_keys)
    assert Path(tmp_path, "routes", "route=STATUS_CHANGED").is_dir()


def test_archive_compaction_preserves_all_messages(run, current, assert_holds_messages):
    run("compact_topic_archive")
    assert_holds_messages(current("topic"), "messages")


def test_brand_upsert_is_idempotent(
    spark, run, current, odd_dir, tmp_path, assert_holds_messages
):
    merged_df = run("upsert_brands")
    assert_holds_messages(
        current("set_aside"),
        "messages LEFT JOIN fields ON text = payload WHERE brand_id IS NULL",
    )
    rerun_df = brand_table.upsert_brands(
        merged_df, load_table(spark, odd_dir, "inbound_messages"), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(rerun_df),
        collect_rows(merged_df.withColumn("action", F.lit("kept"))),
    )


def test_deduplication_separates_removed_documents_and_is_idempotent(
    run, current, tmp_path
):
    flagged_df = run("remove_double_inserts")
    for table, is_removed in {"documents": False, "removed": True}.items():
        expected = collect_rows(
            flagged_df.filter(F.col("is_removed") == is_removed)["ns", "doc_id"]
        )
        assert expected
        assert_same_rows(collect_rows(current(table)["ns", "doc_id"]), expected)
    assert (
        cleaning.remove_double_inserts(current("documents"), f"{tmp_path}/again")
        .filter("is_removed")
        .isEmpty()
    )


def test_compacted_log_yields_same_latest_writes_as_full_log(spark, run, odd_dir):
    snapshot_df, change_log_df = load_tables(
        spark, odd_dir, "later_documents", "change_log"
    )
    compacted_df = run("cdc_compact_log")
    assert_same_rows(
        collect_rows(get_latest_writes(build_timeline(snapshot_df, compacted_df))),
        collect_rows(get_latest_writes(build_timeline(snapshot_df, change_log_df))),
    )


def test_evolving_table_rerun_has_one_row_per_event_with_type_compatible_values(
    run, odd_dir
):
    run("warehouse_evolving_table")
    events_df = run("warehouse_evolving_table")
    rows = collect_rows(
        events_df.select(
            "message_id",
            F.col("brand_quality_rating").alias("quality_rating"),
            "payload",
        )
    )
    assert_same_rows(
        rows,
        select(
            odd_dir,
            "SELECT message_id, quality_rating, text AS payload FROM topic_events",
        ),
    )


def test_export_matches_reported_json_lines(spark, run, odd_dir, tmp_path):
    report_df = run("export_documents")
    exported_df = transfer.read_export(
        spark, current_version_path(spark, f"{tmp_path}/lines")
    )
    assert_same_rows(
        collect_rows(exported_df), collect_rows(report_df["ns", "json_line"])
    )
    for row in collect_rows(
        report_df.join(load_table(spark, odd_dir, "stored_documents"), ["ns", "doc_id"])
    ):
        added_fields = {"_id": {"$oid": row["doc_id"]}} if row["id_added"] else {}
        assert json.loads(row["json_line"]) == json.loads(row["body"]) | added_fields
