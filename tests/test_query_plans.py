"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from shelfstream.operators import groups
from shelfstream.operators.events import current_brands
from shelfstream.operators.key_filters import prefiltered_anti_join, prefiltered_join
from shelfstream.operators.messages import (
    check_syntax,
    with_payload,
    uppercase_payloads,
    join_messages,
)
from shelfstream.operators.requests import screen_requests
from shelfstream.plans.registry import discover_queries
from shelfstream.sources.readers import load_table
from tests.builders import add_file, message

QUERIES = discover_queries()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_publish_validation_and_relay_avoid_shuffles_and_python_udfs(
    spark, small_dir, capsys
):
    messages_df = load_table(spark, small_dir, "inbound_messages")
    requests_df = load_table(spark, small_dir, "publish_requests")
    for df in (
        screen_requests(requests_df),
        check_syntax(messages_df),
        uppercase_payloads(with_payload(messages_df)),
    ):
        plan = get_query_plan(df, capsys)
        assert "Exchange" not in plan and "Python" not in plan


def test_field_filters_parse_json_only_once(spark, small_dir, capsys):
    brands_df = current_brands(
        load_table(spark, small_dir, "inbound_messages"),
        "status",
        "segments",
        "store_count",
    )
    plan = get_query_plan(brands_df, capsys)
    assert plan.count("from_json(") == 1
    assert (
        "ReadSchema: struct<message_id:string,publish_time:timestamp,message_data:binary>"
        in plan
    )
    assert "partial_max_by" in plan


def test_collection_filter_is_pushed_down(spark, small_dir, capsys):
    assert "EqualTo(ns,catalog_db.products)" in get_query_plan(
        QUERIES["scan_collection"](spark, small_dir), capsys
    )


def test_filter_on_inferred_column_is_pushed_down(spark, tmp_path, capsys):
    add_file(tmp_path, "inbound_messages", [message("1", 0, {"size": 1})])
    df = QUERIES["warehouse_evolving_table"](spark, str(tmp_path))
    plan = get_query_plan(df.filter("size > 5").select("size"), capsys)
    assert "GreaterThan(size,5)" in plan and "ReadSchema: struct<size:bigint>" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["top_brands_by_country"](spark, small_dir), capsys
    )


def test_range_and_filter_joins_avoid_nested_loops(spark, small_dir, capsys):
    for name in (
        "subscription_backlog",
        "live_feed_fan_out",
        "daily_status_counts",
        "similar_brand_names",
    ):
        plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_messages_are_prefiltered_before_payload_shuffle(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = load_table(session, small_dir, "deliveries").select("message_id")
    join_messages(ids_df, load_table(session, small_dir, "inbound_messages")).explain()
    nodes = re.findall(
        r"\bExchange|BroadcastHashJoin|FileScan parquet \[[^]]*message_data",
        capsys.readouterr().out,
    )
    scan_index = next(i for i, node in enumerate(nodes) if node.startswith("FileScan"))
    assert nodes[scan_index - 2 : scan_index] == ["Exchange", "BroadcastHashJoin"]


@pytest.mark.parametrize("filter_words", [1, 1 << 21])
@pytest.mark.parametrize("broadcast_bytes", [-1, groups.MAX_BROADCAST_BYTES])
def test_prefiltered_joins_are_exact_and_filter_wide_rows_before_shuffle(
    spark, monkeypatch, capsys, broadcast_bytes, filter_words
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("shelfstream.operators.key_filters.FILTER_WORDS", filter_words)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(300).selectExpr("INT(NULLIF(id, 0)) AS key", "id AS content")
    keys_df = session.range(0, 400, 3).selectExpr("NULLIF(id, 0) AS key")
    joined_df = prefiltered_join(df, keys_df, ["key"])
    unmatched_df = prefiltered_anti_join(df, keys_df)
    for result_df in (joined_df, unmatched_df):
        result_df.explain()
        nodes = re.findall(
            r"\bExchange|BroadcastHashJoin|Range", capsys.readouterr().out
        )
        assert {nodes[i - 1] for i, node in enumerate(nodes) if node == "Range"} == {
            "BroadcastHashJoin"
        }
    assert sorted(row.content for row in joined_df.collect()) == list(range(3, 300, 3))
    assert sorted(row.content for row in unmatched_df.collect()) == [
        n for n in range(300) if n % 3
    ]
