"""Tests for the side outputs that jobs write alongside their results. All malformed inputs are synthetic."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfstream.cli import main
from shelfstream.jobs import loads, publish, retries, transfer
from shelfstream.plans.change_feed import queries as change_queries
from shelfstream.plans.registry import discover_queries
from shelfstream.plans.store import queries as store_queries
from shelfstream.plans.warehouse.evolving import EvolvingTable
from shelfstream.sources import schemas
from shelfstream.sources.collections import Collection
from shelfstream.sources.readers import read_input, read_output
from shelfstream.sources.writers import current_version_path
from shelfstream.streaming import (
    brands,
    ingest,
    publishing,
    sessions,
    subscriptions,
    timeouts,
)
from shelfstream.streaming.runner import Pace
from tests.builders import (
    PRODUCTS,
    add_file,
    at,
    change,
    document,
    event,
    message,
    request,
)
from tests.results import collect_rows

MALFORMED_PAYLOAD = b"\x1f\x8b not json"


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def table(spark, tmp_path):
    """Add rows to an input table and return the table as a DataFrame."""
    return lambda name, *rows: read_input(
        spark, add_file(tmp_path, name, list(rows)), schemas.TABLE_SCHEMAS[name]
    )


def values(df, *columns: str) -> list:
    return sorted(
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in collect_rows(df.select(*columns))
    )


def test_publish_writes_messages_receipts_and_errors_once(spark, tmp_path, output):
    requests_path = add_file(
        tmp_path,
        "publish_requests",
        [request(1, event()), request(2, event()), request(3, "{", 5)],
    )
    for _ in range(2):
        main(
            [
                "publish",
                "--requests",
                requests_path,
                "--topic",
                f"{output}/topic",
                "--output",
                output,
            ]
        )
    messages = collect_rows(
        read_output(spark, f"{output}/topic", schemas.MESSAGE_SCHEMA)
    )
    assert [json.loads(row["message_data"]) for row in messages] == [event(), event()]
    assert dict(messages[0]["attributes"]) == {
        "eventType": "BRAND_CREATED",
        "source": "brand-catalog",
    }
    assert values(publish.read_receipts(spark, output), "message_id") == sorted(
        {row["message_id"] for row in messages}
    )
    errors_df = publish.read_errors(spark, output)
    assert values(errors_df, "error_code", "error_time", "details", "payload") == [
        ("MALFORMED_JSON", at(5), None, "{")
    ]


def test_invalid_request_lines_in_landed_files_are_quarantined(spark, tmp_path, output):
    def build_line(request_id, payload) -> str:
        return json.dumps(
            {
                "request_id": request_id,
                "received_at": "2025-03-03T00:00:00.000001Z",
                "payload": payload,
            }
        )

    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    invalid_lines = [
        "not json",
        '{"payload": "{}"}',
        "[]",
        build_line(7, "{}") + build_line(8, "{}"),
        build_line(9, {}),
        build_line("10", "{}"),
    ]
    files = {
        "a": [build_line(1, json.dumps(event(), indent=1)), *invalid_lines],
        "b": [build_line(1, "{}"), build_line(2, None)],
    }
    for name, lines in files.items():
        Path(landing_dir, f"{name}.jsonl").write_text("\n".join(lines))
        publishing.publish_landed_files_job(
            spark, str(landing_dir), f"{output}/topic", output
        )
    responses_df = publish.read_responses(spark, output)
    assert values(responses_df, "request_id", "run_number", "status_code") == [
        (1, 1, 200),
        (2, 2, 400),
    ]
    assert values(spark.read.parquet(f"{output}/quarantine"), "bad_line") == sorted(
        invalid_lines
    )


def test_ingest_quarantines_conflicts_and_malformed_payloads(spark, tmp_path, output):
    snapshot_path = add_file(
        tmp_path,
        "stored_documents",
        [document("taken", {"n": 0}), document("x", {}, ns="other.products")],
    )
    add_file(
        tmp_path,
        "inbound_messages",
        [message("2", 1, {"_id": "x"}), message("1", 1, {"_id": {"$oid": "x"}})],
    )
    second_batch = [
        message("3", 2, {"_id": "x"}),
        message("4", 2, {"_id": "taken"}),
        message("5", -999, {}),
        message("6", 3, MALFORMED_PAYLOAD),
    ]
    topic = add_file(tmp_path, "inbound_messages", second_batch)
    job_args = (spark, topic, output, "catalog_db", "products")
    ingest.ingest_job(*job_args, initial_copy=snapshot_path, pace=Pace(max_files=1))
    collection = ingest.ingest_job(
        *job_args, initial_copy=snapshot_path, streaming=False
    )
    assert values(collection.documents(), "body") == [
        '{"_id": {"$oid": "x"}}',
        '{"n": 0}',
        "{}",
    ]
    assert values(collection.conflicts(), "message_id", "supplied_id") == [
        ("2", "x"),
        ("3", "x"),
        ("4", "taken"),
    ]
    assert values(collection.rejected(), "message_data") == [MALFORMED_PAYLOAD]


def test_topic_replay_into_restored_collection_creates_no_duplicate_ids(
    spark, table, output
):
    original, restored = (
        Collection(spark, f"{output}/{store}", "catalog_db", "products")
        for store in "ab"
    )
    original.insert_documents(
        table("inbound_messages", message("1", 1, {}), message("2", 2, {}))
    )
    doc_ids = dict(values(original.documents(), "message_id", "doc_id"))
    restored.start_from(table("stored_documents", document(doc_ids["1"], {})))
    restored.insert_documents(
        table("inbound_messages", message("3", 3, {"_id": {"$oid": doc_ids["2"]}}))
    )
    assert values(restored.documents(), "doc_id") == sorted(doc_ids.values())
    assert values(restored.conflicts(), "message_id") == ["1", "3"]


def test_late_file_with_old_modification_time_is_loaded(spark, tmp_path, output):
    topic = add_file(tmp_path, "inbound_messages", [message("1", 0, {})])
    ingest.raw_load_job(spark, topic, output)
    add_file(tmp_path, "inbound_messages", [message("2", 0, {})])
    os.utime(Path(topic, "part-1.parquet"), (1, 1))
    ingest.raw_load_job(spark, topic, output)
    assert values(
        ingest.read_raw_messages(spark, output), "message_id", "run_number"
    ) == [("1", 1), ("2", 2)]


def test_backfill_is_idempotent(spark, table, output):
    collection = Collection(spark, output, "catalog_db", "products")
    collection.start_from(
        table("later_documents", document("taken", event(eventId="old")))
    )
    payloads = [
        event(eventId="old"),
        event(eventId="new"),
        event(eventId="new"),
        event(eventId="clash", _id="taken"),
    ]
    messages_df = table(
        "inbound_messages",
        *[message(str(n), n, payload) for n, payload in enumerate(payloads)],
    )
    first_run = values(
        loads.backfill_missing_events(messages_df, collection), "message_id", "outcome"
    )
    second_run = values(
        loads.backfill_missing_events(messages_df, collection), "message_id", "outcome"
    )
    assert (first_run, second_run) == (
        [("1", "stored"), ("3", "conflict")],
        [("3", "conflict")],
    )
    assert (collection.documents().count(), collection.conflicts().count()) == (2, 1)


def test_nacked_messages_can_be_redelivered_with_repair_step(spark, tmp_path, output):
    messages = [
        message("1", 0, {}),
        message("2", 0, "[]", source="a"),
        message("3", 0, MALFORMED_PAYLOAD),
    ]
    topic = add_file(tmp_path, "inbound_messages", messages)
    nacked_df = subscriptions.subscribe_job(
        spark, topic, "feed", [f"{output}/one"], output
    ).waiting()
    nacked_rows = values(nacked_df, "message_data", "attributes", "attempt")
    assert nacked_rows == [(MALFORMED_PAYLOAD, [], 1), (b"[]", [("source", "a")], 1)]
    is_repaired = F.col("message_id") == "2"
    duplicated_df = nacked_df.union(nacked_df)
    retried_df = retries.redeliver_failed(
        duplicated_df, output, lambda df: df.withColumn("is_accepted", is_repaired)
    )
    assert values(retried_df, "message_id", "attempt", "result") == [
        ("2", 2, "recovered"),
        ("3", 2, "failed"),
    ]
    assert values(spark.read.parquet(f"{output}/recovered"), "message_data") == [b"[]"]


def test_new_subscription_receives_backlog(spark, tmp_path, output):
    for n, name in enumerate(["early", "late"]):
        topic = add_file(
            tmp_path,
            "inbound_messages",
            [message(str(n), n, MALFORMED_PAYLOAD, eventType="A")],
        )
        subscriptions_path = add_file(
            tmp_path,
            "subscriptions",
            [{"subscription_name": name, "start_time": at(0)}],
        )
        subscriptions.serve_subscriptions_job(spark, topic, subscriptions_path, output)
    expected = [
        (message_id, MALFORMED_PAYLOAD, [("eventType", "A")]) for message_id in "01"
    ]
    for name in ("early", "late"):
        copies_df = subscriptions.read_copies(spark, output, name)
        assert values(copies_df, "message_id", "message_data", "attributes") == expected
    assert len(list(Path(output).rglob("_checkpoint"))) == 1


def test_dead_letter_preserves_payload_and_attributes(table, output):
    attempts = [
        {
            "delivery_id": n,
            "subscription_name": "s",
            "message_id": "1",
            "delivered_at": at(n),
        }
        for n in (1, 2)
    ]
    dead_letters_df = retries.send_dead_letters(
        table("deliveries", *attempts),
        table(
            "subscriptions",
            {"subscription_name": "s", "start_time": at(0), "max_attempts": 2},
        ),
        table(
            "inbound_messages",
            message("1", 0, MALFORMED_PAYLOAD, source="bridge", deadLetterAttempts="9"),
        ),
        output,
    )
    [dead_letter] = collect_rows(dead_letters_df)
    added_attributes = {
        "deadLetterSubscription": "s",
        "deadLetterAttempts": "2",
        "deadLetterReason": "unreadable",
    }
    assert (dead_letter["message_data"], dict(dead_letter["attributes"])) == (
        MALFORMED_PAYLOAD,
        {"source": "bridge", **added_attributes},
    )


def test_repair_quarantines_unrecoverable_payloads(spark, table, output):
    payloads = {"1": [event()], "2": "[1]", "3": MALFORMED_PAYLOAD, "4": {}}
    messages_df = table(
        "inbound_messages",
        *[message(message_id, 0, payload) for message_id, payload in payloads.items()],
    )
    [repaired] = collect_rows(
        retries.repair_wrapped_payloads(
            messages_df, f"{output}/retry", f"{output}/quarantine"
        )
    )
    assert json.loads(repaired["message_data"]) == event()
    assert dict(repaired["attributes"])["eventType"] == "BRAND_CREATED"
    assert values(spark.read.parquet(f"{output}/quarantine"), "message_id") == [
        "2",
        "3",
    ]


def test_cdc_messages_have_envelope_and_are_partitioned_by_collection(
    spark, table, tmp_path, output
):
    table("stored_documents", document("a", {"n": 1}, ns="shop.brands.old"))
    table(
        "change_log",
        change(1, "replace", "b", {"_id": "b"}),
        change(2, "delete", "b", {"stale": True}),
    )
    messages_df = change_queries.cdc_job(spark, str(tmp_path), output)
    payloads = [json.loads(text) for _, text in values(messages_df, "op", "payload")]
    source = {
        "name": "cdc",
        "db": "catalog_db",
        "collection": "products",
        "snapshot": False,
    }
    common_fields = {
        "key": "b",
        "before": None,
        "source": source,
        "ts_ms": 1_740_960_000_000,
    }
    snapshot_source = {
        "name": "cdc",
        "db": "shop",
        "collection": "brands.old",
        "snapshot": True,
    }
    assert payloads == [
        {**common_fields, "op": "d", "after": None},
        {
            **common_fields,
            "op": "r",
            "key": "a",
            "after": '{"_id":{"$oid":"a"},"n": 1}',
            "source": snapshot_source,
        },
        {**common_fields, "op": "u", "after": '{"_id": "b"}'},
    ]
    assert spark.read.parquet(f"{output}/changes/topic=cdc.{PRODUCTS}").count() == 2


def test_export_and_import_restore_missing_documents_idempotently(spark, table, output):
    special_char_ns = "läden db.a/b+c"
    missing_doc = document("lost", '{\n"n": 9007199254740993}', ns=special_char_ns)
    source_docs = [document("kept", {"n": 1}), missing_doc, document("bad", "[]")]
    documents_df = table("stored_documents", *source_docs)
    transfer.export_store(documents_df, f"{output}/export")
    export_path = transfer.export_store(documents_df, f"{output}/export")
    assert values(
        spark.read.parquet(current_version_path(spark, f"{output}/export/set_aside")),
        "doc_id",
    ) == ["bad"]
    Path(export_path, f"ns={PRODUCTS}", "stray.txt").write_text('{cut\n{"no": "id"}\n')

    live_df = table("later_documents", document("kept", {"n": 2}))
    for _ in range(2):
        outcomes_df = transfer.import_store(export_path, live_df, output)
        assert values(outcomes_df, "ns", "doc_id", "line_count", "outcome") == [
            (PRODUCTS, "kept", 1, "conflict"),
            (special_char_ns, "lost", 1, "restored"),
        ]
    bodies = [
        json.loads(body)
        for _, body in values(
            transfer.read_restored_store(spark, output), "doc_id", "body"
        )
    ]
    assert bodies == [{"n": 2}, {"_id": {"$oid": "lost"}, "n": 9007199254740993}]
    quarantine_df = spark.read.parquet(
        current_version_path(spark, f"{output}/quarantine")
    )
    assert values(quarantine_df, "json_line") == ['{"no": "id"}', "{cut"]


def test_lenient_dialects_are_normalized_to_strict_json(spark, table, tmp_path):
    oid = "5eed00000000000000000a1b"
    cases = {
        '{"a": "ObjectId(1)"}': ({"a": "ObjectId(1)"}, []),
        "{'a': 'it\\'s \"x\"'}": ({"a": 'it\'s "x"'}, ["single_quotes"]),
        '{a: {b_1: "c: d"}}': ({"a": {"b_1": "c: d"}}, ["bare_keys"]),
        '{"a": 1}\n{}': ({"a": 1}, ["trailing_text"]),
        f"{{_id: ObjectId('{oid}'), note: 'Date(1)'}};": (
            {"_id": {"$oid": oid}, "note": "Date(1)"},
            ["bare_keys", "shell_constructors", "single_quotes", "trailing_text"],
        ),
        '{"a": [ISODate("2025-03-05T08:09:10Z"), new Date(5), NumberInt("7"), NumberLong(9), NumberDecimal("1.50")]}': (
            {
                "a": [
                    {"$date": "2025-03-05T08:09:10Z"},
                    {"$date": 5},
                    7,
                    {"$numberLong": "9"},
                    {"$numberDecimal": "1.50"},
                ]
            },
            ["shell_constructors"],
        ),
        '{"at": Timestamp(7, 1), "data": BinData(0, "aGk/+w==")}': (
            {
                "at": {"$timestamp": {"t": 7, "i": 1}},
                "data": {"$binary": "aGk/+w==", "$type": 0},
            },
            ["shell_constructors"],
        ),
        **dict.fromkeys(
            ["{'a': 1", "[{a: 1}]", "{a: Unknown(1)}", "", None], (None, [])
        ),
    }
    table(
        "publish_requests",
        *[request(request_id, payload) for request_id, payload in enumerate(cases)],
    )
    rows = collect_rows(
        store_queries.ingest_lenient_dialects(spark, str(tmp_path)).orderBy(
            "request_id"
        )
    )
    assert [
        (row["body"] and json.loads(row["body"]), row["dialects"]) for row in rows
    ] == list(cases.values())
    assert [row["outcome"] for row in rows] == ["stored"] * 7 + ["rejected"] * 5
    assert rows[4]["doc_id"] == oid


def test_lenient_ingest_preserves_numeric_precision_and_key_order(
    spark, tmp_path, output
):
    digits = "1234567890" * 4 + "123"
    expected_bodies = {
        f"{{_id:{{b:1,a:2}},big:1e400,long:{digits},}}": f'{{"_id":{{"b":1,"a":2}},"big":1e400,"long":{digits}}}',
        "{größe:[1,],new:new ObjectId( 'AB"
        + "0" * 22
        + "' )}": '{"größe":[1],"new":{"$oid":"ab'
        + "0" * 22
        + '"}}',
        r"""{true:'\\\'"}',b:"\'"} {""": r"""{"true":"\\'\"}","b":"'"}""",
    }
    invalid_payloads = [
        "{a:[,]}",
        "{a:1,,}",
        "{1a:1}",
        "{a-b:1}",
        "{a:b}",
        "{a:NumberInt(2147483648)}",
        "{a:Date(1)}",
    ]
    invalid_payloads += [
        "{a:ObjectId('12')}",
        "{a:ISODate('2025-02-30T00:00:00Z')}",
        "{a:NumberLong(1.0)}",
        "{a:1NumberInt(2)}",
    ]
    payloads = [*expected_bodies, '{"_id": {"b": 1, "a": 2}}', *invalid_payloads]
    topic = add_file(
        tmp_path,
        "inbound_messages",
        [message(f"{n:02}", n, payload) for n, payload in enumerate(payloads)],
    )
    collection = ingest.ingest_job(
        spark, topic, output, "catalog_db", "products", lenient=True
    )
    assert [
        row[1:]
        for row in values(collection.outcomes(), "message_id", "outcome", "body")
    ] == [
        *(("stored", body) for body in expected_bodies.values()),
        ("conflict", None),
        *[("rejected", None)] * len(invalid_payloads),
    ]
    assert values(collection.rejected(), "message_data") == sorted(
        payload.encode() for payload in invalid_payloads
    )


def test_json_array_injection_is_treated_as_malformed(spark, table, tmp_path):
    malformed_payloads = [
        '1],"values":[{"brand":{"brandId":"X"}}',
        '],"x":[',
        '{"a":1}],"x":[',
    ]
    table(
        "inbound_messages",
        *[message(str(n), n, payload) for n, payload in enumerate(malformed_payloads)],
    )
    table(
        "stored_documents",
        *[document(str(n), payload) for n, payload in enumerate(malformed_payloads)],
    )
    table("change_log")
    expected = {
        "ingest_job": ("outcome", ["rejected"] * 3),
        "subscribe_job": ("destination", ["nacked"] * 3),
        "scan_collection": ("brand_id", [None] * 3),
        "export_documents": ("json_line", []),
        "cdc_job": ("has_after", [False] * 3),
    }
    for name, (column, outcomes) in expected.items():
        assert [
            row[column]
            for row in collect_rows(discover_queries()[name](spark, str(tmp_path)))
        ] == outcomes


def test_cdc_diff_rerun_writes_only_new_events(spark, table, tmp_path, output):
    table("stored_documents")
    for doc_id in "ab":
        table("later_documents", document(doc_id, {}))
        change_queries.cdc_diff_versions(spark, str(tmp_path), output)
    assert values(spark.read.parquet(f"{output}/changes"), "ordering_key") == ["a", "b"]


def test_evolving_table_infers_type_for_every_value(spark, table, output):
    irregular_payload = {
        "n": 2.5,
        "rare": 7,
        "a": {"b": {"c": {"d": {"e": True}}}},
        'why? "\\/': {"x": "y"},
    }
    wide_payload = {f"k{n:04}": n for n in range(1_500)}
    payloads = [{"n": 1}] * 99 + [irregular_payload, {"n": "stray"}, wide_payload]
    evolving_table = EvolvingTable(spark, output)
    evolving_table.load(
        table(
            "inbound_messages",
            *[message(str(n), n, payload) for n, payload in enumerate(payloads)],
        )
    )
    assert [tuple(column) for column in evolving_table.columns()] == [
        ("/n", "n", "double")
    ]
    typed_values = {
        row[:2]: next(value for value in row[3:] if value is not None)
        for row in evolving_table.values().collect()
    }
    assert typed_values == {
        **{(str(n), "/n"): 1 for n in range(99)},
        **{
            ("99", "/n"): 2.5,
            ("99", "/rare"): 7,
            ("99", "/a/b/c/d/e"): True,
            ("99", '/why? "\\~1/x'): "y",
        },
        ("100", "/n"): "stray",
        **{("101", f"/{key}"): value for key, value in wide_payload.items()},
    }
    evolving_table.load(
        table("inbound_messages", message("later", 20_000, {"rare": 8}))
    )
    assert values(
        evolving_table.read().dropna(subset="rare"), "message_id", "rare"
    ) == [("99", 7), ("later", 8)]


def test_evolving_table_widens_schema_and_keeps_old_rows_readable(spark, table, output):
    evolving_table = EvolvingTable(spark, output)
    payloads = [
        {"size": 1, "on": True, "in": {"fooBar": "a"}},
        {"size": 2, "on": False},
        {"size": 2.5, "on": "maybe", "in": {"foo_bar": [1]}, "it's": 1},
    ]
    for n, payload in enumerate(payloads):
        evolving_table.load(
            table(
                "inbound_messages",
                message(str(n), n, payload),
                message("9", 0, MALFORMED_PAYLOAD),
            )
        )
    result_df = evolving_table.read()
    [suffixed_column] = [
        name for name in result_df.columns if name.startswith("in_foo_bar_")
    ]
    assert values(
        result_df,
        "message_id",
        "schema_version",
        "size",
        "on",
        "in_foo_bar",
        suffixed_column,
    ) == [
        ("0", 1, 1.0, "true", "a", None),
        ("1", 1, 2.0, "false", None, None),
        ("2", 2, 2.5, "maybe", None, "[1]"),
    ]
    assert [
        json.loads(payload_json)
        for _, payload_json in values(result_df, "message_id", "payload")
    ] == payloads


def test_evolving_table_adds_no_sparse_columns_and_preserves_integer_precision(
    spark, table, output
):
    evolving_table = EvolvingTable(spark, output)
    large_int = 2**53 + 1
    payloads = [
        {"n": large_int},
        *[{"n": 1}] * 59,
        {"n": 1, **{f"k{n}": n for n in range(62_000)}},
    ]
    evolving_table.load(
        table(
            "inbound_messages",
            *[message(str(n), 0, payload) for n, payload in enumerate(payloads)],
        )
    )
    assert [tuple(column) for column in evolving_table.columns()] == [
        ("/n", "n", "bigint")
    ]
    evolving_table.load(
        table(
            "inbound_messages",
            message("a", 1, {"n": 2.5}),
            message("b", 1, {"n": -large_int}),
        )
    )
    id_filter = F.col("message_id").isin("0", "1", "a", "b")
    result_df = (
        evolving_table.read()
        .filter(id_filter)
        .withColumn("whole", F.col("sparse_values")["/n"].bigint_value)
    )
    expected = [
        ("0", None, large_int),
        ("1", 1, None),
        ("a", 2.5, None),
        ("b", None, -large_int),
    ]
    assert values(result_df, "message_id", "n", "whole") == expected
    assert values(
        evolving_table.values().filter(id_filter).dropna(subset="bigint_value"),
        "bigint_value",
    ) == [-large_int, 1, large_int]


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    def run_sessions_job(*minutes: int) -> list:
        edits = [
            message(
                str(n),
                999,
                event(eventTimestamp=at(n).isoformat(), brandId=f"B-{n // 40}"),
            )
            for n in minutes
        ]
        sessions.edit_sessions_job(
            spark, add_file(tmp_path, "inbound_messages", edits), output
        )
        sessions_df = sessions.edit_sessions(spark, output).read()
        return values(
            sessions_df, "session_start", "session_end", "event_count", "brand_count"
        )

    assert run_sessions_job(0, 60, 91) == [
        (at(0), at(0), 1, 1),
        (at(60), at(60), 1, 1),
        (at(91), at(91), 1, 1),
    ]
    assert run_sessions_job(30) == [(at(0), at(60), 3, 2), (at(91), at(91), 1, 1)]


def test_pending_message_does_not_alert_before_ack_deadline(spark, tmp_path, output):
    topic = add_file(
        tmp_path, "inbound_messages", [message("1", 0, {}), message("2", 0, {})]
    )
    subscriptions_path = add_file(
        tmp_path, "subscriptions", [{"subscription_name": "s", "start_time": at(0)}]
    )
    ack = {
        "delivery_id": 1,
        "subscription_name": "s",
        "message_id": "1",
        "delivered_at": at(10),
        "outcome": "ack",
    }
    for deliveries, minute, expected in [([], 5, []), ([ack], 11, ["2"])]:
        timeouts.ack_timeouts_job(
            spark,
            topic,
            add_file(tmp_path, "deliveries", deliveries),
            subscriptions_path,
            output,
        )
        assert (
            values(
                timeouts.read_timeouts(spark, output, as_of=at(minute)), "message_id"
            )
            == expected
        )


def test_alert_is_raised_once_both_streams_pass_ack_deadline(spark, tmp_path, output):
    subscriptions_path = add_file(
        tmp_path, "subscriptions", [{"subscription_name": "s", "start_time": at(0)}]
    )

    def build_attempt(message_id: str, minute: int, outcome: str) -> dict:
        key = {"subscription_name": "s", "message_id": message_id}
        return {
            "delivery_id": minute,
            **key,
            "delivered_at": at(minute),
            "outcome": outcome,
        }

    def run_timeouts_job(messages: list[dict], attempts: list[dict]) -> list:
        input_paths = add_file(tmp_path, "inbound_messages", messages), add_file(
            tmp_path, "deliveries", attempts
        )
        timeouts.ack_timeouts_job(spark, *input_paths, subscriptions_path, output)
        return values(timeouts.read_timeouts(spark, output), "message_id", "attempts")

    backlog = [message("1", 0, {}), message("2", 0, {}), message("3", 30, {})]
    assert run_timeouts_job(backlog, [build_attempt("1", 10, "nack")]) == []
    assert run_timeouts_job([], [build_attempt("1", 11, "ack")]) == [("1", 1), ("2", 0)]
    assert run_timeouts_job(
        [], [build_attempt("1", 2, "nack"), build_attempt("2", 3, "ack")]
    ) == [("1", 2)]
    assert values(timeouts.read_timeouts(spark, output, ended=True), "message_id") == [
        "1",
        "3",
    ]


def test_job_with_trigger_interval_keeps_processing_new_messages(
    spark, tmp_path, output
):
    def wait_for_state(expected: list) -> None:
        deadline = time.monotonic() + 120
        while (
            values(
                brands.brand_state_table(spark, output).read(), "status", "event_count"
            )
            != expected
        ):
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.5)

    first_message = message("1", 0, event(status="DRAFT"))
    topic = add_file(tmp_path, "inbound_messages", [first_message])
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            brands.current_brands_job, spark, topic, output, Pace(interval="1 second")
        )
        try:
            wait_for_state([("DRAFT", 1)])
            add_file(
                tmp_path,
                "inbound_messages",
                [first_message, message("2", 1, event(status="ACTIVE"))],
            )
            wait_for_state([("ACTIVE", 2)])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_cli_passes_options_to_query(spark, table, tmp_path, output):
    table("stored_documents", document("a", {"n": 0}))
    table(
        "change_log",
        change(1, "update", "a", {"n": 1}, minute=10),
        change(2, "update", "a", {"n": 2}, minute=20),
    )
    main(
        [
            "query",
            "collection_as_of",
            "--data-dir",
            str(tmp_path),
            "--moment",
            "2025-03-03T00:20",
            "--result",
            output,
        ]
    )
    assert values(
        spark.read.parquet(current_version_path(spark, output)), "body", "changed_later"
    ) == [('{"n": 1}', True)]
