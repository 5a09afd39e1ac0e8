"""Test reports against hand-computed results on small datasets with ties, nulls and boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfstream.plans.registry import discover_queries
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
from tests.parallel import computed_ahead
from tests.results import collect_rows

MINUTES_PER_DAY = 24 * 60
CASES = {}


def case(build):
    """Register a test case builder, named after its query, that returns the input tables and expected rows."""
    CASES[build.__name__] = build
    return build


def day(offset: int) -> date:
    return at(offset * MINUTES_PER_DAY).date()


def make_edit_message(
    message_id: str, publish_minute: float, event_minute: float | None = None, **fields
) -> dict:
    timestamp = None if event_minute is None else at(event_minute).isoformat()
    return message(
        message_id,
        publish_minute,
        event(**{"brandId": "a", "eventTimestamp": timestamp, **fields}),
    )


def make_markets(*countries: str | None) -> list[dict]:
    return [{"country": country} for country in countries]


def delivery(
    delivery_id: int,
    message_id: str,
    outcome: str | None,
    subscription: str = "s",
    minute: float = 0,
) -> dict:
    keys = {"subscription_name": subscription, "message_id": message_id}
    return {
        "delivery_id": delivery_id,
        **keys,
        "delivered_at": at(minute),
        "outcome": outcome,
    }


@case
def first_document():
    rows = [
        document("b", "[]", 1),
        document("B", "no JSON", 1),
        document("A", {}, 2),
        document("z", {}, 9, "x.y"),
    ]
    return {"stored_documents": rows}, [
        (PRODUCTS, "B", at(1), "no JSON"),
        ("x.y", "z", at(9), "{}"),
    ]


@case
def stream_status_alerts():
    registry = [{"brand_id": "a", "event_time": at(5), "status": "OLD"}]
    rows = [
        make_edit_message("1", 1, 5, status="TIED"),
        make_edit_message("2", 2, 7, status="OLD"),
        make_edit_message("3", 3, 6, status="LATE"),
    ]
    rows += [make_edit_message("4", 8, status="old")] * 2 + [
        make_edit_message("5", 9, status=None),
        make_edit_message("6", 1, brandId="b", status="NEW"),
    ]
    expected = [("4", "a", at(8), "OLD", "old"), ("6", "b", at(1), None, "NEW")]
    return {"inbound_messages": rows, "brand_registry": registry}, expected


@case
def daily_status_counts():
    rows = [
        make_edit_message("1", 0, -9 * MINUTES_PER_DAY, status="A"),
        make_edit_message("2", 1, 2 * MINUTES_PER_DAY, status="B"),
        message("3", 2 * MINUTES_PER_DAY, "{"),
    ]
    rows += [
        make_edit_message(
            "4", 2 * MINUTES_PER_DAY, MINUTES_PER_DAY - 0.001, brandId="b", status=None
        ),
        make_edit_message("5", 0, 3 * MINUTES_PER_DAY, brandId="c"),
    ]
    expected = [
        (day(0), "A", 1),
        (day(1), "A", 1),
        (day(2), "B", 1),
        *((day(n), None, 1) for n in range(3)),
    ]
    return {"inbound_messages": rows}, expected


@case
def cdc_sequence_faults():
    log = [
        change(1, "insert", "a"),
        change(5, "delete", "a"),
        change(6, "delete", "a"),
        change(6, "delete", "a"),
    ]
    log += [
        change(7, "replace", "a"),
        change(9, "update", "a"),
        change(8, "drop", None),
        change(2, "update", "b", {}),
    ]
    faults = [
        (1, "a", "insert_of_existing", None),
        (6, "a", "delete_of_missing", 5),
        (7, "a", "update_of_missing", 6),
    ]
    faults += [(9, "a", "no_document", 7), (2, "b", "update_of_missing", None)]
    tables = {
        "stored_documents": [document("a", {}), document("b", {}, ns="x.y")],
        "change_log": log,
    }
    return tables, [(seq, PRODUCTS, *rest) for seq, *rest in faults]


@case
def ingest_latency():
    rows = [
        make_edit_message("1", 0, eventId="e"),
        make_edit_message("2", 10, eventId="e"),
        make_edit_message("3", 0, eventId=None),
    ]
    log = [
        change(n, "insert", "a", event(eventId="e"), minute)
        for n, minute in enumerate([-1, 1, 10, 13])
    ]
    log += [
        log[1],
        change(8, "insert", "b", event(eventId=None), 5),
        change(9, "update", "a", event(eventId="e"), 99),
    ]
    expected = [
        (day(-1), 1, 0, None, None, None),
        (day(0), 4, 3, 60_000, 180_000, 180_000),
    ]
    return {"inbound_messages": rows, "change_log": log}, expected


@case
def schema_drift():
    brand = {
        "a/b": None,
        "segments": [1, 2, None],
        "businessPriority": 2**31,
        "localization": {"de": {"tagline": 5}},
    }
    rows = [
        message("1", 1, {"brand": brand}),
        message("2", 4, {"brand": {"a/b": {"deeper": 1}, "status": None}}),
    ]
    mistyped_paths = [
        "/brand/segments/*",
        "/brand/businessPriority",
        "/brand/localization/*/tagline",
    ]
    expected = [(None, path, "mistyped", 1, at(1), at(1)) for path in mistyped_paths]
    return {"inbound_messages": rows * 2}, [
        *expected,
        (None, "/brand/a~1b", "unknown", 2, at(1), at(4)),
    ]


@case
def brand_status_history():
    rows = [
        make_edit_message("1", 1, 1, status="A"),
        make_edit_message("2", 2, 5, status=None),
        make_edit_message("3", 3, 5, status="A"),
    ]
    rows += [make_edit_message("4", 9, 2, status="A")] * 2
    expected = [
        ("a", 1, "A", at(1), at(5), 2),
        ("a", 2, None, at(5), at(5), 1),
        ("a", 3, "A", at(5), None, 1),
    ]
    return {"inbound_messages": rows}, expected


@case
def brand_market_changes():
    market_values = [
        make_markets("DE", "DE", None),
        "no list",
        make_markets("de", "DE"),
        [],
    ]
    rows = [
        make_edit_message(str(n), n, supportedMarkets=value)
        for n, value in enumerate(market_values)
    ]
    changes = [
        (0, "DE", "entered"),
        (2, "de", "entered"),
        (3, "DE", "left"),
        (3, "de", "left"),
    ]
    return {"inbound_messages": rows}, [
        (str(n), country, "a", change_type, at(n))
        for n, country, change_type in changes
    ]


@case
def out_of_order_events():
    rows = [
        make_edit_message("10", 1, 5),
        make_edit_message("9", 1, 4, isReplay=None),
        make_edit_message("3", 2, 5),
        make_edit_message("4", 3, 0, brandId="b"),
    ]
    return {"inbound_messages": rows}, [("9", "a", at(4), at(5), 60_000, None)]


@case
def top_brands_by_country():
    def make_brand_message(
        brand_id: str, rating: float | None, status: str = "ACTIVE"
    ) -> dict:
        fields = {"qualityRating": rating, "status": status, "displayName": None}
        return make_edit_message(
            brand_id,
            0,
            brandId=brand_id,
            supportedMarkets=make_markets("DE", "DE"),
            **fields,
        )

    rows = [make_brand_message(brand_id, 1.0) for brand_id in "Zabcdefghij"]
    rows += [
        make_brand_message("top", 2.0),
        make_brand_message("x", None),
        make_brand_message("y", 9.0, "active"),
    ]
    tied_rows = [
        ("DE", rank, brand_id, None, 1.0)
        for rank, brand_id in enumerate("Zabcdefgh", 2)
    ]
    return {"inbound_messages": rows}, [("DE", 1, "top", None, 2.0), *tied_rows]


@case
def subscription_backlog():
    rows = [message("0", 4, "x", eventType="T"), message("1", 5, "é", eventType="T")]
    rows += [message("2", 6, None, eventType="T"), message("3", 7, "x", eventType="T")]
    rows += [message("4", 7, "x", eventType="t")]
    subscriptions = [{"subscription_name": "s", "start_time": at(5), "event_type": "T"}]
    subscriptions += [{"subscription_name": "idle", "start_time": at(8)}]
    log = [
        delivery(1, "1", "ACK"),
        delivery(2, "3", "ack"),
        delivery(3, "2", "ack", "idle"),
        delivery(4, "gone", None),
    ]
    tables = {
        "inbound_messages": rows * 2,
        "subscriptions": subscriptions,
        "deliveries": log,
    }
    return tables, [("s", 3, 2, 1, 2, at(5)), ("idle", 0, 0, 0, 0, None)]


@case
def delivery_attempt_histogram():
    log = [
        delivery(1, "1", "ack"),
        delivery(2, "1", "ack"),
        delivery(3, "2", None),
        delivery(3, "2", None),
    ]
    return {"deliveries": log}, [("s", 1, 1, 0, 0, 0.5), ("s", 2, 1, 1, 1, 1.0)]


@case
def live_feed_fan_out():
    rows = [
        message("9", 1, "null"),
        message("10", 1, None),
        message("2", 2, "[]"),
        message("3", 3, {}),
    ] * 2
    intervals = [(at(1), at(3)), (at(1), None), (at(3), at(1))]
    sessions = [
        {"session_id": n, "connected_at": start, "disconnected_at": end}
        for n, (start, end) in enumerate(intervals)
    ]
    expected = [(0, 2, 4, "10", "9"), (1, 3, 6, "10", "3"), (2, 0, 0, None, None)]
    return {"inbound_messages": rows, "feed_sessions": sessions}, expected


@case
def stale_requests():
    times = [(0, 5, 9), (1, 5, 10), (2, 6, 10)]
    requests = [
        request(
            n,
            event(brandId="a", eventTimestamp=at(event_minute).isoformat()),
            request_minute,
        )
        for n, event_minute, request_minute in times
    ]
    requests += [request(7, event(brandId=None))]
    tables = {
        "publish_requests": requests,
        "inbound_messages": [make_edit_message("1", 10, 6)] * 2,
    }
    return tables, [
        (0, "a", at(5), 0, None, False),
        (1, "a", at(5), 1, at(6), True),
        (2, "a", at(6), 1, at(6), False),
    ]


@case
def cdc_capture_lag():
    lags = {"insert": 1_000.9, "update": 1_001, "replace": -0.1}
    log = [
        change(n, op, "a") | {"captured_at": at(0) + timedelta(milliseconds=lag)}
        for n, (op, lag) in enumerate(lags.items())
    ]
    expected = [
        (PRODUCTS, day(0), 1, 2, 0, 1, 1_001, 1_001),
        (PRODUCTS, day(1), 0, 0, 1, 0, None, None),
    ]
    return {
        "change_log": [*log, *log, change(9, "delete", "a", minute=MINUTES_PER_DAY)]
    }, expected


@case
def market_coverage():
    market_lists = [
        [{"country": "DE", "channels": ["WEB", "WEB", None]}] * 2,
        make_markets("DE", "FR"),
        make_markets(None),
    ]
    rows = [
        make_edit_message(
            str(n),
            0,
            brandId=str(n),
            status="ACTIVE",
            isExclusive=n == 0 or None,
            supportedMarkets=markets,
        )
        for n, markets in enumerate(market_lists)
    ]
    expected = [
        ("channel", "DE", "WEB", 1, 1),
        ("country", "DE", None, 2, 1),
        ("country", "FR", None, 1, 0),
    ]
    return {"inbound_messages": rows}, [*expected, ("all", None, None, 2, 1)]


@case
def localization_gaps():
    complete_locale = {"marketingName": "n", "tagline": "t"}
    locales = {
        "de_DE": complete_locale,
        "fr_FR": {**complete_locale, "tagline": " \t"},
        "ja_JP": "text",
        "en_us": complete_locale,
    }
    row = make_edit_message(
        "1",
        0,
        status=None,
        localization=locales,
        supportedMarkets=make_markets("DE", "FR", "JP", "US"),
    )
    gaps = {"FR": "incomplete", "JP": "no_locale", "US": "no_locale"}
    return {"inbound_messages": [row]}, [
        ("a", country, gap, None) for country, gap in gaps.items()
    ]


@case
def catalog_summary():
    common_fields = {
        "brandCategory": None,
        "ownershipType": "O",
        "status": "S",
        "storeCount": None,
    }
    rows = [
        make_edit_message(
            "1", 0, qualityRating=3, isCustomFitSupported=True, **common_fields
        )
    ]
    rows += [
        make_edit_message(
            "2",
            0,
            brandId="b",
            qualityRating="5",
            isCustomFitSupported=None,
            **common_fields,
        )
    ]
    expected = [
        (n, None, None if n & 2 else "O", None if n & 1 else "S", 2, 1, 3.0, None)
        for n in range(8)
    ]
    return {"inbound_messages": rows}, expected


@case
def trace_summary():
    common_fields = {
        "traceId": "t",
        "retryCount": None,
        "isReplay": None,
        "correlationId": None,
        "eventId": "e",
    }
    rows = [
        make_edit_message("9", 1, **common_fields),
        make_edit_message("10", 1, eventType=None, brandId="b", **common_fields),
        make_edit_message("3", 0, traceId=None),
    ]
    return {"inbound_messages": rows * 2}, [
        ("t", 2, 1, 2, 0, at(1), at(1), None, None, False)
    ]


@case
def attribute_mismatches():
    rows = [
        message("1", 0, {}),
        message("2", 0, {}, eventType=""),
        message("3", 0, event(eventType="T"), source="s"),
    ]
    rows += [
        message("4", 0, event(eventType="T"), eventType="t"),
        message("5", 0, "[]", eventType="T"),
    ]
    expected = [
        ("2", "no_payload_type", "", None, None),
        ("3", "no_attribute", None, "T", "s"),
    ]
    return {"inbound_messages": rows}, [*expected, ("4", "different", "t", "T", None)]


@case
def conflicting_event_ids():
    brands = [
        ("same", ',"brand":{"a":4,"b":"x"}'),
        ("same", ',"brand":{"b":"\\u0078","a":4.0}'),
        ("none", ""),
    ]
    brands += [("none", ',"brand":null'), ("none", ',"brand":{}'), ("alone", "")]
    rows = [
        message(
            str(9 + n), 0, f'{{"eventMetadata":{{"eventId":"{event_id}"}}{brand_json}}}'
        )
        for n, (event_id, brand_json) in enumerate(brands)
    ]
    return {"inbound_messages": rows * 2}, [
        ("same", 2, 0, 1, False, "10"),
        ("none", 3, 0, 2, True, "11"),
    ]


@case
def reconcile_topic_collection():
    rows = [
        make_edit_message("1", 0, eventId="ok"),
        make_edit_message("2", 0, eventId="ok"),
        make_edit_message("3", 0, eventId="twice"),
    ]
    rows += [
        make_edit_message("4", 21 * MINUTES_PER_DAY - 1, eventId="lost"),
        make_edit_message("5", 21 * MINUTES_PER_DAY, eventId="late"),
        make_edit_message("6", 0, eventId=None),
    ]
    documents = [
        document(str(n), event(eventId=event_id))
        for n, event_id in enumerate(["ok", "twice", "twice", "late"])
    ]
    expected = [
        ("ok", 2, 1, "ok"),
        ("twice", 1, 2, "stored_too_often"),
        ("lost", 1, 0, "not_stored"),
    ]
    return {"inbound_messages": rows, "later_documents": documents}, [
        *expected,
        ("late", 0, 1, "not_on_topic"),
    ]


@case
def document_history():
    log = [
        change(1, "update", "a", None, 1),
        change(2, "replace", "a", {}, 7),
        change(3, "delete", "a", None, 3),
    ]
    tables = {
        "stored_documents": [document("a", {})],
        "change_log": [*log, change(4, "insert", "a", "[]", 4)],
    }
    versions = [
        (1, at(0), at(7), "replace", "{}"),
        (2, at(7), at(3), "delete", "{}"),
        (3, at(4), None, None, "[]"),
    ]
    return tables, [(PRODUCTS, "a", *version) for version in versions]


@case
def publish_metrics():
    body_with_event_type = '{"eventMetadata":{"eventType":"é"}}'
    rows = [
        request(1, body_with_event_type, 0),
        request(2, None, 59.999),
        request(3, "{}", 60),
    ]
    return {"publish_requests": rows}, [
        (at(0), 2, 1, 1, 0, 0.5, 36, 36),
        (at(60), 1, 0, 0, 1, 1.0, 2, 2),
    ]


@case
def decode_messages():
    rows = [message("1", 0, b"a\xffb", eventtype="T", source="")] * 2 + [
        message("2", 1, None) | {"attributes": None}
    ]
    rows += [message("3", 2, " \ufffd", eventType="T")]
    expected = [("1", at(0), "a\ufffdb", False, 3, None, "", 2)] * 2 + [
        ("2", at(1), "", True, 0, None, None, 0)
    ]
    return {"inbound_messages": rows}, [
        *expected,
        ("3", at(2), " \ufffd", True, 4, "T", None, 1),
    ]


@case
def compare_schema_regimes():
    rows = [
        message("9", 0, event(), source="s"),
        message("10", 0, event(), source="s"),
        message("3", 0, {}),
    ]
    rows += [
        message("4", 0, " "),
        message("5", 0, "[]"),
        message("6", 0, event(storeCount="many")),
    ]
    expected = [
        ("s", 200, True, True, 2, "10"),
        (None, 500, True, True, 1, "3"),
        (None, 400, False, True, 1, "4"),
    ]
    expected += [(None, 400, False, False, 1, "5"), (None, 400, True, True, 1, "6")]
    return {"inbound_messages": rows * 2}, expected


@case
def duplicate_id_conflicts():
    rows = [
        message("9", 1, '{"n":4.0, "_id":7}'),
        message("10", 1, {"_id": 7, "n": 4}),
        message("3", 2, {"_id": "7"}),
    ]
    rows += [
        message("4", 0, {"_id": {"$oid": "a"}}),
        message("5", 0, {"_id": None}),
        message("6", 1, {"_id": None}),
    ]
    documents = [document("a", {}), document("7", {}, ns="x.y")]
    expected = [
        ("9", "7", "10", True),
        ("3", "7", "10", False),
        ("4", "a", None, False),
    ]
    return {"inbound_messages": rows * 2, "stored_documents": documents}, expected


@case
def decode_extended_json():
    body = {
        "a/b": [
            {"$oid": "AB" * 12},
            {"$oid": "ab", "other": {"$numberLong": str(2**63)}},
        ],
        "long": {"$numberLong": str(-(2**63))},
        "time": {"$date": {"$numberLong": str(int(at(1).timestamp()) * 1_000)}},
        "sums": [{"$numberDecimal": "0.000001"}, {"$numberDecimal": "0.0000001"}],
    }
    expected = [
        ("/a~1b/0", "$oid", True, "ab" * 12, None, None, None),
        ("/time", "$date", True, None, None, None, at(1)),
    ]
    expected += [("/long", "$numberLong", True, None, -(2**63), None, None)]
    expected += [
        ("/sums/0", "$numberDecimal", True, None, None, Decimal("0.000001"), None)
    ]
    expected += [
        ("/sums/1", "$numberDecimal", False, *[None] * 4),
        ("/a~1b/1/other", "$numberLong", False, *[None] * 4),
    ]
    rows = [
        document("a", body),
        document("b", {"$oid": "ab" * 12}),
        document("c", [body]),
    ]
    return {"later_documents": rows}, [(PRODUCTS, "a", *row) for row in expected]


@case
def document_path_profile():
    bodies = [{"a": [1, 2.5, None]}, {"a": {"~": True}}, {}, "no JSON"]
    paths = [
        ("/a", "array", 1),
        ("/a/*", "number", 2),
        ("/a/*", "null", 1),
        ("/a", "object", 1),
    ]
    rows = [document(str(n), body) for n, body in enumerate(bodies)]
    return {"later_documents": rows}, [
        (PRODUCTS, *path, 1, 0.25) for path in [*paths, ("/a/~0", "boolean", 1)]
    ]


@case
def cdc_replica_audit():
    log = [
        change(1, "replace", "same", {"a": 4, "b": 1}),
        change(2, "delete", "gone"),
        change(3, "update", "old"),
    ]
    log += [
        change(4, "insert", "late", {}, 21 * MINUTES_PER_DAY),
        change(5, "insert", "extra", {}, 21 * MINUTES_PER_DAY - 1),
    ]
    later_snapshot = [
        document("same", '{"b":1,"a":4.0}'),
        document("gone", {}),
        document("old", {"a": 1}),
        document("late", {}),
    ]
    tables = {
        "stored_documents": [document(doc_id, {}) for doc_id in ("gone", "old")],
        "later_documents": later_snapshot,
    }
    mismatches = [
        ("gone", "missing_in_replica", 2),
        ("late", "missing_in_replica", None),
        ("old", "different", None),
    ]
    return tables | {"change_log": log * 2}, [
        (PRODUCTS, *row) for row in [*mismatches, ("extra", "only_in_replica", 5)]
    ]


@case
def cdc_compact_log():
    log = [
        change(1, "insert", "a", {}, 9),
        change(2, "update", "a", "[]", 1),
        change(3, "update", "a"),
    ]
    log += [
        change(4, "delete", "b", {}),
        change(5, "update", "c"),
        change(6, "drop", "a"),
    ]
    expected = [
        (PRODUCTS, "a", 2, "update", at(1), "[]", 2),
        (PRODUCTS, "b", 4, "delete", at(0), None, 0),
    ]
    return {"change_log": log * 2}, expected


@case
def cdc_field_deltas():
    before = {"n": 4, "in": {"x": "old", "y": None}, "on": 1}
    after = {"in": {"x": "new", "z": {"a": 1}}, "on": True}
    log = [
        change(1, "update", "a"),
        change(2, "replace", "a", after | {"n": 4.0}),
        change(3, "delete", "a"),
    ]
    tables = {
        "stored_documents": [document("a", before)],
        "change_log": [*log, *log, change(4, "update", "a", {})],
    }
    deltas = [
        ("/in/x", "changed", "old", "new"),
        ("/in/y", "removed", None, None),
        ("/in/z", "added", None, None),
    ]
    return tables, [
        (2, path, PRODUCTS, "a", *rest)
        for path, *rest in [*deltas, ("/on", "changed", None, None)]
    ]


@case
def collection_as_of():
    log = [
        change(1, "update", "a", None, 14 * MINUTES_PER_DAY),
        change(2, "delete", "b", minute=1),
    ]
    log += [change(4, "update", "c", "[2]", 3), change(3, "insert", "c", "[1]", 7)]
    tables = {
        "stored_documents": [document("a", {}, -5), document("b", {})],
        "change_log": log * 2,
    }
    return tables, [
        (PRODUCTS, "a", at(-5), True, "{}"),
        (PRODUCTS, "c", at(3), False, "[2]"),
    ]


@case
def warehouse_markets():
    markets = [
        None,
        {"country": "DE", "currency": 5, "channels": ["WEB", None, "WEB"]},
        {"country": " ", "channels": []},
    ]
    rows = [
        make_edit_message("1", 0, brandId=None, supportedMarkets=markets),
        make_edit_message("2", 0, supportedMarkets=[]),
    ]
    expected = [
        ("1", 2, position, None, "DE", None, channel)
        for position, channel in enumerate(["WEB", None, "WEB"], 1)
    ]
    return {"inbound_messages": rows * 2}, [
        *expected,
        ("1", 1, 0, *[None] * 4),
        ("1", 3, 0, None, " ", None, None),
    ]


@case
def warehouse_locales():
    locales = {
        "zh_Hant_TW": {"tagline": "t", "marketingName": 5},
        "de": {},
        "_": {},
        "fr_FR": None,
        "it_IT": "text",
    }
    rows = [
        make_edit_message("1", 0, 9, localization=locales),
        make_edit_message("2", 5),
        make_edit_message("3", 0, brandId=None),
    ]
    expected = [
        ("a", "zh_Hant_TW", "zh", "Hant_TW", None, "t"),
        ("a", "de", "de", None, None, None),
    ]
    return {"inbound_messages": rows}, [*expected, ("a", "_", "", "", None, None)]


@case
def warehouse_assets():
    rows = [
        make_edit_message(
            "1",
            9,
            1,
            logo={"url": "u"},
            brandGallery=[{"url": "u"}, {"url": "u"}, None, {"url": 5}],
        )
    ]
    rows += [
        make_edit_message("2", 4, logo=None, brandGallery=[{"url": "u"}]),
        make_edit_message("3", 0, brandId=None),
    ]
    expected = [
        ("a", "logo", "u", 1, at(1), at(1), False),
        ("a", "gallery", "u", 2, at(1), at(4), True),
    ]
    return {"inbound_messages": rows * 2}, expected


@case
def warehouse_tags():
    rows = [
        make_edit_message("1", 0),
        make_edit_message(
            "2",
            1,
            segments=[None, "x", 5, "x", "X"],
            standardFitTypes="x",
            certifications=["x"],
        ),
    ]
    rows += [
        make_edit_message(
            "3", 0, brandId="b", segments=["x"], fitCapabilities=None, certifications=[]
        )
    ]
    expected = [
        ("a", "segment", "x", 2, 2),
        ("a", "segment", "X", 5, 1),
        ("a", "certification", "x", 1, 1),
    ]
    return {"inbound_messages": rows}, [*expected, ("b", "segment", "x", 1, 2)]


@case
def brand_identity_groups():
    codes = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("Z", "2"),
        ("c", " "),
        ("d", " "),
        ("1", "3"),
        (None, "3"),
    ]
    rows = [
        make_edit_message(str(n), 0, brandId=brand, enterpriseBrandCode=code)
        for n, (brand, code) in enumerate(codes)
    ]
    singletons = [("c", "c", 1, 0), ("d", "d", 1, 0), ("1", "1", 1, 1)]
    return {"inbound_messages": rows}, [
        *((brand, "Z", 3, 2) for brand in "abZ"),
        *singletons,
    ]


@case
def event_flow_groups():
    ids = [("t", "c"), ("t", None), ("u", "c"), ("c", " "), (" ", " ")]
    rows = [
        make_edit_message(str(9 + n), n, traceId=trace_id, correlationId=correlation_id)
        for n, (trace_id, correlation_id) in enumerate(ids)
    ]
    connected_rows = [(message_id, "10", 3, at(0)) for message_id in ("9", "10", "11")]
    return {"inbound_messages": rows * 2}, [
        *connected_rows,
        ("12", "12", 1, at(3)),
        ("13", "13", 1, at(4)),
    ]


@case
def stream_reject_rate():
    rows = [message("1", 14.999, "[]")] * 3 + [message("2", 15, {})] * 27
    shared_windows = [(at(start), 30, 3, 0.1, False) for start in (-30, -15, 0)]
    return {"inbound_messages": rows}, [
        (at(-45), 3, 3, 1.0, True),
        *shared_windows,
        (at(15), 27, 0, 0.0, False),
    ]


@case
def stream_hourly_events():
    rows = [
        make_edit_message("1", 69, 59, retryCount=1),
        make_edit_message("2", 69.001, 59, isReplay=True),
        make_edit_message("3", 60, sourceSystem=None),
    ]
    rows += [
        make_edit_message("4", 0, -365 * MINUTES_PER_DAY, retryCount="1"),
        message("5", 0, "{"),
    ]
    expected = [
        (at(0), "CATALOG", 2, 1, 1, 1),
        (at(60), None, 1, 0, 0, 0),
        (at(-365 * MINUTES_PER_DAY), "CATALOG", 1, 1, 0, 0),
    ]
    return {"inbound_messages": rows * 2}, expected


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")

    def run_query(name: str) -> list[tuple]:
        for table, rows in CASES[name]()[0].items():
            add_file(root / name, table, rows)
        return [
            tuple(row.values())
            for row in collect_rows(discover_queries()[name](spark, str(root / name)))
        ]

    with computed_ahead(request, spark, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(request, results, name):
    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: list(map(str, row)))

    assert sort_rows(results[request.node.name].result()) == sort_rows(CASES[name]()[1])


def test_risk_scores_have_no_target_leakage(spark, tmp_path):
    def predict_risks(folder: str, holdout_outcome: str) -> dict[str, float]:
        rows = [
            message(str(n), 0, event() if n % 2 else "{", eventType="T")
            for n in range(60)
        ]
        log = [delivery(n, str(n), "ack" if n % 2 else "nack") for n in range(40)]
        log += [
            delivery(n, str(n), holdout_outcome, minute=24 * MINUTES_PER_DAY)
            for n in range(40, 60)
        ]
        add_file(tmp_path / folder, "inbound_messages", rows)
        add_file(tmp_path / folder, "deliveries", log)
        scored_df = discover_queries()["predict_delivery_failure"](
            spark, str(tmp_path / folder)
        )
        return dict(scored_df.select("message_id", "risk").collect())

    ack_risks = predict_risks("one", "ack")
    assert len(ack_risks) == 20 and ack_risks["40"] > ack_risks["41"]
    assert predict_risks("other", "nack") == ack_risks
