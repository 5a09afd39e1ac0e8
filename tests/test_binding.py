"""Tests for request binding and normalisation. The malformed payloads are synthetic test data."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from math import floor

import pytest
from pyspark.sql.types import ArrayType, MapType, StructType

from shelfstream.layout import BOOLEAN, DOUBLE, EVENT_SCHEMA, TIMESTAMP, INT, STRING
from shelfstream.operators.requests import screen_requests
from shelfstream.plans.publishing.queries import normalize_events
from tests.builders import event
from tests.odd_tables import FUZZABLE_KEYS
from tests.results import collect_rows, select


def event_with_raw_json(**texts: str) -> str:
    """Return the full event payload with raw JSON inserted verbatim for the given keys."""
    payload = json.dumps(event(**{key: f"@{key}" for key in texts}), ensure_ascii=False)
    for key, text in texts.items():
        payload = payload.replace(f'"@{key}"', text)
    return payload


FULL_PAYLOAD = event_with_raw_json()
ACCEPTED_CASES = {
    FULL_PAYLOAD: {},
    f" \n{FULL_PAYLOAD} x": {},
    event_with_raw_json(unknown='{"a": [1]}'): {},
    event_with_raw_json(businessPriority="null"): {"businessPriority": 0},
    event_with_raw_json(businessPriority='""'): {"businessPriority": 0},
    event_with_raw_json(businessPriority='"3"'): {"businessPriority": 3},
    event_with_raw_json(businessPriority="-2.9"): {"businessPriority": -2},
    event_with_raw_json(businessPriority="1e2"): {"businessPriority": 100},
    event_with_raw_json(businessPriority='"2147483647.9"'): {
        "businessPriority": 2147483647
    },
    event_with_raw_json(businessPriority='9, "businessPriority": 4'): {
        "businessPriority": 4
    },
    event_with_raw_json(qualityRating='"10.51"'): {"qualityRating": 10.51},
    event_with_raw_json(isExclusive='"true"'): {"isExclusive": True},
    event_with_raw_json(isExclusive="2"): {"isExclusive": True},
    event_with_raw_json(legalName="false"): {"legalName": "false"},
    event_with_raw_json(legalName="1.50"): {"legalName": "1.50"},
    event_with_raw_json(legalName="1e2"): {"legalName": "1e2"},
    event_with_raw_json(legalName='"{not an object}"'): {
        "legalName": "{not an object}"
    },
    event_with_raw_json(segments="[null, -0, 0.0001]"): {
        "segments": [None, "-0", "0.0001"]
    },
    event_with_raw_json(segments='"RAIN", "segments": []'): {"segments": []},
    event_with_raw_json(lifecycle="{}"): {"lifecycle": {"sunsetPlanned": False}},
    event_with_raw_json(introducedDate='"soon"'): {"introducedDate": "soon"},
    event_with_raw_json(eventType='""'): {"eventType": ""},
    event_with_raw_json(
        localization='{"z": {"tagline": "old"}, "n": null, "a": {}, "z": {"tagline": "new"}}'
    ): {"localization": {"z": {"tagline": "new"}, "a": {}}},
    event_with_raw_json(eventTimestamp='"2024-03-05T08:09:10.000Z"'): {
        "eventTimestamp": "2024-03-05T08:09:10Z"
    },
    event_with_raw_json(eventTimestamp='"2024-03-05T08:09:10.2504Z"'): {
        "eventTimestamp": "2024-03-05T08:09:10.250400Z"
    },
    event_with_raw_json(eventTimestamp='"2024-03-05T13:39:10+05:30"'): {
        "eventTimestamp": "2024-03-05T08:09:10Z"
    },
    event_with_raw_json(eventTimestamp='"2024-03-05T08:09:10.123456789Z"'): {
        "eventTimestamp": "2024-03-05T08:09:10.123456Z"
    },
    event_with_raw_json(eventTimestamp='"0001-01-01T00:00:00Z"'): {
        "eventTimestamp": "0001-01-01T00:00:00Z"
    },
    event_with_raw_json(eventTimestamp="1709626150"): {
        "eventTimestamp": "2024-03-05T08:09:10Z"
    },
    event_with_raw_json(eventTimestamp="1709626150.123456999"): {
        "eventTimestamp": "2024-03-05T08:09:10.123456Z"
    },
}
REJECTED_CASES = {
    **dict.fromkeys(
        [None, "", " ", "null", "42", "[]", f"[{FULL_PAYLOAD}]", FULL_PAYLOAD[:-1]], 400
    ),
    **dict.fromkeys(["{'a': 1}", "{a: 1}", '{"a": NaN}'], 400),
    **dict.fromkeys(
        [
            "{}",
            event_with_raw_json(eventType="null"),
            event_with_raw_json(eventMetadata="null"),
        ],
        500,
    ),
    FULL_PAYLOAD.replace("eventType", "EventType"): 500,
    **{
        event_with_raw_json(businessPriority=text): 400
        for text in ['"high"', "3000000000", "true", '" 3"', '"3d"', "[3]"]
    },
    **{
        event_with_raw_json(qualityRating=text): 400
        for text in ['"NaN"', '"4,5"', "1e999"]
    },
    **{
        event_with_raw_json(isExclusive=text): 400
        for text in ['"yes"', '"1"', '"TRUE"', "1.0"]
    },
    **{
        event_with_raw_json(segments=text): 400
        for text in ['"RAIN"', '""', "{}", "[[]]"]
    },
    **{event_with_raw_json(legalName=text): 400 for text in ['{"a": 1}', "[]"]},
    **{
        event_with_raw_json(localization=text): 400
        for text in ["[]", '{"de": 5}', '{"de": {"tagline": {}}}']
    },
    **{
        event_with_raw_json(eventTimestamp=text): 400
        for text in [
            '"2024-03-05"',
            '"2024-03-05T08:09:10"',
            '"2023-02-29T00:00:00Z"',
            '"1709626150"',
            "1e12",
            "true",
        ]
    },
}


def screen_payloads(spark, payloads) -> list[dict]:
    requests_df = spark.createDataFrame(
        list(enumerate(payloads)), "request_id BIGINT, payload STRING"
    )
    return sorted(
        collect_rows(screen_requests(requests_df)), key=lambda row: row["request_id"]
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    payloads = [*ACCEPTED_CASES, *REJECTED_CASES]
    return dict(zip(payloads, screen_payloads(spark, payloads)))


@pytest.mark.parametrize(
    "payload",
    ACCEPTED_CASES,
    ids=[json.dumps(values) for values in ACCEPTED_CASES.values()],
)
def test_valid_payload_is_published_in_schema_order(verdicts, payload):
    assert verdicts[payload]["status_code"] == 200
    assert json.dumps(json.loads(verdicts[payload]["payload"])) == json.dumps(
        event(**ACCEPTED_CASES[payload])
    )


@pytest.mark.parametrize("payload", REJECTED_CASES, ids=range(len(REJECTED_CASES)))
def test_invalid_payload_is_rejected_and_preserved(verdicts, payload):
    assert (verdicts[payload]["status_code"], verdicts[payload]["payload"]) == (
        REJECTED_CASES[payload],
        payload,
    )


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def require(condition) -> None:
    if not condition:
        raise ValueError("does not bind")


def reference_bind(value, data_type):
    """Recursively bind a value to `data_type` in plain Python and return it in wire format."""
    if value is None or (
        value == "" and data_type in (BOOLEAN, INT, DOUBLE, TIMESTAMP)
    ):
        return (
            False
            if data_type == BOOLEAN
            else 0 if data_type == INT else 0.0 if data_type == DOUBLE else None
        )
    if isinstance(data_type, ArrayType):
        require(isinstance(value, list))
        return [reference_bind(item, data_type.elementType) for item in value]
    if isinstance(data_type, (StructType, MapType)):
        require(isinstance(value, dict))
        is_map = isinstance(data_type, MapType)
        field_types = (
            dict.fromkeys(value, data_type.valueType)
            if is_map
            else {f.name: f.dataType for f in data_type}
        )
        bound = {
            key: reference_bind(value.get(key), item_type)
            for key, item_type in field_types.items()
        }
        return {key: item for key, item in bound.items() if item is not None}
    require(not isinstance(value, (dict, list)))
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if data_type == STRING:
        return text
    if data_type == BOOLEAN:
        require(text in ("true", "false") or isinstance(value, RawJsonNumber))
        return int(text) != 0 if isinstance(value, RawJsonNumber) else text == "true"
    if data_type == TIMESTAMP:
        if isinstance(value, RawJsonNumber):
            instant = datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=floor(Decimal(text) * 10**6)
            )
        else:
            require(
                re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{1,9})?(Z|[+-]\d\d:\d\d)", text)
            )
            instant = datetime.fromisoformat(text).astimezone(UTC)
        precision = (
            "milliseconds"
            if instant.microsecond and instant.microsecond % 1000 == 0
            else "auto"
        )
        return instant.isoformat(timespec=precision).replace("+00:00", "Z")
    require(
        re.fullmatch(r"[-+.\deE]+", text)
        and (data_type == DOUBLE or -(2**31) <= int(float(text)) < 2**31)
    )
    return float(text) if data_type == DOUBLE else int(float(text))


def reference_screen(payload: str | None) -> tuple[int, str | None]:
    try:
        value, _ = json.JSONDecoder(
            parse_float=RawJsonNumber, parse_int=RawJsonNumber
        ).raw_decode((payload or "").lstrip())
        require(isinstance(value, dict))
        bound = reference_bind(value, EVENT_SCHEMA)
    except (ValueError, OverflowError):
        return 400, None
    return (
        (200, json.dumps(bound))
        if "eventType" in bound.get("eventMetadata", {})
        else (500, None)
    )


def test_spark_binding_matches_reference(spark, small_dir):
    raw_values = """null "" "3" 3 -0 0.10 2.5 12345678.5 1E+2 "1e2" true "false" [] [1.0,null] [{}] [[1]] {} {"url":7.70}
        {"a":{"tagline":[]}} "[" "2025-03-05T23:59:59.9999999-08:00" -1.5""".split()
    rng = random.Random(7)
    payloads = [
        row["payload"]
        for row in select(small_dir, "SELECT payload FROM publish_requests")
    ]
    for key in FUZZABLE_KEYS:
        payloads += [event_with_raw_json(**{key: text}) for text in raw_values]
        payloads += [
            event_with_raw_json(**{key: f'{text}, "{key}": {rng.choice(raw_values)}'})
            for text in raw_values
        ]
    for payload, row in zip(payloads, screen_payloads(spark, payloads)):
        actual_payload = (
            json.dumps(json.loads(row["payload"]))
            if row["status_code"] == 200
            else None
        )
        assert (row["status_code"], actual_payload) == reference_screen(
            payload
        ), payload


def count_scalars(value) -> int:
    if isinstance(value, (dict, list)):
        return sum(
            map(count_scalars, value.values() if isinstance(value, dict) else value)
        )
    return value is not None


def test_normalize_events_is_idempotent(spark, odd_dir):
    rows = collect_rows(normalize_events(spark, odd_dir))
    payloads = [row["payload"] for row in rows]
    assert [row["payload"] for row in screen_payloads(spark, payloads)] == payloads
    assert [row["value_count"] for row in rows] == [
        count_scalars(json.loads(payload)) for payload in payloads
    ]
