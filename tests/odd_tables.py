"""Generate small edge-case tables with ties, duplicates, hot keys and mistyped values.

All data is synthetic, including the deliberately corrupted text and bytes.
"""

import json
import random
from datetime import timedelta, timezone

from tests.builders import PRODUCTS, at, change, document, event, message, request

MINUTES_PER_DAY = 24 * 60
NAMESPACES = [PRODUCTS, PRODUCTS, PRODUCTS, "archive_db.products", "läden db.a/b.c"]
EVENT_TYPES = [
    "STATUS_CHANGED",
    "STATUS_CHANGED",
    "status_changed",
    "BRAND_UPDATED",
    "a/ü ",
    "a_ü ",
    "",
    None,
]
BRAND_NAMES = [
    "Heron Loom",
    " heron loom ",
    "Heron Looms",
    "Herön Lom",
    "Hern Lm",
    "Short",
    "Straße 😀 9",
    "Strase 9",
    None,
]
NON_OBJECT_PAYLOADS = [
    "",
    " \r\n",
    "null",
    " null ",
    "42",
    "true",
    '"text"',
    "[]",
    "<brand/>",
    '{"a":1',
    '{"a":"x\ty"}',
    None,
]
MISTYPED_SCALARS = [
    None,
    "",
    "3",
    "3.7",
    "true",
    "yes",
    0,
    7,
    -1,
    3.7,
    4.0,
    3_000_000_000,
    True,
]
MISTYPED_VALUES = [*MISTYPED_SCALARS, [], ["x", None, 5], {}, {"a": 1}]
FUZZABLE_KEYS = """
    eventMetadata eventId eventType eventVersion eventTimestamp brand brandId displayName legalName status
    isExclusive businessPriority qualityRating lifecycle introducedDate segments supportedMarkets standardFitTypes
    localization de_DE logo brandGallery operationalAttributes storeCount onlineOnlySkuPercentage processingContext
    retryCount isReplay x/y~z EventType""".split()
WRAPPERS = [
    {"$oid": "5EED00000000000000000a1B"},
    {"$oid": "short"},
    {"$numberLong": "-9223372036854775808"},
    {"$numberLong": "9223372036854775808"},
    {"$numberLong": 5},
    {"$numberDecimal": "-12345678901234567890.123456"},
    {"$numberDecimal": "1.1234567"},
    {"$date": "2025-03-05T08:09:10.123456789+05:30"},
    {"$date": "2025-02-30T00:00:00Z"},
    {"$date": -1},
    {"$date": 10**17},
    {"$date": {"$numberLong": "1741009602527"}},
    {"$date": {"$numberLong": "1", "more": {"$oid": None}}},
    {"$oid": "5eed00000000000000000a1b", "more": {"$numberLong": "+7"}},
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def minute(self) -> float:
        """Return a minute offset, clustered on a few days and around window, session and deadline boundaries."""
        return self.pick([0, 6, 7, 14, 20, 21, 24, 27]) * MINUTES_PER_DAY + self.pick(
            [-1 / 60_000_000, 0, 0, 10, 30, 60, 61, 95]
        )

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a key from a skewed distribution in which one hot key gets about a third of the samples."""
        return (
            f"{prefix}{0 if self.chance(1 / 3) else self.random.randrange(cardinality)}"
        )

    def some(self, values: list) -> list:
        return self.random.choices(values, k=self.random.randrange(4))

    def timestamp(self, minute: float):
        instant = at(
            minute
            - self.pick(
                [0, 0, 0, 10, 11, 30, -5, 3 * MINUTES_PER_DAY, 400 * MINUTES_PER_DAY]
            )
        )
        iso_with_offset = instant.astimezone(
            timezone(timedelta(hours=-3, minutes=-30))
        ).isoformat()
        iso_with_nanos = instant.strftime("%Y-%m-%dT%H:%M:%S.%f999Z")
        return self.pick(
            [
                instant.isoformat(),
                iso_with_offset,
                iso_with_nanos,
                iso_with_nanos,
                int(instant.timestamp()),
            ]
        )

    def event(self, minute: float) -> dict:
        markets = [
            {
                "country": self.pick(["DE", "GB", "de", "JP", None]),
                "channels": self.some(["WEB", "SHOP", None]),
            }
            for _ in range(3)
        ]
        locales = [
            {
                "marketingName": "Reiher",
                "tagline": self.pick(["Für jede Straße", " ", None]),
            },
            {},
            None,
        ]
        values = {
            "eventId": self.key("evt-", 150),
            "eventType": self.pick(EVENT_TYPES),
            "eventTimestamp": self.timestamp(minute),
            "sourceSystem": self.pick(["CATALOG", "CATALOG", "PORTAL", None]),
            "initiatedBy": self.pick(
                [self.key("editor-", 4), self.key("editor-", 4), None]
            ),
            "brandId": self.key("B-", 40) + self.pick(["", "", "", "", "😀", "ﬁ"]),
            "enterpriseBrandCode": self.pick(
                [f"EC-{self.random.randrange(250)}", " ", None]
            ),
            "displayName": self.pick(BRAND_NAMES),
            "brandCategory": self.pick(["KNITWEAR", "SUITING", None]),
            "status": self.pick(
                ["ACTIVE", "ACTIVE", "ACTIVE", "ACTIVE ", "PAUSED", None]
            ),
            "isExclusive": self.pick([True, False, None]),
            "qualityRating": self.pick([4, 4.5, 2.25, None]),
            "lastReviewedDate": self.pick(
                ["2024-02-29", "2024-02-29", "2023-02-29", "2024-2-9", None]
            ),
            "segments": self.some(["RAIN", "rain", "[RAIN]", None]),
            "supportedMarkets": self.some([*markets, None]),
            "localization": {
                key: self.pick(locales)
                for key in self.some(["de_DE", "en_GB", "ja", "x_y_JP", "_"])
            },
            "brandGallery": self.some(
                [{"url": "a"}, {"url": "a?v=2"}, {"url": None}, None]
            ),
            "storeCount": self.random.randrange(50),
            "traceId": self.pick(
                [
                    f"t-{self.random.randrange(120)}",
                    f"t-{self.random.randrange(120)}",
                    " ",
                    None,
                ]
            ),
            "correlationId": self.pick(
                [f"t-{self.random.randrange(120)}", self.key("c-", 99), ""]
            ),
            "retryCount": self.pick([0, 2, None]),
            "isReplay": self.pick([True, False, None]),
        }
        if self.chance(0.3):
            ids = [
                self.key("d", 60),
                {"$oid": self.key("d", 60)},
                17,
                "17",
                {"b": 1, "a": 2},
                None,
            ]
            values["_id"] = self.pick(ids)
        if self.chance(0.4):
            values[self.pick(FUZZABLE_KEYS)] = self.pick(MISTYPED_VALUES)
        return event(**values)

    def spell(self, value) -> str:
        text = json.dumps(
            value,
            ensure_ascii=self.chance(0.5),
            sort_keys=self.chance(0.2),
            indent=self.pick([None, 1]),
        )
        return (
            text.replace('"qualityRating": 4,', '"qualityRating": 4.0,')
            if self.chance(0.5)
            else text
        )

    def payloads(self, count: int) -> list[tuple[float, str | None]]:
        payloads, last_event = [], {}
        for _ in range(count):
            minute = self.minute()
            last_event = last_event if self.chance(0.15) else self.event(minute)
            wrapped = [
                self.spell([last_event, 5, [self.spell(last_event), "{broken"]]),
                self.spell(self.spell(self.spell(last_event))),
            ]
            payloads.append(
                (
                    minute,
                    (
                        self.pick([*NON_OBJECT_PAYLOADS, *wrapped, "{}"])
                        if self.chance(0.15)
                        else self.spell(last_event)
                    ),
                )
            )
        return payloads

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 6)
            + rows[5:6] * (len(rows) // 10)
        )
        self.random.shuffle(rows)
        return rows

    def messages(self) -> list[dict]:
        rows = []
        for message_id, (minute, payload) in zip(
            self.random.sample(range(5_000), 400), self.payloads(400)
        ):
            row = message(
                str(message_id),
                minute,
                payload,
                eventType=self.pick(EVENT_TYPES),
                source=self.pick(["bridge", ""]),
            )
            row["ordering_key"] = self.pick([self.key("B-", 40), None])
            if self.chance(0.1):
                row["attributes"] = self.pick([None, {}, {"EventType": "X"}])
            if payload and self.chance(0.05):
                row["message_data"] = row["message_data"].replace(
                    b"Ltd", b"L\xff\xe2\x82t\xed\xa0\x80d"
                )
            rows.append(row)
        return rows

    def deliveries(
        self, messages: list[dict], subscription_names: list[str]
    ) -> list[dict]:
        rows = []
        for delivery_id in range(700):
            source_message = self.pick(
                [
                    messages[0],
                    self.pick(messages[:30]),
                    self.pick(messages),
                    message("gone", 0, None),
                ]
            )
            delivered_at = source_message["publish_time"] + timedelta(
                minutes=self.pick([-0.00001, 1, 9, 10, 11])
            )
            rows.append(
                {
                    "delivery_id": delivery_id,
                    "subscription_name": self.pick(
                        [*subscription_names[:3], "removed"]
                    ),
                    "message_id": source_message["message_id"],
                    "delivered_at": delivered_at,
                    "settled_at": self.pick(
                        [delivered_at + timedelta(minutes=1), None]
                    ),
                    "outcome": self.pick(["ack", "nack", "nack", "ACK", None]),
                }
            )
        return rows

    def body(self, events: list[dict]) -> str:
        nested = {
            "audit": self.pick(WRAPPERS),
            "a/b": [[self.pick(WRAPPERS)], {"~": self.pick(MISTYPED_VALUES)}, 1, 2.5],
        }
        non_event_bodies = [
            self.spell(nested),
            self.spell(nested),
            self.pick(NON_OBJECT_PAYLOADS) or "{ }",
            self.spell(WRAPPERS[0]),
        ]
        non_event_body = self.pick(non_event_bodies)
        return non_event_body if self.chance(0.35) else self.spell(self.pick(events))

    def respelled(self, row: dict) -> dict:
        return (
            {**row, "body": self.spell(json.loads(row["body"]))}
            if 'brand"' in row["body"]
            else row
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    messages = generator.messages()
    payloads = [
        (row["message_data"] or b"").decode(errors="replace") for row in messages[:60]
    ]
    events = [
        json.loads(payload)
        for payload in payloads
        if payload.startswith("{") and "brand" in payload
    ]
    subscriptions = [
        {
            "subscription_name": "all",
            "start_time": at(-MINUTES_PER_DAY),
            "event_type": None,
            "max_attempts": None,
        },
        {
            "subscription_name": "status/ü",
            "start_time": at(7 * MINUTES_PER_DAY),
            "event_type": "STATUS_CHANGED",
            "max_attempts": 1,
        },
        {
            "subscription_name": "untyped",
            "start_time": at(0),
            "event_type": "",
            "max_attempts": 2,
        },
        {
            "subscription_name": "future",
            "start_time": at(99 * MINUTES_PER_DAY),
            "event_type": None,
            "max_attempts": 5,
        },
    ]
    keys = sorted({(generator.pick(NAMESPACES), f"d{i % 80}") for i in range(150)})

    def generate_snapshot() -> dict:
        sampled_keys = generator.random.sample(keys, len(keys) * 3 // 4)
        return {
            (ns, doc_id): document(
                doc_id, generator.body(events), generator.minute(), ns
            )
            for ns, doc_id in sampled_keys
        }

    stored_snapshot = generate_snapshot()
    later_snapshot = generate_snapshot()
    later_snapshot |= {
        key: generator.respelled(row)
        for key, row in stored_snapshot.items()
        if generator.chance(0.5)
    }
    change_log = []
    for i in range(300):
        ns, doc_id = keys[40] if generator.chance(1 / 3) else generator.pick(keys)
        op_type = generator.pick(
            ["insert", "insert", "update", "update", "replace", "delete", "drop"]
        )
        body = None if generator.chance(0.15) else generator.body(events)
        row = change(
            i * 7 - 100,
            op_type,
            None if generator.chance(0.03) else doc_id,
            body,
            generator.minute(),
            ns,
        )
        lag = timedelta(
            microseconds=generator.pick(
                [-1, 1_000_999, 1_001_000, generator.random.randrange(10**8)]
            )
        )
        change_log.append(
            {
                **row,
                "captured_at": (
                    None if generator.chance(0.2) else row["changed_at"] + lag
                ),
            }
        )
    return {
        "publish_requests": [
            request(n, payload, minute)
            for n, (minute, payload) in enumerate(generator.payloads(300))
        ],
        "inbound_messages": generator.with_copies(messages),
        "subscriptions": subscriptions,
        "deliveries": generator.with_copies(
            generator.deliveries(
                messages, [row["subscription_name"] for row in subscriptions]
            )
        ),
        "feed_sessions": [
            {
                "session_id": n,
                "connected_at": at(generator.minute()),
                "disconnected_at": generator.pick([at(generator.minute()), None]),
            }
            for n in range(60)
        ],
        "stored_documents": list(stored_snapshot.values()),
        "later_documents": list(later_snapshot.values()),
        "change_log": generator.with_copies(change_log),
        "brand_registry": [
            {
                "brand_id": f"B-{n}",
                "event_time": generator.pick([at(generator.minute()), None]),
                "status": generator.pick(["ACTIVE", None]),
            }
            for n in range(0, 50, 2)
        ],
    }
