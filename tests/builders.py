"""Row and table builders for tests. All data is synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOCUMENT = {"doc_id": _TEXT, "ns": _TEXT, "inserted_at": _TIME, "body": _TEXT}
SCHEMAS = {
    "publish_requests": {"request_id": _LONG, "received_at": _TIME, "payload": _TEXT},
    "inbound_messages": {
        "message_id": _TEXT,
        "publish_time": _TIME,
        "ordering_key": _TEXT,
        "message_data": pa.binary(),
        "attributes": pa.map_(_TEXT, _TEXT),
    },
    "subscriptions": {
        "subscription_name": _TEXT,
        "start_time": _TIME,
        "event_type": _TEXT,
        "max_attempts": _INT,
    },
    "deliveries": {
        "delivery_id": _LONG,
        "subscription_name": _TEXT,
        "message_id": _TEXT,
        "delivered_at": _TIME,
        "settled_at": _TIME,
        "outcome": _TEXT,
    },
    "feed_sessions": {
        "session_id": _LONG,
        "client_name": _TEXT,
        "connected_at": _TIME,
        "disconnected_at": _TIME,
    },
    "stored_documents": _DOCUMENT,
    "later_documents": _DOCUMENT,
    "change_log": {
        "change_seq": _LONG,
        "ns": _TEXT,
        "doc_id": _TEXT,
        "op_type": _TEXT,
        "changed_at": _TIME,
        "captured_at": _TIME,
        "full_document": _TEXT,
    },
    "brand_registry": {
        "brand_id": _TEXT,
        "event_id": _TEXT,
        "event_time": _TIME,
        "display_name": _TEXT,
        "brand_category": _TEXT,
        "status": _TEXT,
        "business_priority": _INT,
        "quality_rating": pa.float64(),
    },
}

START = datetime(2025, 3, 3, tzinfo=UTC)
PRODUCTS = "catalog_db.products"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def full_event() -> dict:
    """Return an event with every schema field populated, in wire order."""
    return {
        "eventMetadata": {
            "eventId": "evt-1",
            "eventType": "BRAND_CREATED",
            "eventVersion": "1.0",
            "eventTimestamp": "2025-03-05T08:09:10.250Z",
            "sourceSystem": "CATALOG",
            "initiatedBy": "editor-7",
            "environment": "test",
        },
        "brand": {
            "brandId": "B-7",
            "enterpriseBrandCode": "HL-07",
            "displayName": "Heron’s Loom",
            "legalName": "Heron & Daughters Ltd",
            "brandCategory": "OUTERWEAR",
            "ownershipType": "LICENSED",
            "status": "ACTIVE",
            "isExclusive": False,
            "isCustomFitSupported": True,
            "businessPriority": 2,
            "qualityRating": 3.5,
            "lifecycle": {
                "introducedDate": "2021-06-15",
                "lastReviewedDate": "2024-02-29",
                "sunsetPlanned": True,
            },
            "segments": ["RAIN", "TRAVEL"],
            "supportedMarkets": [
                {"country": "DE", "currency": "EUR", "channels": ["WEB", "SHOP"]},
                {"country": "JP", "currency": "JPY", "channels": []},
            ],
            "fitCapabilities": {
                "supportsMadeToMeasure": False,
                "supportsAlterations": True,
                "standardFitTypes": ["TALL"],
            },
            "compliance": {
                "taxCategory": "STANDARD",
                "countryOfOrigin": "PT",
                "certifications": ["RECYCLED"],
            },
            "localization": {
                "en_GB": {
                    "marketingName": "Heron’s Loom",
                    "tagline": "It's dry inside",
                },
                "de_DE": {"marketingName": "Reiher", "tagline": "Für jede Straße"},
            },
            "digitalAssets": {
                "logo": {"url": "https://assets.example/7.svg", "format": "SVG"},
                "brandGallery": [
                    {
                        "assetType": "COVER",
                        "url": "https://assets.example/7.jpg?v=2",
                        "resolution": "800x600",
                    }
                ],
            },
            "operationalAttributes": {
                "averageAlterationTimeDays": 5,
                "storeCount": 12,
                "onlineOnlySkuPercentage": 40.25,
                "madeToOrderEnabled": False,
            },
        },
        "processingContext": {
            "traceId": "t-1",
            "correlationId": "c-7",
            "retryCount": 0,
            "isReplay": False,
        },
    }


def _find_parent(node: dict, key: str) -> dict | None:
    if key in node:
        return node
    candidates = (
        _find_parent(child, key) for child in node.values() if isinstance(child, dict)
    )
    return next((parent for parent in candidates if parent is not None), None)


def event(**values) -> dict:
    """Return the full event with the given fields overridden. Unknown keys are added at the top level."""
    result = full_event()
    parents = {key: _find_parent(result, key) or result for key in values}
    for key, value in values.items():
        parents[key][key] = value
    return result


def as_text(content) -> str | None:
    return (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, ensure_ascii=False)
    )


def message(message_id: str, minute: float, content, **attributes: str) -> dict:
    data = (
        content
        if content is None or isinstance(content, bytes)
        else as_text(content).encode()
    )
    return {
        "message_id": message_id,
        "publish_time": at(minute),
        "message_data": data,
        "attributes": attributes,
    }


def request(request_id: int, content, minute: float = 0) -> dict:
    return {
        "request_id": request_id,
        "received_at": at(minute),
        "payload": as_text(content),
    }


def document(doc_id: str, content, minute: float = 0, ns: str = PRODUCTS) -> dict:
    return {
        "doc_id": doc_id,
        "ns": ns,
        "inserted_at": at(minute),
        "body": as_text(content),
    }


def change(
    seq: int,
    op_type: str,
    doc_id: str | None,
    content=None,
    minute: float = 0,
    ns: str = PRODUCTS,
) -> dict:
    return {
        "change_seq": seq,
        "ns": ns,
        "doc_id": doc_id,
        "op_type": op_type,
        "changed_at": at(minute),
        "full_document": as_text(content),
    }


def add_file(data_dir: Path | str, table: str, rows: list[dict]) -> str:
    """Append rows to a table as a new Parquet file with the latest modification time, and return the table path."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / ".incoming"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), staging_path)
    os.utime(staging_path, (START.timestamp() + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(table_dir)
