"""The declared schemas of the input tables."""

REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, payload STRING"
MESSAGE_SCHEMA = (
    "message_id STRING, publish_time TIMESTAMP, ordering_key STRING, message_data BINARY, "
    "attributes MAP<STRING, STRING>"
)
SUBSCRIPTION_SCHEMA = "subscription_name STRING, start_time TIMESTAMP, event_type STRING, max_attempts INT"
DELIVERY_SCHEMA = (
    "delivery_id BIGINT, subscription_name STRING, message_id STRING, delivered_at TIMESTAMP, "
    "settled_at TIMESTAMP, outcome STRING"
)
FEED_SESSION_SCHEMA = "session_id BIGINT, client_name STRING, connected_at TIMESTAMP, disconnected_at TIMESTAMP"
DOCUMENT_SCHEMA = "doc_id STRING, ns STRING, inserted_at TIMESTAMP, body STRING"
CHANGE_SCHEMA = (
    "change_seq BIGINT, ns STRING, doc_id STRING, op_type STRING, changed_at TIMESTAMP, "
    "captured_at TIMESTAMP, full_document STRING"
)
BRAND_SCHEMA = (
    "brand_id STRING, event_id STRING, event_time TIMESTAMP, display_name STRING, brand_category STRING, "
    "status STRING, business_priority INT, quality_rating DOUBLE"
)

MESSAGE_COLUMNS = [
    "message_id",
    "publish_time",
    "ordering_key",
    "message_data",
    "attributes",
]

TABLE_SCHEMAS = {
    "publish_requests": REQUEST_SCHEMA,
    "inbound_messages": MESSAGE_SCHEMA,
    "subscriptions": SUBSCRIPTION_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
    "feed_sessions": FEED_SESSION_SCHEMA,
    "stored_documents": DOCUMENT_SCHEMA,
    "later_documents": DOCUMENT_SCHEMA,
    "change_log": CHANGE_SCHEMA,
    "brand_registry": BRAND_SCHEMA,
}
