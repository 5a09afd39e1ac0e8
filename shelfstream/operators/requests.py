"""Operators that convert raw requests into messages, receipts and error records without a shuffle."""

from functools import cache, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shelfstream.functions import binding
from shelfstream.functions.binding import get_event_field
from shelfstream.functions.instants import format_iso_timestamp, is_iso_date
from shelfstream.functions.json_text import STRICT_JSON_OPTIONS, quote_numbers
from shelfstream.functions.json_values import Json
from shelfstream.functions.nested import deduplicate_map_keys
from shelfstream.functions.text import has_content
from shelfstream.layout import EVENT_SCHEMA, FIELDS, TIMESTAMP, Field, record
from shelfstream.operators.fields import fence


class Failure(NamedTuple):
    status_code: int
    error_code: str
    error_message: str


# Responses returned to the client.
OK = 200
SUCCESS = "SUCCESS"
MALFORMED = Failure(400, "MALFORMED_JSON", "Invalid or unreadable JSON request")
MISSING_EVENT_TYPE = Failure(500, "INTERNAL_SERVER_ERROR", "Unexpected error occurred")
INVALID = Failure(400, "VALIDATION_FAILED", "Invalid request payload")
PUBLISH_PATH = "/api/pubsub/publish"
DEFAULT_SOURCE = "brand-catalog"


def bound_field(name: str) -> Column:
    """Return a field of the `event` column by its flattened name."""
    return get_event_field("event", FIELDS[name])


def _is_convertible(field: Field) -> Column:
    """Return whether the field converted to its target type or is null. An empty string counts as null."""
    text = get_event_field("texts", field)
    return F.col(f"converted.{field.column}").isNotNull() | text.isNull() | (text == "")


@cache
def _binding_steps() -> list[dict[str, Column]]:
    """Return the projections that derive `event` from `payload`. Each may use columns from earlier steps."""
    payload = F.col("payload")
    needs_reparse = F.col("in_doubt")
    tree = Json(F.col("tree"))
    reparse_condition = (
        F.col("quick.corrupt").isNotNull()
        | binding.is_ambiguous(F.col("quick"), EVENT_SCHEMA)
        | payload.rlike(binding.NON_CANONICAL_NUMBER_PATTERN)
    )
    verbatim_parse = F.from_json(
        quote_numbers(payload), binding.STRING_EVENT_SCHEMA, STRICT_JSON_OPTIONS
    )
    raw_values = {
        field: get_event_field("texts", field) for field in binding.CONVERTED_FIELDS
    }
    converted = [
        binding.CONVERTERS[field.data_type](text).alias(field.column)
        for field, text in raw_values.items()
    ]

    def get_typed_value(field: Field) -> Column:
        if field in raw_values:
            return F.col(f"converted.{field.column}")
        value = get_event_field("texts", field)
        return (
            deduplicate_map_keys(value)
            if isinstance(field.data_type, MapType)
            else value
        )

    conversion_checks = map(_is_convertible, binding.CONVERTED_FIELDS)
    return [
        {
            "quick": F.from_json(
                payload, binding.STRING_EVENT_SCHEMA, STRICT_JSON_OPTIONS
            )
        },
        {"in_doubt": reparse_condition.eqNullSafe(True)},
        {
            "tree": F.when(needs_reparse, F.try_parse_json(payload)),
            "texts": F.when(needs_reparse, verbatim_parse).otherwise(F.col("quick")),
        },
        {
            "has_shape": ~needs_reparse
            | (tree.is_object() & binding.has_shape(tree, EVENT_SCHEMA)),
            "converted": F.struct(*converted),
        },
        {
            "event": F.when(
                reduce(and_, conversion_checks, F.col("has_shape")),
                binding.rebuild_event("texts", get_typed_value),
            )
        },
    ]


def _with_binding_steps(requests: DataFrame) -> DataFrame:
    return reduce(
        lambda rows, columns: rows.withColumns(columns), _binding_steps(), requests
    )


def bind_events(requests: DataFrame) -> DataFrame:
    """Add `event`, the `payload` column deserialized to the event schema, or null if it does not conform.

    Unknown keys and trailing text are ignored. A single parse that reads all scalars as strings handles nearly
    every row. A row is reparsed only if that leaves a JSON type or the original formatting of a number
    ambiguous.
    """
    return fence(
        _with_binding_steps(requests).select(*requests.columns, "event"), "event"
    )


def explain_bind_failures(unbound: DataFrame) -> DataFrame:
    """Add `causes` to requests that failed to bind: a payload-level error, or the paths of the invalid fields."""
    tree = Json(F.col("tree"))
    path_checks = {}
    for field in FIELDS.values():
        for depth in range(1, len(field.path)):
            path_checks.setdefault(
                field.path[:depth],
                binding.has_shape(tree.at(field.path[:depth]), record()),
            )
        path_checks[field.path] = binding.has_shape(
            tree.at(field.path), field.data_type
        )
        if field in binding.CONVERTED_FIELDS:
            path_checks[field.path] &= _is_convertible(field)
    invalid_paths = F.array(
        *[
            F.when(~is_valid, "/" + "/".join(path))
            for path, is_valid in path_checks.items()
        ]
    )
    causes = (
        F.when(~has_content(F.col("payload")), F.lit(["no content"]))
        .when(F.col("tree").isNull(), F.lit(["broken JSON"]))
        .when(~tree.is_object(), F.lit(["no object"]))
        .otherwise(F.array_compact(invalid_paths))
    )
    parsed = _with_binding_steps(unbound).withColumn(
        "tree", F.try_parse_json("payload")
    )
    return fence(parsed.select(*unbound.columns, causes.alias("causes")), "causes")


@cache
def _with_defaults() -> Column:
    def get_value_or_default(field: Field) -> Column:
        value = get_event_field("event", field)
        default = binding.DEFAULTS.get(field.data_type)
        return value if default is None else F.coalesce(value, F.lit(default))

    return binding.rebuild_event("event", get_value_or_default)


def fill_defaults(events: DataFrame) -> DataFrame:
    """Default missing booleans to false and missing numbers to 0 within the non-null structs of `event`."""
    return events.withColumn("event", _with_defaults())


def require_event_type(events: DataFrame) -> DataFrame:
    """Add `status_code`. Only bound events with a non-null event type, even an empty one, may be published."""
    status_code = (
        F.when(F.col("event").isNull(), MALFORMED.status_code)
        .when(bound_field("event_type").isNull(), MISSING_EVENT_TYPE.status_code)
        .otherwise(OK)
    )
    return events.withColumn("status_code", status_code)


def is_accepted() -> Column:
    """Return whether `require_event_type` accepted the request."""
    return F.col("status_code") == OK


@cache
def _event_json() -> Column:
    def format_field(field: Field) -> Column:
        value = get_event_field("event", field)
        if isinstance(field.data_type, MapType):
            return F.map_filter(value, lambda _, item: item.isNotNull())
        return format_iso_timestamp(value) if field.data_type == TIMESTAMP else value

    return F.to_json(
        binding.rebuild_event("event", format_field), {"ignoreNullFields": "true"}
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Replace the payload of each accepted request with compact JSON in schema order, omitting nulls."""
    return events.withColumn(
        "payload", F.when(is_accepted(), _event_json()).otherwise(F.col("payload"))
    )


def screen_requests(requests: DataFrame) -> DataFrame:
    """Add `status_code` and `event_type`, and normalize the payloads of accepted requests."""
    events = serialize_events(fill_defaults(require_event_type(bind_events(requests))))
    return events.withColumn("event_type", bound_field("event_type")).drop("event")


def attach_attributes(accepted: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add the message columns to accepted requests.

    The message id is derived from the source and request id, so it is stable across task and job retries,
    while two requests with identical payloads still produce distinct messages.
    """
    attributes = F.create_map(
        F.lit("eventType"), F.col("event_type"), F.lit("source"), F.lit(source)
    )
    return accepted.withColumns(
        {
            "message_id": F.concat_ws(":", F.lit(source), F.col("request_id")),
            "publish_time": F.col("received_at"),
            "ordering_key": F.lit(None).cast("string"),
            "message_data": F.col("payload").cast("binary"),
            "attributes": attributes,
        }
    )


def build_publish_receipts(messages: DataFrame) -> DataFrame:
    """Return one receipt per published request."""
    return messages.select(
        "request_id",
        "received_at",
        "status_code",
        F.lit(SUCCESS).alias("result"),
        "message_id",
    )


def _failure_columns(failure: Failure) -> Column:
    return F.struct(
        *[F.lit(value).alias(name) for name, value in failure._asdict().items()]
    )


def classify_rejects(rejected: DataFrame, path: str = PUBLISH_PATH) -> DataFrame:
    """Return one error record per failed request, with its payload. Only validation failures have `details`."""
    details = (
        F.col("details")
        if "details" in rejected.columns
        else F.lit(None).cast("array<string>")
    )
    failure = (
        F.when(details.isNotNull(), _failure_columns(INVALID))
        .when(
            F.col("status_code") == MISSING_EVENT_TYPE.status_code,
            _failure_columns(MISSING_EVENT_TYPE),
        )
        .otherwise(_failure_columns(MALFORMED))
    )
    return rejected.select(
        "request_id",
        *[failure[name].alias(name) for name in Failure._fields],
        F.col("received_at").alias("error_time"),
        F.lit(path).alias("error_path"),
        details.alias("details"),
        "payload",
    )


def check_rules(events: DataFrame) -> DataFrame:
    """Add `details`, the sorted JSON keys of the fields that fail validation; null for unbound requests."""
    violations = {
        "event_id": ~has_content(bound_field("event_id")),
        "event_type": ~has_content(bound_field("event_type")),
        "brand_id": ~has_content(bound_field("brand_id")),
        "event_timestamp": bound_field("event_timestamp").isNull(),
        "store_count": bound_field("store_count") < 0,
        "online_only_sku_percentage": ~bound_field(
            "online_only_sku_percentage"
        ).between(0, 100),
        **{
            name: bound_field(name).isNotNull() & ~is_iso_date(bound_field(name))
            for name in ("introduced_date", "last_reviewed_date")
        },
    }
    invalid_keys = F.array(
        *[
            F.when(is_invalid, FIELDS[name].path[-1])
            for name, is_invalid in violations.items()
        ]
    )
    return events.withColumn(
        "details",
        F.when(F.col("event").isNotNull(), F.sort_array(F.array_compact(invalid_keys))),
    )
