"""Validate, compare and profile JSON strings."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfstream.functions.text import has_content
from shelfstream.layout import BOOLEAN, STRING, record

# Options that restrict `from_json` to RFC 8259 and capture malformed records in the `corrupt` field.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# JSON token patterns. Possessive quantifiers avoid backtracking and stack overflows on long inputs.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
SKIP_TO_NUMBER_PATTERN = rf'(?:[^"\d-]++|{STRING_TOKEN})*+'

# VARIANT stores numbers exactly unless they have an exponent or exceed the maximum decimal precision.
MAX_DECIMAL_PRECISION = 38
INEXACT_NUMBER_PATTERN = (
    rf"(?:\A|[:,\[])\s*+-?(?:[\d.]++[eE][+-]?\d++|[\d.]{{{MAX_DECIMAL_PRECISION},}}+)"
)

# Key for the envelope and its end marker. It is random so that producers cannot spoof either one.
ENVELOPE_MARKER = f"frame_{uuid.uuid4().hex[:16]}"


def wrap_in_envelope(text: Column) -> Column:
    """Wrap the text in an envelope array, followed by an end marker.

    Spark's JSON parsers ignore anything after the first value. The marker is the array's second element only if the
    text is exactly one value: extra values shift its position, and closing the array early leaves it outside.
    """
    return F.concat(
        F.lit(f'{{"{ENVELOPE_MARKER}":['),
        text,
        F.lit(f',{{"{ENVELOPE_MARKER}":true}}]}}'),
    )


def build_envelope_schema(payload_schema: StructType) -> StructType:
    """Build the schema for parsing an envelope that wraps an object of `payload_schema`."""
    item_schema = StructType([*payload_schema, *record(**{ENVELOPE_MARKER: BOOLEAN})])
    return record(**{ENVELOPE_MARKER: ArrayType(item_schema)}, corrupt=STRING)


def is_whole(envelope: Column) -> Column:
    """Return true if an envelope parsed as VARIANT wraps exactly one value, and null otherwise."""
    return F.try_variant_get(
        envelope, f"$.{ENVELOPE_MARKER}[1].{ENVELOPE_MARKER}", "boolean"
    )


def _parses_to(text: Column, *accepted: str) -> Column:
    """Check whether the text parses cleanly to one of the accepted values, without materializing its fields."""
    schema = build_envelope_schema(record())
    expected = [
        F.expr(f"struct(array({value}, struct(true)), null)").cast(schema)
        for value in accepted
    ]
    return F.coalesce(
        F.from_json(wrap_in_envelope(text), schema, STRICT_JSON_OPTIONS).isin(
            *expected
        ),
        F.lit(False),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return _parses_to(text, "struct(null)")


def is_deliverable(text: Column) -> Column:
    """Apply the subscriber's syntax check, which accepts a JSON object, JSON null or blank text."""
    return _parses_to(text, "struct(null)", "null") | (
        text.isNotNull() & ~has_content(text)
    )


def quote_numbers(text: Column, marker: Column | None = None) -> Column:
    """Quote each number, optionally prefixed with a marker, so that parsing preserves its formatting."""
    replacement = (
        F.lit('$1"$2"')
        if marker is None
        else F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    return F.regexp_replace(
        text, F.lit(rf"\G({SKIP_TO_NUMBER_PATTERN})({NUMBER_TOKEN})"), replacement
    )


def with_exact_numbers(transform: Callable[[Column], Column], text: Column) -> Column:
    """Apply a JSON-to-JSON string transform, temporarily quoting numbers to preserve them exactly."""
    return F.regexp_replace(
        transform(quote_numbers(text, F.lit(ENVELOPE_MARKER))),
        rf'"?{ENVELOPE_MARKER}([-+.\deE]++)"?',
        "$1",
    )


def _canonicalize_number(number: Column) -> Column:
    """Return a number's canonical form: a plain decimal if it fits, otherwise a string of digits and exponent."""
    sign = F.regexp_extract(number, r"^-?", 0)
    fraction = F.regexp_extract(number, r"\.(\d+)", 1)
    raw_digits = F.regexp_replace(number, r"^[-0.]+|\.|[eE].*", "")
    digits = F.rtrim(raw_digits, F.lit("0"))
    raw_exponent = F.coalesce(
        F.regexp_extract(number, r"[eE](.+)", 1).try_cast("decimal(30, 0)"), F.lit(0)
    )
    exponent = (
        raw_exponent - F.length(fraction) + F.length(raw_digits) - F.length(digits)
    )
    shift = exponent.try_cast("int")
    padded_digits = F.concat(F.repeat(F.lit("0"), 1 - shift - F.length(digits)), digits)
    decimal_position = F.length(padded_digits) + shift + 1
    precision = F.greatest(F.length(digits) + F.greatest(exponent, F.lit(0)), -exponent)
    return (
        F.when(digits == "", F.lit("0"))
        .when(
            precision > MAX_DECIMAL_PRECISION,
            F.format_string('"\\u0000%s%se%s"', sign, digits, exponent),
        )
        .when(shift >= 0, F.concat(sign, digits, F.repeat(F.lit("0"), shift)))
        .otherwise(
            F.concat(
                sign, F.overlay(padded_digits, F.lit("."), decimal_position, F.lit(0))
            )
        )
    )


def _canonicalize_json_numbers(text: Column) -> Column:
    tokens = F.regexp_extract_all(
        text, F.lit(f"{NUMBER_TOKEN}|{SKIP_TO_NUMBER_PATTERN}"), 0
    )
    canonical_tokens = F.transform(
        tokens,
        lambda token: F.when(
            token.rlike(r"^-?\d"), _canonicalize_number(token)
        ).otherwise(token),
    )
    return F.array_join(canonical_tokens, "")


def canonical_json(text: Column, key: str | None = None) -> Column:
    """Return canonical JSON for the value or its `key` field, or null if the text is invalid JSON.

    The result is independent of key order, whitespace, escaping and number formatting.
    """
    envelope = wrap_in_envelope(text)
    is_inexact = (
        text.rlike(INEXACT_NUMBER_PATTERN) & F.try_parse_json(envelope).isNotNull()
    )
    parsed = F.try_parse_json(
        F.when(is_inexact, _canonicalize_json_numbers(envelope)).otherwise(envelope)
    )

    def serialize_payload(variant: Column) -> Column:
        if key is not None:
            return F.to_json(
                F.try_variant_get(
                    variant, f"$.{ENVELOPE_MARKER}[0]['{key}']", "variant"
                )
            )
        # Stripping the envelope from the string is cheaper than extracting the value from the VARIANT.
        return F.regexp_extract(
            F.to_json(variant),
            rf'(?s)\A\{{"{ENVELOPE_MARKER}":\[(.+),\{{"{ENVELOPE_MARKER}":true\}}\]\}}\z',
            1,
        )

    return F.transform(
        F.array(parsed),
        lambda variant: F.when(is_whole(variant), serialize_payload(variant)),
    )[0]


def json_fingerprint(text: Column) -> Column:
    """Return the SHA-256 digest of the canonical JSON. Invalid JSON is fingerprinted by its raw text."""
    return F.unhex(
        F.sha2(F.coalesce(canonical_json(text), F.concat(F.lit("!"), text)), 256)
    )


def equal_as_json(left: Column, right: Column) -> Column:
    """Check whether two strings encode the same JSON value. Identical strings skip parsing."""
    return F.when(left == right, True).otherwise(
        json_fingerprint(left) == json_fingerprint(right)
    )


def count_values(json_object: Column) -> Column:
    """Count the strings, numbers and booleans in a valid JSON object, excluding keys."""
    without_strings = F.regexp_replace(json_object, STRING_TOKEN, "0")
    # With strings masked, every counted value ends in a digit or the "e" of true/false.
    return F.regexp_count(without_strings, F.lit(r"[\de]\s*+[,\]}]"))


def count_root_keys(json_object: Column) -> Column:
    """Count the distinct top-level keys of a JSON object."""
    return F.array_size(F.array_distinct(F.json_object_keys(json_object)))


def to_pointer_segment(key: Column) -> Column:
    """Escape a key as a JSON Pointer (RFC 6901) segment, including the leading slash."""
    return F.concat(
        F.lit("/"),
        F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")),
    )
