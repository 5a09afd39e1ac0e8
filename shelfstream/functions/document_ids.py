"""Extract, generate and set the `_id` of JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shelfstream.functions.json_text import with_exact_numbers
from shelfstream.functions.json_values import Json
from shelfstream.layout import record

ID_SCHEMA = record(_id=VariantType())

# Characters that JSON allows unescaped in strings but some readers treat as line terminators.
UNICODE_LINE_ENDS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def supplied_id(id_value: Json, text: Column) -> Column:
    """Return the root `_id` as a string: the value itself, its `$oid` string, or compact JSON as a fallback."""
    # Parse the raw text because VARIANT would sort the keys of a compound id.
    compact_json = with_exact_numbers(
        lambda json_text: F.from_json(json_text, "_id STRING")["_id"], text
    )
    id_string = F.coalesce(
        id_value.as_string(), id_value["$oid"].as_string(), compact_json
    )
    return F.when(id_value.is_present(), id_string)


def generate_document_id(namespace: str, message_id: Column) -> Column:
    """Hash the namespace and message id to 24 hex digits. Content is ignored, so retries get the same id."""
    return F.substring(F.sha2(F.concat(F.lit(f"{namespace}/"), message_id), 256), 1, 24)


def _prepend_id(id_json: Column, body: Column) -> Column:
    rest = F.substr(body, F.instr(body, "{") + 1)
    comma = F.when(body.rlike(r"\A\s*\{\s*\}"), "").otherwise(",")
    return F.concat(F.lit('{"_id":'), id_json, comma, rest)


def _deduplicate_keys(body: Column) -> Column:
    members = Json(F.try_parse_json(body)).members()
    return F.to_json(
        F.map_filter(
            members, lambda key, value: (key != "_id") | Json(value).is_present()
        )
    )


def _normalize_body(body: Column) -> Column:
    """Deduplicate the object's keys and drop `_id` if it is null."""
    return with_exact_numbers(_deduplicate_keys, body)


def with_root_id(body: Column, id_value: Column, doc_id: Column) -> Column:
    """Return the object as single-line JSON with exactly one root `_id`, using `doc_id` if it has none.

    The text is edited in place to preserve key order and numeric precision. The object is reserialized
    only if `_id` is null or duplicated.
    """
    oid = F.to_json(F.create_map(F.lit("$oid"), doc_id))
    keys = F.json_object_keys(body)
    has_duplicate_id = (
        F.array_size(keys) - F.array_size(F.array_remove(keys, "_id")) > 1
    )
    text = (
        F.when(id_value.isNull(), _prepend_id(oid, body))
        .when(F.is_variant_null(id_value), _prepend_id(oid, _normalize_body(body)))
        .when(has_duplicate_id, _normalize_body(body))
        .otherwise(body)
    )
    replacements = {
        "\r": " ",
        "\n": " ",
        **{char: f"\\u{ord(char):04x}" for char in UNICODE_LINE_ENDS},
    }
    for char, replacement in replacements.items():
        text = F.replace(text, F.lit(char), F.lit(replacement))
    return text
