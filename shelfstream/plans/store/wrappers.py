"""Decoders for the store's Extended JSON type wrappers: object IDs, dates, longs and decimals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.instants import from_epoch_micros, parse_iso_timestamp
from shelfstream.functions.json_trees import typed_wrappers
from shelfstream.functions.json_values import Json
from shelfstream.operators.documents import DOCUMENT_KEY
from shelfstream.operators.fields import evaluate_once


def _extract_if_matches(content: Json, pattern: str) -> Column:
    text = content.as_string()
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _decode_oid(content: Json) -> Column:
    return F.translate(
        _extract_if_matches(content, "[0-9a-fA-F]{24}"), "ABCDEF", "abcdef"
    )


def _decode_long(content: Json) -> Column:
    return _extract_if_matches(content, r"[+-]?\d+").try_cast("bigint")


def _decode_decimal(content: Json) -> Column:
    return _extract_if_matches(content, r"[+-]?\d{1,20}(?:\.\d{1,6})?").try_cast(
        "decimal(26, 6)"
    )


def _decode_timestamp(content: Json) -> Column:
    wrapped_millis = F.when(
        F.size(content.keys()) == 1, _decode_long(content["$numberLong"])
    )
    millis = F.coalesce(content.as_long(), wrapped_millis)
    return F.coalesce(
        parse_iso_timestamp(content.as_string()),
        from_epoch_micros(F.try_multiply(millis, F.lit(1000))),
    )


DECODERS = {
    "oid_value": ("$oid", _decode_oid),
    "long_value": ("$numberLong", _decode_long),
    "decimal_value": ("$numberDecimal", _decode_decimal),
    "time_value": ("$date", _decode_timestamp),
}


def decode_wrappers(documents: DataFrame) -> DataFrame:
    """Return one row per wrapper, populating the value column for its type if the content is valid."""
    # Wrapper keys start with a literal or escaped dollar sign, so skip traversing bodies that have neither.
    may_have_wrapper = F.col("body").contains('"$') | F.col("body").contains('"\\u0024')
    wrappers = documents.filter(may_have_wrapper).select(
        *DOCUMENT_KEY, F.inline(typed_wrappers("body"))
    )
    content = Json(F.col("value"))
    values = {
        name: F.when(F.col("kind") == kind, decode(content))
        for name, (kind, decode) in DECODERS.items()
    }
    is_valid = F.greatest(*[F.col(name).isNotNull() for name in values])
    return (
        evaluate_once(wrappers, value=F.try_parse_json("content"))
        .withColumns(values)
        .select(*DOCUMENT_KEY, "json_path", "kind", is_valid.alias("is_valid"), *values)
    )
