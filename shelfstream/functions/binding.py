"""Type coercion rules for converting request JSON to the event schema."""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfstream.functions.instants import from_epoch_seconds, parse_iso_timestamp
from shelfstream.functions.json_values import Json
from shelfstream.functions.nested import with_leaf_type
from shelfstream.layout import (
    BOOLEAN,
    DOUBLE,
    EVENT_SCHEMA,
    FIELDS,
    TIMESTAMP,
    INT,
    STRING,
    Field,
)

# The event schema used for the initial parse, with every scalar read as a string.
STRING_EVENT_SCHEMA = with_leaf_type(EVENT_SCHEMA, STRING).add("corrupt", STRING)

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Spark preserves the formatting of these numbers when reading them as strings, but may reformat others.
_CANONICAL_NUMBER_PATTERN = r"(?:0|-?[1-9]\d*+|(?!-0)-?\d{1,7}\.(?:0|\d{0,2}[1-9]))"
NON_CANONICAL_NUMBER_PATTERN = rf"[:,\[]\s*+(?=[-\d])(?!{_CANONICAL_NUMBER_PATTERN}\s*+[,\]}}])[-+.\deE]++\s*+[,\]}}]"

# Default values for missing or null fields whose parent object exists.
DEFAULTS = {BOOLEAN: False, INT: 0, DOUBLE: 0.0}


def _to_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _to_int(text: Column) -> Column:
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(r"\A[+-]?\d++(\.\d*+)?\z"), integer_part).otherwise(
        _to_double(text).try_cast("int")
    )


def _to_boolean(text: Column) -> Column:
    return F.when(text.isin("true", "false"), text == "true").when(
        text.rlike(r"\A-?\d++\z"), text.rlike("[1-9]")
    )


def _to_timestamp(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), from_epoch_seconds(text)).otherwise(
        parse_iso_timestamp(text)
    )


CONVERTERS = {
    BOOLEAN: _to_boolean,
    INT: _to_int,
    DOUBLE: _to_double,
    TIMESTAMP: _to_timestamp,
}
CONVERTED_FIELDS = [field for field in FIELDS.values() if field.data_type in CONVERTERS]


def get_event_field(event_col: str, field: Field) -> Column:
    """Return a field of the struct column named `event_col`."""
    return F.col(".".join((event_col, *field.path)))


def rebuild_event(event_col: str, value_fn: Callable[[Field], Column]) -> Column:
    """Rebuild `event_col` in the event schema with field values from `value_fn`. Null structs stay null."""

    def build_field(path: tuple[str, ...], data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return value_fn(Field(path, data_type))
        fields = [
            build_field((*path, field.name), field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(
            get_event_field(event_col, Field(path, data_type)).isNotNull(),
            F.struct(*fields),
        )

    return build_field((), EVENT_SCHEMA)


def is_ambiguous(raw_value: Column, data_type: DataType) -> Column:
    """Check whether a value parsed as strings has a scalar whose validity depends on whether it was quoted.

    A string starting with `{` or `[` may have been an object or array. Numeric text converts to a boolean or
    timestamp only if it was originally a JSON number.
    """
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            [
                is_ambiguous(raw_value[field.name], field.dataType)
                for field in data_type
            ],
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            raw_value, lambda item: is_ambiguous(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.exists(
            F.map_values(raw_value),
            lambda item: is_ambiguous(item, data_type.valueType),
        )
    if data_type == STRING:
        return F.contains(F.lit("{["), F.left(raw_value, F.lit(1)))
    return (
        raw_value.rlike(DECIMAL_PATTERN)
        if data_type in (BOOLEAN, TIMESTAMP)
        else F.lit(False)
    )


def has_shape(value: Json, data_type: DataType) -> Column:
    """Check the JSON type constraints that the string form alone cannot verify. Null is valid for any type."""
    if isinstance(data_type, StructType):
        is_valid = reduce(
            and_,
            [has_shape(value[field.name], field.dataType) for field in data_type],
            value.is_object(),
        )
    elif isinstance(data_type, ArrayType):
        is_valid = F.forall(
            value.items(), lambda item: has_shape(Json(item), data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        is_valid = F.forall(
            F.map_values(value.members()),
            lambda item: has_shape(Json(item), data_type.valueType),
        )
    elif data_type == STRING:
        return ~(value.is_object() | value.is_list())
    elif data_type in (BOOLEAN, TIMESTAMP):
        return ~value.as_string().rlike(DECIMAL_PATTERN).eqNullSafe(True)
    else:
        return F.lit(True)
    return is_valid.eqNullSafe(True) | ~value.is_present()
