"""Schema drift detection for events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfstream.functions.json_text import to_pointer_segment
from shelfstream.functions.json_values import Json
from shelfstream.layout import EVENT_SCHEMA


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def _check_scalar_type(value: Json, data_type: DataType, path: str) -> Column:
    return F.when(
        value.as_scalar(data_type).isNull() & value.is_present(), f"mistyped {path}"
    )


def _find_nested_drift(value: Json, data_type: DataType, path: str) -> Column:
    """Recursively collect drift findings, which may include nulls. `child_drift` is null if the value is mistyped."""
    if not _is_nested(data_type):
        return F.array(_check_scalar_type(value, data_type, path))
    if isinstance(data_type, StructType):
        fields = [
            (value[field.name], field.dataType, f"{path}/{field.name}")
            for field in data_type
        ]
        unknown_keys = F.array_except(value.keys(), F.lit(data_type.names))
        child_drift = F.concat(
            F.transform(
                unknown_keys,
                lambda key: F.concat(F.lit(f"unknown {path}"), to_pointer_segment(key)),
            ),
            F.array(
                *[
                    _check_scalar_type(*field)
                    for field in fields
                    if not _is_nested(field[1])
                ]
            ),
            *[_find_nested_drift(*field) for field in fields if _is_nested(field[1])],
        )
    else:
        is_array = isinstance(data_type, ArrayType)
        items = value.items() if is_array else F.map_values(value.members())
        item_type = data_type.elementType if is_array else data_type.valueType
        child_drift = F.flatten(
            F.transform(
                items,
                lambda item: _find_nested_drift(Json(item), item_type, f"{path}/*"),
            )
        )
    return F.coalesce(
        child_drift, F.array(F.when(value.is_present(), f"mistyped {path}"))
    )


def detect_schema_drift(event: Json) -> Column:
    """Return distinct "unknown <path>" and "mistyped <path>" findings, with array indices and locale keys as `*`."""
    return F.array_distinct(
        F.array_compact(_find_nested_drift(event, EVENT_SCHEMA, ""))
    )
