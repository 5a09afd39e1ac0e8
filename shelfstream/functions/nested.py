"""Helpers for nested columns and data types (structs, arrays and maps)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfstream.layout import record


def with_leaf_type(data_type: DataType, leaf_type: DataType) -> DataType:
    """Replace every scalar leaf type with `leaf_type`, preserving the nested structure and map key types."""
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: with_leaf_type(field.dataType, leaf_type)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_leaf_type(data_type.elementType, leaf_type))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, with_leaf_type(data_type.valueType, leaf_type)
        )
    return leaf_type


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate the keys of a map parsed from JSON, keeping each key's first position and last value."""
    keys = F.array_distinct(F.map_keys(map_col))
    reversed_keys = F.reverse(F.map_keys(map_col))
    values = F.transform(
        keys,
        lambda key: F.element_at(
            F.map_values(map_col), -F.array_position(reversed_keys, key).cast("int")
        ),
    )
    return F.when(
        F.size(keys) < F.size(map_col), F.map_from_arrays(keys, values)
    ).otherwise(map_col)


def convert_leaves(
    value: Column, data_type: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Recursively convert each scalar in a nested column to its corresponding type in `data_type`."""
    if isinstance(data_type, StructType):
        fields = [
            convert_leaves(value[field.name], field.dataType, convert).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: convert_leaves(item, data_type.elementType, convert)
        )
    if isinstance(data_type, MapType):
        deduplicated_map = deduplicate_map_keys(value)
        return F.transform_values(
            deduplicated_map,
            lambda _, item: convert_leaves(item, data_type.valueType, convert),
        )
    return convert(value, data_type)
