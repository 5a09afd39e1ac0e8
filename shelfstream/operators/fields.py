"""Operators that extract typed fields from a JSON string column."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from shelfstream.functions.drift import detect_schema_drift
from shelfstream.functions.json_text import (
    ENVELOPE_MARKER,
    STRICT_JSON_OPTIONS,
    wrap_in_envelope,
    build_envelope_schema,
    is_whole,
)
from shelfstream.functions.json_values import Json
from shelfstream.functions.nested import convert_leaves, with_leaf_type
from shelfstream.layout import FIELDS, Field, record


def fence(rows: DataFrame, *names: str) -> DataFrame:
    """Add an optimization barrier so the given columns are evaluated once per row, regardless of later use.

    Predicate pushdown inlines a projected expression into every filter pushed below it, which would
    repeat a JSON parse. The optimizer cannot push a filter through the generator that produces its input.
    """
    other_columns = [name for name in rows.columns if name not in names]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*names))))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row. See `fence`."""
    return fence(rows.withColumns(columns), *columns)


def parse_object(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add `parsed`, the text parsed using a schema with VARIANT leaves; null unless the text is a JSON object.

    Fields outside the schema are syntax-checked but not materialized. The text is parsed in full only when
    this fast path fails, to distinguish malformed JSON from a container of the wrong type.
    """
    fast_parse = F.from_json(
        wrap_in_envelope(text), build_envelope_schema(schema), STRICT_JSON_OPTIONS
    )
    full_parse = F.try_parse_json(wrap_in_envelope(text)).try_cast(
        build_envelope_schema(schema)
    )
    envelope = F.when(F.col("quick.corrupt").isNull(), F.col("quick")).otherwise(
        full_parse
    )
    value, marker = (
        F.get(F.col("settled")[ENVELOPE_MARKER], index) for index in (0, 1)
    )
    with_envelope = rows.withColumn("quick", fast_parse).withColumn("settled", envelope)
    return evaluate_once(
        with_envelope, parsed=F.when(marker[ENVELOPE_MARKER], value)
    ).drop("quick", "settled")


def _pruned_schema(fields: Iterable[Field]) -> DataType:
    """Return the event schema pruned to the given fields, with VARIANT leaves."""
    children: dict[str, list[Field]] = {}
    for path, data_type in fields:
        if not path:
            return with_leaf_type(data_type, VariantType())
        children.setdefault(path[0], []).append(Field(path[1:], data_type))
    return record(
        **{key: _pruned_schema(subfields) for key, subfields in children.items()}
    )


def parse_fields(rows: DataFrame, text: Column | str, *names: str) -> DataFrame:
    """Add a `parsed` struct containing the requested fields of the event schema."""
    return parse_object(
        rows,
        F.col(text) if isinstance(text, str) else text,
        _pruned_schema(FIELDS[name] for name in names),
    )


def _raw_field(name: str) -> Column:
    return F.col(".".join(("parsed", *FIELDS[name].path)))


def field_text(name: str) -> Column:
    """Return the unconverted text of a scalar field in `parsed`, if it is a JSON string."""
    return Json(_raw_field(name)).as_string()


@cache
def parsed_field(name: str) -> Column:
    """Return the typed value of a field in the `parsed` column."""
    return convert_leaves(
        _raw_field(name),
        FIELDS[name].data_type,
        lambda leaf, data_type: Json(leaf).as_scalar(data_type),
    )


def with_fields(rows: DataFrame, text: Column | str, *names: str) -> DataFrame:
    """Add `is_object` and the requested fields of the event schema, parsing each row once.

    No type coercion or defaults are applied: a field is null if it is missing, if it has the wrong JSON
    type, or if the text is not a JSON object.
    """
    columns = {
        "is_object": F.col("parsed").isNotNull(),
        **{name: parsed_field(name) for name in names},
    }
    return parse_fields(rows, text, *names).withColumns(columns).drop("parsed")


def parse_object_trees(rows: DataFrame, text: Column) -> DataFrame:
    """Parse the text in full and keep the rows where it is a JSON object. Use `tree` to access the result."""
    parsed = evaluate_once(rows, framed=F.try_parse_json(wrap_in_envelope(text)))
    return parsed.filter(is_whole(F.col("framed")) & tree().is_object())


def tree(*keys: str) -> Json:
    """Return the object parsed by `parse_object_trees`, or the nested value at the given key path."""
    return Json(F.col("framed"), f"$.{ENVELOPE_MARKER}[0]").at(keys)


def tree_field(name: str) -> Json:
    """Return an event schema field from the object parsed by `parse_object_trees`."""
    return tree(*FIELDS[name].path)


@cache
def tree_findings() -> Column:
    """Return the schema drift findings for the object parsed by `parse_object_trees`."""
    return detect_schema_drift(tree())
