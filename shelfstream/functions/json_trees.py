"""Traversals of arbitrarily nested JSON, which native Spark expressions cannot handle.

Each traversal maps a JSON string to a list of results and runs on Arrow batches. Filtering, joins, casting
and aggregation are left to Spark.
"""

import json
import re
import sys
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from shelfstream.layout import STRING, record

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extended JSON keys that the document store uses to mark typed values.
WRAPPER_KEYS = ("$oid", "$date", "$numberLong", "$numberDecimal")

PATH_COUNTS_SCHEMA = record(
    ns=STRING,
    json_path=STRING,
    json_type=STRING,
    value_count=LongType(),
    document_count=LongType(),
)
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}
_MARKER = uuid.uuid4().hex

# Reported at the root path when a document exceeds the parser's recursion limit.
TOO_DEEP = "too_deep"


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is no JSON")


def _parse_json(text: str | None):
    """Parse strict JSON with exact numbers. Return None if invalid, or `...` if nested too deeply to parse."""
    try:
        return (
            None
            if text is None
            else json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
        )
    except (ValueError, ArithmeticError):
        return None
    except RecursionError:
        return ...


def _serialize_json(value) -> str:
    """Serialize to JSON without precision loss by encoding decimals as marked strings, then unquoting them."""
    text = json.dumps(
        value, separators=(",", ":"), default=lambda number: f"{_MARKER}{number}"
    )
    return re.sub(f'"{_MARKER}([^"]*)"', r"\1", text)


def _sanitize_string(value) -> str | None:
    """Replace lone surrogates with question marks, as Spark does. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _to_pointer_segment(key: str) -> str:
    return "/" + (
        key
        if key.isalnum()
        else _sanitize_string(key).replace("~", "~0").replace("/", "~1")
    )


def _json_equal(old, new) -> bool:
    """Compare two values using JSON semantics. Plain Python equality would treat True as 1."""
    stack = [(old, new)]
    while stack:
        old, new = stack.pop()
        if old != new or isinstance(old, bool) != isinstance(new, bool):
            return False
        if isinstance(old, dict):
            stack += [(item, new[key]) for key, item in old.items()]
        elif isinstance(old, list):
            stack += zip(old, new)
    return True


def _extract_paths(text: str) -> list[tuple[str, str]]:
    root = _parse_json(text)
    typed_paths = [("", TOO_DEEP)] if root is ... else []
    stack = [("", root)] if isinstance(root, dict) else []
    while stack:
        path, node = stack.pop()
        is_object = isinstance(node, dict)
        for key, item in node.items() if is_object else enumerate(node):
            child_path = path + (_to_pointer_segment(key) if is_object else "/*")
            item_type = type(item)
            typed_paths.append((child_path, TYPE_NAMES[item_type]))
            if item_type is dict or item_type is list:
                stack.append((child_path, item))
    return typed_paths


def _iter_leaves(text: str) -> Iterator[tuple]:
    root = _parse_json(text)
    if root is ... or isinstance(root, dict):
        yield "", TOO_DEEP if root is ... else "object", None
    stack = [("", root)] if isinstance(root, dict) else []
    while stack:
        path, node = stack.pop()
        for segment, item in {
            _to_pointer_segment(key): item for key, item in node.items()
        }.items():
            item_type = type(item)
            if item_type is dict:
                stack.append((path + segment, item))
            elif item_type is str or item_type is list:
                yield path + segment, "string", (
                    _sanitize_string(item)
                    if item_type is str
                    else _serialize_json(item)
                )
            elif item_type is bool:
                yield path + segment, "boolean", "true" if item else "false"
            elif item is not None:
                yield path + segment, (
                    "bigint"
                    if item_type is int and -(2**63) <= item < 2**63
                    else "double"
                ), str(item)


def _iter_type_wrappers(text: str) -> Iterator[tuple]:
    root = _parse_json(text)
    if root is ...:
        yield "", TOO_DEEP, None
    stack = [("", root)] if isinstance(root, dict) else []
    while stack:
        path, node = stack.pop()
        if (
            path
            and isinstance(node, dict)
            and len(node) == 1
            and (wrapper_key := next(iter(node))) in WRAPPER_KEYS
        ):
            yield path, wrapper_key, _serialize_json(node[wrapper_key])
            continue
        children = node.items() if isinstance(node, dict) else enumerate(node)
        stack += [
            (path + _to_pointer_segment(str(key)), item)
            for key, item in children
            if isinstance(item, (dict, list))
        ]


def _iter_deltas(old_text: str, new_text: str) -> Iterator[tuple]:
    old = _parse_json(old_text)
    new = _parse_json(new_text)
    if old is ... or new is ...:
        yield "", TOO_DEEP, None, None
    stack = [("", old, new)] if isinstance(old, dict) and isinstance(new, dict) else []
    while stack:
        path, old, new = stack.pop()
        for key in old | new:
            before, after = old.get(key), new.get(key)
            if isinstance(before, dict) and isinstance(after, dict):
                stack.append((path + _to_pointer_segment(key), before, after))
            elif key not in old or key not in new or not _json_equal(before, after):
                change_type = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                yield path + _to_pointer_segment(key), change_type, _sanitize_string(
                    before
                ), _sanitize_string(after)


def _iter_unwrapped_values(text: str) -> Iterator[tuple]:
    stack = [(_parse_json(text), 0)]
    while stack:
        value, depth = stack.pop()
        if isinstance(value, list):
            stack += [(item, depth + 1) for item in reversed(value)]
        elif isinstance(value, str):
            stack.append((_parse_json(value), depth + 1))
        elif isinstance(value, dict) and depth:
            yield depth, _serialize_json(value)


def _apply_walker_udf(
    walker: Callable[..., Iterator[tuple]], schema_ddl: str, *json_cols: Column | str
) -> Column:
    result_type = ArrayType(StructType.fromDDL(schema_ddl))
    arrow_type = to_arrow_type(result_type)

    def walk_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(walker(*row))
                for row in zip(*[column.to_pylist() for column in columns])
            ],
            arrow_type,
        )

    return F.arrow_udf(walk_batch, result_type)(*json_cols)


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial path counts (`PATH_COUNTS_SCHEMA`) for batches of (ns, body), with array indices as `*`.

    Documents have dozens of paths and mostly share them, so each batch is pre-aggregated before returning to Spark.
    """
    for batch in batches:
        value_counts, document_counts = defaultdict(Counter), defaultdict(Counter)
        for ns, body in zip(*batch.to_pydict().values()):
            typed_paths = _extract_paths(body)
            value_counts[ns].update(typed_paths)
            document_counts[ns].update(set(typed_paths))
        rows = [
            (ns, *typed_path, count, document_counts[ns][typed_path])
            for ns, counts in value_counts.items()
            for typed_path, count in counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, to_arrow_type(PATH_COUNTS_SCHEMA))
        )


def leaves(body: Column | str) -> Column:
    """Flatten an object into a root entry followed by its non-null leaf values. Arrays are kept as JSON strings."""
    return _apply_walker_udf(
        _iter_leaves, "json_path STRING, data_type STRING, text STRING", body
    )


def typed_wrappers(body: Column | str) -> Column:
    """Return the outermost type wrappers below an object's root, each with its content as a JSON string."""
    return _apply_walker_udf(
        _iter_type_wrappers, "json_path STRING, kind STRING, content STRING", body
    )


def diff_fields(old_body: Column | str, new_body: Column | str) -> Column:
    """Return the field-level diff of two objects. Objects are compared key by key, arrays as single values."""
    return _apply_walker_udf(
        _iter_deltas,
        "json_path STRING, delta STRING, old_text STRING, new_text STRING",
        old_body,
        new_body,
    )


def wrapped_objects(payload: Column | str) -> Column:
    """Extract objects from arrays and JSON-encoded strings, in document order, with their nesting depth."""
    return _apply_walker_udf(
        _iter_unwrapped_values, "layers INT, payload STRING", payload
    )
