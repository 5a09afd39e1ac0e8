"""A typed table for schemaless events, with an inferred schema that evolves only by adding or widening columns.

Every event value is stored with its type, regardless of key or nesting depth. Common paths are promoted to columns.
Everything else goes into the row's `sparse_values` map: values at rare paths, values incompatible with their column's
type, and integers that would lose precision in a double column.

Each schema version has its own folder. Files are never rewritten: on read, widened columns are cast to their new type
and added columns are populated from `sparse_values`.
"""

import hashlib
import re
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json_trees import leaves
from shelfstream.operators.fields import evaluate_once
from shelfstream.operators.groups import lookup_join, filter_new_keys
from shelfstream.operators.messages import deduplicate_messages, with_payload
from shelfstream.sources.readers import empty_dataframe, read_output
from shelfstream.sources.scratch import materialize_as_table, working_folder
from shelfstream.sources.writers import (
    append_batch,
    current_version_path,
    list_versions,
    write_version,
)

FIXED_COLUMNS = ["message_id", "publish_time", "payload"]
_RESERVED_NAMES = [*FIXED_COLUMNS, "schema_version", "sparse_values", "batch"]

# A path is common if it appears in at least 1/N of a week's events.
COMMON_PATH_DENOMINATOR = 50
# If a load has more common paths than this, only the most frequent become columns. The rest stay sparse.
MAX_COLUMNS_PER_LOAD = 1_000

# A double represents every integer up to this magnitude exactly.
MAX_EXACT_DOUBLE_INT = 2**53

# Maps each column type (narrowest first) to the value types it accepts (most likely first).
COMPATIBLE_TYPES = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["double", "bigint"],
    "string": ["string", "bigint", "double", "boolean"],
}

_VALUE_TYPE = (
    "STRUCT<data_type: STRING, "
    + ", ".join(f"{name}_value: {name}" for name in COMPATIBLE_TYPES)
    + ">"
)
_BASE_SCHEMA = (
    "message_id STRING, publish_time TIMESTAMP, payload STRING, schema_version INT, "
    f"sparse_values MAP<STRING, {_VALUE_TYPE}>"
)


def _typed_value(data_type: Column, text: Column) -> Column:
    fields = [
        F.when(data_type == name, text.try_cast(name)).alias(f"{name}_value")
        for name in COMPATIBLE_TYPES
    ]
    return F.struct(data_type.alias("data_type"), *fields)


def _fits_double(int_value: Column) -> Column:
    return int_value.between(-MAX_EXACT_DOUBLE_INT, MAX_EXACT_DOUBLE_INT)


class InferredColumn(NamedTuple):
    """An inferred column and the JSON Pointer to its value in an event."""

    path: str
    name: str
    data_type: str

    def read(self, map_column: str) -> Column:
        """Extract this column from a typed value map, storing its path in column metadata to persist the schema."""
        # The path can contain arbitrary characters, so embed it in the SQL expression as a hex literal.
        value_expr = f"{map_column}[STRING(X'{self.path.encode().hex()}')]"
        exprs = {
            name: f"{value_expr}.{name}_value"
            for name in COMPATIBLE_TYPES[self.data_type]
        }
        if self.data_type == "double":
            int_expr = exprs["bigint"]
            exprs["bigint"] = (
                f"if({int_expr} >= -{MAX_EXACT_DOUBLE_INT} AND {int_expr} <= {MAX_EXACT_DOUBLE_INT}, {int_expr}, NULL)"
            )
        casts = ", ".join(
            f"CAST({expr} AS {self.data_type})" for expr in exprs.values()
        )
        return F.expr(f"coalesce({casts})").alias(
            self.name, metadata={"path": self.path}
        )

    def entry(self, condition: Column) -> Column:
        """Return this column as a typed value map entry where `condition` is true, and null otherwise."""
        value = _typed_value(F.lit(self.data_type), F.col(self.name).cast("string"))
        return F.when(condition, F.struct(F.lit(self.path), value)).cast(
            f"STRUCT<key: STRING, value: {_VALUE_TYPE}>"
        )


def _append_sparse_entries(entries: list[Column]) -> Column:
    return F.concat(F.map_entries("sparse_values"), F.array_compact(F.array(*entries)))


def _column_name(path: str, used_names: set[str]) -> str:
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_", path).strip("_").lower()
    return (
        name
        if name and name not in used_names
        else f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"
    )


def evolve_schema(
    columns: list[InferredColumn], common_paths: dict[str, list[str]]
) -> list[InferredColumn]:
    """Add or widen columns to cover `common_paths`, which maps each path to its types, most frequent first.

    Existing columns keep their name and position. A single double value widens a bigint column. Only a path's most
    frequent type can widen its column to string, so outliers go to `sparse_values` without changing the column's type.
    """
    by_path = {column.path: column for column in columns}
    for path, types in sorted(common_paths.items()):
        used_names = {
            *_RESERVED_NAMES,
            *(existing.name for existing in by_path.values()),
        }
        column = by_path.get(
            path, InferredColumn(path, _column_name(path, used_names), types[0])
        )
        required_types = {column.data_type, types[0]}
        if required_types.issubset(COMPATIBLE_TYPES["double"]):
            required_types.update(set(types).intersection(COMPATIBLE_TYPES["double"]))
        by_path[path] = column._replace(
            data_type=next(
                name
                for name, accepted in COMPATIBLE_TYPES.items()
                if required_types.issubset(accepted)
            )
        )
    return list(by_path.values())


def _find_common_paths(events: DataFrame) -> dict[date, dict[str, list[str]]]:
    """Return common paths and their types (most frequent first), keyed by the first week each combination qualifies."""
    path_stats = (
        events.select("week", F.inline("leaves"))
        .groupBy("week", "json_path", "data_type")
        .count()
        .groupBy("week", "json_path")
        .agg(
            F.sum("count").alias("events"),
            F.sort_array(F.collect_list(F.struct(-F.col("count"), "data_type")))[
                "data_type"
            ].alias("types"),
        )
    )
    weekly_totals = events.groupBy("week").agg(F.count("*").alias("all_events"))
    top_paths = (
        lookup_join(path_stats, weekly_totals, ["week"], spread_by="json_path")
        .filter(F.col("events") * COMMON_PATH_DENOMINATOR >= F.col("all_events"))
        .groupBy("json_path", "types")
        .agg(F.min("week").alias("week"), F.sum("events").alias("events"))
        .groupBy("json_path")
        .agg(
            F.sum("events").alias("events"),
            F.collect_list(F.struct("week", "json_path", "types")).alias("findings"),
        )
        .orderBy(F.desc("events"), "json_path")
        .limit(MAX_COLUMNS_PER_LOAD + 1)
    )
    rows = sorted(finding for path in top_paths.collect() for finding in path.findings)
    rows_by_week = groupby(rows, key=lambda row: row.week)
    return {
        week: {row.json_path: row.types for row in week_rows if row.json_path}
        for week, week_rows in rows_by_week
    }


def _project_to_columns(events: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    covered_keys = [
        "object",
        *(
            name + column.path
            for column in columns
            for name in COMPATIBLE_TYPES[column.data_type]
        ),
    ]
    entries = F.transform(
        "leaves",
        lambda leaf: F.struct(leaf.json_path, _typed_value(leaf.data_type, leaf.text)),
    )
    double_paths = [column.path for column in columns if column.data_type == "double"]

    def is_sparse(path: Column, value: Column) -> Column:
        loses_precision = _fits_double(value.bigint_value).eqNullSafe(
            False
        ) & path.isin(double_paths)
        return ~F.concat(value.data_type, path).isin(covered_keys) | loses_precision

    sparse_values = F.map_filter("values", is_sparse)
    return evaluate_once(events, values=F.map_from_entries(entries)).select(
        *FIXED_COLUMNS,
        sparse_values.alias("sparse_values"),
        *(column.read("values") for column in columns),
    )


@dataclass(frozen=True)
class EvolvingTable:
    """A table stored under `path`, with one `version=N` folder per schema version."""

    spark: SparkSession
    path: str

    def _versions(self) -> dict[int, tuple[DataFrame, list[InferredColumn]]]:
        versions = {}
        for version in list_versions(self.spark, self.path):
            df = self.spark.read.parquet(f"{self.path}/version={version}")
            fields = [field for field in df.schema if "path" in field.metadata]
            columns = [
                InferredColumn(f.metadata["path"], f.name, f.dataType.simpleString())
                for f in fields
            ]
            versions[version] = df, columns
        return versions

    def columns(self) -> list[InferredColumn]:
        """Return the inferred columns of the latest schema."""
        return next((columns for _, columns in reversed(self._versions().values())), [])

    def load(self, messages: DataFrame) -> None:
        """Append new events, evolving the schema as needed.

        Payloads are shuffled and parsed once. Path frequency is measured per week so that a large backlog does not
        mask a new path. Weeks that share a schema are written together. An event nested too deeply to parse is stored
        with only its raw payload and a marker in `sparse_values`.
        """
        loaded = read_output(
            self.spark, self.path, "message_id STRING, publish_time TIMESTAMP"
        )
        new_messages = filter_new_keys(
            deduplicate_messages(messages),
            loaded,
            ["message_id"],
            rising="publish_time",
        )
        parsed = evaluate_once(
            with_payload(new_messages).select(FIXED_COLUMNS), leaves=leaves("payload")
        )
        weekly_events = parsed.filter(F.size("leaves") > 0).withColumn(
            "week", F.trunc("publish_time", "week")
        )
        with working_folder(self.spark) as folder:
            events = materialize_as_table(weekly_events, folder)
            schemas = {}
            columns = existing_columns = self.columns()
            for week, common_paths in _find_common_paths(events).items():
                if (
                    evolved_columns := evolve_schema(columns, common_paths)
                ) != columns or not schemas:
                    columns = schemas[week] = evolved_columns
            for start, end in pairwise([*schemas, date.max]):
                columns = schemas[start]
                df = _project_to_columns(
                    events.filter((F.col("week") >= start) & (F.col("week") < end)),
                    columns,
                )
                if columns == existing_columns and list_versions(self.spark, self.path):
                    append_batch(df, current_version_path(self.spark, self.path))
                else:
                    write_version(
                        df.withColumn("batch", F.lit("first")), self.path, ["batch"]
                    )

    def read(self) -> DataFrame:
        """Return all rows in the latest schema, with the `schema_version` they were written in.

        Columns unchanged since a file was written are read as is, which preserves predicate pushdown.
        """
        table = empty_dataframe(self.spark, _BASE_SCHEMA)
        versions = self._versions()
        latest_columns = versions[max(versions)][1] if versions else []
        for version, (df, columns) in versions.items():
            exprs = {
                column.name: F.coalesce(
                    *(
                        [F.col(column.name).cast(column.data_type)]
                        if column.name in df.columns
                        else []
                    ),
                    column.read("sparse_values"),
                )
                for column in latest_columns
                if column not in columns
            }
            double_names = {
                column.name for column in latest_columns if column.data_type == "double"
            }
            if widened_ints := [
                column
                for column in columns
                if column.data_type == "bigint" and column.name in double_names
            ]:
                loses_precision = {
                    column: _fits_double(F.col(column.name)).eqNullSafe(False)
                    for column in widened_ints
                }
                exprs |= {
                    column.name: F.when(~loses_precision[column], exprs[column.name])
                    for column in widened_ints
                }
                entries = [
                    column.entry(loses_precision[column]) for column in widened_ints
                ]
                exprs["sparse_values"] = F.map_from_entries(
                    _append_sparse_entries(entries)
                )
            df = df.withColumns({"schema_version": F.lit(version), **exprs}).drop(
                "batch"
            )
            table = table.unionByName(df, allowMissingColumns=True)
        return table

    def values(self) -> DataFrame:
        """Unpivot to one row per event value, with `message_id`, `json_path`, `data_type` and a column per type."""
        dfs = [
            empty_dataframe(self.spark, _BASE_SCHEMA).select(
                "message_id", F.explode("sparse_values")
            )
        ]
        for df, columns in self._versions().values():
            entries = [
                column.entry(F.col(column.name).isNotNull()) for column in columns
            ]
            dfs.append(
                df.select("message_id", F.inline(_append_sparse_entries(entries)))
            )
        return reduce(DataFrame.union, dfs).select(
            "message_id", F.col("key").alias("json_path"), "value.*"
        )
