"""Helpers for comparing query results against reference SQL."""

import math
from collections.abc import Callable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfstream.plans.expected import shared_relations, read_query_sql
from tests.builders import SCHEMAS


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in `data_dir` and the shared relations."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(table)
    connection.execute(shared_relations())
    return connection


def select(data_dir: str, sql: str) -> list[dict]:
    return database(data_dir).sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, falling back to partial SQL that covers only its fully specified columns."""
    return read_query_sql(query) or read_query_sql(query, ".partial.sql")


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order. Doubles use a tolerance because summation order can vary."""

    def sort_key(row: dict) -> str:
        return str(
            [
                (str(value), value is None)
                for _, value in sorted(row.items())
                if type(value) is not float
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            name: value
            for name, value in expected_row.items()
            if type(value) is type(actual_row.get(name)) is float
            and math.isclose(value, actual_row[name], rel_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    rows: list[dict], query: Callable, data_dir: str
) -> None:
    expected = select(data_dir, get_reference_sql(query))
    if read_query_sql(query) is None and expected:
        rows = [{name: row[name] for name in expected[0]} for row in rows]
    assert_same_rows(rows, expected)
