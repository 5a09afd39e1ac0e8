"""DuckDB reference SQL that defines each query's expected result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def shared_relations() -> str:
    """Return the script that creates the shared relations, such as `topic_events`, used by the reference SQL."""
    return Path(__file__).with_name("shared_relations.sql").read_text(encoding="utf-8")


def read_query_sql(query: Callable, suffix: str = ".sql") -> str | None:
    """Read the SQL file named after a query from its module's directory, or return None if there is none.

    The `.partial.sql` suffix marks statements that omit columns whose exact formatting is unspecified.
    """
    path = Path(inspect.getfile(query)).with_name(query.__name__ + suffix)
    return path.read_text(encoding="utf-8") if path.exists() else None


def expected_sql(query: Callable) -> str | None:
    """Return a query's reference SQL as a standalone statement, with the shared relations it uses inlined as CTEs."""
    sql = read_query_sql(query)
    if sql is None:
        return None
    relations = re.findall(
        r"^CREATE TABLE ((\w+) .*?\));$",
        shared_relations(),
        flags=re.MULTILINE | re.DOTALL,
    )
    ctes = []
    for definition, name in reversed(relations):
        if re.search(rf"\b{name}\b", "\n".join([sql, *ctes])):
            ctes.insert(0, definition)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
