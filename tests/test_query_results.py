"""Tests that each query matches its reference SQL, where one exists, on realistic, edge-case and empty tables."""

import pytest

from shelfstream.plans.registry import discover_queries
from tests.parallel import computed_ahead
from tests.results import assert_matches_reference_sql, collect_rows, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir):
    return {"small": small_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    with computed_ahead(
        request,
        spark,
        lambda name, tables: collect_rows(QUERIES[name](spark, folders[tables])),
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, folders, name, tables):
    rows = results[request.node.name].result()
    assert rows or tables == "empty"
    assert_matches_reference_sql(rows, QUERIES[name], folders[tables])
