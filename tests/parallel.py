"""Precompute the results of parametrised test cases in parallel."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

WORKERS = 5


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Call `compute` with the parameters of each selected test that uses the requesting fixture.

    A query on a few hundred rows leaves most cores idle, so several run concurrently. Yields futures keyed by
    test name.
    """

    def run_case(parameters: dict):
        # Set the active SparkSession for this worker thread.
        spark.builder.getOrCreate()
        return compute(**parameters)

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {item.name: pool.submit(run_case, item.callspec.params) for item in cases}
    finally:
        pool.shutdown(cancel_futures=True)
