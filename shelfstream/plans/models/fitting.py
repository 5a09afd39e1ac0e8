"""Concurrent model fitting."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit_all(training_jobs: list[tuple[Estimator, DataFrame]]) -> list[Model]:
    """Fit each estimator to its DataFrame concurrently, so one fit's straggler tasks overlap with the next fit."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(estimator.fit), df)
            for estimator, df in training_jobs
        ]
        return [future.result() for future in futures]
