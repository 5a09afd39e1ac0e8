"""Atomic writes that never delete existing data.

Spark writes to a hidden staging folder, which is then committed with a single rename or commit marker. Downstream
streams therefore never see files from a failed attempt and never read the same rows twice.
"""

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.endpoints import Endpoint, Place
from shelfstream.sources.folders import Folder
from shelfstream.sources.markers import new_attempt_folder, write_commit_marker, resolve
from shelfstream.sources.readers import read_input

log = logging.getLogger(__name__)

CONCURRENT_RENAMES = 32


def commit(spark: SparkSession, staging_dir: Place, target: Endpoint) -> None:
    """Commit a fully written staging folder by marker or by rename, as configured on the target."""
    if target.by_marker:
        write_commit_marker(spark, staging_dir, target)
    else:
        Folder(spark, staging_dir).move_to(target.path)


def write_once(
    rows: DataFrame, place: Place, partition_by: list[str] | None = None
) -> None:
    """Atomically write the rows to a folder, skipping the write if the folder already exists."""
    spark = rows.sparkSession
    target = Endpoint.of(place)
    if Folder(spark, target).exists():
        log.info("%s was written before", target)
        return
    parent = target.path.rpartition("/")[0]
    staging_dir = (
        new_attempt_folder(parent)
        if target.by_marker
        else f"{parent}/_staging/{uuid.uuid4().hex}"
    )
    rows.write.save(
        staging_dir,
        format=target.format,
        partitionBy=partition_by,
        **target.write_options,
    )
    commit(spark, staging_dir, target)
    log.info("wrote %s", target)


def append_batch(
    rows: DataFrame,
    table: Place,
    batch_name: str | None = None,
    folder_by: str | None = None,
) -> None:
    """Append rows to a table, optionally partitioned by the `folder_by` column.

    Named batches are idempotent: each `batch_name` is appended only once.
    """
    table, batch_name = Endpoint.of(table), batch_name or f"run-{uuid.uuid4().hex}"
    if folder_by is None:
        write_once(rows, table / f"batch={batch_name}")
        return
    # Stage the full batch before committing any partition; a retry commits only the remaining partitions.
    spark = rows.sparkSession
    staged_batch = table / f"_batches/{batch_name}"
    write_once(rows, staged_batch, [folder_by])
    staging_dir = resolve(spark, staged_batch)

    def commit_partition(value: str) -> None:
        commit(
            spark,
            staging_dir / f"{folder_by}={value}",
            table / f"{folder_by}={value}/batch={batch_name}",
        )

    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        list(
            pool.map(commit_partition, Folder(spark, staging_dir).partitions(folder_by))
        )


def list_versions(spark: SparkSession, table: Place) -> list[int]:
    """Return a table's version numbers, oldest first."""
    return sorted(map(int, Folder(spark, table).partitions("version")))


def current_version_path(spark: SparkSession, table: str) -> str:
    """Return the path of the latest table version written by `write_version`."""
    versions = list_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"{table} has no version yet")
    return f"{table}/version={versions[-1]}"


def write_version(
    rows: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
) -> str:
    """Replace a table's contents with a new version and return that version's path.

    The previous version remains current until the write succeeds.
    """
    path = (
        f"{table}/version={max(list_versions(rows.sparkSession, table), default=0) + 1}"
    )
    write_once(rows, Endpoint(path, file_format), partition_by)
    return path


def replace_table(
    rows: DataFrame, table: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write the rows as the current version of a Parquet table and read that version back."""
    return read_input(
        rows.sparkSession, write_version(rows, table, partition_by), rows.schema
    )


@contextmanager
def numbered_run(spark: SparkSession, output: str) -> Iterator[int]:
    """Yield the job's next run number, starting at 1. A failed run's number is reused on retry."""
    run_number = max(list_versions(spark, f"{output}/_runs"), default=0) + 1
    yield run_number
    Folder(spark, f"{output}/_runs/version={run_number}").create()
