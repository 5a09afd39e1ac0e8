"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfstream.session import is_local
from shelfstream.sources.folders import Folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/shelfstream-{uuid.uuid4().hex}"
        Folder(spark, checkpoint_dir).create_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint root that lasts for the lifetime of the application."""
    path = f"{get_checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder under the checkpoint root and delete it on exit."""
    path = f"{get_checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"
    with Folder(spark, path).created_for_now():
        yield path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new scratch folder if no output is given."""
    return new_scratch_folder(spark) if output is None else output


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage so that all consumers read the same rows."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet, giving downstream plans column pruning and accurate size statistics.

    The table is written under `parent_dir` (see `working_folder`), or to a new scratch folder by default.
    """
    path = (
        f"{parent_dir or new_scratch_folder(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
