"""Session configuration and staging tables for jobs that process text in Python workers."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.session import configure, is_local
from shelfstream.sources.scratch import materialize_as_table

# Defaults, applied only to keys that are not already set on the session.
PREFERRED_SETTINGS = {
    # Keep batches small: text takes several times more memory once it is split into words and hashed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A task's combined output depends on how its rows are batched. If a retry batches them differently, Spark
    # detects the checksum mismatch and reruns the stage that consumed the first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default settings and, in local mode, add the library's location to the workers' PYTHONPATH."""
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and import_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
    return configure(spark)


def select_texts(docs: DataFrame) -> DataFrame:
    """Configure the session and select `doc_id` and `text`, replacing null text with an empty string."""
    configure_session(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8, which Spark strings may contain, with U+FFFD for character-level processing."""
    return texts.withColumn("text", F.make_valid_utf8("text"))


def stage_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame as a table in the shared folder.

    Upstream shuffle files are cleaned up immediately, unless the session explicitly disables shuffle cleanup.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize_as_table(df, folder)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_as_table(df, folder)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


def release_unused_memory() -> None:
    """Release unused memory that this Python worker's allocators have retained from earlier tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
