"""Spark session settings."""

from pyspark.sql import SparkSession

# Required for correct results: dates are in UTC, and the last value wins for duplicate JSON keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Parsing a megabyte of compressed JSON takes far longer than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile larger methods, and extracting all event fields can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # This timestamp type has the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These cannot be changed after startup. Parsing events requires large expressions, so cache their generated
# code, share it between streams, and disable call site capture for each subexpression.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every reader in `sources` calls this."""
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        # Stateful streams create one state store per partition, and 200 is excessive on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "shelfstream", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. The master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())
