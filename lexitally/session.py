"""SparkSession helpers and library configuration."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum measured size of a table that is broadcast to the executors.
BROADCAST_LIMIT = "spark.lexitally.broadcastLimitBytes"
# Maximum size of a document assembled in a single task.
DOCUMENT_LIMIT = "spark.lexitally.documentLimitBytes"
# Maximum number of append directories in a versioned table before compaction.
APPEND_LIMIT = "spark.lexitally.appendsBeforeCompaction"
# Approximate maximum shard size per task in an iterative job.
SHARD_LIMIT = "spark.lexitally.shardLimitBytes"
# Maximum byte range of an uncompressed file read per task in a stream that uses a ledger.
FILE_RANGE_LIMIT = "spark.lexitally.fileRangeLimitBytes"
# Whether to allow trailing padding in gzip files, at the cost of decompressing them in Python.
PADDED_GZIP = "spark.lexitally.allowPaddedGzip"

_DEFAULT_LIMITS = {
    BROADCAST_LIMIT: 64 << 20,
    DOCUMENT_LIMIT: 256 << 10,
    APPEND_LIMIT: 16,
    SHARD_LIMIT: 192 << 20,
    FILE_RANGE_LIMIT: 16 << 20,
}
_BYTES_PER_TASK = 16 << 20
_ROWS_PER_TASK = 2 << 20
# With artifact isolation, executors retain a class loader and Python workers per cloned session.
_WORKER_REUSE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def get_limit(spark: SparkSession, key: str) -> int:
    """Return the configured limit for `key`, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def num_partitions_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return a partition count, at least one per core, for data that expands during processing."""
    target_partitions = max(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def num_partitions_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count large enough to sort or group narrow rows in memory.

    The result is independent of the session's shuffle partition setting.
    """
    return max(1 + num_rows // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism)


def limit_records_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap records per file at the partition size used by `num_partitions_for_rows`."""
    return override_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(_ROWS_PER_TASK)}
    )


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone a session so that its settings can be overridden without affecting other queries."""
    clone = spark.newSession()
    merged_settings = {
        **spark.conf.getAll,
        **_WORKER_REUSE_SETTINGS,
        **(settings or {}),
    }
    for key, value in merged_settings.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return `df` bound to `session`, so that it is evaluated with that session's settings."""
    if df.sparkSession is session:
        return df
    view_name = f"lexitally_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
