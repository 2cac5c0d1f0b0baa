"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from lexitally.session import is_local, override_settings
from lexitally.sources import filesystem
from lexitally.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lexitally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory, without creating it."""
    return f"{_get_scratch_root(spark)}/lexitally-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that is deleted when the application exits.

    Use for large results that are read more than once: reads benefit from column pruning and
    predicate pushdown, and the planner gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    materialized_df = save_table(rows, path)
    filesystem.delete_on_exit(spark, path)
    return materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each query's shuffle files as soon as it finishes."""
    # Avoid a cloned session, which would start additional Python workers on every executor.
    return override_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


@contextmanager
def scratch_workspace(
    spark: SparkSession, newest_only: bool = False
) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    A table's shuffle files are deleted as soon as it is written, so a multi-step job only needs
    disk space for its largest step rather than for all steps combined. With `newest_only`, each
    table replaces the previous one.
    """
    workspace_dir = new_scratch_path(spark, "workspace")
    paths: list[str] = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        paths.append(f"{workspace_dir}/{uuid.uuid4().hex}")
        with eager_shuffle_cleanup(spark):
            materialized_df = save_table(rows, paths[-1])
        if newest_only and len(paths) > 1:
            filesystem.delete_folder(spark, paths.pop(0))
        return materialized_df

    try:
        yield materialize_step
    finally:
        filesystem.delete_folder(spark, workspace_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of `rows`; faster than a table if read in full."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Eagerly write a reliable checkpoint of `rdd`, preserving its partitioning."""
    _get_scratch_root(spark)
    rdd.checkpoint()
    # The checkpoint is written after the first job. A zero-partition job avoids computing twice.
    rdd.context.runJob(rdd, iter, partitions=[])
    return rdd


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the files that `checkpoint_rdd` wrote for `rdd`."""
    filesystem.delete_folder(spark, rdd.getCheckpointFile())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits; lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
