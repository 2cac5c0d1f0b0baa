"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources import filesystem

# Restarts detect completed writes by the _SUCCESS marker, so write it regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`.

    Set `spread` when expensive work runs in the same stage as the scan. A table with too few splits
    or row groups to use more than half of the cores is then repartitioned across all of them.
    Larger tables keep their partitioning, to avoid shuffling a large corpus.
    """
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if spread and _has_at_most_scan_tasks(df, cores // 2)
        else df
    )


def _has_at_most_scan_tasks(df: DataFrame, max_tasks: int) -> bool:
    files = df.inputFiles()
    if len(files) > max_tasks:
        return False
    num_row_groups = sum(
        filesystem.count_row_groups(df.sparkSession, file) for file in files
    )
    return num_row_groups <= max_tasks or df.rdd.getNumPartitions() <= max_tasks


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not exist, and return the saved table."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)
