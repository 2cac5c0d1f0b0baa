"""Save and load inverted indexes and document frequencies for downstream jobs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import num_partitions_for_rows
from lexitally.sources import filesystem
from lexitally.sources.tables import SUCCESS_MARKER_OPTIONS, save_table

TableFormat = Literal["parquet", "sequencefile"]

DOC_FREQ_SCHEMA = "word string, doc_freq bigint"
MAX_INT32 = 2**31 - 1
# Subdirectory of a partially written table where a restarted job writes the complete table.
REBUILT_SUFFIX = "_rebuilt"


def save_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index of any layout and return the stored table.

    Each file is sorted by word, so a filter on `word` can skip row groups and pages using their
    min/max statistics.
    """
    return save_table(index.sortWithinPartitions("word"), path)


def save_sorted_index(
    index: DataFrame, path: str, *secondary_sort_cols: str, entries: int | None = None
) -> DataFrame:
    """Write an index globally sorted by word, so that a search reads few row groups.

    `secondary_sort_cols` reduce skew by letting a very common word span several tasks and files.
    If the estimated row count `entries` is given, partitions are sized to sort in memory.
    """
    sort_cols = ["word", *secondary_sort_cols]
    if entries is None:
        return save_table(index.orderBy(*sort_cols), path)
    partitioned_df = index.repartitionByRange(
        num_partitions_for_rows(index.sparkSession, entries), *sort_cols
    )
    return save_table(partitioned_df.sortWithinPartitions(*sort_cols), path)


def find_committed_table(spark: SparkSession, path: str) -> str | None:
    """Return the directory holding the committed table for `path`, or None if there is none."""
    candidates = (path, f"{path}/{REBUILT_SUFFIX}")
    return next(
        (
            data_dir
            for data_dir in candidates
            if filesystem.is_write_complete(spark, data_dir)
        ),
        None,
    )


def _resolve_data_dir(spark: SparkSession, path: str) -> str:
    if (data_dir := find_committed_table(spark, path)) is None:
        raise FileNotFoundError(f"{path} holds no completely written table")
    return data_dir


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all part files of a stored index, failing if the write was not committed."""
    return spark.read.parquet(_resolve_data_dir(spark, path))


def fetch_blocks(
    spark: SparkSession, path: str, word: str, from_doc: str = ""
) -> DataFrame:
    """Read the blocks for `word` with `last_doc >= from_doc`, skipping all other row groups."""
    return load_index(spark, path).filter(
        (F.col("word") == word) & (F.col("last_doc") >= from_doc)
    )


def save_doc_freq(
    frequencies: DataFrame, path: str, format: TableFormat = "parquet"
) -> DataFrame:
    """Write (word, doc_freq) to `path`, which must not exist, and return the stored table.

    SequenceFiles have `Text` keys and `IntWritable` values, as MapReduce jobs expect; a frequency
    that overflows a 32-bit integer fails the write.
    """
    spark = frequencies.sparkSession
    _check_format(format)
    filesystem.require_absent(spark, path)
    frequencies = frequencies.select("word", F.col("doc_freq").cast("long"))
    if format == "parquet":
        return save_table(frequencies, path)
    _write_sequence_files(frequencies, path)
    return load_doc_freq(spark, path, format)


def load_doc_freq(
    spark: SparkSession, path: str, format: TableFormat = "parquet"
) -> DataFrame:
    """Read (word, doc_freq) from all files of a table, failing if the write was not committed."""
    _check_format(format)
    if format == "parquet":
        return load_index(spark, path).select("word", F.col("doc_freq").cast("long"))
    records = spark.sparkContext.sequenceFile(_resolve_data_dir(spark, path))
    return spark.createDataFrame(records, DOC_FREQ_SCHEMA, verifySchema=False)


def _check_format(format: str) -> None:
    if format not in ("parquet", "sequencefile"):
        raise ValueError(f"format must be 'parquet' or 'sequencefile', not {format!r}")


def _write_sequence_files(frequencies: DataFrame, path: str) -> None:
    error_message = F.format_string(
        "document frequency %d of '%s' does not fit a 32-bit SequenceFile value",
        "doc_freq",
        "word",
    )
    validated_freq = F.when(
        F.col("doc_freq") <= MAX_INT32, F.col("doc_freq")
    ).otherwise(F.raise_error(error_message))
    frequencies.select("word", validated_freq).rdd.map(tuple).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass="org.apache.hadoop.io.IntWritable",
        conf=SUCCESS_MARKER_OPTIONS,
    )
