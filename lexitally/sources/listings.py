"""Listings: directories of unquoted, headerless TSV with one `word<TAB>number` line per word."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import BYTE_ORDER_MARK
from lexitally.sources.tables import SUCCESS_MARKER_OPTIONS


def _format_tsv_line(value_col: str) -> Column:
    """Format a TSV line manually, because the CSV writer would quote and escape some words."""
    return F.concat_ws("\t", "word", F.col(value_col).cast("string")).alias("value")


def write_tsv(df: DataFrame, path: str, value_col: str | None = None) -> None:
    """Write `df` as TSV to the new directory `path`, preserving row order.

    `value_col` is written after `word` and defaults to the last column. Sorted rows stay sorted
    when the part files are read in file name order.
    """
    lines = df.select(_format_tsv_line(value_col or df.columns[-1]))
    lines.write.options(**SUCCESS_MARKER_OPTIONS).mode("errorifexists").text(path)


def write_tsv_per_group(
    rankings: DataFrame,
    path: str,
    group_col: str,
    value_col: str,
    sort_cols: Sequence[str],
) -> None:
    """Write each group's top-k ranking, sorted by `sort_cols`, to `<path>/<group_col>=<value>/`."""
    sorted_df = rankings.repartition(group_col).sortWithinPartitions(
        group_col, *sort_cols
    )
    writer = sorted_df.select(group_col, _format_tsv_line(value_col)).write.options(
        **SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(group_col).mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read a listing as (line_no, word, `value_col`), numbering lines in file name order.

    The lines are not shuffled. The first scan counts the lines in each file split. The second,
    which Spark partitions identically, adds each split's line offset to the position within it.
    """
    split_keys = ["file_name", "file_block_start"]
    lines = spark.read.text(path).select(
        "value",
        *(F.col(f"_metadata.{field}") for field in [*split_keys, "file_size"]),
        F.monotonically_increasing_id().alias("read_order"),
    )
    split_stats = lines.groupBy(*split_keys, "file_size").agg(
        F.count("*").alias("lines"),
        F.min("read_order").alias("first_read"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    line_offset = F.sum("lines").over(Window.orderBy(*split_keys)) - F.col("lines")
    unread_bytes = F.col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file_name")
    )
    # The text reader strips a leading BOM (U+FEFF), but in a listing it is part of the first word.
    is_bom_missing = unread_bytes == len(BYTE_ORDER_MARK.encode())
    bom_dropped = is_bom_missing & (F.col("file_block_start") == 0)
    split_offsets = split_stats.select(
        *split_keys,
        "first_read",
        line_offset.alias("lines_before"),
        bom_dropped.alias("mark_dropped"),
    )
    pos_in_split = F.col("read_order") - F.col("first_read")
    bom_prefix = F.when(
        F.col("mark_dropped") & (pos_in_split == 0), BYTE_ORDER_MARK
    ).otherwise("")
    # Safe to broadcast: one narrow row per split is smaller than the scan plan itself.
    return lines.join(F.broadcast(split_offsets), split_keys).select(
        (F.col("lines_before") + pos_in_split + 1).alias("line_no"),
        F.concat(bom_prefix, F.substring_index("value", "\t", 1)).alias("word"),
        F.substring_index("value", "\t", -1).cast("long").alias(value_col),
    )
