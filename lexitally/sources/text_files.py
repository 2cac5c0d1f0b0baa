"""Read text files as one row per line, in batch or streaming mode.

An input path is a file, a folder or a glob that matches either; a trailing slash matches only
folders. Folders are read non-recursively. Names that start with `_` or `.` are skipped, whether
found in a folder or by a wildcard. Compressed files are decompressed, a leading byte order mark
is dropped, malformed UTF-8 becomes U+FFFD, and LF, CR and CRLF all count as line endings.
A missing path, an unreadable file or a folder containing only subfolders raises an error.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import get_shuffle_partitions
from lexitally.sources import filesystem
from lexitally.sources.odd_files import (
    fallback_file_regex,
    fallback_file_glob,
    read_fallback_files,
)
from lexitally.sources.scratch import cached
from lexitally.sources.task_files import (
    LISTING_SCHEMA,
    file_name,
    list_files,
    read_listed_files,
)

# Recursive lookup stops Spark from inferring a partition column from a subfolder named `a=b`.
_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
# By default a stream skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one (file_path, folder, doc, text) row per line."""
    if filesystem.contains_only_folders(spark, path):
        raise ValueError(
            f"{path} holds only folders; to read those, give '{path.rstrip('/')}/*/'"
        )
    scan = (
        spark.read.options(**_SCAN_OPTIONS)
        .format("text")
        .load(_exclude_hidden_files(path))
    )
    lines = _read_native_lines(scan, path)
    if uris := filesystem.find_files_by_name(
        spark, _exclude_hidden_files(path), fallback_file_glob(spark)
    ):
        fallback_files = spark.createDataFrame(pa.table({"uri": uris}))
        num_partitions = min(len(uris), get_shuffle_partitions(spark))
        lines = lines.union(
            _read_fallback_lines(fallback_files.repartition(num_partitions), path)
        )
    return lines


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Return one (doc, text) row per line. Files that share a base name form one document."""
    return read_files(spark, path).select("doc", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line, with a single `text` column."""
    return read_files(spark, path).select("text")


def watch_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Stream the rows of `read_files`, ingesting each file once on arrival, regardless of its age.

    A file ending in `._COPYING_` is still being written, and is ingested under its final name.

    Without a `ledger`, the driver tracks all file names and lists them again for every micro-batch.
    With one, executors do the listing: the files currently at `path` are registered in the ledger
    folder, the stream reads its entries, and later files need another `register_new_files` call.
    """
    if ledger is not None:
        register_new_files(spark, path, ledger, files_per_batch)
        reader = spark.readStream.options(**_SCAN_OPTIONS, maxFileAge=_MAX_FILE_AGE)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", 1)
        return read_listed_files(reader.schema(LISTING_SCHEMA).parquet(ledger))
    reader = spark.readStream.options(**_SCAN_OPTIONS, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = _read_native_lines(
        reader.format("text").load(_exclude_hidden_files(path)), path
    )
    reader = reader.format("binaryFile").option(
        "pathGlobFilter", fallback_file_glob(spark)
    )
    files = reader.schema(_BINARY_FILE_SCHEMA).load(_exclude_hidden_files(path))
    return lines.union(
        _read_fallback_lines(
            files.select(F.col("_metadata.file_path").alias("uri")), path
        )
    )


def register_new_files(
    spark: SparkSession, path: str, ledger: str, files_per_part: int | None = None
) -> None:
    """Append (file_path, size) to the `ledger` table for each unregistered input file at `path`.

    Entries are immutable, so a replayed micro-batch reads the same files as the original attempt.
    Assumes a single writer.
    """
    is_input = ~file_name().rlike(r"^[_.]|[.]_COPYING_\z")
    files = (
        list_files(spark, _exclude_hidden_files(path))
        .filter(is_input)
        .dropDuplicates(["file_path"])
    )
    num_commits = sum(
        name.isdigit() for name in filesystem.list_child_names(spark, ledger)
    )
    if num_commits:
        registered_files = (
            spark.read.options(**_SCAN_OPTIONS).schema(LISTING_SCHEMA).parquet(ledger)
        )
        # Use a sort-merge join; a broadcast would collect the registered paths on the driver.
        files = files.join(registered_files.hint("merge"), "file_path", "anti")
    with cached(files):
        if not num_commits or files.count():
            writer = files.hint("rebalance").write.option(
                "maxRecordsPerFile", files_per_part or 0
            )
            with filesystem.atomic_output_path(
                spark, f"{ledger}/{num_commits:010d}"
            ) as staging_path:
                writer.parquet(staging_path)


def _exclude_hidden_files(path: str) -> str:
    """Rewrite wildcards at the start of a path segment so they don't match a leading `_` or `.`."""
    replacements = {"*": "{,[^._]*}", "?": "[^._]"}
    return re.sub(
        r"(?<![^/])[*?]", lambda wildcard: replacements[wildcard.group()], path
    )


def _read_native_lines(scan: DataFrame, path: str) -> DataFrame:
    """Read natively supported input files. Filters on `_metadata` prune files before any is opened."""
    spark = scan.sparkSession
    uri = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    needs_fallback = name.rlike(fallback_file_regex(spark))
    return _with_file_metadata(
        scan.filter(_is_input_file(spark, uri, path) & ~needs_fallback), uri, name
    )


def _read_fallback_lines(files: DataFrame, path: str) -> DataFrame:
    uri = F.col("uri")
    lines = read_fallback_files(
        files.filter(_is_input_file(files.sparkSession, uri, path))
    )
    return _with_file_metadata(lines, uri, F.substring_index(uri, "/", -1))


def _is_input_file(spark: SparkSession, uri: Column, path: str) -> Column:
    path_depth = filesystem.qualify_path(spark, path).count("/") + 1
    is_hidden = F.left(F.substring_index(uri, "/", -1), F.lit(1)).isin("_", ".")
    is_candidate = _depth_at_most(uri, path_depth + 1) & ~is_hidden
    return (
        is_candidate & ~_depth_at_most(uri, path_depth)
        if path.endswith("/")
        else is_candidate
    )


def _with_file_metadata(lines: DataFrame, uri: Column, name: Column) -> DataFrame:
    folder = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    return lines.select(
        _percent_decode(uri).alias("file_path"),
        _percent_decode(folder).alias("folder"),
        _percent_decode(name).alias("doc"),
        F.make_valid_utf8("value").alias("text"),
    )


def _depth_at_most(file_uri: Column, max_depth: int) -> Column:
    location = F.replace(file_uri, F.lit(":///"), F.lit(":/"))
    return F.substring_index(location, "/", max_depth) == location


def _percent_decode(encoded: Column) -> Column:
    """Percent-decode a URI path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
