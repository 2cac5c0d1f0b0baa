"""File system operations missing from the DataFrame API. All JVM gateway access is here."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, with special characters percent-encoded."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any of the output `paths` already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under `directory`."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def find_files_by_name(spark: SparkSession, path: str, name_glob: str) -> list[str]:
    """Return the URIs of the files at `path` whose names match `name_glob`.

    `path` may be a glob, and covers both matching files and files directly inside matching
    directories. Names are filtered in the JVM, so only matches are transferred to Python.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    matches = hadoop.FileUtil.stat2Paths(fs.globStatus(hadoop_path))
    statuses = fs.listStatus(matches, hadoop.GlobFilter(name_glob)) if matches else []
    return [
        status.getPath().toUri().toString() for status in statuses if status.isFile()
    ]


def expand_glob_braces(spark: SparkSession, path: str) -> list[str]:
    """Expand `path` into an equivalent list of absolute globs with no slashes inside braces."""
    return list(
        spark._jvm.org.apache.hadoop.fs.GlobExpander.expand(qualify_path(spark, path))
    )


def glob_to_regex(spark: SparkSession, glob_pattern: str) -> str:
    """Convert a Hadoop glob to an anchored regular expression that matches the same names."""
    regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(glob_pattern).pattern()
    return rf"(?s)\A(?:{regex})\z"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def contains_only_folders(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains subdirectories but no files, ignoring hidden entries."""
    fs, hadoop_path = _resolve_path(spark, path)
    has_subdirectory = False
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        if not status.getPath().getName().startswith(("_", ".")):
            if not status.isDirectory():
                return False
            has_subdirectory = True
    return has_subdirectory


@contextmanager
def atomic_output_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to `path`, and rename it to `path` on success."""
    fs, target = _resolve_path(spark, qualify_path(spark, path))
    staging_path = (
        f"{target.getParent().toString()}/_{target.getName()}-{uuid.uuid4().hex}"
    )
    yield staging_path
    require_absent(spark, path)
    if not fs.rename(_resolve_path(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {path}")


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Register a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    parquet = jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, _get_hadoop_conf(spark))
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
