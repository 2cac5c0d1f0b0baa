"""List and read files on executors with pyarrow, without collecting file names on the driver.

Spark's built-in readers collect every file's status on the driver, and streams do so in every
micro-batch. Here each file is an ordinary (file_path, size) row, and folders have a null size.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched, takewhile

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import BYTE_ORDER_MARK
from lexitally.session import (
    FILE_RANGE_LIMIT,
    is_local,
    get_limit,
    get_shuffle_partitions,
)
from lexitally.sources import filesystem
from lexitally.sources.odd_files import fallback_file_regex, open_decompressed

LISTING_SCHEMA = "file_path string, size bigint"

_LISTING_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_LINES_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "lines": pa.list_(pa.binary())}
)
_BLOCK_CODEC_EXTENSION_REGEX = r"(?i)[.](lz4|snappy)$"
_LZ4_FRAME_HEADER = b"\x04\x22\x4d\x18\x60\x70\x73"
_BATCH_FILES = 10_000
_BATCH_BYTES = 1 << 20
_CHUNK_BYTES = 64 << 10


def file_name() -> Column:
    """Return the base name of `file_path`."""
    return F.substring_index("file_path", "/", -1)


def is_pyarrow_readable(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a file system that pyarrow can open."""
    try:
        _get_file_info(_split_at_wildcard(filesystem.qualify_path(spark, path))[0])
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_path, size) for files that match `path` or are directly in a matching folder.

    A trailing slash matches only folders. Each wildcard level runs as a stage that lists the
    parent level's folders in parallel. A file that matches in several ways may appear more than once.
    """
    files = None
    for pattern in filesystem.expand_glob_braces(spark, path):
        root, wildcards = _split_at_wildcard(pattern)
        file_info = _get_file_info(root)
        if (
            not wildcards
            and file_info.type == pyarrow.fs.FileType.NotFound
            and "{" not in path
        ):
            raise FileNotFoundError(f"{path} does not exist")
        matches = spark.createDataFrame(
            pa.table([[root], [file_info.size]], schema=_LISTING_ARROW_SCHEMA)
        )
        for wildcard in wildcards:
            matches_glob = file_name().rlike(filesystem.glob_to_regex(spark, wildcard))
            matching_children = _expand_folders(matches.filter("size IS NULL")).filter(
                matches_glob
            )
            matches = matching_children.repartition(
                _get_num_partitions(spark), "file_path"
            )
        if path.endswith("/"):
            matches = matches.filter("size IS NULL")
        files = (
            _expand_folders(matches)
            if files is None
            else files.union(_expand_folders(matches))
        )
    return files.dropna(subset="size")


def read_listed_files(files: DataFrame) -> DataFrame:
    """Read the files in a batch or streaming listing as one (file_path, folder, doc, text) row per line.

    Large uncompressed files are split into byte ranges and read in parallel.
    """
    spark = files.sparkSession
    name = file_name()
    start = F.col("start")
    split_size = F.lit(get_limit(spark, FILE_RANGE_LIMIT)).cast("long")
    may_be_compressed = (
        name.endswith(".gz")
        | name.rlike(_BLOCK_CODEC_EXTENSION_REGEX)
        | name.rlike(fallback_file_regex(spark))
    )
    max_start = F.when(may_be_compressed, 0).otherwise(F.col("size") - 1)
    return (
        files.filter("size > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0), max_start, split_size)))
        .select(
            "file_path",
            "start",
            F.when(~may_be_compressed, start + split_size).alias("end"),
        )
        .repartition(_get_num_partitions(spark), "file_path", "start")
        .mapInArrow(_read_ranges, "file_path string, lines array<binary>")
        .select(
            "*",
            F.substring_index(F.substring_index("file_path", "/", -2), "/", 1).alias(
                "folder"
            ),
            name.alias("doc"),
        )
        .select("file_path", "folder", "doc", F.explode("lines").alias("text"))
        .withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    )


def _get_num_partitions(spark: SparkSession) -> int:
    """Return a fixed partition count; Spark would otherwise size tasks by the listing, not the files."""
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_shuffle_partitions(spark)
    )


def _split_at_wildcard(pattern: str) -> tuple[str, list[str]]:
    """Split `pattern` into its literal prefix and the remaining path segments."""
    segments = pattern.split("/")
    literal_segments = list(
        takewhile(lambda segment: not re.search(r"[*?\[{\\]", segment), segments)
    )
    return "/".join(literal_segments), segments[len(literal_segments) :]


@cache
def _open_filesystem(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(f"{address.replace('s3a://', 's3://')}/")


def _resolve_location(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    address = re.match("[^:]+:(//[^/]*)?", location).group()
    fs, root = _open_filesystem(address)
    return fs, root.rstrip("/") + location.removeprefix(address) or "/"


def _get_file_info(location: str) -> pyarrow.fs.FileInfo:
    fs, path = _resolve_location(location)
    return fs.get_file_info(path)


def _expand_folders(listing: DataFrame) -> DataFrame:
    """Replace each folder in the listing with its direct children."""

    def iter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int | None]]:
        for batch in batches:
            for location, size in zip(*batch.to_pydict().values()):
                if size is not None:
                    yield location, size
                    continue
                fs, path = _resolve_location(location)
                selector = pyarrow.fs.FileSelector(path, allow_not_found=True)
                for file_info in fs.get_file_info(selector):
                    yield f"{location}/{file_info.base_name}", file_info.size

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(iter_entries(batches), _BATCH_FILES):
            yield pa.record_batch(list(zip(*entries)), schema=_LISTING_ARROW_SCHEMA)

    return listing.mapInArrow(list_folders, LISTING_SCHEMA)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations, lines, buffered_bytes = [], [], 0
    for batch in batches:
        for location, start, end in zip(*batch.to_pydict().values()):
            for chunk_index, chunk in enumerate(
                _align_chunks_to_lines(_chunks(location, start, end))
            ):
                text = (
                    chunk
                    if start or chunk_index
                    else chunk.removeprefix(BYTE_ORDER_MARK.encode())
                )
                locations.append(location)
                lines.append(text.splitlines())
                buffered_bytes += len(location) + len(text)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        [locations, lines], schema=_LINES_ARROW_SCHEMA
                    )
                    locations, lines, buffered_bytes = [], [], 0
    if locations:
        yield pa.record_batch([locations, lines], schema=_LINES_ARROW_SCHEMA)


def _chunks(location: str, start: int, end: int | None) -> Iterator[bytes]:
    """Yield chunks of a line-aligned byte range, or of the whole decompressed file if `end` is None."""
    fs, path = _resolve_location(location)
    try:
        with fs.open_input_file(path) as file:
            if end is not None:
                start = _find_next_line_start(file, start) if start else 0
                stream = file.get_stream(
                    start, _find_next_line_start(file, end) - start
                )
            elif (
                codec := re.search(_BLOCK_CODEC_EXTENSION_REGEX, path)
            ) and file.read_at(1, 0) == b"\0":
                yield from _decompress_hadoop_blocks(
                    file.get_stream(0, file.size()), codec[1].lower()
                )
                return
            else:
                stream = open_decompressed(file, path)
            yield from iter(partial(stream.read, _CHUNK_BYTES), b"")
    except Exception as error:
        raise OSError(f"could not read {location}: {error}") from error


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _CHUNK_BYTES):
        line_ending = re.search(rb"\r\n?|\n", file.read_at(_CHUNK_BYTES + 1, start))
        if line_ending and line_ending.start() < _CHUNK_BYTES:
            return start + line_ending.end()
    return file.size()


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-split chunks at line boundaries. A trailing CR is buffered, since it may be half of a CRLF."""
    pending = []
    for chunk in chunks:
        if split_offset := 1 + max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)):
            yield b"".join([*pending, chunk[:split_offset]])
            pending = []
        pending.append(chunk[split_offset:])
    if remainder := b"".join(pending):
        yield remainder


def _decompress_hadoop_blocks(file: pa.NativeFile, codec: str) -> Iterator[bytes]:
    """Decompress Hadoop's block format: length-prefixed blocks of length-prefixed compressed chunks."""
    while header := file.read(4):
        remaining_bytes = int.from_bytes(header)
        while remaining_bytes > 0:
            compressed_size = int.from_bytes(file.read(4))
            if (
                not compressed_size
                or len(payload := file.read(compressed_size)) < compressed_size
            ):
                raise EOFError("the file ends within a block")
            if codec == "lz4":
                frame = (
                    _LZ4_FRAME_HEADER
                    + compressed_size.to_bytes(4, "little")
                    + payload
                    + bytes(4)
                )
                chunk = pa.CompressedInputStream(pa.BufferReader(frame), codec).read()
            else:
                varint_bytes = re.match(rb"[\x80-\xff]*[\0-\x7f]", payload).group()
                uncompressed_size = sum(
                    (byte & 127) << 7 * i for i, byte in enumerate(varint_bytes)
                )
                chunk = pa.decompress(payload, uncompressed_size, codec, asbytes=True)
            remaining_bytes -= len(chunk)
            yield chunk
