"""Fallback reader for text files that Spark would skip or misread because of their names.

Spark infers compression from the extension regardless of content, skips `._COPYING_` files, and
cannot open names containing a colon. Executors read these files in chunks through pyarrow.
"""

import gzip
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from lexitally.session import PADDED_GZIP

# These patterns have the same meaning as globs and as regular expressions.
_FALLBACK_EXTENSIONS = [
    "[.][bB][zZ]2",
    "[.][dD][eE][fF][lL][aA][tT][eE]",
    "[.][gG][zZ][iI][pP]",
    "[.]G[zZ]",
    "[.]gZ",
    "[.][zZ][sS][tT]",
    "[.][zZ][sS][tT][dD]",
    "[.]_COPYING_",
]
# Magic bytes per codec; plain text never starts with these. pyarrow's gzip codec also reads zlib.
_CODEC_SIGNATURES = {
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "gzip": rb"x[\x01\x9c]",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
_GZIP_SIGNATURE = b"\x1f\x8b"
_CHUNK_CHARS = 4 << 20


def _get_fallback_extensions(spark: SparkSession) -> list[str]:
    allow_padded_gzip = spark.conf.get(PADDED_GZIP, "false").lower() == "true"
    return (
        [*_FALLBACK_EXTENSIONS, "[.]gz"] if allow_padded_gzip else _FALLBACK_EXTENSIONS
    )


def fallback_file_glob(spark: SparkSession) -> str:
    """Return a glob matching the names of files that require `read_fallback_files`."""
    return f"*{{{','.join(_get_fallback_extensions(spark))},:*}}"


def fallback_file_regex(spark: SparkSession) -> str:
    """Return the regex equivalent of `fallback_file_glob`, for searching within a file name."""
    return rf"({'|'.join(_get_fallback_extensions(spark))})\z|:"


def open_decompressed(file: pa.NativeFile, path: str) -> pa.NativeFile | gzip.GzipFile:
    """Return `file`, decompressed if `path` ends in `.gz` or its magic bytes match a codec."""
    header = file.read_at(10, 0)
    file.seek(0)
    if path.endswith(".gz") or header.startswith(_GZIP_SIGNATURE):
        return gzip.GzipFile(fileobj=file)
    codec = next(
        (name for name, magic in _CODEC_SIGNATURES.items() if re.match(magic, header)),
        "",
    )
    return pa.CompressedInputStream(file, codec) if codec else file


def read_fallback_files(uris: DataFrame) -> DataFrame:
    """Return (uri, value) for each line of the files listed in the single column of `uris`.

    A file is decompressed if its name ends in `.gz` or its magic bytes match a known codec.
    """

    def read_line_chunks(uri: str) -> Iterator[list[str]]:
        fs, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="%/:@"))
        with fs.open_input_file(path) as file:
            with io.TextIOWrapper(
                open_decompressed(file, path), "utf-8-sig", "replace"
            ) as reader:
                while lines := reader.readlines(_CHUNK_CHARS):
                    yield [line.removesuffix("\n") for line in lines]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch[0].to_pylist():
                for lines in read_line_chunks(uri.replace("s3a://", "s3://")):
                    yield pa.record_batch(
                        {"uri": pa.repeat(uri, len(lines)), "value": lines}
                    )

    return uris.mapInArrow(read_partition, "uri string, value string")
