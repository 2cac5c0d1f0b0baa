"""Audit input files, given as rows (file_path, file_bytes), before running a job on them."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import BYTE_ORDER_MARK, words
from lexitally.operators.joins import lookup_join


def audit_files(files: DataFrame, chunk_bytes: int = 4 << 20) -> DataFrame:
    """Report how a job that reads `folder/name` paths would handle each file.

    Returns (file_path, doc, status, namesakes, readable, has_bom, valid_utf8, line_count,
    word_count). `status` is "input", "hidden" or "nested", and `namesakes` counts the other input
    files with the same document name. A corrupt gzip file is not `readable` and has null content
    statistics. Gzip files are decompressed in chunks of about `chunk_bytes`.
    """
    path = F.col("file_path")
    status = (
        F.when(path.rlike(r"(\A|/)[_.]"), "hidden")
        .when(F.size(F.split(path, "/")) == 2, "input")
        .otherwise("nested")
    )
    path_columns = {"doc": F.substring_index(path, "/", -1), "status": status}
    is_input = F.col("status") == "input"
    input_counts = (
        files.withColumns(path_columns).filter(is_input).groupBy("doc").count()
    )
    name_collisions = F.coalesce("count", F.lit(0)) - is_input.cast("long")
    stats = _compute_content_stats(files, chunk_bytes)
    return lookup_join(
        stats.withColumns(path_columns), input_counts, "doc", "left"
    ).select(
        path,
        *path_columns,
        name_collisions.alias("namesakes"),
        *stats.drop("file_path").columns,
    )


def _compute_content_stats(files: DataFrame, chunk_bytes: int) -> DataFrame:
    is_gzip = F.col("file_path").endswith(".gz")
    uncompressed = files.filter(~is_gzip).select(
        "file_path", F.lit(True).alias("is_first"), F.col("file_bytes").alias("content")
    )
    chunks = uncompressed.unionByName(
        _read_gzip_chunks(files.filter(is_gzip), chunk_bytes)
    )

    raw_text = F.col("content").cast("string")
    has_bom = F.col("is_first") & raw_text.startswith(BYTE_ORDER_MARK)
    decoded = F.substr(F.make_valid_utf8(raw_text), 1 + has_bom.cast("int"))
    text = F.col("text")
    is_unterminated = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    line_count = F.regexp_count(text, F.lit(r"\r\n|\r|\n")) + is_unterminated.cast(
        "int"
    )
    is_readable = F.every(F.col("content").isNotNull())
    aggregations = {
        "has_bom": F.bool_or(has_bom),
        "valid_utf8": F.every(F.is_valid_utf8(raw_text)),
        "line_count": F.sum(line_count),
        "word_count": F.sum(F.size(words(text))),
    }
    return (
        chunks.withColumn("text", decoded)
        .groupBy("file_path")
        .agg(
            is_readable.alias("readable"),
            *(
                F.when(is_readable, expr).alias(name)
                for name, expr in aggregations.items()
            ),
        )
    )


def _read_gzip_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return line-aligned chunks (file_path, is_first, content); null content marks corruption."""
    schema = pa.schema(
        {"file_path": pa.string(), "is_first": pa.bool_(), "content": pa.binary()}
    )

    def iter_chunks(compressed: bytes) -> Iterator[bytes | None]:
        try:
            with gzip.GzipFile(fileobj=io.BytesIO(compressed)) as stream:
                yield stream.read(chunk_bytes) + stream.readline()
                while chunk := stream.read(chunk_bytes) + stream.readline():
                    yield chunk
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, compressed in zip(batch["file_path"], batch["file_bytes"]):
                for index, chunk in enumerate(iter_chunks(compressed.as_py())):
                    yield pa.record_batch(
                        [[path.as_py()], [index == 0], [chunk]], schema=schema
                    )

    return files.select("file_path", "file_bytes").mapInArrow(
        decompress_batches, "file_path string, is_first boolean, content binary"
    )
