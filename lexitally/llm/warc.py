"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet table, `index`, that maps
each record to its bundle, its frame, and its offset and length within that frame. Bundles are
content-addressed and only become part of the archive once the index references them. Spark commits
the index, so lost, retried or speculative tasks cannot add duplicate records.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexitally.llm.columns import null_to_empty
from lexitally.llm.seekable import SeekableReader, SeekableWriter
from lexitally.operators.joins import lookup_join
from lexitally.session import get_shuffle_partitions
from lexitally.sources import filesystem
from lexitally.sources.tables import save_table

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_URL = "about:blank"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 64 << 20,
) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and return the archive index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the rest become revisit records with no payload. `archive_dir` must not
    exist and must be on a filesystem that pyarrow can access from every executor. All sizes are
    uncompressed.

    Null html is written as an empty payload, and frames grow to fit oversized payloads. A null URL
    is written as about:blank; spaces and control characters are percent-encoded. Null ids sort
    last. Duplicate rows produce identical records. Extra columns are ignored, and empty input
    produces an archive with no bundles.
    """
    spark = pages.sparkSession
    filesystem.require_absent(spark, archive_dir)
    bundle_store = _BundleStore(filesystem.to_uri(spark, archive_dir))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_rows(batches)
        while True:
            writer, entries, size = SeekableWriter(frame_bytes), [], 0
            while size < bundle_bytes and (page := next(page_iter, None)):
                record = _format_record(page, warc_date)
                frame, offset = writer.append(record)
                ids = {"record_id": page["record_id"], "page_id": page["page_id"]}
                entries.append(
                    {**ids, "frame": frame, "offset": offset, "length": len(record)}
                )
                size += len(record)
            if not entries:
                return
            name = bundle_store.publish(writer.finish())
            yield pa.RecordBatch.from_pylist(
                [{**row, "bundle": name} for row in entries], _INDEX_SCHEMA
            )

    records = _plan_records(pages, min_revisit_bytes)
    index = records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
    return save_table(index, f"{archive_dir}/index")


def archive_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a completed archive's index: (record_id, page_id, bundle, frame, offset, length)."""
    if not filesystem.is_write_complete(spark, f"{archive_dir}/index"):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all records from an archive.

    Returns (record_id, page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload). A revisit record has an empty payload, and its `refers_to` is the id of the record
    that stores it. All other payloads are verified against their digests, and a mismatch raises an
    error. If `payloads` is False, payloads are still read and verified but are not returned.
    """
    bundle_store = _BundleStore(filesystem.to_uri(spark, archive_dir))

    def scan_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with bundle_store.open(row["bundle"]) as file:
                reader = SeekableReader(file)
                for frame_idx in range(reader.frame_count):
                    yield from _parse_records(reader.frame(frame_idx))

    bundle_names = archive_index(spark, archive_dir).select("bundle").distinct()
    return _read_archive_records(
        bundle_names.repartition(get_shuffle_partitions(spark)), scan_bundles, payloads
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Look up records by the `record_id` column, reading only the frames that contain them.

    The output schema matches `read_archive`. Null and unknown ids are ignored, and duplicate ids
    are looked up once.
    """
    spark = record_ids.sparkSession
    bundle_store = _BundleStore(filesystem.to_uri(spark, archive_dir))

    def read_at_locations(locations: Iterator[dict]) -> Iterator[dict]:
        for name, bundle_rows in groupby(locations, itemgetter("bundle")):
            with bundle_store.open(name) as file:
                reader = SeekableReader(file)
                for frame_idx, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                    frame = reader.frame(frame_idx)
                    for offset, length in map(
                        itemgetter("offset", "length"), frame_rows
                    ):
                        yield from _parse_records(frame[offset : offset + length])

    requested_ids = record_ids.select("record_id").distinct()
    locations = lookup_join(
        archive_index(spark, archive_dir), requested_ids, "record_id", "semi"
    )
    locations = locations.repartition(get_shuffle_partitions(spark), "bundle", "frame")
    return _read_archive_records(
        locations.sortWithinPartitions("bundle", "frame"),
        read_at_locations,
        payloads=True,
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record id and, for revisits, the `original` record it refers to."""
    page_id = F.col("page_id").cast("long")
    payload = null_to_empty("html").cast("binary")
    records = (
        pages.select(
            page_id, F.make_valid_utf8(F.coalesce("url", F.lit(_DEFAULT_URL))), payload
        )
        .toDF("page_id", "url", "payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "record_id", _uuid_urn(F.to_json(F.struct("page_id", "url", "digest")))
        )
    )
    canonical = F.min(
        F.struct(page_id.isNull().alias("nameless"), "page_id", "record_id", "url")
    )
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    return lookup_join(records, originals, "digest", "left").withColumn(
        "original", refers_to
    )


def _uuid_urn(name: Column) -> Column:
    """Build a version 8 UUID URN from the SHA-256 digest of `name`."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha2(name, 256), pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _format_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{original['record_id']}>"
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _parse_records(content: bytes) -> Iterator[dict]:
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        _, *lines = content[start:header_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        payload_start = content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE)
        payload = content[payload_start:block_end]
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if (
            headers["WARC-Type"] == "response"
            and hashlib.sha256(payload).hexdigest() != digest
        ):
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} differs from its digest"
            )
        yield {
            "record_id": headers["WARC-Record-ID"].strip("<>"),
            "page_id": (
                int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
            ),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "payload": payload,
        }
        start = block_end + len(_BLANK_LINE)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _read_archive_records(
    locations: DataFrame,
    read_fn: Callable[[Iterator[dict]], Iterator[dict]],
    payloads: bool,
) -> DataFrame:
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for record in read_fn(_iter_rows(batches)):
            records.append(record)
            size += (
                len(record["payload"])
                + len(record["url"])
                + len(record["payload_digest"])
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return locations.mapInArrow(read_records, from_arrow_schema(schema))


class _BundleStore:
    """Executor-side access to an archive's bundle files."""

    def __init__(self, archive_uri: str):
        self._uri = f"{archive_uri}/bundles".replace("s3a://", "s3://")

    def open(self, name: str) -> pa.NativeFile:
        fs, path = pyarrow.fs.FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{path}/{name}")

    def publish(self, content: bytearray) -> str:
        """Write a bundle to a hidden temp file, rename it by content hash and return the name."""
        fs, path = pyarrow.fs.FileSystem.from_uri(self._uri)
        name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        fs.move(temp_path, f"{path}/{name}")
        return name
