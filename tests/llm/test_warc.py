"""Test WARC archives by reading them with the library and with a plain Zstandard decoder."""

import hashlib
import io
import random
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from lexitally.llm.seekable import SeekableReader, SeekableWriter
from lexitally.llm.warc import archive_index, fetch_records, read_archive, write_archive
from tests.llm.made_up import random_prose
from tests.support import make_df, sort_nulls_first, collect_sorted

SCHEMA = "page_id bigint, url string, html string, payload int, record_id int"
# Synthetic pages. Page 35 mimics a WARC record in its body and a WARC header in its URL.
SHARED_TEXT = "é" * 50
PAGES = [
    *(
        (100 + n, f"http://a.test/{n}", random_prose(random.Random(n)))
        for n in range(40)
    ),
    *(
        (n, f"http://copy.test/{n}", SHARED_TEXT)
        for n in (9, 3, 3, *range(10, 30), None)
    ),
    *((n, "http://short.test/", "x" * 99) for n in (31, 32)),
    (33, None, None),
    (34, "", ""),
    (
        35,
        "http://b.test/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (36, "http://long.test/", "long " * 500_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = make_df(spark, [(*page, 1, 2) for page in PAGES], SCHEMA).repartition(2)
    warc_date = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    write_archive(
        pages_df, str(archive_dir), warc_date, frame_bytes=3000, bundle_bytes=15_000
    )
    return archive_dir


def test_round_trip_with_revisits(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    records_by_id = {record.record_id: record for record in records}
    actual = []
    for record in records:
        original = records_by_id[record.refers_to or record.record_id]
        assert record.payload_digest == hashlib.sha256(original.payload).hexdigest()
        assert record.record_type == "response" or record.payload == b""
        actual.append(
            (
                record.page_id,
                original.payload.decode(),
                record.record_type,
                original.page_id,
            )
        )
    assert sort_nulls_first(actual) == sort_nulls_first(
        (
            page_id,
            html or "",
            *(
                ("revisit", 3)
                if html == SHARED_TEXT and page_id != 3
                else ("response", page_id)
            ),
        )
        for page_id, _, html in PAGES
    )
    urls = {record.page_id: record.url for record in records}
    escaped_url = "http://b.test/a%20b%0D%0AWARC-Type:%20revisit"
    assert [urls[page_id] for page_id in (33, 34, 35, 100)] == [
        "about:blank",
        "",
        escaped_url,
        "http://a.test/0",
    ]


def test_bundles_are_standard_compressed_warc_files(archive):
    bundles = list(archive.glob("bundles/*"))
    decoder = zstandard.ZstdDecompressor()
    streams = (
        decoder.stream_reader(io.BytesIO(bundle.read_bytes())) for bundle in bundles
    )
    content = b"".join(stream.readall() for stream in streams)
    assert len(bundles) > 2
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: re")
    assert content.count(b"\r\nWARC-Date: 2025-03-04T05:06:07Z\r\n") == len(PAGES)
    assert content.count(b"\r\nWARC-Refers-To-Target-URI: http://copy.test/3\r\n") == 22


def test_fetch_reads_only_required_frames(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    index_df = archive_index(spark, str(archive_copy))
    target = index_df.filter("frame > 0 AND offset > 0 AND page_id >= 100").first()
    for bundle in archive_copy.glob("bundles/*"):
        # Deliberately corrupt the first frame so that reading it fails.
        bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    ids_df = make_df(
        spark, [(target.record_id,)] * 2 + [(None,), ("unknown",)], "record_id string"
    )
    result_df = fetch_records(ids_df, str(archive_copy)).select("page_id", "payload")
    assert collect_sorted(result_df) == [
        (target.page_id, PAGES[target.page_id - 100][2].encode())
    ]
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(archive_copy)).collect()


def test_payload_digest_mismatch_raises(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    for bundle in archive_copy.glob("bundles/*"):
        content = (
            zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()).readall()
        )
        writer = SeekableWriter(frame_bytes=1)
        # Deliberately corrupt one payload while keeping its frame valid.
        writer.append(content.replace(b"long long", b"long lung", 1))
        bundle.write_bytes(writer.finish())
    with pytest.raises(Exception, match="differs from its digest"):
        read_archive(spark, str(archive_copy), payloads=False).collect()


def test_ignores_orphan_bundles_and_rejects_uncommitted_archive(
    spark, archive, tmp_path
):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    shutil.copy(
        next(archive_copy.glob("bundles/*")), archive_copy / "bundles/orphan.warc.zst"
    )
    assert read_archive(spark, str(archive_copy)).count() == len(PAGES)
    (archive_copy / "index/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(archive_copy))
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, [], SCHEMA), str(archive_copy))


def test_seek_table_has_standard_layout():
    writer = SeekableWriter(frame_bytes=4)
    assert [writer.append(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    content = bytes(writer.finish())
    assert content[-33:-25].hex(" ") == "5e 2a 4d 18 19 00 00 00"
    assert content[-13:].hex(" ") == "01 00 00 00 02 00 00 00 00 b1 ea 92 8f"
    reader = SeekableReader(pa.BufferReader(content))
    assert [reader.frame(1), reader.frame(0)] == [b"f", b"abcde"]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
