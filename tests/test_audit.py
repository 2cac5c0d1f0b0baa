"""Test the input file audit against a pure-Python reference implementation."""

import gzip

import pytest

from lexitally.operators.audit import audit_files
from lexitally.plans.profiles import input_file_audit
from tests import by_hand
from tests.support import make_df, collect_sorted, sample_tables_dir, collect_sql_rows


def test_audit_matches_reference_on_full_tables(spark, odd_dir, empty_dir):
    for tables_dir in (sample_tables_dir("sf0.01"), odd_dir, empty_dir):
        files = dict(
            collect_sql_rows("SELECT file_path, file_bytes FROM raw_files", tables_dir)
        )
        assert collect_sorted(
            input_file_audit(spark, tables_dir)
        ) == by_hand.expected_audit(files)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_reports_corruption_regardless_of_chunk_size(spark, piece_bytes):
    # Synthetic corrupt files.
    content = "\ufeffa \xe9\r\n\ufeff\n\rb\U0001f33f c\r".encode() * 9
    compressed = gzip.compress(content)
    files = {
        "x/whole.gz": compressed,
        "x/lossy.gz": gzip.compress(content + b"\xff"),
        "x/cut.gz": compressed[:-5],
        "x/checksum.gz": compressed[:-8] + bytes(8),
        "x/trailing.gz": compressed + b"junk",
        "x/plain.gz": content,
        "x/nothing.gz": gzip.compress(b""),
        "x/mark only": b"\xef\xbb\xbf",
        "x/cut character": b"\xef\xbb\xbf\xe9 a\xe2\x80",
    }
    df = make_df(spark, files.items(), "file_path string, file_bytes binary")
    assert collect_sorted(audit_files(df, piece_bytes)) == by_hand.expected_audit(files)
