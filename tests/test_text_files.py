"""Tests for resolving input paths and decoding files into lines."""

import bz2
import gzip
import zlib

import pytest
from pyspark.errors import AnalysisException

from lexitally.operators.audit import audit_files
from lexitally.session import PADDED_GZIP, override_settings
from lexitally.sources.text_files import (
    read_corpus,
    read_files,
    read_lines,
    watch_files,
)
from tests.support import make_df, get_query_plan, collect_sorted, write_files


# The malformed bytes below are synthetic test data.
@pytest.mark.parametrize(
    ("content", "lines"),
    [
        (b"x\ry\r\nz", ["x", "y", "z"]),
        (b" a \n\n a \n", [" a ", "", " a "]),
        (b"a\x0cb\x0bc\xe2\x80\xa8d", ["a\fb\vc\u2028d"]),
        (b"\xef\xbb\xbfw w\n", ["w w"]),
        (b"p\xffq p\xfeq", ["p\ufffdq p\ufffdq"]),
        (b"\xef\xbb\xbf", []),
        (b"", []),
    ],
)
def test_reads_lines_from_plain_and_compressed_files(spark, tmp_path, content, lines):
    write_files(tmp_path, {"plain": content, "packed.gz": gzip.compress(content)})
    for name in ("plain", "packed.gz"):
        assert [
            row.text for row in read_lines(spark, str(tmp_path / name)).collect()
        ] == lines


def test_preserves_special_characters_in_names(spark, tmp_path):
    root = write_files(tmp_path, {"x y+%41/a b+c%.txt": "1", "x y+%41/d%20e+f": "2"})
    assert collect_sorted(read_files(spark, f"{root}/*").select("folder", "doc")) == [
        ("x y+%41", "a b+c%.txt"),
        ("x y+%41", "d%20e+f"),
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("", ["top"]),
        ("/x", ["x/a.txt", "x/b"]),
        ("/x/", ["x/a.txt", "x/b"]),
        ("/x/b", ["x/b"]),
        ("/*", ["top", "x/a.txt", "x/b", "y/a.txt"]),
        ("/*/", ["x/a.txt", "x/b", "y/a.txt"]),
        ("/*/*a.txt", ["x/a.txt", "y/a.txt"]),
        ("/?/a.txt", ["x/a.txt", "y/a.txt"]),
        ("/{x,y}/a.txt", ["x/a.txt", "y/a.txt"]),
    ],
)
def test_input_paths(spark, tmp_path, pattern, expected):
    names = [
        "top",
        "x/a.txt",
        "x/b",
        "y/a.txt",
        "x/_h",
        "x/.h",
        "x/_k=v",
        "x/sub/n",
        "x/k=v/n",
    ]
    root = write_files(
        tmp_path, {name: name for name in [*names, "_/a.txt", ".z/a.txt"]}
    )
    assert [
        text for (text,) in collect_sorted(read_lines(spark, root + pattern))
    ] == expected


def _read_via_stream(spark, path: str, work_dir) -> list[tuple]:
    writer = (
        watch_files(spark, path)
        .select("doc", "text")
        .writeStream.trigger(availableNow=True)
    )
    writer.option("checkpointLocation", f"{work_dir}/state").start(
        f"{work_dir}/out"
    ).awaitTermination()
    return collect_sorted(spark.read.parquet(f"{work_dir}/out"))


def test_reads_files_with_unusual_names_or_misleading_extensions(spark, tmp_path):
    names = [
        "a.bz2",
        "a.deflate",
        "a.zst",
        "a.gzip",
        "a.GZ",
        "12:30 +%é.txt",
        "a._COPYING_",
        "a",
    ]
    files = {
        f"x/{name}": b"\xef\xbb\xbfone\r\ntwo\xff"
        for name in [*names, "_a.bz2", "y/a.bz2"]
    }
    path = write_files(tmp_path / "in", {**files, "top.bz2": "skipped"}) + "/*/"
    lines = ["one", "two\N{REPLACEMENT CHARACTER}"]
    expected = sorted((name, line) for name in names for line in lines)
    assert collect_sorted(read_corpus(spark, path)) == expected
    assert _read_via_stream(spark, path, tmp_path) == [
        row for row in expected if "COPYING" not in row[0]
    ]
    audit_df = audit_files(
        make_df(spark, files.items(), "file_path string, file_bytes binary")
    )
    inputs_df = audit_df.filter("status = 'input'").select("doc", "line_count")
    assert collect_sorted(inputs_df) == [(name, 2) for name in sorted(names)]


def test_decompresses_files_and_allows_gzip_padding_when_enabled(spark, tmp_path):
    codecs = {"a.bz2": bz2, "a.deflate": zlib, "a.GZ": gzip}
    files = {name: codec.compress(b"word") for name, codec in codecs.items()}
    files["padded.gz"] = gzip.compress(b"word") + bytes(20)
    root = write_files(tmp_path, files)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_corpus(spark, root).collect()
    with override_settings(spark, {PADDED_GZIP: "true"}):
        assert collect_sorted(read_corpus(spark, root)) == [
            (name, "word") for name in sorted(files)
        ]


def test_standard_file_names_use_native_reader(spark, tmp_path):
    root = write_files(tmp_path, {"a.txt": "word", "b.gz": gzip.compress(b"word")})
    assert "Arrow" not in get_query_plan(read_corpus(spark, root))


def test_empty_folder_returns_no_lines(spark, tmp_path):
    assert read_corpus(spark, str(tmp_path)).count() == 0


def test_folder_with_only_subfolders_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="holds only folders"):
        read_lines(spark, write_files(tmp_path, {"x/a": "word", "_SUCCESS": ""}))


@pytest.mark.parametrize("name", ["absent", "absent*"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / name))


@pytest.mark.parametrize("kept_bytes", [5, 30, -3])
def test_truncated_file_raises_unless_skipped(spark, tmp_path, kept_bytes):
    # Simulate a corrupt file by truncating the gzip data.
    truncated = gzip.compress(str(list(range(500))).encode())[:kept_bytes]
    root = write_files(
        tmp_path,
        {"x/good": "word", "x/old/cut.gz": truncated, "_new/cut.gz": truncated},
    )
    assert collect_sorted(read_lines(spark, f"{root}/*")) == [("word",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lines(spark, f"{root}/x/old").collect()
