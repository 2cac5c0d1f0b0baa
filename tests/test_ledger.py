"""Test that ledger-backed streams match a batch scan and read each file once, off the driver."""

import bz2
import gzip
import os
import random
import time
from datetime import date

import pytest

from lexitally.session import FILE_RANGE_LIMIT, override_settings
from lexitally.sources.task_files import list_files, read_listed_files
from lexitally.sources.text_files import register_new_files, read_files, watch_files
from lexitally.streaming.files import FolderWordCount, NewFilesWordCount
from tests.costs import capture_metrics
from tests.support import collect_sorted, write_files

MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)


def _catch_up(spark, job, path: str, files_per_batch: int | None = None) -> None:
    job.catch_up(watch_files(spark, path, files_per_batch, job.ledger(path)))


def _assert_matches_native_scan(spark, path: str) -> None:
    expected = collect_sorted(read_files(spark, path).drop("file_path"))
    assert (
        collect_sorted(read_listed_files(list_files(spark, path)).drop("file_path"))
        == expected
        != []
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("", ["top"]),
        ("/x/b", ["x/b"]),
        ("/*", ["top", "x/a.txt", "x/b", "y/a.txt"]),
        ("/*/", ["x/a.txt", "x/b", "y/a.txt"]),
        ("/?/*a.txt", ["x/a.txt", "y/a.txt"]),
        ("/{x/b,x,absent/a}", ["x/a.txt", "x/b"]),
        ("/absent*", []),
    ],
)
def test_registers_files_matching_path_or_glob(spark, tmp_path, pattern, expected):
    names = [
        "top",
        "x/a.txt",
        "x/b",
        "y/a.txt",
        "x/_h",
        "x/.h",
        "x/c._COPYING_",
        "x/sub/n",
    ]
    root = write_files(
        tmp_path / "i n%41", dict.fromkeys([*names, "_/a.txt", ".z/a.txt"], "w")
    )
    register_new_files(spark, root + pattern, f"{tmp_path}/ledger")
    registered_files = collect_sorted(spark.read.parquet(f"{tmp_path}/ledger/*"))
    assert registered_files == [(f"file:{root}/{name}", 1) for name in expected]


def test_edge_case_bytes_and_filenames_match_native_scan(spark, tmp_path):
    # Synthetic content that deliberately includes malformed UTF-8.
    fragments = [
        b"a",
        b"\r",
        b"\n",
        b"\r\n",
        b"\xef\xbb\xbf",
        b"\xff",
        b"\xed\xa0\x80",
        b"\x0b\x0c",
    ]
    content = b"\xef\xbb\xbf" + b"".join(random.Random(1).choices(fragments, k=400))
    files = dict.fromkeys(["a b+%20é", "12:30", "plain.bz2"], content)
    files |= {
        "a.gz": gzip.compress(content) * 2,
        "a.bz2": bz2.compress(content),
        "empty.gz": b"",
    }
    files |= {"mark": b"\xef\xbb\xbf", "like zlib": b"x\x01"}
    files |= {"long.gz": gzip.compress(b"a" * 65_535 + b"\r\n" + b"b" * 200_000)}
    with override_settings(spark, {FILE_RANGE_LIMIT: "5"}):
        _assert_matches_native_scan(spark, write_files(tmp_path, files))


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_decompresses_files_written_by_spark(spark, tmp_path, codec):
    lines_df = spark.range(0, 3, 1, 1).selectExpr("repeat('word ', int(id * 70000))")
    lines_df.write.text(f"{tmp_path}/in", compression=codec)
    _assert_matches_native_scan(spark, f"{tmp_path}/in/part-*")


def test_missing_path_and_truncated_file_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/absent")
    # Synthetic truncated gzip file.
    root = write_files(tmp_path, {"cut.gz": gzip.compress(b"some words")[:-3]})
    with pytest.raises(Exception, match="could not read .*cut.gz"):
        read_listed_files(list_files(spark, root)).collect()


def _deliver_across_restart(spark, tmp_path, initial_job, restarted_job) -> list[tuple]:
    path = write_files(tmp_path / "in", {"x/a": "red red fox"}) + "/*/"
    _catch_up(spark, initial_job, path)
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "job/checkpoint/commits" / commit_file).unlink()
    write_files(tmp_path / "in", {"y/a": "red owl", "x/aged": "owl"})
    os.utime(tmp_path / "in/x/aged", (1, 1))
    for _ in range(2):
        _catch_up(spark, restarted_job, path, files_per_batch=1)
    assert restarted_job.table.version() == 2
    return collect_sorted(restarted_job.result())


def test_replays_and_reruns_are_idempotent(spark, tmp_path):
    jobs = [
        NewFilesWordCount(spark, f"{tmp_path}/job", day)
        for day in (MONDAY, NEXT_MONDAY)
    ]
    totals = _deliver_across_restart(spark, tmp_path, *jobs)
    assert totals == [
        ("fox", 1, MONDAY),
        ("owl", 2, NEXT_MONDAY),
        ("red", 3, NEXT_MONDAY),
    ]
    counted_files = [
        (path.split("/in/")[1], week)
        for path, week in collect_sorted(jobs[1].counted_files.read())
    ]
    assert counted_files == [
        ("x/a", MONDAY),
        ("x/aged", NEXT_MONDAY),
        ("y/a", NEXT_MONDAY),
    ]


def test_skips_ledger_for_viewfs_or_checkpoint_created_without_one(spark, tmp_path):
    job = NewFilesWordCount(spark, f"{tmp_path}/job", MONDAY)
    mount_conf = {"fs.viewfs.mounttable.mounted.link./in": tmp_path.as_uri()}
    with override_settings(spark, mount_conf):
        assert job.ledger("viewfs://mounted/in/*/") is None
    job.catch_up(watch_files(spark, write_files(tmp_path / "in", {"a": "red"})))
    _catch_up(spark, job, write_files(tmp_path / "in", {"b": "red"}))
    assert collect_sorted(job.result()) == [("red", 2, MONDAY)]


def _measure_driver_bytes_per_file(spark, tmp_path, make_job) -> float:
    result_bytes = []
    for num_files in (200, 4200):
        files = {f"{i % 40}/{i}": "red" for i in range(num_files)}
        job = make_job(spark, f"{tmp_path}/job{num_files}")
        with capture_metrics(spark) as metrics:
            _catch_up(
                spark, job, write_files(tmp_path / f"in{num_files}", files) + "/*/"
            )
        assert job.result().first().occurrences == num_files
        result_bytes.append(metrics.result_bytes)
    return (result_bytes[1] - result_bytes[0]) / 4000


def test_new_files_are_not_sent_to_the_driver(spark, tmp_path):
    assert _measure_driver_bytes_per_file(spark, tmp_path, NewFilesWordCount) < 10


def test_watched_files_are_not_sent_to_the_driver(spark, tmp_path):
    assert _measure_driver_bytes_per_file(spark, tmp_path, FolderWordCount) < 10


def test_same_filename_after_restart_counts_as_same_document(spark, tmp_path):
    jobs = [FolderWordCount(spark, f"{tmp_path}/job") for _ in range(2)]
    totals = _deliver_across_restart(spark, tmp_path, *jobs)
    assert totals == [("fox", 1, 1), ("owl", 2, 2), ("red", 3, 1)]


def test_running_stream_processes_newly_arrived_files(spark, tmp_path):
    job = FolderWordCount(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "in"
    with job.watching(write_files(input_dir, {"_a": "red"}), "1 second"):
        (input_dir / "_a").rename(input_dir / "a")
        deadline = time.monotonic() + 180
        while not collect_sorted(job.result()) and time.monotonic() < deadline:
            time.sleep(1)
    assert collect_sorted(job.result()) == [("red", 1, 1)]
    assert spark.streams.active == []
