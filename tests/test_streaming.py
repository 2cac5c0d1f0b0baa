"""Compare streaming jobs with plain Python under out-of-order input, restarts, replay and compaction."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexitally.session import APPEND_LIMIT, override_settings
from lexitally.sources.text_files import watch_files
from lexitally.streaming import lines as line_jobs
from lexitally.streaming.alerts import SearchAlerts
from lexitally.streaming.changes import IndexUpdates
from lexitally.streaming.combining import map_side_combine
from lexitally.streaming.files import FolderWordCount, NewFilesWordCount
from tests.by_hand import apply_changes, rejected_ids
from tests.odd_tables import (
    SCHEMAS,
    START,
    make_edge_case_changes,
    make_edge_case_lines,
)
from tests.support import (
    make_arrow_table,
    make_df,
    sort_nulls_first,
    collect_sorted,
    split_words,
    corrupt_parquet_pages,
    write_files,
)

LINES = make_edge_case_lines(random.Random(4), 300)
DISTINCT_LINES = [
    (line_id, doc, split_words(text), written, arrived)
    for line_id, _, doc, _, text, written, arrived in set(LINES)
]


def _delete_last_commit(job_path: Path) -> None:
    """Simulate a crash after a batch is stored but before it is committed to the checkpoint."""
    commits_dir = job_path / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def run(spark, tmp_path):
    def run_in_three_batches(make_job, data, table="corpus_lines"):
        shuffled = random.Random(5).sample(data, len(data))
        input_dir = tmp_path / "feed"
        job_path = tmp_path / "job"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(shuffled[batch_id::3], SCHEMAS[table]),
                input_dir / f"{batch_id}.parquet",
            )
            stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
            make_job(spark, str(job_path)).catch_up(stream)
            if batch_id == 1:
                _delete_last_commit(job_path)
        return make_job(spark, str(job_path))

    with override_settings(spark, {APPEND_LIMIT: "2"}):
        yield run_in_three_batches


def _top_k(counts: Counter, k: int) -> list[tuple]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]


def test_word_count_deduplicates_lines(run):
    expected = Counter(word for _, _, words, *_ in DISTINCT_LINES for word in words)
    assert collect_sorted(
        run(line_jobs.RunningWordCount, LINES).result()
    ) == sort_nulls_first(expected.items())


def test_top_words_count_each_document_once_and_are_published_per_batch(run):
    pairs = {
        (w, doc)
        for _, doc, words, *_ in DISTINCT_LINES
        if doc is not None
        for w in words
    }
    top_words = sorted(
        (n, word) for word, n in _top_k(Counter(word for word, _ in pairs), 20)
    )
    job = run(partial(line_jobs.RunningTopWords, k=20), LINES)
    assert collect_sorted(job.result()) == [
        (position, word, n) for position, (n, word) in enumerate(top_words, 1)
    ]
    assert [job.table.read(as_of=batch_id).count() for batch_id in range(3)] == [20] * 3


def test_top_words_read_state_only_for_documents_in_batch(spark, tmp_path):
    job = line_jobs.RunningTopWords(spark, str(tmp_path))
    for batch_id, line in enumerate([("a", "red fox"), ("b", "red"), ("b", "red owl")]):
        job.store(make_df(spark, [line], "doc string, text string"), batch_id)
        if batch_id == 0:
            pair_files = list(tmp_path.glob("counted/*/part-*"))
            assert pair_files
            for file in pair_files:
                corrupt_parquet_pages(file)
    assert collect_sorted(job.result()) == [(1, "fox", 1), (2, "owl", 1), (3, "red", 2)]


def test_window_top_words_quarantine_late_lines(spark, run):
    windows = defaultdict(Counter)
    quarantined_ids = []
    for line_id, _, words, written, arrived in DISTINCT_LINES:
        if written is None or arrived - written > timedelta(hours=1):
            quarantined_ids.append(line_id)
            continue
        for offset_hours in (0, 6, 12, 18):
            start = written - timedelta(hours=written.hour % 6 + offset_hours)
            windows[start].update(word for word in words if word != "the")
    stop_words = make_df(spark, [("the",)], "word string")
    job = run(partial(line_jobs.WindowTopWords, stop_words=stop_words), LINES)
    assert collect_sorted(job.result()) == sort_nulls_first(
        (start, rank, *entry)
        for start, counts in windows.items()
        for rank, entry in enumerate(_top_k(counts, 10), 1)
    )
    assert [row[0] for row in collect_sorted(job.set_aside.read())] == sorted(
        quarantined_ids
    )


def test_first_occurrences_are_corrected_by_late_lines(run):
    first_occurrences = {}
    dated_lines = [
        (written, line_id, doc, words)
        for line_id, doc, words, written, _ in DISTINCT_LINES
        if written
    ]
    for written, line_id, doc, words in sorted(dated_lines):
        for word in words:
            first_occurrences.setdefault(word, (word, written, line_id, doc))
    assert collect_sorted(
        run(line_jobs.FirstOccurrences, LINES).result()
    ) == sort_nulls_first(first_occurrences.values())


def test_one_alert_per_search_and_document(spark, run):
    searches = list(
        enumerate(["the", "the time once the", "w1 w2", "the absent", " ", None])
    )
    arrivals = defaultdict(dict)
    for _, doc, words, _, arrived in sorted(DISTINCT_LINES, key=lambda line: line[4]):
        for word in words:
            arrivals[doc].setdefault(word, arrived)
    expected = [
        (search_id, doc, max(first_seen[word] for word in split_words(terms)))
        for search_id, terms in searches
        for doc, first_seen in arrivals.items()
        if doc is not None
        and split_words(terms)
        and first_seen.keys() >= set(split_words(terms))
    ]
    searches_df = make_df(spark, searches, "search_id bigint, terms string")
    job = run(partial(SearchAlerts, searches=searches_df), LINES)
    assert collect_sorted(job.result()) == sort_nulls_first(expected)
    emitted = collect_sorted(job.table.appended_after(-1))
    assert [alert[:2] for alert in emitted] == [
        alert[:2] for alert in sort_nulls_first(expected)
    ]
    assert (
        set(expected) - set(emitted)
        <= set(collect_sorted(job.corrections.read()))
        != set()
    )


@pytest.mark.parametrize("history", ["alerts", "panes"])
def test_small_batch_does_not_read_or_rewrite_history(spark, tmp_path, history):
    input_dir = tmp_path / "feed"
    job_path = str(tmp_path / "job")
    input_dir.mkdir()
    if history == "alerts":
        searches_df = make_df(spark, [(1, "the")], "search_id bigint, terms string")
        job = SearchAlerts(spark, job_path, searches_df)
    else:
        job = line_jobs.WindowTopWords(
            spark, job_path, make_df(spark, [], "word string"), panes=1
        )
    later = START + timedelta(days=99)
    for batch_id, lines in enumerate(
        [LINES, [(-1, "x", "later.txt", 0, "the", later, later)]]
    ):
        for file in Path(job_path, history).glob("*/part-*"):
            corrupt_parquet_pages(file)
        pq.write_table(
            make_arrow_table(lines, SCHEMAS["corpus_lines"]),
            input_dir / f"{batch_id}.parquet",
        )
        job.catch_up(
            spark.readStream.schema(SCHEMAS["corpus_lines"]).parquet(str(input_dir))
        )
    assert job.table.appended_after(0).count() == 1


def test_map_side_combine_emits_hot_key_once_per_task(spark):
    skewed_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "if(id = 7, 'rare', 'hot') AS doc", "id"
    )
    expected = [("hot", 0), ("hot", 30_000), ("hot", 60_000), ("rare", 7)]
    assert collect_sorted(map_side_combine(skewed_df, ["doc"])) == expected


def test_heavy_hitters_meet_error_bounds_in_fixed_space(run):
    exact_counts = Counter(word for line in LINES for word in split_words(line[4]))
    job = run(partial(line_jobs.HeavyHitters, one_in=20), LINES)
    estimates = dict(collect_sorted(job.result()))
    threshold = exact_counts.total() / 20
    assert {
        word for word, n in exact_counts.items() if n > threshold
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] >= threshold / 2
        assert 0 <= exact_counts[word] - estimate <= threshold / 4
    summary = dict(collect_sorted(job.table.read()))
    assert summary.pop(None) == exact_counts.total()
    assert len(summary) <= 80 < len(exact_counts)


def test_late_change_does_not_overwrite_newer_change(run):
    changes = make_edge_case_changes(random.Random(6), 90)
    job = run(IndexUpdates, changes, "doc_changes")
    assert collect_sorted(job.result()) == apply_changes([], changes)
    assert [
        row[0] for row in collect_sorted(job.index.quarantine.read())
    ] == rejected_ids(changes)


class TestWatchedFolders:
    @staticmethod
    def deliver_twice(spark, tmp_path, first_job, second_job):
        input_dir = tmp_path / "in"
        ignored_files = dict.fromkeys(["x/old/n", "_new/n", "n"], "no")
        write_files(input_dir, {"x/a b%20.txt": "red red fox", **ignored_files})
        first_job.catch_up(watch_files(spark, f"{input_dir}/*/"))
        _delete_last_commit(tmp_path / "job")
        write_files(
            input_dir, {"y/a b%20.txt": "red owl", "y/aged": "owl", "y/.hidden": "no"}
        )
        os.utime(input_dir / "y/aged", (1, 1))
        for _ in range(2):
            second_job.catch_up(
                watch_files(spark, f"{input_dir}/*/", files_per_batch=1)
            )
        return collect_sorted(second_job.result())

    def test_files_with_same_name_count_as_one_document(self, spark, tmp_path):
        jobs = [FolderWordCount(spark, str(tmp_path / "job")) for _ in range(2)]
        totals = self.deliver_twice(spark, tmp_path, *jobs)
        assert totals == [("fox", 1, 1), ("owl", 2, 2), ("red", 3, 1)]

    def test_each_file_is_counted_in_one_run_only(self, spark, tmp_path):
        days = [date(2025, 3, 9), date(2025, 3, 12)]
        jobs = [NewFilesWordCount(spark, str(tmp_path / "job"), day) for day in days]
        first_week = date(2025, 3, 3)
        second_week = date(2025, 3, 10)
        totals = self.deliver_twice(spark, tmp_path, *jobs)
        assert totals == [
            ("fox", 1, first_week),
            ("owl", 2, second_week),
            ("red", 3, second_week),
        ]
        recorded = collect_sorted(jobs[1].counted_files.read())
        counted_files = [(path.split("/in/")[1], week) for path, week in recorded]
        assert counted_files == [
            ("x/a b%20.txt", first_week),
            ("y/a b%20.txt", second_week),
            ("y/aged", second_week),
        ]

    def test_result_is_readable_while_job_is_running(self, spark, tmp_path):
        job = FolderWordCount(spark, str(tmp_path / "job"))
        input_dir = tmp_path / "in"
        query = job.start(
            watch_files(spark, write_files(input_dir, {"a": "red"})), "100 milliseconds"
        )
        try:
            query.processAllAvailable()
            assert collect_sorted(job.result()) == [("red", 1, 1)]
        finally:
            query.stop()
