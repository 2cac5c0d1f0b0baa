"""Test incremental index updates against a reference that applies changes sequentially."""

import random
from collections import Counter

import pytest

from lexitally.jobs.maintenance import IncrementalIndex, FrequencyTable
from lexitally.sources.tables import read_table
from tests.by_hand import apply_changes, rejected_ids
from tests.odd_tables import (
    SCHEMAS,
    START,
    make_edge_case_changes,
    make_edge_case_lines,
)
from tests.support import (
    make_corpus,
    make_df,
    sort_nulls_first,
    collect_sorted,
    sample_tables_dir,
)

LINES = [(line[2], line[4]) for line in make_edge_case_lines(random.Random(2), 80)]
CHANGES = make_edge_case_changes(random.Random(3), 60)


@pytest.fixture
def index(spark, tmp_path) -> IncrementalIndex:
    index = IncrementalIndex(spark, str(tmp_path / "index"))
    index.build(make_corpus(spark, LINES))
    return index


def _make_changes_df(spark, changes):
    return make_df(spark, changes, SCHEMAS["doc_changes"])


def test_handles_out_of_order_and_overlapping_changes(spark, index, tmp_path):
    table = FrequencyTable(spark, str(tmp_path / "frequencies"))
    table.follow(index)
    for end in (25, 50, len(CHANGES)):
        index.apply(_make_changes_df(spark, CHANGES[max(0, end - 35) : end]))
        if end == 25:
            index.entries.compact()
        table.follow(index)
        expected = apply_changes(LINES, CHANGES[:end])
        assert collect_sorted(index.postings()) == expected
        assert collect_sorted(table.frequencies.read()) == sort_nulls_first(
            Counter(w for w, *_ in expected).items()
        )
    quarantined_df = index.quarantine.read().filter("reason is not null")
    assert [row[0] for row in collect_sorted(quarantined_df)] == rejected_ids(CHANGES)


def test_reapplying_changes_writes_no_files(spark, index, tmp_path):
    empty_text_changes = [
        (change_id, "new", "append", text, START, START)
        for change_id, text in [(-1, None), (-2, " ")]
    ]
    changes_df = read_table(spark, sample_tables_dir("sf0.01"), "doc_changes").union(
        _make_changes_df(spark, empty_text_changes)
    )
    index.apply(changes_df)
    for _ in ("before compaction", "after it"):
        files = set(tmp_path.rglob("*"))
        index.apply(changes_df)
        assert set(tmp_path.rglob("*")) == files
        index.entries.compact()


@pytest.mark.parametrize(
    "unfinished", [["entries", "applied"], ["applied"]], ids=" and ".join
)
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, index, tmp_path, unfinished
):
    index.apply(_make_changes_df(spark, CHANGES))
    for table in unfinished:
        next(tmp_path.glob(f"index/{table}/*1-delta-*/_SUCCESS")).unlink()
    committed_changes = [] if "entries" in unfinished else CHANGES
    assert collect_sorted(index.postings()) == apply_changes(LINES, committed_changes)
    index.apply(_make_changes_df(spark, CHANGES))
    assert collect_sorted(index.postings()) == apply_changes(LINES, CHANGES)
    assert index.quarantine.read().count() == len(rejected_ids(CHANGES))
