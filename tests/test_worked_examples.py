"""Test queries on a small corpus against hand-calculated expected values."""

from datetime import UTC, date, datetime
from math import log, log2

import pytest

from lexitally.plans import (
    counts,
    indexes,
    keywords,
    phrases,
    profiles,
    search,
    trends,
    updates,
)
from tests.odd_tables import write_tables
from tests.support import collect_sorted


def _march_timestamp(day: int) -> datetime:
    """Return 00:30 UTC on the given day of March 2025. The 3rd, 10th and 17th are Mondays."""
    return datetime(2025, 3, day, 0, 30, tzinfo=UTC)


def _march_date(day: int) -> date:
    return _march_timestamp(day).date()


def _make_corpus_rows(*lines: tuple[int, str, str, str]) -> list[tuple]:
    return [
        (line_id, folder, doc, 0, text, _march_timestamp(day), _march_timestamp(day))
        for line_id, (day, folder, doc, text) in enumerate(lines)
    ]


def _assert_close(actual_df, expected: list[tuple]) -> None:
    assert collect_sorted(actual_df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    lines = [
        (3, "x", "a", "red red fox"),
        (5, "x", "b", "red owl"),
        (10, "y", "c", "red owl"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {
            "corpus_lines": _make_corpus_rows(*lines, (10, "y", "d", "owl")),
            "doc_changes": [
                (1, "a", "delete", None, _march_timestamp(11), _march_timestamp(11)),
                (2, "b", "put", "fox", _march_timestamp(17), _march_timestamp(17)),
                (3, "d", "append", "fox", _march_timestamp(18), _march_timestamp(18)),
            ],
            "saved_searches": [(1, "fox red", None)],
            "word_lists": [("watch", "red")],
            "stored_index": [
                (1, "red", ["a", "b", "c"]),
                (4, "red", ["b", "c"]),
                (4, "owl", ["c", "d"]),
            ],
            "count_outputs": [
                (1, 1, "a\t1"),
                (1, 2, "b\t1"),
                (2, 1, "b\t4"),
                (2, 2, "c\t4"),
            ],
        },
    )


def test_vocabulary_growth(spark, tables):
    expected = [
        (_march_date(3), 3, 2, 3, 2),
        (_march_date(5), 2, 1, 5, 3),
        (_march_date(10), 3, 0, 8, 3),
    ]
    assert collect_sorted(trends.vocabulary_growth(spark, tables)) == expected


def test_weekly_top_word_moves(spark, tables):
    assert collect_sorted(trends.weekly_top_word_moves(spark, tables)) == [
        (_march_date(3), 1, "red", 2, None),
        (_march_date(3), 2, "fox", 1, None),
        (_march_date(3), 3, "owl", 1, None),
        (_march_date(10), 1, "owl", 2, 3),
        (_march_date(10), 2, "red", 1, 1),
    ]


def test_trending_words(spark, tables):
    assert collect_sorted(trends.trending_words(spark, tables)) == [
        (_march_date(10), 1, "owl", 2, 1, 14 / 8)
    ]


def test_watch_word_timeline(spark, tables):
    counts_by_day = {3: (2, 1), 5: (1, 1), 10: (1, 1)}
    expected = [
        ("red", _march_date(day), *counts_by_day.get(day, (0, 0)))
        for day in range(3, 11)
    ]
    assert collect_sorted(trends.watch_word_timeline(spark, tables)) == expected


def test_document_keywords(spark, tables):
    actual_df = keywords.document_keywords(spark, tables).filter("doc < 'c'")
    common_idf = log(4 / 3)
    doc_a_rows = [("a", 1, "fox", 1, log(4)), ("a", 2, "red", 2, 2 * common_idf)]
    _assert_close(
        actual_df,
        [*doc_a_rows, ("b", 1, "owl", 1, common_idf), ("b", 2, "red", 1, common_idf)],
    )


def test_folder_keywords(spark, tables):
    expected = [
        ("x", 1, "fox", 1, 2 * log(8 / 5)),
        ("x", 2, "red", 3, 2 * (3 * log(3 / 2.5) + log(1 / 1.5))),
        ("y", 1, "owl", 2, 2 * (2 * log(16 / 9) + log(8 / 15))),
    ]
    _assert_close(keywords.folder_keywords(spark, tables), expected)


def test_related_words(spark, tables):
    assert collect_sorted(keywords.related_words(spark, tables)) == [
        ("red", 1, "owl", 2, 0.5)
    ]


def test_ranked_search(spark, tables):
    fox_idf, red_idf = log(10 / 3), log(10 / 7)
    doc_a_score = fox_idf * 2.2 / 2.65 + red_idf * 4.4 / 3.65
    expected = [(1, 1, "a", doc_a_score), (1, 2, "b", red_idf), (1, 3, "c", red_idf)]
    _assert_close(search.ranked_search(spark, tables), expected)


def test_top_words_history(spark, tables):
    assert collect_sorted(updates.top_words_history(spark, tables)) == [
        (_march_date(10), 1, "owl", 3),
        (_march_date(10), 2, "red", 2),
        (_march_date(17), 1, "fox", 2),
        (_march_date(17), 2, "owl", 2),
        (_march_date(17), 3, "red", 1),
    ]


def test_stored_index_diff(spark, tables):
    assert collect_sorted(indexes.stored_index_diff(spark, tables)) == [
        (4, 1, "a", "removed", 0, 0, 1),
        (4, 1, "b", "unchanged", 1, 0, 0),
        (4, 1, "c", "changed", 1, 1, 0),
        (4, 1, "d", "added", 0, 1, 0),
    ]


def test_count_output_drift(spark, tables):
    _assert_close(counts.count_output_drift(spark, tables), [(2, 1, 0.5, "a")])


def test_collocations(spark, tmp_path):
    texts = ["ice cream"] * 5 + ["too rare"] * 4 + ["la " * 42]
    lines = _make_corpus_rows(*((3, "x", "a", text) for text in texts))
    actual_df = phrases.collocations(
        spark, write_tables(tmp_path, {"corpus_lines": lines})
    )
    _assert_close(actual_df, [("ice", "cream", 5, log2(10))])


def test_zipf_fit(spark, tmp_path):
    lines = _make_corpus_rows(
        (3, "steep", "a", "a " * 36 + "b " * 9 + "c " * 4), (3, "flat", "a", "a b")
    )
    actual_df = profiles.zipf_fit(
        spark, write_tables(tmp_path, {"corpus_lines": lines})
    )
    _assert_close(actual_df, [("steep", 3, 2, log(36), 1)])
