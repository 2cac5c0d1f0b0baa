"""Test that sketch estimates stay within their error bounds relative to exact counts."""

import math
from collections import defaultdict
from statistics import mean

import pytest

from lexitally.operators.sketches import (
    COUNT_MIN_DEPTH,
    COUNT_MIN_WIDTH,
    approx_top_words,
)
from lexitally.plans import counts, estimates, rankings
from lexitally.plans.sql_parts import LINES_CTE
from tests.support import collect_sorted, sample_tables_dir, collect_sql_rows


@pytest.fixture(params=["sample", "odd_dir", "empty_dir"])
def tables_dir(request) -> str:
    if request.param == "sample":
        return sample_tables_dir("sf0.1")
    return request.getfixturevalue(request.param)


def test_document_frequency(spark, tables_dir):
    expected = dict(collect_sql_rows(counts.DOCUMENT_FREQUENCY_SQL, tables_dir))
    actual = dict(
        collect_sorted(estimates.approx_document_frequency(spark, tables_dir))
    )
    assert actual.keys() == expected.keys()
    assert all(
        actual[w] >= 1 and abs(actual[w] - n) <= max(2, 0.1 * n)
        for w, n in expected.items()
    )
    assert (
        mean([abs(actual[w] - n) / n for w, n in expected.items() if n >= 100] or [0])
        <= 0.03
    )


def test_vocabulary_size(spark, tables_dir):
    exact_sql = f"""
        WITH {LINES_CTE}
        SELECT ['folder_week', 'folder', 'week', 'all'][1 + grouping(folder, week_start)],
               folder, week_start, count(DISTINCT word) AS size
        FROM occurrence WHERE week_start IS NOT NULL
        GROUP BY CUBE (folder, week_start) HAVING size > 0"""
    expected = {row[:3]: row[3] for row in collect_sql_rows(exact_sql, tables_dir)}
    actual = {
        row[:3]: row[3]
        for row in collect_sorted(estimates.approx_vocabulary_size(spark, tables_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - n) <= max(2, 0.05 * n) for group, n in expected.items()
    )


def test_word_lookup(spark, tables_dir, tmp_path):
    expected = dict(collect_sql_rows(counts.WORD_COUNT_SQL, tables_dir))
    lookup_words = collect_sql_rows(
        "SELECT DISTINCT word FROM word_lists WHERE word IS NOT NULL", tables_dir
    )
    path = str(tmp_path / "sketch")
    actual = collect_sorted(estimates.approx_word_lookup(spark, tables_dir, path))
    assert [(word,) for word, _ in actual] == sorted(lookup_words)
    max_error = sum(expected.values()) / 10_000
    assert all(
        0 <= estimate - expected.get(word, 0) <= max_error for word, estimate in actual
    )
    assert spark.read.parquet(path).count() <= COUNT_MIN_DEPTH * COUNT_MIN_WIDTH


def test_top_words(spark, tables_dir):
    expected = sorted(
        row[1:] for row in collect_sql_rows(rankings.TOP_WORDS_SQL, tables_dir)
    )
    assert collect_sorted(estimates.approx_top_words(spark, tables_dir)) == expected


def test_top_words_handles_sketch_overflow_without_exact_fallback(spark, monkeypatch):
    monkeypatch.delattr("lexitally.operators.sketches.document_frequency")
    text_expr = "concat_ws(' ', 'all', if(id % 2 = 0, 'half', ''), if(id > 6000, 'late', ''), id)"
    documents_df = spark.range(10_000).selectExpr("id", text_expr).toDF("doc", "text")
    result_df = approx_top_words(documents_df, k=3, slots=1024)
    assert dict(collect_sorted(result_df)) == pytest.approx(
        {"all": 10_000, "half": 5000, "late": 3999}, rel=0.05
    )


def test_top_words_meets_error_bound_on_near_uniform_frequencies(spark):
    documents_df = spark.range(3000).selectExpr(
        "id AS doc", "string(id % 2999) AS text"
    )
    assert collect_sorted(approx_top_words(documents_df, k=2, slots=64)) == [
        ("0", 2),
        ("1", 1),
    ]


def test_document_length_quantiles(spark, tables_dir):
    exact_sql = f"""
        WITH {LINES_CTE} SELECT folder, sum(len(ws))::BIGINT AS length
        FROM lines WHERE doc IS NOT NULL GROUP BY folder, doc ORDER BY length"""
    lengths_by_folder = defaultdict(list)
    for folder, length in collect_sql_rows(exact_sql, tables_dir):
        lengths_by_folder[folder].append(length)
    actual = collect_sorted(
        estimates.approx_document_length_quantiles(spark, tables_dir)
    )
    assert {row[0]: row[1] for row in actual} == {
        name: len(lengths) for name, lengths in lengths_by_folder.items()
    }
    for folder, num_docs, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.ceil((quantile - 0.005) * num_docs)
            max_rank = math.floor((quantile + 0.005) * num_docs)
            assert value in lengths_by_folder[folder][min_rank - 1 : max_rank + 1]
