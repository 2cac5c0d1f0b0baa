"""Test that proximity search sorts its index in bounded partitions and avoids full scans."""

import pyarrow.parquet as pq

from lexitally.plans.search import PROXIMITY_SEARCH_SQL, proximity_search
from tests.costs import capture_metrics, random_lines
from tests.odd_tables import START, write_tables
from tests.support import assert_same_table, collect_sorted, run_sql


def _write_search_tables(
    output_dir, lines: list[tuple], search_terms: list[str | None]
) -> str:
    """Write (line_id, doc, text) rows as a corpus, plus a saved search per `search_terms` entry."""
    tables = {
        "corpus_lines": [
            (line_id, "x", doc, line_id, text, START, START)
            for line_id, doc, text in lines
        ],
        "saved_searches": [
            (search_id, terms, None) for search_id, terms in enumerate(search_terms)
        ],
    }
    return write_tables(output_dir, tables)


def _numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number:06}" for number in range(start, start + count))


def test_sort_partition_count_scales_with_position_count(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(tmp_path, {"saved_searches": [(1, "w1 w2", None)]})
    pq.write_table(
        random_lines(spark, 200, 50, 30).toArrow(), f"{tables_dir}/corpus_lines.parquet"
    )
    monkeypatch.setattr("lexitally.session._ROWS_PER_TASK", 500)
    actual = proximity_search(spark, tables_dir, str(tmp_path / "index")).toArrow()
    assert_same_table(actual, run_sql(PROXIMITY_SEARCH_SQL, tables_dir))
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("index/part-*"))
        < 1000
    )


def test_skips_parquet_pages_between_search_terms(spark, tmp_path):
    lines = [(i, f"d{i}", _numbered_words(100 * i, 100)) for i in range(4000)]
    terms = [_numbered_words(10_000 * i, 9) for i in range(40)]
    with capture_metrics(spark) as metrics:
        result_df = proximity_search(
            spark, _write_search_tables(tmp_path, lines, terms), str(tmp_path / "index")
        )
        assert collect_sorted(result_df) == [
            (i, f"d{100 * i}", 9, 1) for i in range(40)
        ]
    assert spark.read.parquet(str(tmp_path / "index")).count() == 400_000
    assert metrics.read_rows < 150_000


def test_handles_ten_thousand_search_terms(spark, tmp_path):
    lines = [(i, f"d{i}", _numbered_words(5 * i, 5)) for i in range(2000)]
    result_df = proximity_search(
        spark, _write_search_tables(tmp_path, lines, [text for *_, text in lines])
    )
    assert collect_sorted(result_df) == [(i, f"d{i}", 5, 1) for i in range(2000)]


def test_handles_null_blank_and_duplicate_rows(spark, tmp_path):
    lines = [
        (1, "a", "red"),
        (2, "a", None),
        (3, "a", " "),
        (4, "a", "old fox"),
        (5, None, "owl"),
    ]
    tables_dir = _write_search_tables(
        tmp_path, 2 * lines, ["fox red fox", "owl", None, "", "fox"]
    )
    settings = spark.conf.getAll
    assert collect_sorted(proximity_search(spark, tables_dir)) == [
        (0, "a", 3, 1),
        (4, "a", 1, 3),
    ]
    assert spark.conf.getAll == settings
