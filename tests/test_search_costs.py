"""Test that hits aggregated per task stay bounded when many searches share a common word."""

from pyspark.sql import functions as F

from lexitally.operators import search
from lexitally.operators.index import index_blocks
from lexitally.sources.scratch import materialize
from tests.odd_tables import SCHEMAS
from tests.support import make_df, get_query_plan, collect_sorted


def _matches_per_task(spark, monkeypatch, search_fn, index_df) -> list[int]:
    monkeypatch.setattr("lexitally.session._ROWS_PER_TASK", 1000)
    searches_df = make_df(
        spark, [(i, "the", None) for i in range(20)], SCHEMAS["saved_searches"]
    )
    by_task = (
        search_fn(index_df, searches_df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
    )
    return [count for _, count in collect_sorted(by_task.count())]


def _make_skewed_index(spark):
    return spark.range(1000).selectExpr(
        "'the' AS word", "string(id) AS doc", "1L AS occurrences"
    )


def test_all_words_search_bounds_partition_size_for_common_word(spark, monkeypatch):
    sizes = _matches_per_task(
        spark, monkeypatch, search.all_words_search, _make_skewed_index(spark)
    )
    assert sum(sizes) == 20_000
    assert max(sizes) < 1500


def test_block_search_bounds_partition_size_for_common_word(spark, monkeypatch):
    blocks_df = materialize(index_blocks(_make_skewed_index(spark)))
    sizes = _matches_per_task(spark, monkeypatch, search.block_search, blocks_df)
    assert sum(sizes) == 20_000
    assert max(sizes) < 1500


def test_block_search_avoids_hash_aggregation(spark):
    block_rows = [("red", 1, "a", "c", ["a", "b", "c"]), ("fox", 1, "b", "b", ["b"])]
    schema = "word string, block_no bigint, first_doc string, last_doc string, docs array<string>"
    search_rows = [(1, "red fox", None), (2, "red", "fox"), (3, "red", "red")]
    matches_df = search.block_search(
        make_df(spark, block_rows, schema),
        make_df(spark, search_rows, SCHEMAS["saved_searches"]),
    )
    assert collect_sorted(matches_df) == [(1, "b"), (2, "a"), (2, "c")]
    assert "HashAggregate" not in get_query_plan(matches_df)
