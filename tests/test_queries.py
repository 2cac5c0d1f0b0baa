"""Test each built-in query against its reference SQL, where one is defined."""

import inspect

import pytest

from lexitally.plans import counts, rankings
from lexitally.plans.catalog import all_queries
from tests.support import assert_same_table, get_query_plan, run_sql, sample_tables_dir


def _collect_query_params() -> list:
    equivalent_queries = {
        "top_words_via_index": "top_words",
        "top_words_via_doc_freq": "top_words",
    }
    params = []
    for name, query in all_queries().items():
        constant_name = f"{equivalent_queries.get(name, name).upper()}_SQL"
        if sql := getattr(inspect.getmodule(query), constant_name, None):
            params.append(pytest.param(query, sql, id=name))
    return params


parametrize_queries = pytest.mark.parametrize(("query", "sql"), _collect_query_params())


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query, sql):
    tables_dir = sample_tables_dir("sf0.001")
    assert_same_table(query(spark, tables_dir).toArrow(), run_sql(sql, tables_dir))


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_settings(
    spark, odd_dir, as_if_large, query, sql
):
    expected = run_sql(sql, odd_dir)
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd_dir).toArrow(), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_same_table(query(spark, empty_dir).toArrow(), run_sql(sql, empty_dir))


def test_top_words_avoids_global_sort_and_python_udfs(spark):
    plan = get_query_plan(rankings.top_words(spark, sample_tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_word_count_uses_column_pruning_and_partial_aggregation(spark):
    plan = get_query_plan(counts.word_count(spark, sample_tables_dir("sf0.001")))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan
