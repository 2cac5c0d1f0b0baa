"""Test that skew-handling operators preserve results and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally import Layout, document_frequency, held_words, postings
from lexitally.operators.index import inverted_index
from lexitally.operators.joins import reusable_join, lookup_join, measure_table_size
from lexitally.session import BROADCAST_LIMIT, DOCUMENT_LIMIT, override_settings
from tests.odd_tables import make_edge_case_lines
from tests.support import (
    make_corpus,
    make_df,
    sort_nulls_first,
    get_query_plan,
    collect_sorted,
    split_words,
)

# Broadcast thresholds that trigger each `lookup_join` strategy for the tables below.
LIMITS_BY_STRATEGY = {"salted": "0", "split": "2000", "broadcast": "1000000"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(1 + F.col("id") % 501)
    return spark.range(0, 8000, 1, 4).select(key.alias("key"), "id")


@pytest.fixture
def labels(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )


@pytest.fixture
def uncoalesced(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with override_settings(spark, settings):
        yield


def _max_partition_fraction(df) -> float:
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("strategy", LIMITS_BY_STRATEGY)
def test_lookup_join_matches_native_join(spark, skewed, labels, how, strategy):
    facts_df = skewed.withColumn("key", F.when(F.col("id") % 9 > 0, F.col("key")))
    duplicated_labels_df = labels.union(labels)
    with override_settings(spark, {BROADCAST_LIMIT: LIMITS_BY_STRATEGY[strategy]}):
        joined_df = lookup_join(facts_df, duplicated_labels_df, "key", how)
    plan = get_query_plan(joined_df)
    assert ("_slot" in plan, "Union" in plan) == (
        strategy == "salted",
        strategy == "split",
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(duplicated_labels_df, "key", how)
    )


def test_table_size_includes_nested_values(spark):
    num_rows, size_bytes = measure_table_size(
        make_df(spark, [(["\xe9" * 400] * 2,), (None,)], "v array<string>")
    )
    assert num_rows == 2
    assert 1600 < size_bytes < 1700


@pytest.mark.parametrize("strategy", ["salted", "split"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, labels, uncoalesced, strategy
):
    assert _max_partition_fraction(skewed.join(labels.hint("merge"), "key")) > 0.5
    with override_settings(spark, {BROADCAST_LIMIT: LIMITS_BY_STRATEGY[strategy]}):
        assert _max_partition_fraction(lookup_join(skewed, labels, "key")) < 0.2


def test_reusable_join_spreads_hot_key_across_partitions(
    spark, skewed, labels, uncoalesced
):
    settings = spark.conf.getAll
    with reusable_join(skewed, "key") as join:
        assert spark.conf.getAll == settings
        assert collect_sorted(join(labels)) == collect_sorted(
            skewed.join(labels, "key")
        )
        assert _max_partition_fraction(join(labels)) < 0.2


def test_long_posting_list_merged_from_ranges_is_sorted(skewed, uncoalesced):
    pairs_df = skewed.toDF("word", "doc")
    merged_rows = collect_sorted(inverted_index(pairs_df, sort_limit=100))
    assert merged_rows[0] == (0, list(range(0, 8000, 2)))
    assert merged_rows == collect_sorted(inverted_index(pairs_df, most_docs=8000))


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {DOCUMENT_LIMIT: "200"},
        {DOCUMENT_LIMIT: "0"},
        {DOCUMENT_LIMIT: "0", BROADCAST_LIMIT: "0"},
    ],
    ids=["all short", "some long", "all long", "too many long"],
)
def test_postings_are_independent_of_long_document_threshold(spark, limits):
    lines = [(line[2], line[4]) for line in make_edge_case_lines(random.Random(1), 200)]
    lines_with_doc = [(doc, text) for doc, text in lines if doc is not None]
    expected = Counter(
        (word, doc) for doc, text in lines_with_doc for word in split_words(text)
    )
    corpus_df = make_corpus(spark, lines)
    with override_settings(spark, limits):
        assert collect_sorted(postings(corpus_df)) == sort_nulls_first(
            (*pair, n) for pair, n in expected.items()
        )
        assert collect_sorted(held_words(corpus_df)) == sort_nulls_first(expected)


@pytest.mark.parametrize("layout", Layout)
def test_all_layouts_agree_on_whole_documents(spark, layout):
    corpus_df = make_corpus(
        spark, [("a", "x y\nx"), ("b", "x"), ("c", None), (None, "x z")]
    )
    assert collect_sorted(document_frequency(corpus_df, layout=layout)) == [
        ("x", 2),
        ("y", 1),
    ]
