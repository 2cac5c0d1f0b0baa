"""Test source mixing against target proportions and the Poisson distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm.mixing import mix_sources, temperature_weights
from lexitally.session import override_settings
from tests.support import make_df, collect_sorted

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture
def docs(spark):
    """Create 20,000 web documents, 2,000 longer book documents and 2 with a null source."""
    source = F.when(F.col("id") < 20_000, "web").when(F.col("id") < 22_000, "books")
    text = F.when(source == "books", "long text").otherwise("abc")
    return (
        spark.range(22_002).select("id", source, text).toDF("doc_id", "source", "text")
    )


def test_copy_counts_are_poisson_and_match_target_proportions(spark, docs):
    weights = make_df(
        spark,
        [("web", 5.0), ("books", 3.0), (None, 2.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = collect_sorted(
        mix_sources(docs, weights).select("source", "doc_id", "copy_no", "rate")
    )
    proportions = {
        source: n / 22_002 for source, n in Counter(row[0] for row in mixed).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.5, "books": 0.3, None: 0.2}, abs=0.015
    )

    rate = 0.3 * 22_002 / 2000
    books = [row for row in mixed if row[0] == "books"]
    copies = Counter(row[1] for row in books)
    assert books[0][3] == pytest.approx(rate)
    assert [row[1:3] for row in books] == [
        (d, n + 1) for d in copies for n in range(copies[d])
    ]
    histogram = Counter(copies[doc_id] for doc_id in range(20_000, 22_000))
    for count in range(9):
        expected = 2000 * math.exp(-rate) * rate**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_proportions_support_custom_size_expression(docs):
    size = F.length("text")
    mixed = mix_sources(docs, temperature_weights(docs, 0, size), epochs=2, size=size)
    sizes = dict(collect_sorted(mixed.groupBy("source").agg(F.sum(size))))
    assert sizes == pytest.approx(dict.fromkeys(sizes, 2 * 78_006 / 3), rel=0.05)


def test_shuffle_is_random_balanced_and_independent_of_partitioning(spark, docs):
    mixed = mix_sources(docs, temperature_weights(docs))
    table = mixed.withColumn("task", F.spark_partition_id()).toArrow()
    assert (np.diff(table["shuffle_key"]) > 0).all()
    assert abs(np.corrcoef(table["doc_id"], range(len(table)))[0, 1]) < 0.03
    partition_sizes = np.bincount(table["task"])
    assert partition_sizes.max() < 1.2 * partition_sizes.mean()
    with override_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned = mix_sources(
            docs.repartition(3), temperature_weights(docs), annotate=False
        ).toArrow()
    assert repartitioned.to_pydict() == table.select(docs.columns).to_pydict()
    assert mix_sources(docs, temperature_weights(docs), seed=1).first() != mixed.first()


def test_handles_edge_case_rows_and_weights(spark):
    long_text = "x" * 200_000
    data = [(1, "a", None), (1, "a", None), (None, "a", ""), (None, "a", long_text)]
    data += [(2, source, "dropped") for source in ("b", "c", "d", "unweighted")]
    schema = "doc_id bigint, source string, text string, rate string, copies string"
    docs = make_df(spark, [(*row, "r", "c") for row in data], schema)
    weights = [("a", 1.0), ("a", 1.0), ("b", None), ("c", -1.0), ("d", math.nan)]
    weights = make_df(spark, weights, WEIGHTS_SCHEMA)
    copies = Counter(
        collect_sorted(mix_sources(docs, weights, epochs=10, annotate=False))
    )
    assert copies.keys() == {(*row, "r", "c") for row in data[:4]}
    assert copies[1, "a", None, "r", "c"] % 2 == 0
    assert collect_sorted(
        mix_sources(docs, weights, 10).select("rate", "copies").distinct()
    ) == [(20.0, "c")]
    assert collect_sorted(mix_sources(docs, weights.limit(0))) == []
