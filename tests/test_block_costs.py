"""Test that splitting an index into blocks shuffles its (word, doc) pairs only once."""

from itertools import batched

from lexitally.operators.index import index_blocks
from lexitally.session import override_settings
from tests.costs import capture_metrics
from tests.support import collect_sorted


def test_pairs_are_shuffled_once_and_blocks_span_arrow_batches(spark):
    pairs_df = spark.range(6000).selectExpr("nullif(id % 3, 0) AS word", "id AS doc")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "170"}
    with override_settings(spark, small_batch_conf), capture_metrics(spark) as metrics:
        blocks = collect_sorted(index_blocks(pairs_df))
    assert blocks == [
        (word or None, block_no, docs[0], docs[-1], list(docs))
        for word in range(3)
        for block_no, docs in enumerate(batched(range(word, 6000, 3), 128), 1)
    ]
    assert metrics.shuffled_rows < 1.2 * 6000


def test_shuffled_rows_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("lexitally.session._ROWS_PER_TASK", 1000)
    num_rows = 4000 * spark.sparkContext.defaultParallelism
    with capture_metrics(spark) as metrics:
        blocks = collect_sorted(
            index_blocks(spark.range(num_rows).selectExpr("'the' AS word", "id AS doc"))
        )
    assert [doc for *_, docs in blocks for doc in docs] == list(range(num_rows))
    assert metrics.shuffled_rows_per_task <= 2000
