"""Test that similarity search avoids shuffling one row per document pair and word."""

from lexitally import postings
from lexitally.models import similarity
from lexitally.models.weights import build_term_matrix
from lexitally.sources.scratch import materialize
from tests.costs import capture_metrics, random_lines
from tests.support import assert_same_table


def test_shuffles_whole_documents_and_batching_preserves_results(spark, monkeypatch):
    matrix = build_term_matrix(
        materialize(postings(random_lines(spark, 100, 400, 1000)))
    )
    with capture_metrics(spark) as metrics:
        single_batch_result = similarity.similar_documents(
            matrix, min_quality=0
        ).toArrow()
    assert single_batch_result.num_rows == 500
    assert metrics.shuffled_rows < 3 * matrix.entries.count()
    assert metrics.left_bytes < metrics.shuffled_bytes / 10
    monkeypatch.setattr(similarity, "_CELL_WEIGHTS", 3000)
    assert_same_table(
        similarity.similar_documents(matrix, min_quality=0).toArrow(),
        single_batch_result,
    )
