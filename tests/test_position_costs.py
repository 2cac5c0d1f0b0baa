"""Cost tests for positional indexing, which shuffles text once and sorts in bounded partitions."""

from lexitally.operators.index import positional_index
from tests.costs import capture_metrics, random_lines
from tests.support import collect_sorted


def test_short_documents_are_shuffled_once(spark):
    lines_df = random_lines(spark, 2000, 3, 50).selectExpr(
        "line_id", "folder", "string(line_id % 10) AS doc", "byte_offset", "text"
    )
    with capture_metrics(spark) as metrics:
        positions = [row[:2] for row in collect_sorted(positional_index(lines_df))]
    assert positions == [
        (str(doc), word_no) for doc in range(10) for word_no in range(1, 601)
    ]
    assert metrics.shuffled_rows < 1.2 * 2000
