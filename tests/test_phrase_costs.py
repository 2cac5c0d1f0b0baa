"""Test that word pairs that cannot be frequent are pruned before the shuffle."""

from pyspark.sql import functions as F

from lexitally.operators.phrases import frequent_phrases
from tests.costs import capture_metrics, random_lines
from tests.support import collect_sorted


def test_rare_pairs_are_not_shuffled(spark):
    lines_df = random_lines(spark, 100, 500, 10**6)
    lines_df = lines_df.withColumn("text", F.concat("text", F.lit(" the end")))
    with capture_metrics(spark) as metrics:
        assert collect_sorted(frequent_phrases(lines_df, min_docs=100)) == [
            ("the end", 2, 100)
        ]
    assert metrics.shuffled_rows < 100 * 500 / 2
