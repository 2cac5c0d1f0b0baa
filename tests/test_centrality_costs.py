"""Test that centrality shuffles packed scores between shards without losing precision."""

import pyarrow.parquet as pq

from lexitally.operators.graphs import word_centrality
from lexitally.plans.graphs import WORD_CENTRALITY_SQL
from lexitally.session import SHARD_LIMIT, override_settings
from tests.costs import capture_metrics, random_lines
from tests.support import assert_same_table, run_sql


def test_avoids_shuffling_one_row_per_word_per_iteration(spark, tmp_path):
    lines_df = random_lines(spark, 100, 20, 1000)
    pq.write_table(lines_df.toArrow(), tmp_path / "corpus_lines.parquet")
    with override_settings(spark, {SHARD_LIMIT: "1000000"}), capture_metrics(
        spark
    ) as metrics:
        scores = word_centrality(lines_df).toArrow()
    assert_same_table(scores, run_sql(WORD_CENTRALITY_SQL, str(tmp_path)))
    assert metrics.shuffled_rows < 10 * scores.num_rows
