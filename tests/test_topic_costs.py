"""Check that topic fitting shuffles the postings once and is independent of their sharding."""

import numpy as np

from lexitally import postings
from lexitally.models.topics import learn_topics
from lexitally.session import SHARD_LIMIT, override_settings
from lexitally.sources.scratch import materialize
from tests.costs import capture_metrics, random_lines
from tests.support import collect_sorted


def test_sharded_fit_matches_single_shard_without_reshuffling_postings(spark):
    postings_df = materialize(postings(random_lines(spark, 200, 60, 100)))
    single_shard = collect_sorted(learn_topics(postings_df, iterations=2).mixes)
    with override_settings(spark, {SHARD_LIMIT: "3000000"}), capture_metrics(
        spark
    ) as metrics:
        multi_shard = collect_sorted(learn_topics(postings_df, iterations=2).mixes)
    assert metrics.shuffled_rows < postings_df.count()
    assert [row[:2] for row in multi_shard] == [row[:2] for row in single_shard]
    np.testing.assert_allclose(
        [row[2] for row in multi_shard], [row[2] for row in single_shard], 1e-5
    )
