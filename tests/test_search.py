"""Test that searches read only the required parts of a stored index."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexitally.operators import search
from lexitally.operators.index import index_blocks
from lexitally.session import override_settings
from lexitally.sources.stored import save_sorted_index
from tests.odd_tables import SCHEMAS
from tests.support import make_df, get_query_plan, collect_sorted, corrupt_parquet_pages


def _make_searches_df(spark, *terms: tuple[str, str | None]):
    rows = [(search_id, *pair) for search_id, pair in enumerate(terms)]
    return make_df(spark, rows, SCHEMAS["saved_searches"])


def test_rare_word_search_skips_most_row_groups_and_scans_once(spark, tmp_path):
    postings_df = spark.range(20_000).selectExpr(
        "printf('w%04d', id % 4000) AS word",
        "string(id % 7) AS doc",
        "1L AS occurrences",
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with override_settings(spark, settings):
        index_df = save_sorted_index(
            search.compute_bm25_weights(postings_df), str(tmp_path / "index"), "doc"
        )
    terms = [f"w{start + n:04}" for start in (100, 3900) for n in range(20)]
    num_corrupted = 0
    for file in Path(tmp_path, "index").glob("part-*"):
        word_stats = pq.read_metadata(file).row_group(0).column(0).statistics
        if not any(word_stats.min <= term <= word_stats.max for term in terms):
            corrupt_parquet_pages(file)
            num_corrupted += 1
    assert num_corrupted >= 16

    searches_df = _make_searches_df(spark, *((term, None) for term in terms))
    ranked_df = search.ranked_search(index_df, searches_df)
    assert get_query_plan(ranked_df).count("PushedFilters") == 1
    assert (
        len(collect_sorted(ranked_df))
        == len(collect_sorted(search.all_words_search(index_df, searches_df)))
        == 5 * 40
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        index_df.collect()


def test_prunes_blocks_that_do_not_overlap_rarest_word(spark):
    posting_lists = {"the": "abcdefghijkl", "rare": "dek", "not": "abce", "other": "d"}
    pairs = [(word, doc) for word, docs in posting_lists.items() for doc in docs]
    blocks_df = index_blocks(
        make_df(spark, pairs, "word string, doc string"), block_size=2
    )
    searches_df = _make_searches_df(spark, ("the rare", "not"), ("the absent", None))
    candidate_blocks_df = search.prune_blocks(blocks_df, searches_df).select(
        "word", "block_no"
    )
    expected = {"not": [2], "rare": [1, 2], "the": [2, 3, 6]}
    assert collect_sorted(candidate_blocks_df) == [
        (word, block_no) for word in expected for block_no in expected[word]
    ]
    assert collect_sorted(search.block_search(blocks_df, searches_df)) == [
        (0, "d"),
        (0, "k"),
    ]


def test_proximity_search_matches_across_zone_boundaries(spark, monkeypatch):
    monkeypatch.setattr(search, "_ZONE_WORDS", 7)
    rng = random.Random(1)
    docs = {f"d{i}": rng.choices("abcdefgh", k=40) for i in range(60)}
    expected = []
    for doc, words in sorted(docs.items()):
        windows = (
            (span, start) for span in range(1, 6) for start in range(1, 42 - span)
        )
        matches = [
            (n, pos)
            for n, pos in windows
            if {*"abc"} <= {*words[pos - 1 : pos - 1 + n]}
        ]
        expected += [(0, doc, *match) for match in matches[:1]]
    position_rows = [
        (doc, *pair) for doc, words in docs.items() for pair in enumerate(words, 1)
    ]
    positions_df = make_df(
        spark, position_rows, "doc string, word_no bigint, word string"
    )
    result_df = search.proximity_search(
        positions_df, _make_searches_df(spark, ("c a b a", None)), within=5
    )
    assert collect_sorted(result_df) == expected != []
