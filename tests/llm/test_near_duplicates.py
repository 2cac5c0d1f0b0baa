"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from lexitally.llm.linking import LinkRule, find_linked_components
from lexitally.llm.near_duplicates import (
    CirculantMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lexitally.llm.shingles import shingle_sets
from tests.llm.made_up import (
    DOCS_SCHEMA,
    apply_random_edits,
    brute_force_clusters,
    jaccard,
    random_words,
    shingles,
)
from tests.support import make_df, sort_nulls_first, collect_sorted


def _make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    template, shared_prefix, long_doc = (
        random_words(rng, count) for count in (150, 60, 60_000)
    )
    edit_chain = [random_words(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"n{index}" for index in range(102)]
    word_lists = [
        *(apply_random_edits(rng, template, rng.randint(0, 7)) for _ in range(150)),
        *(shared_prefix + random_words(rng, rng.randint(2, 40)) for _ in range(60)),
        *edit_chain,
        *[unique_words, unique_words[:87], unique_words[-86:]],
        *[
            long_doc,
            apply_random_edits(rng, long_doc, 300),
            long_doc[:30_000] + random_words(rng, 30_000),
        ],
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "the same five words again"
    ] * 40
    texts += [
        None,
        None,
        "",
        " \t\v",
        "One",
        "one\n",
        "one two",
        "ONE\vtwo",
        "É",
        "é",
        "a\xa0b",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force_with_small_blocks(spark):
    texts = _make_edge_case_corpus()
    rule = LinkRule(shingle_words=3, threshold=0.85, block_docs=16)
    actual = near_duplicate_groups(make_df(spark, texts.items(), DOCS_SCHEMA), rule)
    assert collect_sorted(actual) == sort_nulls_first(
        (doc_id, len(shingles(texts[doc_id], 3)), root, doc_id == root, 1)
        for doc_id, root in brute_force_clusters(texts, 3, 85).items()
    )


def test_components_are_exact_when_all_documents_collide_in_every_bucket(spark):
    class ConstantMinHash:
        size = 8

        def sign(self, sets):
            return np.zeros((len(sets), self.size), np.uint32)

    rng = random.Random(2)
    originals = [random_words(rng, 80) for _ in range(20)]
    texts = dict(
        enumerate(
            " ".join(apply_random_edits(rng, words, 1)) for words in originals * 3
        )
    )
    rule = LinkRule(shingle_words=3, block_docs=8)
    actual = find_linked_components(
        make_df(spark, texts.items(), DOCS_SCHEMA), ConstantMinHash(), rule
    )
    assert dict(collect_sorted(actual.select("doc_id", "component_id"))) == {
        doc: doc % 20 for doc in texts
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(random.Random(3), 200)
    text = " ".join(words)
    near_duplicate = " ".join([*words, "more"])
    retained_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (None, text),
        (None, text),
        (7, "a"),
    ]
    duplicates = [
        (1, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (3, text),
        (7, "b"),
        (8, "B"),
    ]
    schema = f"{DOCS_SCHEMA}, kept string, `place.x` string, key string"
    docs = make_df(
        spark, [(*row, "k", None, "y") for row in retained_rows + duplicates], schema
    )
    actual = drop_near_duplicates(docs)
    assert actual.dtypes == docs.dtypes
    assert collect_sorted(actual) == sort_nulls_first(
        (*row, "k", None, "y") for row in retained_rows
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(size=16, universe_bits=4)
    singletons = np.arange(16, dtype=np.uint64)[:, None] << 60
    signatures = minhash.sign(list(singletons))
    assert sorted(signatures[0]) == list(range(16))
    assert set(map(tuple, signatures)) == {
        tuple(np.roll(signatures[0], shift)) for shift in range(16)
    }
    assert (minhash.sign([singletons[:3, 0]]) == signatures[:3].min(axis=0)).all()


@pytest.mark.parametrize("edits", [0, 20, 100, 1000])
def test_signature_match_rate_approximates_jaccard(edits):
    rng = random.Random(4)
    minhash = CirculantMinHash(size=2048)
    words = random_words(rng, 1000)
    texts = [" ".join(words), " ".join(apply_random_edits(rng, words, edits))]
    left, right = minhash.sign(shingle_sets([text.encode() for text in texts], 5))
    exact = jaccard(*(shingles(text, 5) for text in texts))
    assert np.mean(left == right) == pytest.approx(float(exact), abs=0.04)


def test_band_width_is_maximized_within_false_negative_limit():
    assert (LinkRule().band_width(256), LinkRule(threshold=0.85).band_width(256)) == (
        6,
        7,
    )
    with pytest.raises(ValueError, match="too few"):
        LinkRule().band_width(4)
