"""Test MinHash fingerprints against exact Jaccard similarity."""

import random

import numpy as np
import pytest

from lexitally.llm.fingerprints import (
    UniversalMinHash,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    apply_random_edits,
    brute_force_clusters,
    jaccard,
    random_words,
    shingles,
)
from tests.support import make_df, sort_nulls_first, collect_sorted


def _compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    df = make_df(spark, indexed_pairs, "number int, one string, other string")
    similarities = df.select(
        "number", estimate_jaccard(fingerprint("one"), fingerprint("other"))
    )
    return [value for _, value in collect_sorted(similarities)]


def test_similarity_approximates_full_text_jaccard(spark):
    rng = random.Random(1)
    words = random_words(rng, 100_000)
    variants = [
        apply_random_edits(rng, words, 1000),
        words[:50_000] + random_words(rng, 50_000),
        words[::-1],
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    exact = [
        float(jaccard(shingles(left, 5), shingles(right, 5))) for left, right in pairs
    ]
    assert _compute_similarities(spark, pairs) == pytest.approx(exact, abs=0.12)


def test_similarity_of_equal_short_and_blank_texts(spark):
    pairs = [("a b", "A\nb"), (None, ""), (" ", ""), ("a b", "b a"), ("a", None)]
    assert _compute_similarities(spark, pairs) == [1, 1, 1, 0, 0]
    null_df = make_df(spark, [(None,)], "text string").withColumn(
        "print", fingerprint("text")
    )
    actual = null_df.select(
        "print", estimate_jaccard("print", "text"), estimate_jaccard("text", "print")
    )
    assert collect_sorted(actual) == [("f" * 512, None, None)]


def test_signature_is_minimum_under_each_permutation():
    rng = np.random.default_rng(2)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (0, 700, 0, 1, 30, 0)]
    multipliers, offsets = np.random.PCG64(0).random_raw((2, 8)).tolist()
    expected = [
        [
            min(
                (((a | 1) * (x >> 32) + b) % 2**32 for x in hashes.tolist()),
                default=2**32 - 1,
            )
            for a, b in zip(multipliers, offsets)
        ]
        for hashes in sets
    ]
    assert UniversalMinHash(size=8).sign(sets).tolist() == expected
    assert UniversalMinHash(size=8).sign(sets[:1]).tolist() == expected[:1]


def test_clusters_match_brute_force_without_broadcast(spark, as_if_large):
    rng = random.Random(3)
    originals = [random_words(rng, 120) for _ in range(10)]
    copies = [
        apply_random_edits(rng, words, rng.randint(0, 3))
        for words in originals * 4 + originals[:1] * 30
    ]
    texts = dict(enumerate([*map(" ".join, copies), None, "", ""]))
    data = [
        *texts.items(),
        (0, texts[0]),
        (1, "another text of this id"),
        (None, texts[0]),
    ]
    schema = f"{DOCS_SCHEMA}, key string, class_id int, fingerprint int"
    docs = make_df(spark, [(*row, "k", 9, 9) for row in data], schema)
    actual = fingerprint_documents(docs).select(
        "doc_id", "text", "key", "fingerprint", "class_id"
    )
    clusters = brute_force_clusters(texts, 5, 80)
    fingerprints = dict(collect_sorted(docs.select("text", fingerprint("text"))))
    assert collect_sorted(actual) == sort_nulls_first(
        (doc_id, text, "k", fingerprints[text], clusters.get(doc_id))
        for doc_id, text in data
    )
