"""Test iterative and combinatorial operators against brute-force results on adversarial inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from lexitally import held_words
from lexitally.operators.graphs import connected_components, linked_document_groups
from lexitally.operators.phrases import frequent_phrases
from lexitally.operators.suggestions import suggest_spellings
from lexitally.operators.word_sets import find_frequent_word_sets
from lexitally.sources.stored import DOC_FREQ_SCHEMA
from tests.support import make_corpus, make_df, sort_nulls_first, collect_sorted


@pytest.mark.parametrize("alphabet", ["ab", "abcd"])
def test_frequent_phrases_handles_overlapping_phrases(spark, alphabet):
    rng = random.Random(8)
    lines = [
        (f"d{rng.randrange(12)}", rng.choices(alphabet, k=rng.randrange(40)))
        for _ in range(40)
    ]
    docs_by_phrase = defaultdict(set)
    for doc, words in lines:
        for start, end in combinations(range(len(words)), 2):
            docs_by_phrase[" ".join(words[start : end + 1])].add(doc)
    frequent = {
        phrase: len(docs) for phrase, docs in docs_by_phrase.items() if len(docs) >= 3
    }
    expected = [
        (phrase, len(phrase.split()), doc_freq)
        for phrase, doc_freq in frequent.items()
        if not any(phrase in other for other in frequent if other != phrase)
    ]
    corpus_df = make_corpus(spark, [(doc, " ".join(words)) for doc, words in lines])
    assert collect_sorted(frequent_phrases(corpus_df, 3)) == sort_nulls_first(expected)


def test_duplicated_page_yields_single_phrase(spark):
    page = " ".join(f"w{n}" for n in range(700))
    lines = [(doc, f"{doc} {page} {doc}") for doc in "abc"] + [
        ("d", "w5 w6 w7"),
        (None, page),
    ]
    assert collect_sorted(frequent_phrases(make_corpus(spark, lines), 3)) == [
        (page, 700, 3)
    ]


@pytest.mark.parametrize("tiny_cells", [False, True])
def test_word_sets_respect_max_size_with_duplicate_documents(
    spark, monkeypatch, tiny_cells
):
    if tiny_cells:
        monkeypatch.setattr("lexitally.operators.bitmaps._BITS_PER_BLOCK", 16)
        monkeypatch.setattr("lexitally.operators.bitmaps._CANDIDATES_PER_CHUNK", 50)
    rng = random.Random(9)
    baskets = [rng.sample("abcdefghijkl", rng.randrange(9)) for _ in range(40)] + [
        "abcdefgh"
    ] * 20
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 6)
        for itemset in combinations(sorted(basket), n)
    )
    corpus_df = make_corpus(
        spark, [(str(i), word) for i, basket in enumerate(baskets) for word in basket]
    )
    assert collect_sorted(
        find_frequent_word_sets(held_words(corpus_df), 4)
    ) == sort_nulls_first(
        (" ".join(itemset), len(itemset), n) for itemset, n in counts.items() if n >= 4
    )


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(10).sample(range(150), 150)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(200, 300)),
        *((n, 999) for n in range(500, 700)),
    ]
    result_df = connected_components(
        make_df(spark, [*edges, (7, 7), edges[0]], "a int, b int")
    )
    groups = [range(150), range(200, 300), [*range(500, 700), 999]]
    assert collect_sorted(result_df) == sort_nulls_first(
        (node, group[0]) for group in groups for node in group[1:]
    )


def test_linking_documents_requires_enough_shared_rare_words(spark):
    shared_text = " ".join(f"c{n}" for n in range(19))
    lines = [
        *[("a", "p q"), ("b", "p q r s"), ("c", "r s t")],
        *[("one shared", "t"), ("wordless", None)],
        *[("x", "u v"), ("y", f"u v {shared_text}"), ("z", shared_text)],
    ]
    assert collect_sorted(linked_document_groups(make_corpus(spark, lines))) == [
        *[("a", "a", 3), ("b", "a", 3), ("c", "a", 3)],
        *[("one shared", "one shared", 1), ("wordless", "wordless", 1)],
        *[("x", "x", 1), ("y", "y", 2), ("z", "y", 2)],
    ]


def _one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_suggestions_count_each_candidate_once(spark):
    rng = random.Random(11)
    spellings = [
        "".join(w) for size in range(1, 5) for w in product("ab\U0001f33f", repeat=size)
    ]
    frequencies = {word: rng.choice([1, 1, 2, 5, 5, 9]) for word in spellings}
    long_word = "xy" * 1500
    frequencies |= {
        long_word: 6,
        long_word[1:]: 1,
        long_word + "y": 1,
        f"yx{long_word[2:]}": 1,
        f"{long_word[:-1]}z": 1,
    }
    common_words = sorted((-n, word) for word, n in frequencies.items() if n >= 5)
    expected = []
    for word in (word for word, n in frequencies.items() if n == 1):
        candidates = [
            (neg_freq, other)
            for neg_freq, other in common_words
            if _one_edit_apart(word, other)
        ]
        if candidates:
            expected.append(
                (word, candidates[0][1], -candidates[0][0], len(candidates))
            )
    result_df = suggest_spellings(make_df(spark, frequencies.items(), DOC_FREQ_SCHEMA))
    assert collect_sorted(result_df) == sort_nulls_first(expected)
