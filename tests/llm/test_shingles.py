"""Test hashed shingles against a reference implementation using word tuples."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.shingles import shingle_sets, tokenize_and_hash
from tests.llm.made_up import shingles

# Cover all six separators, adjacent code points, and word lengths around 8 and 16 bytes.
_TEXT_FRAGMENTS = [
    *" \t\n\v\f\r",
    *"\0\b\x0e\x1f!\xa0",
    *"aAbéÉ🌿",
    "a b ",
    "a" * 7,
    "A" * 15,
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(_TEXT_STRATEGY, max_size=6), st.integers(1, 5))
def test_shingle_overlap_matches_reference_regardless_of_batching(texts, width):
    batched = shingle_sets([text.encode() for text in texts], width)
    assert [len(hashes) for hashes in batched] == [
        len(shingles(text, width)) for text in texts
    ]
    for text in texts:
        [unbatched] = shingle_sets([text.encode()], width)
        expected = [
            len(shingles(text, width) & shingles(other, width)) for other in texts
        ]
        assert [
            len(np.intersect1d(unbatched, hashes)) for hashes in batched
        ] == expected


def test_word_hash_depends_on_every_byte_and_length():
    base_words = [b"\0" * length for length in range(1, 40)]
    mutated_words = [
        word[:i] + b"x" + word[i + 1 :] for word in base_words for i in range(len(word))
    ]
    [hashes] = tokenize_and_hash([b" ".join(base_words + mutated_words)])
    assert len(set(hashes.tolist())) == len(base_words) + len(mutated_words)
