"""Synthetic text generators and Python reference implementations shared across tests."""

import random
import re
from fractions import Fraction
from itertools import combinations

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int = 12) -> str:
    sentences = (random_words(rng, rng.randint(4, 14)) for _ in range(num_sentences))
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)


def random_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: all caps, symbol noise, a navigation menu or repeated words."""
    words = random_words(rng, rng.randint(30, 120))
    variants = ["!! ".join(words).upper(), "### ".join(words), " | ".join(words)]
    return rng.choice([*variants, " ".join(sorted(words[:4] * 20))])


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if 100 * jaccard(sets[left], sets[right]) >= threshold_pct:
            low, high = sorted((roots[left], roots[right]))
            roots = {doc: low if root == high else root for doc, root in roots.items()}
    return roots
