"""Convert texts to sets of hashed word shingles (n-grams)."""

from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)
# Masks for the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def tokenize_and_hash(texts: list[bytes]) -> list[np.ndarray]:
    """Split each full text into words and return their 64-bit hashes in order.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. All texts are processed
    as one array. Words of up to 16 bytes are hashed from their length and their first and last
    eight bytes, so only longer words become Python objects.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts

    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    prefixes = uint64_windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.astype(np.uint64) * _STEP)
    over_8_idx = np.flatnonzero(lengths > 8)
    hashes[over_8_idx] = mix64(
        hashes[over_8_idx] + uint64_windows[ends[over_8_idx] - 8]
    )
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    spans = zip(starts[over_16_idx].tolist(), ends[over_16_idx].tolist())
    hashes[over_16_idx] = hash_words([joined[start:end] for start, end in spans])

    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return [hashes[start:end] for start, end in pairwise(bounds.tolist())]


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, or the whole array if it is shorter."""
    width = max(1, min(width, len(hashes)))
    count = len(hashes) - width + 1
    shingles = hashes[:count].copy()
    for offset in range(1, width):
        shingles *= _STEP
        shingles += hashes[offset : offset + count]
    return shingles


def distinct_shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the output of `shingle_hashes`, sorted and deduplicated."""
    shingles = shingle_hashes(hashes, width)
    shingles.sort()
    duplicate_idx = np.flatnonzero(shingles[1:] == shingles[:-1])
    return np.delete(shingles, duplicate_idx) if len(duplicate_idx) else shingles


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct `width`-word shingles of each full text as sorted 64-bit hashes.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    return [
        distinct_shingle_hashes(hashes, width) for hashes in tokenize_and_hash(texts)
    ]
