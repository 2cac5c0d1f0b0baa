"""MinHash fingerprints: compact strings that can be stored and compared without the source text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import join_lookup_columns, let, apply_batch_udf
from lexitally.llm.linking import LinkRule, find_linked_components
from lexitally.llm.shingles import shingle_hashes, tokenize_and_hash

# Store the low 16 bits of each MinHash value; distinct values collide with probability 1/65,536.
_STORAGE_DTYPE = np.dtype(">u2")


@dataclass(frozen=True)
class UniversalMinHash:
    """Computes MinHash signatures using `size` random permutations.

    The permutations are (a * x + b) mod 2**32 of a shingle's 32-bit hash x, with a odd. Their high
    bits, which determine the minimum, form a universal hash family (Dietzfelbinger et al., 1997).
    """

    size: int = 128
    seed: int = 0

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        # Use the bit generator's raw stream, which is stable across numpy versions.
        factors, offsets = (
            np.random.PCG64(self.seed).random_raw((2, self.size)).astype(np.uint32)
        )
        return factors | 1, offsets

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of 64-bit hashes. Duplicate hashes have no effect.

        Each permutation is vectorized over the hashes of all sets at once.
        """
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((self.size, len(starts)), np.uint32)
        for factor, offset, min_hash_row in zip(*self._coefficients, min_hashes):
            np.multiply(hashes, factor, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=min_hash_row)
        signatures = np.full((len(shingle_sets), self.size), 0xFFFFFFFF, np.uint32)
        signatures[sizes > 0] = min_hashes.T
        return signatures


def fingerprint(
    text: Column | str,
    shingle_words: int = 5,
    minhash: UniversalMinHash = UniversalMinHash(),
) -> Column:
    """Fingerprint the full text, of any length, using four hex digits per MinHash value.

    Texts with equal shingle sets have equal fingerprints. Null, empty and blank texts share an
    all-`f` fingerprint.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[str]:
        shingles = [
            shingle_hashes(hashes, shingle_words) for hashes in tokenize_and_hash(texts)
        ]
        return [
            sig.tobytes().hex() for sig in minhash.sign(shingles).astype(_STORAGE_DTYPE)
        ]

    return apply_batch_udf(fingerprint_batch, "string", text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching MinHash values in two fingerprints.

    Returns 1 if neither text has any words, and null if either fingerprint is null.
    """
    width = _STORAGE_DTYPE.itemsize

    def compute_match_ratio(pair: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return F.substring(pair[0], pos, width) == F.substring(pair[1], pos, width)

        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(width))
        return F.size(F.filter(positions, matches_at)) * width / F.length(pair[1])

    return let(F.array(F.unhex(left), F.unhex(right)), compute_match_ratio)


def fingerprint_documents(
    docs: DataFrame,
    rule: LinkRule = LinkRule(),
    minhash: UniversalMinHash = UniversalMinHash(),
) -> DataFrame:
    """Add a text `fingerprint` and a near-duplicate cluster `class_id` to `docs` (doc_id, text).

    Candidate pairs are found by joining on LSH bands and verified by the Jaccard similarity of
    their full shingle sets. `class_id` is the smallest id in the connected component; a text with
    no words forms a singleton cluster.

    All rows are preserved, including duplicates. Rows with the same id share a `class_id`, which is
    null for a null id. Existing columns with the two new names are replaced. Empty input yields
    empty output.
    """
    duplicates_df = (
        find_linked_components(docs, minhash, rule)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    fingerprinted_df = docs.withColumn(
        "fingerprint", fingerprint("text", rule.shingle_words, minhash)
    )
    clustered_df = join_lookup_columns(
        fingerprinted_df, F.col("doc_id"), duplicates_df.toDF("key", "class_id")
    )
    return clustered_df.withColumn("class_id", F.coalesce("class_id", "doc_id"))
