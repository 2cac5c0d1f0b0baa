"""Near-duplicate removal with circulant MinHash (Li and Li, 2022)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.columns import join_lookup_columns, unique_column_name
from lexitally.llm.linking import LinkRule, find_linked_components

_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length `size` from two permutations of 2**`universe_bits` elements.

    The first permutation shuffles the set's elements. Signature value k is the minimum over those
    elements of the second permutation, circularly shifted by k. An element's values for all shifts
    are contiguous in memory, so they are looked up rather than computed.
    """

    size: int = 256
    universe_bits: int = 22
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        universe = np.arange(1 << self.universe_bits, dtype=np.uint32)
        initial_perm = rng.permutation(universe)
        hash_perm = rng.permutation(universe)
        return initial_perm, sliding_window_view(
            np.append(hash_perm, hash_perm[: self.size - 1]), self.size
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a matrix with one signature row per set of 64-bit hashes."""
        initial_perm, shifted_hashes = self._permutations
        signatures = np.full((len(sets), self.size), np.iinfo(np.uint32).max, np.uint32)
        for shingles, signature in zip(sets, signatures):
            indices = initial_perm[shingles >> (64 - self.universe_bits)]
            for start in range(0, len(indices), _SHINGLES_PER_STEP):
                hashes = shifted_hashes[indices[start : start + _SHINGLES_PER_STEP]]
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return signatures


def near_duplicate_groups(
    docs: DataFrame,
    rule: LinkRule = LinkRule(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, n_rows) per ID in `docs` (doc_id, text).

    Each group is a connected component of linked documents, identified by its smallest ID. That
    document is marked `kept`, including among exact duplicates. Every link is verified against the
    shingle sets of the full texts, regardless of length. Null or blank text forms a singleton
    group, and rows with a null ID are dropped. The `n_rows` rows that share an ID are treated as
    one document. Other columns are ignored.
    """
    return find_linked_components(docs, minhash, rule)


def drop_near_duplicates(
    docs: DataFrame,
    rule: LinkRule = LinkRule(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Deduplicate `docs` to one row per group from `near_duplicate_groups`, keeping all columns.

    If multiple rows share the retained ID, the first in text order is kept. Rows with a null ID and
    documents with no words are always kept. Empty input returns an empty DataFrame.
    """
    kept_col = unique_column_name(docs, "kept")
    row_number_col = unique_column_name(docs, "place")
    duplicates = near_duplicate_groups(docs, rule, minhash).filter(
        "NOT kept OR n_rows > 1"
    )
    flagged_docs = join_lookup_columns(
        docs, F.col("doc_id"), duplicates.select("doc_id", "kept").toDF("key", kept_col)
    )
    unique_docs = flagged_docs.filter(F.col(kept_col).isNull()).drop(kept_col)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy("doc_id").orderBy("text")
    ranked_docs = flagged_docs.filter(F.col(kept_col)).withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(
        ranked_docs.filter(F.col(row_number_col) == 1).drop(kept_col, row_number_col)
    )
