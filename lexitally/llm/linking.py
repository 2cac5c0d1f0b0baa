"""Cluster documents using locality-sensitive hashing (LSH) and exact Jaccard verification.

Works with any MinHash variant. Documents whose signatures match in a band share a bucket. A skewed
bucket can hold a large fraction of the corpus, so its candidate pairs are never enumerated:

1. Documents with identical shingle sets are linked up front and deduplicated to one representative.
2. Each document is compared with its anchor, the most connected document in any of its buckets.
   This resolves most of a near-duplicate cluster with one comparison per document.
3. Documents that share a bucket but are not yet known to be linked are compared in tiles. A tile is
   two blocks of bounded size, compared by matrix multiplication, and emits only a spanning forest.

Bucket sizes are not capped, so the clusters match an all-pairs comparison within each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lexitally.llm.columns import apply_batch_udf
from lexitally.llm.shingles import mix64, shingle_sets
from lexitally.operators.graphs import connected_components
from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import Materializer, materialize, scratch_workspace

_BLOCK_SHINGLES = 1 << 19
_MATRIX_CELLS = 1 << 22
_BLOCKS_PER_LIST = 1 << 16


class MinHasher(Protocol):
    """Computes signatures of `size` 32-bit hash values.

    At each position, two sets collide with probability equal to their Jaccard similarity.
    """

    size: int

    def sign(self, sets: list[np.ndarray]) -> np.ndarray: ...


@dataclass(frozen=True)
class LinkRule:
    """Similarity threshold and LSH settings for linking documents.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `threshold`. Bands are sized so that the false negative rate for a pair exactly at the
    threshold is at most `miss_rate`. Each task compares two blocks of about `block_docs` documents
    at a time, or fewer if the documents are long.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_docs: int = 1024

    def band_width(self, signature_size: int) -> int:
        """Return the largest band width that satisfies `miss_rate`, to minimize false positives."""
        for width in range(signature_size, 0, -1):
            if (1 - self.threshold**width) ** (
                signature_size // width
            ) <= self.miss_rate:
                return width
        raise ValueError(f"{signature_size} coordinates are too few for {self}")


def find_linked_components(
    texts: DataFrame, hasher: MinHasher, rule: LinkRule
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, n_rows) per ID in `texts` (doc_id, text).

    `component_id` is the smallest ID in the connected component, and `kept` marks that document.
    Null or blank text has no shingles or links. Rows with a null ID are dropped. The `n_rows` rows
    that share an ID are treated as one document, which can be linked through any of their texts.
    """
    texts = texts.select(F.col("doc_id").alias("doc"), "text").dropna(subset="doc")
    with scratch_workspace(texts.sparkSession) as store:
        sketches = store(_compute_sketches(texts, hasher, rule))
        unique_sketches, duplicate_edges = _split_exact_duplicates(
            sketches.filter("n_shingles > 0"), store
        )
        members = store(_bucket_members(unique_sketches, store))
        doc_anchors = store(_select_anchors(members, store))
        candidate_texts = lookup_join(
            texts, doc_anchors.select("doc"), "doc", "semi", stored=True
        )
        doc_shingles = store(_compute_shingle_sets(candidate_texts, rule))
        anchor_edges = store(
            _verify_candidates(
                _assign_anchor_tiles(doc_anchors, rule, store), doc_shingles, rule
            )
        )
        tile_assignments = _assign_unresolved_bucket_tiles(
            members,
            _assign_labels_and_blocks(doc_anchors, anchor_edges, rule, store),
            store,
        )
        roots = connected_components(
            duplicate_edges.union(anchor_edges).union(
                _verify_candidates(tile_assignments, doc_shingles, rule)
            )
        )
        component_id = F.coalesce("root", "doc")
        return materialize(
            sketches.groupBy("doc")
            .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
            .join(roots.toDF("doc", "root"), "doc", "left")
            .select(
                "doc",
                "n_shingles",
                component_id,
                F.col("doc") == component_id,
                "n_rows",
            )
            .toDF("doc_id", "n_shingles", "component_id", "kept", "n_rows")
        )


def _compute_sketches(texts: DataFrame, hasher: MinHasher, rule: LinkRule) -> DataFrame:
    """Return (doc, n_shingles, digest, buckets), with a shingle set digest and one key per band."""
    band_width = rule.band_width(hasher.size)
    position_bits = (
        np.arange(hasher.size // band_width * band_width, dtype=np.uint64) << 32
    )

    def sketch_batch(batch: list[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
        sets = shingle_sets(batch, rule.shingle_words)
        hashes = mix64(hasher.sign(sets)[:, : len(position_bits)] | position_bits)
        buckets = hashes.reshape(len(sets), -1, band_width).sum(axis=2).view(np.int64)
        return zip(map(len, sets), map(xxh3_128_digest, sets), buckets)

    return_type = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"
    return texts.select(
        "doc", F.inline(F.array(apply_batch_udf(sketch_batch, return_type, "text")))
    )


def _compute_shingle_sets(texts: DataFrame, rule: LinkRule) -> DataFrame:
    def serialize_shingles(batch: list[bytes]) -> list[bytes]:
        return [
            shingles.tobytes() for shingles in shingle_sets(batch, rule.shingle_words)
        ]

    return texts.select(
        "doc", apply_batch_udf(serialize_shingles, "binary", "text").alias("shingles")
    )


def _split_exact_duplicates(
    sketches: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return sketches for the smallest ID per shingle set, and (doc, root) edges for the rest."""
    duplicate_roots = store(
        sketches.groupBy("digest")
        .agg(F.min("doc").alias("root"), F.max("doc").alias("last"))
        .filter("root != last")
        .drop("last")
    )
    with_roots = lookup_join(sketches, duplicate_roots, "digest", "left", stored=True)
    duplicate_edges = with_roots.filter("doc != root").select("doc", "root")
    return with_roots.filter("root IS NULL OR doc = root"), duplicate_edges


def _bucket_members(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return (bucket, doc, n_shingles, reach) for buckets with at least two members.

    `reach` is the total size of all such buckets that contain the document.
    """
    members = sketches.select("doc", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = store(members.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc"))
    return (
        lookup_join(members, bucket_sizes, "bucket", stored=True)
        .withColumn("reach", total_bucket_size)
        .drop("count")
    )


def _select_anchors(members: DataFrame, store: Materializer) -> DataFrame:
    """Return (doc, n_shingles, anchor), choosing anchors by highest `reach`.

    The highest `reach` identifies the most representative document in a near-duplicate cluster.
    """
    bucket_anchors = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("reach"), "doc")).alias("hub")
    )
    return (
        lookup_join(members, store(bucket_anchors), "bucket", stored=True)
        .groupBy("doc")
        .agg(
            F.max("n_shingles").alias("n_shingles"), F.min("hub")["doc"].alias("anchor")
        )
    )


def _assign_blocks(
    docs: DataFrame, group_cols: list[str], rule: LinkRule, store: Materializer
) -> DataFrame:
    """Add a `block` column that hash-partitions each group to limit document and shingle counts."""
    block_fraction = F.greatest(
        F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / rule.block_docs)
    )
    large_groups = (
        docs.groupBy(*group_cols)
        .agg(F.ceil(F.sum(block_fraction)).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1)))
    with_block_counts = lookup_join(
        docs, store(large_groups), group_cols, "left", stored=True
    )
    return with_block_counts.withColumn("block", F.xxhash64(*group_cols, salt))


def _assign_anchor_tiles(
    doc_anchors: DataFrame, rule: LinkRule, store: Materializer
) -> DataFrame:
    """Return (tile, doc, left, right), with anchors on the left and candidates on the right."""
    candidates = _assign_blocks(
        doc_anchors.filter("doc != anchor"), ["anchor"], rule, store
    )
    anchors = candidates.select("block", "anchor", F.lit(True), F.lit(False)).distinct()
    tile_assignments = candidates.select(
        "block", "doc", F.lit(False), F.lit(True)
    ).union(anchors)
    return tile_assignments.toDF("tile", "doc", "left", "right")


def _assign_labels_and_blocks(
    doc_anchors: DataFrame, anchor_edges: DataFrame, rule: LinkRule, store: Materializer
) -> DataFrame:
    """Return (doc, label, block), where documents with the same label are known to be linked."""
    labeled_docs = (
        doc_anchors.join(anchor_edges.distinct(), "doc", "left")
        .withColumn("label", F.coalesce("root", "doc"))
        .withColumn("settled", F.col("label") == F.col("anchor"))
    )
    return _assign_blocks(labeled_docs, ["anchor", "settled"], rule, store).select(
        "doc", "label", "block"
    )


def _assign_unresolved_bucket_tiles(
    members: DataFrame, doc_blocks: DataFrame, store: Materializer
) -> DataFrame:
    """Return (tile, doc, left, right) assignments for buckets that still have multiple labels.

    Each document is paired with every block in its buckets that contains a different label.
    """
    members = store(members.join(doc_blocks, "doc"))
    label_range = [F.min("label").alias("low"), F.max("label").alias("high")]
    bucket_anchor = F.min(F.struct(-F.col("reach"), "doc", "label"))
    unresolved_buckets = store(
        members.groupBy("bucket")
        .agg(
            bucket_anchor["label"].alias("lead"),
            F.count("*").alias("size"),
            *label_range,
        )
        .filter("low != high")
        .drop("low", "high")
    )
    members = lookup_join(members, unresolved_buckets, "bucket", stored=True)
    members = members.withColumn("leading", F.col("label") == F.col("lead"))

    # Most documents in a large bucket share its anchor's label (`leading`). Including that flag
    # in the join key avoids joining them to blocks that contain only that label.
    leading_join_keys = F.when(F.col("leading"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    list_count = (
        1 + (unresolved_buckets.agg(F.max("size")).first()[0] or 0) // _BLOCKS_PER_LIST
    )
    block_lists = store(
        members.groupBy("bucket", "block")
        .agg(F.bool_and("leading").alias("leading"), *label_range)
        .withColumn("leading", F.explode(leading_join_keys))
        .groupBy(
            "bucket", "leading", F.pmod("block", F.lit(list_count)).alias("list_no")
        )
        .agg(F.collect_list(F.struct("block", "low", "high")).alias("blocks"))
    )
    label, block, other_block = map(F.col, ("label", "block", "other"))
    candidate_blocks = F.filter(
        "blocks", lambda x: (x["low"] != label) | (x["high"] != label)
    )["block"]
    tile = F.xxhash64(F.least(block, other_block), F.greatest(block, other_block))
    return (
        lookup_join(members, block_lists, ["bucket", "leading"], stored=True)
        .groupBy("doc", "block", "list_no")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(candidate_blocks))).alias(
                "others"
            )
        )
        .withColumn("other", F.explode("others"))
        .select(tile, "doc", block <= other_block, block >= other_block)
        .toDF("tile", "doc", "left", "right")
    )


def _verify_candidates(
    tile_assignments: DataFrame, doc_shingles: DataFrame, rule: LinkRule
) -> DataFrame:
    """Compare each tile's two sides and return a spanning forest of the matches as (doc, root)."""
    threshold = Fraction(rule.threshold).limit_denominator(10**6)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("left", "descending"), ("doc", "ascending")])
        shingles = [
            np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
        ]
        left_mask = tile["left"].to_numpy()
        right_mask = tile["right"].to_numpy()
        roots = _find_component_roots(
            len(tile), *_find_similar_pairs(shingles, left_mask, right_mask, threshold)
        )
        return pa.table({"doc": tile["doc"], "root": tile["doc"].take(roots)})

    id_type = doc_shingles.schema["doc"].dataType.simpleString()
    return (
        tile_assignments.join(doc_shingles.hint("merge"), "doc")
        .groupBy("tile")
        .applyInArrow(build_spanning_forest, f"doc {id_type}, root {id_type}")
        .filter("doc != root")
    )


def _find_similar_pairs(
    sets: list[np.ndarray],
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all left/right set pairs with Jaccard similarity >= `threshold`."""
    sizes = np.array([len(shingles) for shingles in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    on_left, on_right = (
        np.bincount(columns, mask[rows]) > 0 for mask in (left_mask, right_mask)
    )
    is_shared = (doc_freqs > 1) & on_left & on_right
    rows, columns = (
        rows[is_shared[columns]],
        np.cumsum(is_shared)[columns[is_shared[columns]]] - 1,
    )

    intersection_sizes = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    chunk_size = max(1, min(is_shared.sum(), _MATRIX_CELLS // len(sets)))
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence[left_mask] @ incidence[right_mask].T).astype(
            np.int64
        )
    union_sizes = sizes[left_mask, None] + sizes[right_mask] - intersection_sizes
    left_idx, right_idx = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return np.flatnonzero(left_mask)[left_idx], np.flatnonzero(right_mask)[right_idx]


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (`src`, `dst`)."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
