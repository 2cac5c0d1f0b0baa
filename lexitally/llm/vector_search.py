"""Exact maximum inner product search using norm buckets (Teflioudi et al., 2015).

A vector p can beat a query's k-th best score s only if |p| cos(q, p) >= s / |q|. Vectors are
therefore bucketed by norm and searched in descending norm order. In each bucket, that bound gives
the query a minimum cosine: above 1 the bucket is skipped, near 1 most vectors are pruned on a few
coordinates, and otherwise they are pruned by norm. The remaining candidates are scored with exact
integer inner products.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.ranking import top_per_group
from lexitally.sources.scratch import checkpoint, materialize

# The inner product of two vectors with norms below this limit fits in a 64-bit integer.
_LENGTH_LIMIT = 3e9
_CLASS_RATIO = 1.25
_SEED_ROWS = 1024
_BUCKET_ROWS = 512
_QUERY_ROWS = 1024
_PAIR_CELLS = 1 << 20
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4
_SLACK = 1e-7
_NO_SCORE = -np.iinfo(np.int64).max

_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to floor(`scale` * x).

    Return null if any scaled component is null, non-finite or outside the 64-bit integer range.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tile_cells: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` largest inner products per query as (query_id, rank, vec_id, score).

    Both tables need `vec_id` and an integer array `embedding`; other columns are ignored. Ties go
    to the smaller id. With `exclude_self`, a query never matches the vector with the same id.

    Rows are dropped if the id, the vector or any component is null, or if the norm is 3e9 or more,
    since the score could overflow 64 bits. Vectors with fewer dimensions are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Empty input returns no rows.

    Each task holds one query block and one vector shard of about `tile_cells` values each,
    regardless of how many vectors are identical or have the same norm.
    """
    queries, vectors = _valid_vectors_with_norms(queries), _valid_vectors_with_norms(
        vectors
    )
    all_vectors = queries.select("vector").union(vectors.select("vector"))
    tile_rows = max(
        1, tile_cells // (all_vectors.agg(F.max(F.size("vector"))).first()[0] or 1)
    )
    n_blocks = max(1, math.ceil(queries.count() / tile_rows))

    # Norms are below `_LENGTH_LIMIT`, so there are fewer than 100 norm classes.
    vectors = vectors.withColumn("class", F.floor(F.log(_CLASS_RATIO, "length")))
    norm_classes = checkpoint(
        vectors.groupBy("class").agg(
            F.max("length").alias("longest"),
            F.ceil(F.count("*") / tile_rows).alias("shards"),
        )
    )
    tiled_vectors = vectors.join(F.broadcast(norm_classes), "class").select(
        "class",
        F.pmod(F.xxhash64("id"), "shards").alias("shard"),
        _explode_range(F.lit(n_blocks)).alias("block"),
        "id",
        "vector",
        "length",
    )
    tiled_queries = (
        _with_score_lower_bounds(queries, vectors, k, exclude_self)
        .select(
            "*", F.inline(norm_classes.select(F.collect_list(F.struct("*"))).scalar())
        )
        .filter(F.col("length") * F.col("longest") * (1 + _SLACK) >= F.col("floor"))
        .withColumn("shard", _explode_range(F.col("shards")))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        scores, indices = _search_top_k(block, shard, k, exclude_self)
        found = indices < len(shard)
        query_ids = block["id"].take(found.nonzero()[0])
        vec_ids = shard["id"].take(indices[found])
        return pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores[found]}
        )

    query_type, vec_type = (dict(df.dtypes)["id"] for df in (queries, vectors))
    tile_keys = ["class", "shard", "block"]
    candidates = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_vectors.groupBy(*tile_keys))
        .applyInArrow(
            search_tile, f"query_id {query_type}, vec_id {vec_type}, score bigint"
        )
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _valid_vectors_with_norms(df: DataFrame) -> DataFrame:
    """Return one valid (id, vector, length) per id; length is the L2 norm, or 1 for zero vectors."""
    vector = F.col("embedding").cast("array<bigint>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    return materialize(
        df.select(
            F.col("vec_id").alias("id"), vector.alias("vector"), norm.alias("length")
        )
        .filter(F.col("id").isNotNull() & (F.col("length") < _LENGTH_LIMIT))
        .groupBy("id")
        .agg(F.max(F.struct("vector", "length")).alias("row"))
        .select(
            "id", "row.vector", F.greatest("row.length", F.lit(1.0)).alias("length")
        )
    )


def _with_score_lower_bounds(
    queries: DataFrame, vectors: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Add the score lower bound `floor`: the k-th best score among the highest-norm vectors."""
    seeds = (
        vectors.orderBy(F.desc("length"), "id")
        .limit(_SEED_ROWS)
        .toArrow()
        .sort_by("id")
    )

    def compute_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, _ = _search_top_k(pa.table(batch), seeds, k, exclude_self)
            yield batch.drop_columns(["floor"]).append_column(
                "floor", pa.array(scores[:, -1])
            )

    unbounded = queries.withColumn("floor", F.lit(_NO_SCORE))
    return unbounded.mapInArrow(compute_lower_bounds, unbounded.schema.toNullable())


def _search_top_k(
    queries: pa.Table, probes: pa.Table, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` scores and their indices in `probes`, which must be sorted by id.

    Unfilled slots have the query's `floor` as their score and `len(probes)` as a sentinel index.
    """
    scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
    indices = np.full(scores.shape, len(probes))
    if not len(queries) or not len(probes):
        return scores, indices
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, probes)
    )
    query_vecs = _Vectors.of(queries, dim)
    probe_vecs = _Vectors.of(probes, dim)
    self_idx = np.full(len(queries), -1)
    if exclude_self:
        self_idx = (
            pc.index_in(queries["id"], probes["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )

    for bucket in _split_into_chunks(
        np.argsort(-probe_vecs.lengths, kind="stable"), _BUCKET_ROWS
    ):
        bucket_vecs = probe_vecs.take(bucket)
        bound = scores[:, -1] - np.abs(scores[:, -1]) * _SLACK
        cosines = bound / (query_vecs.lengths * bucket_vecs.lengths[0])
        use_coords = cosines >= _COORDINATE_COSINE
        for prune, mask in (_by_length, ~use_coords), (
            _by_coordinates,
            use_coords & (cosines <= 1),
        ):
            for rows in _split_into_chunks(np.flatnonzero(mask), _QUERY_ROWS):
                query_idx, member_idx, score = prune(
                    query_vecs.take(rows), bucket_vecs, cosines[rows]
                )
                query_idx = rows[query_idx]
                probe_idx = bucket[member_idx]
                kth_score = scores[query_idx, -1]
                better = (score > kth_score) | (
                    (score == kth_score) & (probe_idx < indices[query_idx, -1])
                )
                better &= probe_idx != self_idx[query_idx]
                _merge(
                    scores,
                    indices,
                    (query_idx[better], probe_idx[better], score[better]),
                )
    return scores, indices


class _Vectors:
    """Integer vectors stored as matrix rows, with their L2 norms in `lengths`."""

    def __init__(self, values: np.ndarray, norms: np.ndarray):
        self.values, self.lengths = values, norms

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        padded = pc.list_slice(
            table["vector"], 0, max(dim, 1), return_fixed_size_list=True
        )
        values = pc.list_flatten(padded).fill_null(0).to_numpy().reshape(len(table), -1)
        return cls(values, table["length"].to_numpy())

    def take(self, indices: np.ndarray) -> "_Vectors":
        return _Vectors(self.values[indices], self.lengths[indices])

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each axis."""
        return np.arccos(np.clip(self.values / self.lengths[:, None], -1, 1))


def _split_into_chunks(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _by_length(queries: _Vectors, bucket: _Vectors, cosines: np.ndarray) -> _Hits:
    """Prune by norm, scoring only the bucket prefix that meets at least one query's minimum norm."""
    min_norms = cosines * bucket.lengths[0]
    candidates = bucket.values[: np.count_nonzero(bucket.lengths >= min_norms.min())]
    # float64 matrix multiplication is much faster, and exact if no partial sum exceeds 2**53.
    dtype = (
        np.float64 if queries.lengths.max() * bucket.lengths[0] < 2.0**52 else np.int64
    )
    products = queries.values.astype(dtype) @ candidates.astype(dtype).T
    query_idx, member_idx = np.nonzero(
        products >= (min_norms * queries.lengths)[:, None]
    )
    return query_idx, member_idx, products[query_idx, member_idx].astype(np.int64)


def _by_coordinates(queries: _Vectors, bucket: _Vectors, cosines: np.ndarray) -> _Hits:
    """Prune on each query's largest-magnitude coordinates and score the remaining pairs.

    The angles that two vectors make with an axis differ by no more than the angle between them.
    """
    top_axes = np.argsort(-np.abs(queries.values), axis=1)[:, :_FOCUS_COORDINATES]
    query_angles = np.take_along_axis(queries.angles(), top_axes, axis=1)
    bucket_angles = bucket.angles().T
    max_angles = np.arccos(cosines)[:, None] + _SLACK
    feasible = np.ones((len(cosines), len(bucket.lengths)), bool)
    for axis, angle in zip(top_axes.T, query_angles.T):
        feasible &= np.abs(bucket_angles[axis] - angle[:, None]) <= max_angles
    query_idx, member_idx = np.nonzero(feasible)
    products = np.zeros(len(query_idx), np.int64)
    for pairs in _split_into_chunks(
        np.arange(len(query_idx)), max(1, _PAIR_CELLS // len(bucket_angles))
    ):
        products[pairs] = np.vecdot(
            queries.values[query_idx[pairs]], bucket.values[member_idx[pairs]]
        )
    return query_idx, member_idx, products


def _merge(scores: np.ndarray, indices: np.ndarray, hits: _Hits) -> None:
    """Merge hits (query index, probe index, score) into each query's running top k, in place."""
    k = scores.shape[1]
    hit_queries = np.unique(hits[0])
    current_hits = (
        np.repeat(hit_queries, k),
        indices[hit_queries].ravel(),
        scores[hit_queries].ravel(),
    )
    query_idx, probe_idx, score = map(np.concatenate, zip(current_hits, hits))
    order = np.lexsort((probe_idx, -score, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], hit_queries)[:, None] + np.arange(k)
    ]
    scores[hit_queries], indices[hit_queries] = score[top_k], probe_idx[top_k]
