"""Test pruned vector search against brute-force pairwise inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import vector_search
from lexitally.llm.vector_search import quantize, top_inner_products
from tests.support import make_df, get_query_plan, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def _brute_force_knn(queries: dict, vectors: dict, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        neighbors += [(query_id, rank, *item) for rank, item in enumerate(top_k, 1)]
    return neighbors


def _random_vectors(count: int, dim: int, length_spread: float) -> np.ndarray:
    """Generate integer vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(dim)
    vectors = rng.standard_normal((count, dim))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= 500 * rng.lognormal(0, length_spread, (count, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.int64)


@pytest.mark.parametrize(
    ("width", "length_spread", "tile_cells"), [(3, 0.01, 1 << 21), (16, 1.0, 16 * 40)]
)
def test_matches_brute_force_without_cross_join(
    spark, width, length_spread, tile_cells
):
    vectors = dict(enumerate(_random_vectors(3000, width, length_spread).tolist()))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    input_dfs = (
        make_df(spark, side.items(), VECTORS_SCHEMA) for side in (queries, vectors)
    )
    result_df = top_inner_products(*input_dfs, k=5, tile_cells=tile_cells)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_query_plan(result_df).split()
    )
    assert collect_sorted(result_df) == _brute_force_knn(queries, vectors, 5)


def test_skips_buckets_and_uses_both_pruning_strategies(monkeypatch):
    visit_counts = {"_by_length": 0, "_by_coordinates": 0}
    for name in visit_counts:

        def prune_spy(
            queries, bucket, cosines, name=name, prune=getattr(vector_search, name)
        ):
            visit_counts[name] += len(cosines)
            return prune(queries, bucket, cosines)

        monkeypatch.setattr(vector_search, name, prune_spy)
    vectors = _random_vectors(10_240, 3, 0.02)
    columns = {
        "id": range(len(vectors)),
        "vector": vectors.tolist(),
        "floor": [0] * len(vectors),
    }
    table = pa.table({**columns, "length": np.linalg.norm(vectors, axis=1)})
    scores, _ = vector_search._search_top_k(table[:100], table, 5, exclude_self=False)
    assert (scores == -np.sort(-vectors[:100] @ vectors.T)[:, :5]).all()
    assert min(visit_counts.values()) > 0
    assert sum(visit_counts.values()) < 0.5 * 100 * 20


def test_handles_edge_case_vectors_and_drops_invalid_rows(spark):
    int32_max = 2**31 - 1
    valid_vectors = {
        1: [1, 2],
        2: [0, 0],
        3: [],
        4: [-1, -2, 7],
        5: [1, 2],
        6: [int32_max, 1],
        7: [int32_max, 2],
    }
    invalid_rows = [
        (8, None),
        (9, [1, None]),
        (None, [1, 1]),
        (10, [2**62, 1]),
        (1, [0, 9]),
    ]
    data = [
        (*row, "x", "y") for row in [*valid_vectors.items(), (5, [1, 2]), *invalid_rows]
    ]
    df = make_df(spark, data, f"{VECTORS_SCHEMA}, score string, length string")
    assert collect_sorted(top_inner_products(df, df, k=10)) == _brute_force_knn(
        valid_vectors, valid_vectors, 10
    )
    assert collect_sorted(top_inner_products(df, df.limit(0))) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.999, -0.001, 0.0],
        [math.nan],
        [-math.inf],
        [1.0, None],
        None,
        [1e30],
        [],
    ]
    df = make_df(spark, enumerate(vectors), "number int, v array<float>")
    actual = [
        vector for _, vector in collect_sorted(df.select("number", quantize("v")))
    ]
    assert actual == [[255, -1, 0], None, None, None, None, None, []]
