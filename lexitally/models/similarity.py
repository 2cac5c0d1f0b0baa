"""Find related documents by the cosine similarity of their TF-IDF vectors.

This is an approximate nearest-neighbor search whose cost is linear in the index size. A word's
*champion list* holds the documents in which it has the highest weight. Each document uses its
highest-weighted words as *probes* into the champion lists. The few *candidates* with the best
partial scores are then rescored using their full vectors.

Documents are shuffled as whole vectors, and weight products are summed in the task that computes
them, which avoids shuffling a row per document pair and word. A wide search runs in batches over
subsets of the documents, and each batch releases its shuffle files.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.models.audits import reaches_share
from lexitally.models.weights import TermMatrix
from lexitally.operators.joins import lookup_join
from lexitally.operators.ranking import top_per_group
from lexitally.session import override_settings, num_partitions_for_rows
from lexitally.sources.scratch import (
    Materializer,
    checkpoint,
    materialize,
    eager_shuffle_cleanup,
    scratch_workspace,
)

_PROBES = 64
_CHAMPIONS = 8
_WIDENING = 2
# Apply the per-group limit in each task before the shuffle, regardless of search breadth.
_ALWAYS_CUT_EARLY = {"spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1)}
# Approximate number of weights per cell (the bucket a task processes at once) and of products per
# vectorized operation.
_CELL_WEIGHTS = 1 << 20
_STEP_PRODUCTS = 1 << 18
# Approximate shuffle volume per batch, as a multiple of the number of weights in the matrix.
_WAVE_COPIES = 2
_PAIRS_SCHEMA = "doc_id bigint, other_id bigint, similarity double"


def similar_documents(
    matrix: TermMatrix,
    k: int = 5,
    min_quality: float = 0.8,
    audits: Sequence[int] = (128, 512, 2048),
    max_breadth: int = 64,
) -> DataFrame:
    """Return up to `k` neighbors per document as (doc, similar_doc, similarity).

    The reported cosine similarities are exact. Results are validated against a brute-force search
    on a random sample of documents. The search stops once the sample shows, with 99.9% confidence,
    that the similarities found sum to at least `min_quality` of the true top-k total. If the test
    is inconclusive, the next sample size in `audits` is tried; if it fails, the search is widened.
    Raises `ArithmeticError` if the breadth would exceed `max_breadth`.
    """
    if min_quality >= 1:
        raise ValueError("min_quality must be below 1")
    spark = matrix.docs.sparkSession
    num_docs = matrix.docs.count()
    entries = matrix.entries.filter(F.col("doc_freq") > 1).drop("doc_freq")
    size = entries.count()

    @cache
    def compute_exact_totals(count: int) -> DataFrame:
        # Ids are hashes, so taking the smallest gives a random sample.
        sample_ids = checkpoint(
            matrix.docs.select("doc_id").orderBy("doc_id").limit(count)
        )
        exact = _top_neighbors(_find_exact_neighbors(vectors, sample_ids, k), k)
        return checkpoint(sample_ids.join(_totals(exact, "possible"), "doc_id", "left"))

    def meets_min_quality(approx: DataFrame) -> bool:
        for count in audits:
            sample = (
                compute_exact_totals(count)
                .join(_totals(approx, "reached"), "doc_id", "left")
                .fillna(0)
            )
            if (passed := reaches_share(sample, min_quality, num_docs)) is not None:
                return passed
        return False

    with (
        override_settings(spark, _ALWAYS_CUT_EARLY),
        eager_shuffle_cleanup(spark),
        scratch_workspace(spark) as store,
    ):
        by_doc = entries.repartition(num_partitions_for_rows(spark, size), "doc_id")
        vectors = store(
            _to_sparse_vectors(by_doc, "doc_id", "word_id").withColumn(
                "size", F.size("ids")
            )
        )
        breadth = 1
        while not meets_min_quality(
            neighbors := _search_neighbors(entries, vectors, size, k, breadth)
        ):
            breadth *= _WIDENING
            if breadth > max_breadth:
                raise ArithmeticError(
                    f"a quality of {min_quality} needs a breadth over {max_breadth}"
                )

    neighbor_names = matrix.docs.toDF("similar_doc", "other_id")
    joined = lookup_join(
        neighbors.join(matrix.docs, "doc_id"), neighbor_names, "other_id", stored=True
    )
    return joined.select("doc", "similar_doc", "similarity")


def _totals(neighbors: DataFrame, name: str) -> DataFrame:
    return neighbors.groupBy("doc_id").agg(F.sum("similarity").alias(name))


def _top_neighbors(scored_pairs: DataFrame, count: int) -> DataFrame:
    order = [F.desc("similarity"), "other_id"]
    return top_per_group(scored_pairs, ["doc_id"], order, count).drop("place")


def _to_sparse_vectors(entries: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Collect entries into sparse vectors (`key_col`, ids, weights), highest weight first."""
    items = F.sort_array(
        F.collect_list(F.struct(-F.col("weight"), index_col, "weight"))
    )
    return entries.groupBy(key_col).agg(
        items[index_col].alias("ids"), items["weight"].alias("weights")
    )


def _search_neighbors(
    entries: DataFrame, vectors: DataFrame, size: int, k: int, breadth: int
) -> DataFrame:
    spark = entries.sparkSession
    num_cells = max(
        math.ceil(size / _CELL_WEIGHTS), spark.sparkContext.defaultParallelism
    )
    with scratch_workspace(spark) as store:
        candidates = _generate_candidates(
            entries, vectors, num_cells, k, breadth, store
        )
        similarities = _compute_cosine_similarities(
            candidates, vectors, num_cells, size, store
        )
        both_directions = F.stack(F.lit(2), "doc_id", "other_id", "other_id", "doc_id")
        symmetric_pairs = similarities.select(
            both_directions.alias("doc_id", "other_id"), "similarity"
        )
        return materialize(_top_neighbors(symmetric_pairs, k))


def _generate_candidates(
    entries: DataFrame,
    vectors: DataFrame,
    num_cells: int,
    k: int,
    breadth: int,
    store: Materializer,
) -> DataFrame:
    def select_candidates(cell_probes: pa.Table, cell_champions: pa.Table) -> pa.Table:
        return _select_top_candidates(cell_probes, cell_champions, breadth * (k + 1))

    order = [F.desc("weight"), "doc_id"]
    top_entries = top_per_group(entries, ["word_id"], order, breadth * _CHAMPIONS)
    champions = store(_to_sparse_vectors(top_entries, "word_id", "doc_id"))
    probes = vectors.select(
        F.pmod("doc_id", F.lit(num_cells)).alias("cell"),
        "doc_id",
        *(
            F.slice(name, 1, breadth * _PROBES).alias(name)
            for name in ("ids", "weights")
        ),
    )

    def process_batch(is_in_batch: Column) -> DataFrame:
        batch_probes = probes.filter(is_in_batch)
        probe_words = batch_probes.select(
            "cell", F.explode("ids").alias("word_id")
        ).distinct()
        return _cogroup_by_cell(
            batch_probes,
            probe_words.join(champions, "word_id"),
            num_cells,
            select_candidates,
        ).drop("similarity")

    return _run_in_batches(process_batch, math.ceil(breadth / _WAVE_COPIES), store)


def _compute_cosine_similarities(
    candidates: DataFrame,
    vectors: DataFrame,
    num_cells: int,
    size: int,
    store: Materializer,
) -> DataFrame:
    """Return (doc_id, other_id, similarity) once per unordered candidate pair.

    The shorter vector is shuffled to the longer vector's cell, so a huge document that appears in
    every candidate list costs no more than any other. Skewed groups are salted across several
    cells.
    """
    sizes = vectors.select("doc_id", "size")
    with_sizes = lookup_join(candidates, sizes, "doc_id", stored=True)
    with_sizes = lookup_join(
        with_sizes, sizes.toDF("other_id", "other_size"), "other_id", stored=True
    )
    sides = [
        F.struct(F.col(size_col).alias("size"), F.col(id_col).alias("id"))
        for size_col, id_col in (("size", "doc_id"), ("other_size", "other_id"))
    ]
    shorter = F.least(*sides)
    longer = F.greatest(*sides)
    pairs = with_sizes.select(
        shorter["id"], shorter["size"], longer["id"], F.pmod(longer["id"], num_cells)
    )
    pairs = store(pairs.toDF("doc_id", "size", "other_id", "group").distinct())

    loads = pairs.groupBy("group").agg(F.sum("size").alias("load"))
    loads = checkpoint(
        loads.withColumn("slots", F.ceil(F.col("load") / (4 * _CELL_WEIGHTS)))
    )
    total_load, total_slots = loads.agg(F.sum("load"), F.sum("slots")).first()
    salt_counts = F.broadcast(loads.drop("load"))
    cell = (F.col("slot") * num_cells + F.col("group")).alias("cell")
    salted_pairs = pairs.join(salt_counts, "group").withColumn(
        "slot", F.pmod(F.hash("doc_id"), "slots")
    )
    replicated_vectors = (
        vectors.withColumn("group", F.pmod("doc_id", F.lit(num_cells)))
        .join(salt_counts, "group")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    )

    def process_batch(is_in_batch: Column) -> DataFrame:
        batch_pairs = salted_pairs.select(cell, "doc_id", "other_id").filter(
            is_in_batch
        )
        batch_vectors = replicated_vectors.select(
            cell, "doc_id", "ids", "weights"
        ).filter(is_in_batch)
        return _cogroup_by_cell(
            batch_pairs.join(vectors, "doc_id"),
            batch_vectors,
            total_slots or 1,
            _pair_inner_products,
        )

    return _run_in_batches(
        process_batch,
        1 + (total_load or 0) // (_WAVE_COPIES * max(size, _CELL_WEIGHTS)),
        store,
    )


def _run_in_batches(
    process_batch: Callable[[Column], DataFrame], count: int, store: Materializer
) -> DataFrame:
    # Hash the cell id so that a batch's cells are not concentrated in a few tasks.
    batch_id = F.pmod(F.hash("cell"), F.lit(count))
    return reduce(
        DataFrame.union, [store(process_batch(batch_id == i)) for i in range(count)]
    )


def _cogroup_by_cell(
    df: DataFrame, other: DataFrame, num_partitions: int, score_fn: Callable
) -> DataFrame:
    left, right = (
        side.toDF(*side.columns)
        .withColumn("cell", F.col("cell").cast("int"))
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
        for side in (df, other)
    )
    return left.cogroup(right).applyInArrow(score_fn, _PAIRS_SCHEMA)


def _find_exact_neighbors(
    vectors: DataFrame, sample_ids: DataFrame, k: int
) -> DataFrame:
    """Find each sampled document's exact `k` nearest neighbors within each partition.

    Returns (doc_id, other_id, similarity).
    """
    query_vectors = vectors.join(F.broadcast(sample_ids), "doc_id", "semi").toArrow()
    query_entries = _flatten_lists(query_vectors)
    query_ids = query_vectors["doc_id"].to_numpy()
    word_order = np.argsort(query_entries.ids, kind="stable")
    words, lengths = np.unique(query_entries.ids, return_counts=True)
    query_rows = query_entries.owners[word_order]
    query_weights = query_entries.weights[word_order]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_queries = len(query_ids)
        top_scores = np.zeros((k, num_queries))
        top_ids = np.zeros((k, num_queries), np.int64)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                1 + _CELL_WEIGHTS // (num_queries + 1)
            ):
                ids, scores = chunk["doc_id"].to_numpy(), np.zeros(
                    (len(chunk), num_queries)
                )
                for rows, positions, weights in _join_by_word(
                    _flatten_lists(pa.table(chunk)), words, lengths
                ):
                    flat_idx = rows * num_queries + query_rows[positions]
                    np.add.at(
                        scores.reshape(-1), flat_idx, weights * query_weights[positions]
                    )
                scores[ids[:, None] == query_ids] = 0
                scores = np.vstack([top_scores, scores])
                other_ids = np.vstack(
                    [top_ids, np.broadcast_to(ids[:, None], (len(ids), num_queries))]
                )
                top_idx = np.argpartition(-scores, k - 1, axis=0)[:k]
                top_scores, top_ids = (
                    np.take_along_axis(arr, top_idx, 0) for arr in (scores, other_ids)
                )
        neighbors = _build_pairs_table(
            np.tile(query_ids, k), top_ids.ravel(), top_scores.ravel()
        )
        yield from neighbors.filter(top_scores.ravel() > 0).to_batches()

    return vectors.mapInArrow(score_partition, _PAIRS_SCHEMA)


class _FlattenedLists(NamedTuple):
    """A table's flattened list columns, with each item's source row index in `owners`."""

    owners: np.ndarray
    ids: np.ndarray
    weights: np.ndarray


def _flatten_lists(table: pa.Table) -> _FlattenedLists:
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["ids"]).to_numpy()
    )
    return _FlattenedLists(
        rows, *(pc.list_flatten(table[name]).to_numpy() for name in ("ids", "weights"))
    )


def _find_indices(ids: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence in `value_set`, or -1 if it is absent."""
    return (
        pc.index_in(ids, pa.array(value_set)).fill_null(-1).to_numpy().astype(np.int64)
    )


def _build_pairs_table(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), names=["doc_id", "other_id", "similarity"])


def _join_by_word(
    docs: _FlattenedLists, words: np.ndarray, lengths: np.ndarray
) -> Iterator[_FlattenedLists]:
    """Join documents to posting lists on word id, yielding chunks of whole documents.

    The posting lists for `words` are concatenated and have the given `lengths`. Each match holds
    the document's row index, the position in the concatenated lists and the word's weight in the
    document.
    """
    word_idx = _find_indices(docs.ids, words)
    rows = docs.owners[word_idx >= 0]
    weights = docs.weights[word_idx >= 0]
    word_idx = word_idx[word_idx >= 0]
    counts = lengths[word_idx]
    list_starts = (lengths.cumsum() - lengths)[word_idx]
    offsets = counts.cumsum() - counts
    doc_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    _, first_docs = np.unique(offsets[doc_starts] // _STEP_PRODUCTS, return_index=True)
    for start, end in pairwise([*doc_starts[first_docs], len(rows)]):
        chunk = slice(start, end)
        shifts = (list_starts[chunk] - offsets[chunk] + offsets[start]).repeat(
            counts[chunk]
        )
        positions = shifts + np.arange(len(shifts))
        yield _FlattenedLists(
            rows[chunk].repeat(counts[chunk]),
            positions,
            weights[chunk].repeat(counts[chunk]),
        )


def _select_top_candidates(
    probes: pa.Table, champions: pa.Table, count: int
) -> pa.Table:
    """Return each document's top `count` candidates by partial inner product over its probes."""
    doc_ids = probes["doc_id"].to_numpy()
    postings = _flatten_lists(champions)
    other_ids, other_idx = np.unique(postings.ids, return_inverse=True)
    results = [_build_pairs_table(doc_ids[:0], doc_ids[:0], np.zeros(0))]
    words = champions["word_id"].to_numpy()
    lengths = np.bincount(postings.owners)
    for rows, positions, weights in _join_by_word(
        _flatten_lists(probes), words, lengths
    ):
        pair_keys, pair_idx = np.unique(
            rows * len(other_ids) + other_idx[positions], return_inverse=True
        )
        scores = np.bincount(pair_idx, weights * postings.weights[positions])
        rows = pair_keys // len(other_ids)
        candidate_ids = other_ids[pair_keys % len(other_ids)]
        # The sort is stable, so ties go to the smaller id.
        order = np.lexsort((-scores, rows))
        order = order[(doc_ids[rows] != candidate_ids)[order]]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks < count]
        results.append(
            _build_pairs_table(
                doc_ids[rows[top_idx]], candidate_ids[top_idx], scores[top_idx]
            )
        )
    return pa.concat_tables(results)


def _pair_inner_products(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
    """Compute the inner product of each `visitors` vector with its `other_id` vector in `hosts`."""
    lookup = _flatten_lists(hosts)
    words, lookup_word_idx = np.unique(lookup.ids, return_inverse=True)
    lookup_keys = lookup.owners * len(words) + lookup_word_idx
    other_rows = _find_indices(
        visitors["other_id"].to_numpy(), hosts["doc_id"].to_numpy()
    )
    rows, ids, weights = _flatten_lists(visitors)
    word_idx = _find_indices(ids, words)
    positions = _find_indices(other_rows[rows] * len(words) + word_idx, lookup_keys)
    is_match = (word_idx >= 0) & (positions >= 0)
    scores = np.bincount(
        rows[is_match],
        weights[is_match] * lookup.weights[positions[is_match]],
        len(visitors),
    )
    return _build_pairs_table(
        visitors["doc_id"], visitors["other_id"], scores.astype(np.float64)
    )
