"""Graph algorithms over adjacent words and over documents that share rare words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import lookup_join
from lexitally.operators.neighbors import neighbor_counts
from lexitally.operators.postings import held_words
from lexitally.operators.shards import ReadColumn, each, numbered, sharded
from lexitally.operators.tokenize import get_document_names
from lexitally.sources.scratch import checkpoint, materialize, scratch_workspace


class _EdgeShard(NamedTuple):
    """A shard of undirected edges, each stored once, with shard-local word IDs as endpoints."""

    one_end: np.ndarray
    other_end: np.ndarray
    weights: np.ndarray
    words: int


def word_centrality(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (word, score) for the words adjacent to a different word.

    Edges stay in their partitions, with those of a high-degree node spread over several tasks, so
    each iteration shuffles only the scores.
    """
    with scratch_workspace(lines.sparkSession) as store:
        edges = neighbor_counts(lines, 1, store).filter(
            F.col("word") < F.col("neighbor")
        )
        endpoints = [F.col(name).cast("binary") for name in ("word", "neighbor")]
        with sharded(
            edges.select(*endpoints, "together"), F.xxhash64(*endpoints), _pack_edges
        ) as shards:
            local_degrees = shards.packed.map(
                lambda links: _aggregate_messages(links, np.ones(links.words))
            )
            weighted_degrees = shards.keep(shards.gather(local_degrees))
            initial_score = 1 / max(weighted_degrees.values().map(len).sum(), 1)
            teleport_score = (1 - damping) * initial_score
            scores = shards.keep(
                weighted_degrees.map(lambda sums: np.full(len(sums), initial_score))
            )
            for _ in range(iterations):
                previous_scores = scores
                messages = shards.spread(
                    each(np.divide, previous_scores, weighted_degrees)
                )
                message_sums = shards.gather(
                    each(_aggregate_messages, shards.packed, messages)
                )
                scores = shards.keep(
                    message_sums.map(lambda sums: teleport_score + damping * sums)
                )
                shards.drop(previous_scores)
            word_scores = shards.by_key(scores, "word binary, scores array<double>")
            return materialize(
                word_scores.selectExpr("string(word) AS word", "scores[0] AS score")
            )


def _pack_edges(read: ReadColumn) -> tuple[pa.Array, _EdgeShard]:
    words, endpoint_ids = numbered(
        pa.chunked_array(read("word").chunks + read("neighbor").chunks)
    )
    weights = read("together").to_numpy()
    downcast_weights = weights.astype(np.min_scalar_type(weights.max()))
    return words, _EdgeShard(*np.split(endpoint_ids, 2), downcast_weights, len(words))


def _aggregate_messages(links: _EdgeShard, offers: np.ndarray) -> np.ndarray:
    """For each word, sum its neighbors' messages (`offers`), weighted by edge weight."""
    src, dst, weights, num_words = links
    forward_sums = np.bincount(dst, offers.take(src) * weights, num_words)
    return forward_sums + np.bincount(src, offers.take(dst) * weights, num_words)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edges`.

    A component's root is its smallest node. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which halve paths rather than traverse them, until every component is a
    star around its root.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has no other neighbor."""
    endpoints = F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
        "node", "is_high"
    )
    is_unconverged = (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_open")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("is_open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with its smallest neighbor, if it has a smaller one."""
    min_neighbors = materialize(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    )
    joined = lookup_join(edges, min_neighbors, "low", "left", stored=True)
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, min_neighbors, "high", stored=True)
    return joined.select(new_high, "least").toDF("high", "low").distinct()


def document_links(
    pairs: DataFrame, max_doc_freq: int = 5, min_shared: int = 2, min_percent: int = 10
) -> DataFrame:
    """Return edges (doc, other) between documents that share at least `min_shared` rare words.

    The shared words must make up at least `min_percent` percent of each document's rare words. A
    rare word occurs in two to `max_doc_freq` documents, which bounds the edges it can generate.
    """
    pairs = materialize(pairs)
    rare_words = (
        pairs.groupBy("word").count().filter(F.col("count").between(2, max_doc_freq))
    )
    rare_postings = materialize(
        lookup_join(pairs, rare_words.select("word"), "word", "semi")
        .groupBy("word")
        .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        .select("docs")
    ).select("docs", F.posexplode("docs").alias("pos", "doc"))
    rare_counts = checkpoint(rare_postings.groupBy("doc").count())
    following_docs = F.slice("docs", F.col("pos") + 2, max_doc_freq)
    edges = (
        rare_postings.select("doc", F.explode(following_docs).alias("other"))
        .groupBy("doc", "other")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    for endpoint in ("doc", "other"):
        joined = lookup_join(
            edges, rare_counts.toDF(endpoint, "rare_words"), endpoint, stored=True
        )
        meets_threshold = 100 * F.col("shared") >= min_percent * F.col("rare_words")
        edges = joined.filter(meets_threshold).drop("rare_words")
    return edges.select("doc", "other")


def linked_document_groups(corpus: DataFrame) -> DataFrame:
    """Return (doc, group_doc, group_size) for the connected components of `document_links`.

    A group is identified by its smallest document name; an unlinked document is a group of one.
    """
    components = connected_components(document_links(held_words(corpus))).toDF(
        "doc", "root"
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_doc")).count()
    doc_groups = (
        get_document_names(corpus)
        .join(components, "doc", "left")
        .select("doc", F.coalesce("root", "doc").alias("group_doc"))
    )
    group_size = (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    return lookup_join(doc_groups, non_root_counts, "group_doc", "left").select(
        "doc", "group_doc", group_size
    )
