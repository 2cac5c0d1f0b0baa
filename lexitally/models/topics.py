"""Topic modeling: per-topic word distributions and per-document topic mixtures.

Implements latent Dirichlet allocation (LDA), fitted by expectation maximization over all postings.
Word-topic counts are partitioned by word. Postings stay in shards of bounded size. In each
iteration, a shard receives the counts for its own words and returns partial updated counts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import lookup_join
from lexitally.operators.ranking import top_per_group
from lexitally.operators.shards import (
    Parts,
    ReadColumn,
    SparseRows,
    as_lists,
    each,
    sharded,
    sparse_rows,
)
from lexitally.sources.scratch import materialize

# Postings per vectorized operation, small enough to fit in the CPU cache.
_POSTINGS_PER_STEP = 1 << 12
_POSTINGS_PER_PIECE = 1 << 12
_DOC_TOPIC_PRIOR = 0.5
_DOC_TOPIC_ITERATIONS = 12


class TopicModel(NamedTuple):
    # (topic_no, place, word, weight): each topic's top words and their probabilities.
    topics: DataFrame
    # (doc, topic_no, share) for every document with at least one word; its shares sum to 1.
    mixes: DataFrame


class _Shard(NamedTuple):
    # Word counts for each document piece.
    pieces: SparseRows
    start_topics: np.ndarray


def learn_topics(
    stored_postings: DataFrame,
    topics: int = 8,
    words_per_topic: int = 25,
    smoothing: float = 30.0,
    iterations: int = 12,
    seed: int = 1,
) -> TopicModel:
    """Fit an LDA model to all words and documents, using sublinear term frequency, 1 + ln(n).

    Each word gets `smoothing` pseudocounts, distributed in proportion to topic size, so that a rare
    word does not lock its few documents into their random initialization. Very long documents are
    split into pieces, whose topic counts are summed to get the document's mixture.
    """
    entries = _assign_pieces(stored_postings)
    initial_topic = F.pmod(F.xxhash64("piece", F.lit(seed)), F.lit(topics))
    # The count and initial topic are both small, so pack them into one integer to save space.
    encoded = entries.select(
        "piece",
        "word_id",
        (F.col("occurrences") * topics + initial_topic).alias("code"),
    )

    with sharded(encoded, F.col("piece"), partial(_pack_shard, topics)) as shards:

        def run_e_step(count_fn: Callable, counts: Parts) -> Parts:
            topic_sizes = (
                counts.values()
                .map(lambda part: part.sum(axis=1))
                .fold(np.zeros(topics), np.add)
            )
            topic_shares = (topic_sizes + _DOC_TOPIC_PRIOR) / (
                topic_sizes + _DOC_TOPIC_PRIOR
            ).sum()
            shard_counts = shards.spread(counts, np.float32)
            return each(
                partial(count_fn, topic_shares, smoothing), shards.packed, shard_counts
            )

        counts = shards.keep(
            shards.gather(shards.packed.map(partial(_initial_counts, topics)))
        )
        for _ in range(iterations if not stored_postings.isEmpty() else 0):
            previous_counts = counts
            counts = shards.keep(
                shards.gather(run_e_step(_word_counts, previous_counts), np.float32)
            )
            shards.drop(previous_counts)
        model = materialize(
            shards.by_key(counts, "word_id bigint, counts array<double>")
        )
        piece_counts = run_e_step(_piece_counts, counts)
        pieces = materialize(
            shards.frame(piece_counts, "piece bigint, counts array<double>")
        )

    pieces = pieces.join(entries.select("piece", "doc").distinct(), "piece")
    mixtures = _topic_shares(pieces.groupBy("doc").agg(_sum_topic_counts(topics)))
    words = (
        stored_postings.select("word")
        .distinct()
        .withColumn("word_id", F.xxhash64("word"))
    )
    return TopicModel(_top_topic_words(words, model, topics, words_per_topic), mixtures)


def _assign_pieces(postings: DataFrame) -> DataFrame:
    """Assign each posting to a document piece, returning (piece, doc, word_id, occurrences)."""
    sizes = postings.groupBy("doc").agg(
        F.ceil(F.count("*") / _POSTINGS_PER_PIECE).alias("pieces")
    )
    word_id = F.xxhash64("word")
    piece_id = F.xxhash64("doc", F.pmod(word_id, F.coalesce("pieces", F.lit(1))))
    return (
        lookup_join(postings, sizes.filter("pieces > 1"), "doc", "left")
        .select(piece_id, "doc", word_id, "occurrences")
        .toDF("piece", "doc", "word_id", "occurrences")
    )


def _sum_topic_counts(topics: int) -> Column:
    return F.array(*(F.sum(F.col("counts")[topic]) for topic in range(topics))).alias(
        "counts"
    )


def _pack_shard(topics: int, read: ReadColumn) -> tuple[pa.Array, _Shard]:
    words, encoded = sparse_rows(read, "piece", "word_id", "code")
    occurrences = encoded.values // topics
    pieces = encoded._replace(
        values=occurrences.astype(np.min_scalar_type(occurrences.max()))
    )
    return words, _Shard(pieces, encoded.values[encoded.lengths.cumsum() - 1] % topics)


def _sublinear_tf(occurrences: np.ndarray) -> np.ndarray:
    return 1 + np.log(occurrences, dtype=np.float64)


def _initial_counts(topics: int, shard: _Shard) -> np.ndarray:
    """Compute topic-word counts with each piece assigned entirely to its random initial topic."""
    pieces = shard.pieces
    counts = np.zeros((topics, shard.pieces.width))
    flat_idx = (
        np.repeat(shard.start_topics * pieces.width, pieces.lengths) + pieces.columns
    )
    np.add.at(counts.reshape(-1), flat_idx, _sublinear_tf(pieces.values))
    return counts


def _infer_assignments(
    topic_shares: np.ndarray, smoothing: float, pieces: SparseRows, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Infer topics in batches of pieces, yielding words and topic counts per posting and piece."""
    # Lift: a word's probability within a topic relative to its probability in the whole corpus.
    lifts = np.ascontiguousarray(counts.T) / topic_shares
    lifts += smoothing
    lifts /= counts.sum(axis=0, dtype=np.float64)[:, None] + smoothing
    offsets = np.concatenate([[0], pieces.lengths.cumsum()])
    _, batch_starts = np.unique(offsets[:-1] // _POSTINGS_PER_STEP, return_index=True)
    for start, end in pairwise([*batch_starts, len(pieces.ids)]):
        batch = slice(offsets[start], offsets[end])
        piece_starts = offsets[start:end] - offsets[start]
        lengths = pieces.lengths[start:end]
        words = pieces.columns[batch]
        tf = _sublinear_tf(pieces.values[batch])
        lift = lifts.take(words, axis=0).T.copy()
        mixtures = np.ones((len(counts), len(piece_starts)))
        for _ in range(_DOC_TOPIC_ITERATIONS):
            assignments = np.repeat(mixtures, lengths, axis=1)
            assignments *= lift
            assignments *= tf / assignments.sum(axis=0)
            piece_counts = np.add.reduceat(assignments, piece_starts, axis=1)
            mixtures = _DOC_TOPIC_PRIOR + piece_counts
        yield words, assignments, piece_counts


def _word_counts(
    topic_shares: np.ndarray, smoothing: float, shard: _Shard, counts: np.ndarray
) -> np.ndarray:
    new_counts = np.zeros(counts.shape)
    for words, assignments, _ in _infer_assignments(
        topic_shares, smoothing, shard.pieces, counts
    ):
        for topic_counts, increments in zip(new_counts, assignments):
            np.add.at(topic_counts, words, increments)
    return new_counts


def _piece_counts(
    topic_shares: np.ndarray, smoothing: float, shard: _Shard, counts: np.ndarray
) -> list:
    batches = _infer_assignments(topic_shares, smoothing, shard.pieces, counts)
    return [
        shard.pieces.ids,
        as_lists(np.hstack([piece_counts for *_, piece_counts in batches]).T),
    ]


def _topic_shares(doc_counts: DataFrame) -> DataFrame:
    total = F.aggregate("counts", F.lit(0.0), lambda acc, count: acc + count).alias(
        "total"
    )
    exploded = doc_counts.select("doc", total, F.posexplode("counts"))
    return exploded.selectExpr("doc", "pos + 1 AS topic_no", "col / total AS share")


def _top_topic_words(
    words: DataFrame, model: DataFrame, topics: int, k: int
) -> DataFrame:
    weight = F.try_divide(
        "col", F.get(model.select(_sum_topic_counts(topics)).scalar(), "pos")
    )
    weights = (
        words.join(model, "word_id")
        .select("word", F.posexplode("counts"))
        .select((F.col("pos") + 1).alias("topic_no"), "word", weight.alias("weight"))
    )
    top_words = top_per_group(weights, ["topic_no"], [F.desc("weight"), "word"], k)
    return top_words.select("topic_no", "place", "word", "weight")
