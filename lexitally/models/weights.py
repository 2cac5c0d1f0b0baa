"""Represent documents as sparse TF-IDF vectors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import lookup_join
from lexitally.operators.keywords import compute_idf
from lexitally.operators.tokenize import get_document_names
from lexitally.sources.scratch import (
    checkpoint,
    materialize,
    eager_shuffle_cleanup,
    scratch_workspace,
)

# Document frequency at which damping halves a word's count relative to a very common word.
_DOC_FREQ_HALF_SATURATION = 5


class TermMatrix(NamedTuple):
    """A TF-IDF matrix whose non-zero rows are L2-normalized. Ids are 64-bit hashes of names."""

    # (doc_id, word_id, doc_freq, weight) for every non-zero weight.
    entries: DataFrame
    # (doc, doc_id) for every document with at least one word.
    docs: DataFrame
    # (word, word_id) for every word.
    words: DataFrame


def build_term_matrix(stored_postings: DataFrame, damped: bool = False) -> TermMatrix:
    """Build an L2-normalized TF-IDF matrix with idf = ln(N / doc_freq).

    Repeated and rare words characterize individual documents rather than topics. If `damped` is
    True, term frequency is sublinear, 1 + ln(n), and words with low document frequency are
    downweighted.
    """
    spark = stored_postings.sparkSession
    tf = damped_occurrences() if damped else F.col("occurrences")
    word_id = F.xxhash64("word").alias("word_id")
    with eager_shuffle_cleanup(spark), scratch_workspace(spark) as store:
        docs = checkpoint(
            get_document_names(stored_postings).withColumn("doc_id", F.xxhash64("doc"))
        )
        idf = materialize(compute_idf(stored_postings, docs.count()))
        positive_idf = idf.filter(F.col("idf") > 0)
        tfidf = store(
            lookup_join(stored_postings, positive_idf, "word", stored=True).select(
                F.xxhash64("doc").alias("doc_id"),
                word_id,
                "doc_freq",
                (tf * F.col("idf")).alias("weight"),
            )
        )
        norms = tfidf.groupBy("doc_id").agg(l2_norm().alias("norm"))
        normalized_weight = F.col("weight") / F.col("norm")
        normalized = lookup_join(tfidf, norms, "doc_id").withColumn(
            "weight", normalized_weight
        )
        return TermMatrix(
            materialize(normalized.drop("norm")), docs, idf.select("word", word_id)
        )


def damped_occurrences() -> Column:
    """Return the damped term frequency from `occurrences` and `doc_freq`; always positive."""
    return (1 + F.ln("occurrences")) / (
        1 + F.pow(_DOC_FREQ_HALF_SATURATION / F.col("doc_freq"), 2)
    )


def l2_norm() -> Column:
    """Return an aggregate expression for the L2 norm of the `weight` column."""
    return F.sqrt(F.sum(F.col("weight") * F.col("weight")))
