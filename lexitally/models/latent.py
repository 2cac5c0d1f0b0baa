"""Latent semantic indexing (LSI): low-dimensional embeddings of words and documents."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.models.dense import or_zeros
from lexitally.models.svd import Decomposition, truncated_svd
from lexitally.models.weights import TermMatrix, l2_norm
from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import checkpoint


class LatentSpace(NamedTuple):
    """A term matrix A and its truncated SVD, U S V'."""

    matrix: TermMatrix
    decomposition: Decomposition

    def singular_values(self) -> DataFrame:
        """Return (component, singular_value), largest first."""
        values = F.lit(self.decomposition.values.tolist()).cast("array<double>")
        exploded = self.matrix.docs.sparkSession.tvf.posexplode(values)
        return exploded.select(F.col("pos") + 1, "col").toDF(
            "component", "singular_value"
        )

    def documents(self) -> DataFrame:
        """Return the rows of U S as (doc, coordinates).

        Their inner products approximate the cosine similarities between documents.
        """
        values, left, _ = self.decomposition
        embeddings = left.select("row_id", _scale_vector(values)).toDF(
            "doc_id", "vector"
        )
        return self._named(self.matrix.docs, "doc", embeddings)

    def words(self) -> DataFrame:
        """Return the rows of V as (word, coordinates).

        A text's embedding is the weighted sum of its word embeddings.
        """
        values, left, right = self.decomposition
        if right is None:
            raise ValueError("this space was made without its words")
        # Singleton words were merged before the SVD, so derive their vectors from their document.
        singletons = self.matrix.entries.filter("doc_freq = 1").withColumnRenamed(
            "doc_id", "row_id"
        )
        singleton_vectors = lookup_join(singletons, left, "row_id", stored=True).select(
            "word_id", F.transform("vector", lambda x: x * F.col("weight"))
        )
        shared_vectors = right.toDF("word_id", "vector").join(
            singletons, "word_id", "anti"
        )
        embeddings = shared_vectors.union(singleton_vectors).withColumn(
            "vector", _scale_vector(1 / values)
        )
        return self._named(self.matrix.words, "word", embeddings)

    def _named(
        self, names: DataFrame, name_col: str, embeddings: DataFrame
    ) -> DataFrame:
        coordinates = or_zeros("vector", len(self.decomposition.values)).alias(
            "coordinates"
        )
        return names.join(embeddings, f"{name_col}_id", "left").select(
            name_col, coordinates
        )


def _scale_vector(factors: np.ndarray) -> Column:
    return F.zip_with(
        "vector", F.lit(factors.tolist()).cast("array<double>"), lambda x, y: x * y
    )


def fit_latent_space(
    matrix: TermMatrix,
    dimensions: int = 10,
    tolerance: float = 0.01,
    with_words: bool = True,
) -> LatentSpace:
    """Compute the top `dimensions` components of `matrix`, with singular values within `tolerance`.

    Most words are singletons, occurring in only one document. Merging each document's singletons
    into one column leaves U and S unchanged and makes every iteration much cheaper.
    """
    entries = matrix.entries
    shared_entries = entries.filter("doc_freq > 1").select(
        "doc_id", "word_id", "weight"
    )
    singletons = (
        entries.filter("doc_freq = 1")
        .groupBy("doc_id")
        .agg(F.min("word_id"), l2_norm())
    )
    merged = shared_entries.union(checkpoint(singletons)).toDF(
        "row_id", "col_id", "weight"
    )
    sides = ["left", "right"] if with_words else ["left"]
    return LatentSpace(
        matrix, truncated_svd(merged, dimensions, tolerance, sides=sides)
    )
