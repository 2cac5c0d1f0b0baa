"""Unsupervised document clustering with k-means in the latent semantic space."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.models.dense import unit_length
from lexitally.models.latent import fit_latent_space
from lexitally.models.weights import build_term_matrix
from lexitally.operators.joins import lookup_join
from lexitally.operators.keywords import distinctive_words
from lexitally.sources.scratch import materialize


def cluster_documents(
    stored_postings: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return (doc, cluster_no) for every document with at least one word, numbering from 1.

    Uses the full vocabulary with damped weights. Clustering only needs approximate latent
    dimensions, so the SVD tolerance is loose. If all documents have the same words, they form a
    single cluster.
    """
    matrix = build_term_matrix(stored_postings, damped=True)
    space = fit_latent_space(
        matrix, dimensions=num_clusters + 2, tolerance=0.1, with_words=False
    )
    if len(space.decomposition.values) == 0:
        return matrix.docs.select("doc", F.lit(1).alias("cluster_no"))
    features = array_to_vector(unit_length("coordinates")).alias("features")
    doc_features = materialize(space.documents().select("doc", features))
    model = KMeans(k=num_clusters, seed=seed, tol=0.01).fit(doc_features)
    return model.transform(doc_features).select(
        "doc", (F.col("prediction") + 1).alias("cluster_no")
    )


def cluster_keywords(
    stored_postings: DataFrame, assignments: DataFrame, k: int = 20
) -> DataFrame:
    """Return each cluster's top `k` keywords as (cluster_no, place, word, doc_freq, score)."""
    grouped = lookup_join(stored_postings, assignments, "doc").groupBy(
        "cluster_no", "word"
    )
    keywords = distinctive_words(
        grouped.agg(F.count("*").alias("occurrences")), "cluster_no", k
    )
    return keywords.withColumnRenamed("occurrences", "doc_freq")


def purity_report(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return cluster purity as one row (documents, purity).

    Purity is the fraction of labeled documents that belong to their cluster's majority topic.
    """
    contingency = assignments.join(labels, "doc").groupBy("cluster_no", "topic").count()
    cluster_stats = contingency.groupBy("cluster_no").agg(
        F.sum("count").alias("size"), F.max("count").alias("majority")
    )
    return cluster_stats.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("documents"),
        (F.sum("majority") / F.sum("size")).alias("purity"),
    )
