"""Complement naive Bayes topic classifier (Rennie et al., 2003), stored as plain tables.

Estimating each topic from the words of all *other* topics is robust to class imbalance. The model
has one row per training word, so the vocabulary never needs pruning to fit on one machine.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import materialize
from lexitally.sources.tables import save_table

MAX_TOPICS = 1000


def train_classifier(
    stored_postings: DataFrame,
    labels: DataFrame,
    model_path: str,
    smoothing: float = 5.0,
    max_doc_length: int = 500,
) -> None:
    """Train on the documents in `labels` (doc, topic) and save the model to `model_path`.

    A word's weight for a topic is the log ratio of its overall frequency to its frequency in the
    other topics. Both are smoothed with `smoothing` pseudocounts at the overall frequency, which
    limits the influence of rare words. Word counts in documents longer than `max_doc_length` are
    scaled down to that total, so no single document dominates its topic.
    """
    topic_sizes = labels.groupBy("topic").agg(F.count("*").alias("documents"))
    topics = _topics_by_size(save_table(topic_sizes, f"{model_path}/topics"))
    doc_lengths = stored_postings.groupBy("doc").agg(
        F.sum("occurrences").alias("length")
    )
    scaled_tf = F.col("occurrences") * F.least(
        F.lit(1.0), max_doc_length / F.col("length")
    )
    complement_counts = _double_array(
        F.sum(F.when(F.col("topic") != t, scaled_tf).otherwise(0.0)) for t in topics
    )
    counts = materialize(
        lookup_join(stored_postings, labels.join(doc_lengths, "doc"), "doc")
        .groupBy("word")
        .agg(F.sum(scaled_tf).alias("votes"), complement_counts.alias("elsewhere"))
    )
    complement_shares = _double_array(
        F.sum(F.col("elsewhere")[i]) / F.sum("votes") for i in range(len(topics))
    )

    def compute_weight(complement_count: Column, complement_share: Column) -> Column:
        rescaled_count = F.coalesce(
            F.try_divide(complement_count, complement_share), F.lit(0.0)
        )
        return F.ln((F.col("votes") + smoothing) / (rescaled_count + smoothing))

    weights = counts.withColumn(
        "shares", counts.agg(complement_shares).scalar()
    ).select("word", F.zip_with("elsewhere", "shares", compute_weight).alias("weights"))
    save_table(weights, f"{model_path}/weights")


def predict_topics(
    stored_postings: DataFrame, docs: DataFrame, model_path: str
) -> DataFrame:
    """Add `predicted_topic` to `docs`. Documents with no known words get the majority class."""
    spark = docs.sparkSession
    topics = _topics_by_size(spark.read.parquet(f"{model_path}/topics"))
    scores = _double_array(
        F.sum(F.col("occurrences") * F.col("weights")[i]) for i in range(len(topics))
    )
    predictions = (
        lookup_join(
            stored_postings,
            spark.read.parquet(f"{model_path}/weights"),
            "word",
            stored=True,
        )
        .groupBy("doc")
        .agg(scores.alias("scores"))
        .select(
            "doc",
            (F.array_position("scores", F.array_max("scores")) - 1).alias("choice"),
        )
    )
    topic = F.get(
        F.lit(topics).cast("array<string>"), F.coalesce("choice", F.lit(0)).cast("int")
    )
    return docs.join(predictions, "doc", "left").select(
        *docs.columns, topic.alias("predicted_topic")
    )


def accuracy_report(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row (documents, accuracy) for the predicted documents in `labels` (doc, topic)."""
    is_correct = (F.col("predicted_topic") == F.col("topic")).cast("double")
    return predictions.join(labels, "doc").agg(
        F.count("*").alias("documents"), F.avg(is_correct).alias("accuracy")
    )


def _double_array(values: Iterable[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _topics_by_size(sizes: DataFrame) -> list[str]:
    topics = [
        row.topic
        for row in sizes.orderBy(F.desc("documents"), "topic").head(MAX_TOPICS + 1)
    ]
    if len(topics) > MAX_TOPICS:
        raise ValueError(f"the labels name more than {MAX_TOPICS} topics")
    return topics
