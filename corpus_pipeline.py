"""Five-stage pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels`
tables. All but the last preserve the columns of `docs`. See the operators in `lexitally.llm` for
how each stage handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import mixing, near_duplicates, quality, secret_scan
from lexitally.llm.bpe import encode_documents
from lexitally.llm.queries import multilingual_codec, training_labels
from lexitally.session import build_session
from lexitally.sources.scratch import materialize
from lexitally.sources.tables import read_table, save_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labeled documents and drop documents below its threshold."""
    features_df = quality.extract_document_features(docs)
    model = quality.train_quality_model(features_df, training_labels(spark, sf_dir))
    return quality.filter_quality_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80% of five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute `n_chars` for the affected rows."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    new_length = F.when(
        F.col("text").contains(secret_scan.REDACTION_MARKER), F.length("text")
    )
    return redacted_df.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies of a document keep its id.
    """
    return mixing.mix_sources(docs, mixing.temperature_weights(docs), annotate=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. The codec's `decode` recovers the text."""
    return encode_documents(docs, multilingual_codec(spark)).drop("text")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_redaction", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output.

    If `output_dir` is set, the outputs are saved there by stage name. Otherwise they are kept in
    the shared scratch directory until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            save_table(result, f"{output_dir}/{name}")
            if output_dir
            else materialize(result)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a new table for each stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
