"""Approximate queries. Those with a `path` write sketches there and estimate from them alone."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import sketches
from lexitally.plans.inputs import corpus_lines, documents, read_word_list
from lexitally.sources.scratch import new_scratch_path
from lexitally.sources.tables import save_table


def approx_document_frequency(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate each word's document frequency in `corpus_lines` by merging per-folder sketches."""
    sketch_df = sketches.build_document_sketches(
        corpus_lines(spark, tables_dir, spread=True)
    )
    saved_df = save_table(
        sketch_df, path or new_scratch_path(spark, "document-sketches")
    )
    return sketches.estimate_document_frequency(saved_df)


def approx_vocabulary_size(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate distinct word counts in `corpus_lines` by folder, by week, by both and overall."""
    sketch_df = sketches.build_vocabulary_sketches(
        corpus_lines(spark, tables_dir, spread=True)
    )
    saved_df = save_table(
        sketch_df, path or new_scratch_path(spark, "vocabulary-sketches")
    )
    return sketches.estimate_vocabulary(saved_df)


def approx_word_lookup(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate the count of each word in `word_lists` from a count-min sketch of `corpus_lines`."""
    sketch_df = sketches.build_count_min_sketch(
        corpus_lines(spark, tables_dir, spread=True)
    )
    saved_df = save_table(sketch_df, path or new_scratch_path(spark, "count-min"))
    return sketches.estimate_occurrences(
        saved_df, read_word_list(spark, tables_dir, None)
    )


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the top 100 words in `documents` by document frequency without counting every word."""
    return sketches.approx_top_words(documents(spark, tables_dir))


def approx_document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of document length per folder of `corpus_lines`."""
    return sketches.document_length_quantiles(corpus_lines(spark, tables_dir))
