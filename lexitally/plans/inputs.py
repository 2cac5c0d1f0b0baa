"""Readers that load query input tables with the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.tokenize import as_corpus, get_word_list_entries
from lexitally.sources.tables import read_table


def corpus_lines(
    spark: SparkSession, tables_dir: str, spread: bool = False
) -> DataFrame:
    """Read `corpus_lines`, one row per line of a text file. See `read_table` for `spread`."""
    return read_table(spark, tables_dir, "corpus_lines", spread)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read `documents`, one row per document, with `doc_id` copied to `doc`."""
    return as_corpus(
        read_table(spark, tables_dir, "documents", spread=True), doc="doc_id"
    )


def read_word_list(
    spark: SparkSession, tables_dir: str, list_name: str | None
) -> DataFrame:
    """Read the words in the "stop" or "watch" list, or in all lists if `list_name` is None."""
    return get_word_list_entries(read_table(spark, tables_dir, "word_lists"), list_name)
