"""Jobs that rank words by document frequency.

All variants produce the same ranking and differ in what they save for reuse: nothing, the inverted
index, or the full document frequency table.
"""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counts import document_frequency
from lexitally.operators.index import index_segments, posting_lengths
from lexitally.operators.postings import Layout, held_words
from lexitally.operators.ranking import (
    LISTING_ORDER,
    TOP_WORDS,
    ranking_order,
    sort_by_frequency,
    top_k,
    top_per_group,
    top_words,
    with_ranks,
)
from lexitally.session import get_shuffle_partitions
from lexitally.sources.filesystem import qualify_path, require_absent
from lexitally.sources.listings import read_tsv, write_tsv, write_tsv_per_group
from lexitally.sources.origins import write_provenance
from lexitally.sources.scratch import checkpoint
from lexitally.sources.stored import TableFormat, save_doc_freq, save_index
from lexitally.sources.text_files import read_corpus


def top_words_via_index(
    corpus: DataFrame,
    index_path: str,
    k: int = TOP_WORDS,
    layout: Layout = Layout.SCATTERED,
) -> DataFrame:
    """Save the inverted index of `corpus` and return the top `k` words from the saved index.

    The index has one segment per shuffle partition, so a long posting list is split across tasks.
    """
    num_segments = get_shuffle_partitions(corpus.sparkSession)
    index = save_index(
        index_segments(held_words(corpus, layout=layout), num_segments), index_path
    )
    return sort_by_frequency(top_k(posting_lengths(index), k))


def top_words_via_doc_freq(
    corpus: DataFrame,
    table_path: str,
    k: int = TOP_WORDS,
    layout: Layout = Layout.SCATTERED,
    format: TableFormat = "parquet",
) -> DataFrame:
    """Save the document frequencies of `corpus` and return the top `k` from the saved table."""
    doc_freq_df = save_doc_freq(
        document_frequency(corpus, layout=layout), table_path, format
    )
    return sort_by_frequency(top_k(doc_freq_df, k))


def top_words_direct_job(
    spark: SparkSession, input_path: str, output_path: str, k: int = TOP_WORDS
) -> None:
    """Write the top `k` words in the input files as TSV without saving intermediate results."""
    require_absent(spark, output_path)
    write_tsv(top_words(read_corpus(spark, input_path), k, Layout.FILES), output_path)


def top_words_via_index_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    index_path: str,
    k: int = TOP_WORDS,
) -> None:
    """Write the top `k` words in the input files as TSV and save the inverted index."""
    require_absent(spark, output_path, index_path)
    corpus = read_corpus(spark, input_path)
    write_tsv(top_words_via_index(corpus, index_path, k, Layout.FILES), output_path)


def top_words_via_doc_freq_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table_path: str,
    k: int = TOP_WORDS,
    format: TableFormat = "parquet",
) -> None:
    """Write the top `k` words in the input files as TSV and save all document frequencies."""
    require_absent(spark, output_path, table_path)
    corpus = read_corpus(spark, input_path)
    source = qualify_path(spark, input_path)
    top_words_df = top_words_via_doc_freq(corpus, table_path, k, Layout.FILES, format)
    write_provenance(spark, table_path, source=source)
    write_tsv(top_words_df, output_path)
    write_provenance(spark, output_path, source=source, k=k)


def rank_each_group(
    doc_freq_df: DataFrame, group_col: str, output_path: str, k: int = TOP_WORDS
) -> DataFrame:
    """Write each group's top `k` rows (`group_col`, word, doc_freq) to its own directory.

    Returns the written rows with their rank in `place`, where the most frequent word ranks first.
    """
    top_words_df = checkpoint(
        top_per_group(doc_freq_df, [group_col], ranking_order(), k)
    )
    write_tsv_per_group(top_words_df, output_path, group_col, "doc_freq", LISTING_ORDER)
    return top_words_df.select(group_col, "place", "word", "doc_freq")


def rank_vocabulary(doc_freq_df: DataFrame, output_path: str) -> DataFrame:
    """Write the full word ranking as TSV and return it as (word, doc_freq, place, line_no)."""
    spark = doc_freq_df.sparkSession
    write_tsv(sort_by_frequency(doc_freq_df), output_path)
    return with_ranks(read_tsv(spark, output_path, "doc_freq"))
