"""Word rankings. Top-k results are truncated to k rows, even if there are ties at the cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.counts import document_frequency
from lexitally.operators.joins import lookup_join
from lexitally.operators.postings import Layout
from lexitally.operators.tokenize import get_document_names

TOP_WORDS = 100

# Listings are sorted in ascending order, so the most frequent word is on the last line.
LISTING_ORDER = ("doc_freq", "word")


def ranking_order(measure: str = "doc_freq") -> list[Column]:
    """Return the ranking sort keys: `measure` descending, then word ascending."""
    return [F.desc(measure), F.asc("word")]


def top_k(
    frequencies: DataFrame, k: int = TOP_WORDS, measure: str = "doc_freq"
) -> DataFrame:
    """Return the top `k` words. Each task emits only its local top `k`, avoiding a global sort."""
    return frequencies.orderBy(*ranking_order(measure)).limit(k)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle (for `k` up to `windowGroupLimitThreshold`),
    so each task shuffles at most `k` rows per group, regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def sort_by_frequency(frequencies: DataFrame) -> DataFrame:
    """Sort rows by ascending document frequency, then by word."""
    return frequencies.orderBy(*LISTING_ORDER)


def sort_by_word(counts: DataFrame) -> DataFrame:
    """Sort rows by word in UTF-8 byte order."""
    return counts.orderBy("word")


def numbered_listing(top_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (*group_cols, line_no, word, doc_freq), numbered in listing order per group."""
    line_no = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*LISTING_ORDER)
    )
    return top_df.select(
        *group_cols, line_no.cast("long").alias("line_no"), "word", "doc_freq"
    )


def _top_k_with_rank(
    word_stats: DataFrame, k: int, measure: str, rank_col: str
) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(*ranking_order(measure)))
    return top_k(word_stats, k, measure).withColumn(rank_col, rank)


def top_words(
    corpus: DataFrame, k: int = TOP_WORDS, layout: Layout = Layout.SCATTERED
) -> DataFrame:
    """Return (word, doc_freq) for the top `k` words by document frequency, in ascending order."""
    return sort_by_frequency(top_k(document_frequency(corpus, layout=layout), k))


def top_content_words(
    corpus: DataFrame, stop_words: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Return (place, word, doc_freq, doc_share) for the top `k` words, excluding stop words."""
    content_words = lookup_join(document_frequency(corpus), stop_words, "word", "anti")
    num_docs = get_document_names(corpus).select(F.count("*")).scalar()
    return _top_k_with_rank(content_words, k, "doc_freq", "place").select(
        "place", "word", "doc_freq", (F.col("doc_freq") / num_docs).alias("doc_share")
    )


def compare_rankings(postings: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Compare the top `k` words by occurrences with the top `k` by document frequency.

    Returns (word, occurrences, doc_freq, count_place, doc_place). Ranks beyond `k` are null, so a
    word that occurs often but in only a few documents has a null `doc_place`.
    """
    word_stats = postings.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("doc_freq")
    )
    by_count = _top_k_with_rank(word_stats, k, "occurrences", "count_place")
    by_doc_freq = _top_k_with_rank(word_stats, k, "doc_freq", "doc_place")
    return by_count.join(by_doc_freq, word_stats.columns, "full")


def with_ranks(listing: DataFrame) -> DataFrame:
    """Add the rank `place` (1 = most frequent) to a listing (line_no, word, doc_freq) of any size.

    A listing is sorted by ascending frequency with ties already in rank order, so ranks can be
    derived from each frequency's first and last line numbers without another sort.
    """
    line_ranges = listing.groupBy("doc_freq").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    )
    num_more_frequent = line_ranges.select(F.max("last_line")).scalar() - F.col(
        "last_line"
    )
    offsets = line_ranges.select(
        "doc_freq", (num_more_frequent - F.col("first_line") + 1).alias("shift")
    )
    rank = (F.col("line_no") + F.col("shift")).alias("place")
    return lookup_join(listing, offsets, "doc_freq").select(
        "word", "doc_freq", rank, "line_no"
    )
