"""Word count and document frequency aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numeric import max_by_with_tiebreak
from lexitally.functions.text import fold, words
from lexitally.operators.ordering import paginate
from lexitally.operators.postings import Layout, held_words
from lexitally.operators.tokenize import drop_null_docs, tokens


def word_count(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return (*within, word, occurrences) per word. Rows with a null `doc` are also counted."""
    return (
        tokens(lines, *within)
        .groupBy(*within, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def document_frequency(
    corpus: DataFrame, within: Sequence[str] = (), layout: Layout = Layout.SCATTERED
) -> DataFrame:
    """Return (*within, word, doc_freq) with the exact number of documents containing each word."""
    doc_words = held_words(corpus, within, layout)
    return doc_words.groupBy(*within, "word").agg(F.count("*").alias("doc_freq"))


def word_dispersion(postings: DataFrame) -> DataFrame:
    """Compute the share of each word's occurrences that comes from its top document.

    Returns (word, occurrences, doc_freq, top_doc, top_share).
    """
    return postings.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("doc_freq"),
        max_by_with_tiebreak("doc", "occurrences").alias("top_doc"),
        (F.max("occurrences") / F.sum("occurrences")).alias("top_share"),
    )


def normalized_word_count(corpus: DataFrame) -> DataFrame:
    """Count words, ignoring case and leading or trailing punctuation.

    Returns (folded, occurrences, doc_freq, forms, usual_form).
    """
    doc_words = held_words(corpus, terms=lambda text: F.transform(words(text), fold))
    doc_freqs = doc_words.groupBy(F.col("word").alias("folded")).agg(
        F.count("*").alias("doc_freq")
    )
    form_stats = (
        word_count(drop_null_docs(corpus))
        .select(
            fold("word").alias("folded"),
            "word",
            F.col("occurrences").alias("form_count"),
        )
        .groupBy("folded")
        .agg(
            F.sum("form_count").alias("occurrences"),
            F.count("*").alias("forms"),
            max_by_with_tiebreak("word", "form_count").alias("usual_form"),
        )
    )
    # Both sides have the same keys. Any other join type would push the filter down into
    # `form_stats`, which would then normalize every single occurrence.
    joined = form_stats.join(doc_freqs, "folded", "full").filter(F.col("folded") != "")
    return joined.select("folded", "occurrences", "doc_freq", "forms", "usual_form")


def frequency_buckets(frequencies: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Return (doc_freq, page_no, words) with the sorted words for each document frequency.

    Most of a vocabulary has frequency 1, so buckets are paginated to avoid one huge array.
    """
    return paginate(frequencies, "doc_freq", "word", page_size).withColumnRenamed(
        "items", "words"
    )
