"""Word statistics over large text collections, on Apache Spark.

This module exports the main public API. See the subpackages for everything else.
"""

from lexitally.jobs.top_words import top_words_via_doc_freq, top_words_via_index
from lexitally.jobs.word_count import word_count_job
from lexitally.operators.counts import document_frequency, frequency_buckets, word_count
from lexitally.operators.index import inverted_index, posting_lengths
from lexitally.operators.postings import Layout, held_words, postings
from lexitally.operators.ranking import (
    sort_by_frequency,
    sort_by_word,
    top_k,
    top_words,
)
from lexitally.operators.tokenize import as_corpus, tokens, word_doc_pairs
from lexitally.sources.listings import read_tsv, write_tsv
from lexitally.sources.stored import (
    load_doc_freq,
    load_index,
    save_doc_freq,
    save_index,
)
from lexitally.sources.text_files import read_corpus, read_lines

__all__ = [
    "Layout",
    "as_corpus",
    "document_frequency",
    "frequency_buckets",
    "held_words",
    "inverted_index",
    "load_doc_freq",
    "load_index",
    "posting_lengths",
    "postings",
    "read_corpus",
    "read_lines",
    "read_tsv",
    "save_doc_freq",
    "save_index",
    "sort_by_frequency",
    "sort_by_word",
    "tokens",
    "top_k",
    "top_words",
    "top_words_via_doc_freq",
    "top_words_via_index",
    "word_count",
    "word_count_job",
    "word_doc_pairs",
    "write_tsv",
]
