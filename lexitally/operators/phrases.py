"""Find maximal frequent phrases in a number of iterations logarithmic in the phrase length.

Each line is treated as a sequence of overlapping bigrams, so the shortest phrase has length 1.
Intermediate rows are *spans* (line_id, doc, start, length, phrase_id), one per occurrence of a
frequent phrase. A phrase is keyed by its length and id, and ids are assigned per distinct pair of
head and tail ids, so the row size is constant regardless of the phrase length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import words
from lexitally.operators.joins import lookup_join
from lexitally.operators.ordering import rows_before
from lexitally.operators.tokenize import (
    drop_null_docs,
    count_tokens,
    tokenize_with_context,
)
from lexitally.sources.scratch import checkpoint, materialize

_POSITION_KEY = ["line_id", "start"]
_PHRASE_KEY = ["length", "phrase_id"]
# Hash buckets are sized to average about min_docs / _BUCKET_SLACK bigram occurrences each.
_BUCKET_SLACK = 4


def frequent_phrases(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return (phrase, phrase_size, doc_freq) for maximal phrases in at least `min_docs` documents.

    A phrase is two or more consecutive words in one line, and is maximal if no longer frequent
    phrase contains it. The length is doubled until no frequent phrases remain. Each span is then
    extended by successively shorter ones, which is a binary search for the longest frequent phrase
    starting at that position.
    """
    lines = materialize(
        drop_null_docs(lines).select("line_id", "doc", "text").distinct()
    )
    span_levels = [
        _filter_frequent(_candidate_bigrams(lines, min_docs), ["pair"], min_docs)
    ]
    while not (
        doubled := _extend_phrases(span_levels[-1], span_levels[-1], min_docs)
    ).isEmpty():
        span_levels.append(doubled)

    longest = span_levels.pop()
    for spans in reversed(span_levels):
        longest = materialize(
            _coalesce_spans(
                _coalesce_spans(_extend_phrases(longest, spans, min_docs), longest),
                spans,
            )
        )
    return _drop_subphrases(_extract_phrase_text(_maximal_spans(longest), lines))


def _candidate_bigrams(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return (line_id, doc, start, length, pair) for each occurrence of a possibly frequent bigram.

    Occurrences are first counted by hash bucket, which benefits from map-side aggregation. A
    bucket's count is an upper bound on the document frequency of its bigrams, so no frequent
    bigram is dropped and most rare ones are never shuffled.
    """
    num_buckets = 1 + _BUCKET_SLACK * count_tokens(lines) // max(min_docs, 1)
    bigram = F.concat("word", F.lit(" "), F.get("line_words", F.col("pos") + 1)).alias(
        "pair"
    )
    bigrams = (
        tokenize_with_context(lines, "line_id", "doc")
        .filter(F.col("pos") + 1 < F.size("line_words"))
        .select(
            "line_id",
            "doc",
            F.col("pos").alias("start"),
            F.lit(1).alias("length"),
            bigram,
        )
        .withColumn("bucket", F.pmod(F.xxhash64("pair"), F.lit(num_buckets)))
    )
    frequent_buckets = (
        bigrams.groupBy("bucket")
        .count()
        .filter(F.col("count") >= min_docs)
        .select("bucket")
    )
    return lookup_join(bigrams, frequent_buckets, "bucket", "semi").drop("bucket")


def _filter_frequent(
    candidates: DataFrame, key_cols: list[str], min_docs: int
) -> DataFrame:
    """Return the spans of candidates, keyed by `key_cols`, in at least `min_docs` documents."""
    candidate_key = ["length", *key_cols]
    frequent = (
        candidates.groupBy(*candidate_key)
        .agg(F.count_distinct("doc").alias("doc_freq"))
        .filter(F.col("doc_freq") >= min_docs)
        .select(*candidate_key, F.monotonically_increasing_id().alias("phrase_id"))
    )
    return materialize(
        lookup_join(candidates, frequent, candidate_key).select(
            *_POSITION_KEY, "doc", *_PHRASE_KEY
        )
    )


def _extend_phrases(heads: DataFrame, tails: DataFrame, min_docs: int) -> DataFrame:
    """Join each head to the tail that directly follows it and return the frequent spans."""
    head = heads.alias("head")
    tail = tails.alias("tail")
    is_adjacent = (F.col("tail.line_id") == F.col("head.line_id")) & (
        F.col("tail.start") == F.col("head.start") + F.col("head.length")
    )
    joined = head.join(tail, is_adjacent).select(
        "head.line_id",
        "head.doc",
        "head.start",
        (F.col("head.length") + F.col("tail.length")).alias("length"),
        F.col("head.phrase_id").alias("head_id"),
        F.col("tail.phrase_id").alias("tail_id"),
    )
    return _filter_frequent(checkpoint(joined), ["head_id", "tail_id"], min_docs)


def _coalesce_spans(spans: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return `spans`, filling in missing positions from `fallback`."""
    return spans.unionByName(fallback.join(spans, _POSITION_KEY, "anti"))


def _maximal_spans(longest: DataFrame) -> DataFrame:
    """Return one (length, doc_freq, line_id, start) per phrase never enclosed by another span."""
    end = F.col("start") + F.col("length")
    preceding_window = rows_before(["line_id"], "start")
    return (
        longest.withColumn("enclosed", F.max(end).over(preceding_window) >= end)
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.count_distinct("doc").alias("doc_freq"),
            F.count_if("enclosed").alias("times_enclosed"),
            F.min(F.struct(*_POSITION_KEY)).alias("example"),
        )
        .filter(F.col("times_enclosed") == 0)
        .select("length", "doc_freq", "example.*")
    )


def _extract_phrase_text(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    size = F.col("length") + 1
    phrase = F.array_join(F.slice(words("text"), F.col("start") + 1, size), " ")
    return lines.join(phrases, "line_id").select(
        phrase.alias("phrase"), size.alias("phrase_size"), "doc_freq"
    )


def _drop_subphrases(phrases: DataFrame) -> DataFrame:
    """Drop phrases that are maximal in some lines but contained in a longer phrase in others."""
    phrases = checkpoint(phrases)
    prefixes = phrases.select(
        F.substring_index("phrase", " ", 2).alias("opening"),
        F.col("phrase_size").alias("wanted"),
    ).distinct()

    def extract_ngram(length: Column | int) -> Column:
        return F.array_join(F.slice("line_words", F.col("pos") + 1, length), " ")

    phrase_tokens = tokenize_with_context(
        phrases.withColumnRenamed("phrase", "text"), "phrase_size"
    )
    subphrases = (
        lookup_join(
            phrase_tokens.withColumn("opening", extract_ngram(2)), prefixes, "opening"
        )
        .filter(F.col("wanted") < F.col("phrase_size"))
        .filter(F.col("pos") + F.col("wanted") <= F.col("phrase_size"))
        .select(extract_ngram(F.col("wanted")).alias("phrase"))
    )
    return phrases.join(subphrases.distinct(), "phrase", "anti")
