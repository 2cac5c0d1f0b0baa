"""Approximate statistics from compact sketches that can be stored and merged without the text."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import distinct_words, words
from lexitally.operators.counts import document_frequency
from lexitally.operators.postings import Layout
from lexitally.operators.profiles import grouping_level
from lexitally.operators.ranking import TOP_WORDS, top_k
from lexitally.operators.tokenize import drop_null_docs, tokens
from lexitally.operators.trends import with_date_columns
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import checkpoint

# For T tokens, count-min overestimates by over T/10000 with probability below (10000/width)^depth.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 1 << 17

# The error of a frequent-items sketch is at most this factor times (items processed / slots).
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def _union_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def build_document_sketches(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Return (folder, word, sketch) with a HyperLogLog sketch of the documents containing the word.

    At the default precision a sketch takes at most about 4 KB and has a standard error of 1.6%.
    """
    sketch = F.hll_sketch_agg("doc_hash", precision).alias("sketch")
    hashed = drop_null_docs(lines).withColumn("doc_hash", F.xxhash64("doc"))
    return tokens(hashed, "folder", "doc_hash").groupBy("folder", "word").agg(sketch)


def estimate_document_frequency(sketches: DataFrame) -> DataFrame:
    """Return (word, doc_freq_estimate), counting documents that span several folders once."""
    return sketches.groupBy("word").agg(_union_estimate().alias("doc_freq_estimate"))


def build_vocabulary_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return (folder, week_start, sketch) with a HyperLogLog sketch of the words.

    At the default precision the standard error is 0.8%.
    """
    sketch = F.hll_sketch_agg("word", precision).alias("sketch")
    group_cols = ["folder", "week_start"]
    return (
        tokens(with_date_columns(lines), *group_cols).groupBy(*group_cols).agg(sketch)
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Return (grain, folder, week_start, vocabulary_estimate) as a cube over folder and week."""
    estimates = sketches.cube("folder", "week_start").agg(
        grouping_level("folder", "week"), _union_estimate().alias("vocabulary_estimate")
    )
    return estimates.select("grain", "folder", "week_start", "vocabulary_estimate")


def _count_min_cells(word_hash: Column) -> Column:
    """Explode a word hash into its cell index in each row of the count-min sketch."""
    cells = (
        row * COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(word_hash, F.lit(row)), F.lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.explode(F.array(*cells)).alias("cell")


def build_count_min_sketch(lines: DataFrame) -> DataFrame:
    """Build a fixed-size count-min sketch as (cell, total). Merge sketches by summing per cell."""
    cells = tokens(lines).select(_count_min_cells(F.xxhash64("word")))
    return cells.groupBy("cell").agg(F.count("*").alias("total"))


def estimate_occurrences(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return (word, occurrences_estimate) for each query word. Counts are never underestimated."""
    counters = query_words.select("word", _count_min_cells(F.xxhash64("word"))).join(
        sketch, "cell", "left"
    )
    estimate = F.min(F.coalesce("total", F.lit(0)))
    return counters.groupBy("word").agg(estimate.alias("occurrences_estimate"))


def document_length_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of words per document, with a relative rank error of 1/`accuracy`.

    Returns (folder, doc_count, p50, p90, p99).
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    doc_lengths = (
        drop_null_docs(lines)
        .groupBy("folder", "doc")
        .agg(F.sum(F.size(words("text"))).alias("length"))
    )
    summary = doc_lengths.groupBy("folder").agg(
        F.count("*").alias("doc_count"),
        F.percentile_approx("length", list(probabilities.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return summary.select("folder", "doc_count", *quantiles)


def approx_top_words(
    documents: DataFrame, k: int = TOP_WORDS, slots: int = 1 << 17
) -> DataFrame:
    """Return (word, doc_freq_estimate) for the top `k` words, accurate to within 5%.

    The corpus must have one row per document. Each task builds a frequent-items sketch of size
    `slots` (a power of two), and only the sketches are shuffled and merged. The error is bounded by
    a fraction of all words processed, so the relative error does not grow with the corpus. Falls
    back to exact counts if the distribution is so uniform that the bound exceeds 5% of the cutoff.
    """
    doc_words = drop_null_docs(documents).select(
        F.explode(distinct_words("text")).alias("word")
    )
    counters = slots * 3 // 4
    num_merge_groups = math.isqrt(get_shuffle_partitions(documents.sparkSession))
    partial_sketches = (
        doc_words.withColumn("merger", F.spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {counters}) AS summary"),
            F.count("*").alias("read"),
        )
    )
    # Fetch more than k words so that ties are broken by `top_k` rather than by the sketch.
    estimate_args = (
        f"approx_top_k_combine(summary, {counters}), {min(10 * k, counters)}"
    )
    # Group by a constant key: without a grouping key, the merge fails on empty partitions.
    merged = partial_sketches.groupBy(F.col("merger") >= 0).agg(
        F.expr(f"approx_top_k_estimate({estimate_args}) AS leaders"),
        F.sum("read").alias("read"),
    )
    estimates = merged.select(F.inline("leaders"), "read").toDF(
        "word", "doc_freq", "read"
    )
    top_df = checkpoint(top_k(estimates, k))
    error_bound = F.when(
        F.col("read") > counters, _FREQUENT_ITEMS_ERROR_FACTOR * F.col("read") / slots
    ).otherwise(0)
    num_results, num_over_tolerance, overflowed = top_df.agg(
        F.count("*"),
        F.count_if(21 * error_bound > F.col("doc_freq")),
        F.max(error_bound) > 0,
    ).first()
    if num_over_tolerance or not num_results or (overflowed and num_results < k):
        top_df = top_k(document_frequency(documents, layout=Layout.ONE_ROW), k)
    return top_df.select("word", F.col("doc_freq").alias("doc_freq_estimate"))


def update_frequent_words(
    summary: DataFrame, lines: DataFrame, counters: int
) -> DataFrame:
    """Merge `lines` into a Misra-Gries `summary` (word, occurrences) of at most `counters` words.

    An extra row with a null word holds the total token count T. On overflow, every word's count is
    decremented by the largest evicted count. After any number of updates, counts are underestimated
    by at most T / (`counters` + 1).
    """
    word_or_total = F.explode(
        F.array_append("words", F.lit(None).cast("string"))
    ).alias("word")
    is_total = F.col("word").isNull()
    counts = (
        lines.select(words("text").alias("words"))
        .select("words", word_or_total)
        .select(
            "word", F.when(is_total, F.size("words")).otherwise(1).alias("occurrences")
        )
        .unionByName(summary)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    top_counts = top_k(counts, counters + 2, "occurrences")
    global_window = Window.partitionBy()
    exceeds_capacity = F.count("word").over(global_window) > counters
    decrement = F.when(
        exceeds_capacity & ~is_total, F.min("occurrences").over(global_window)
    )
    adjusted_count = F.col("occurrences") - F.coalesce(decrement, F.lit(0))
    return top_counts.withColumn("occurrences", adjusted_count).filter(
        F.col("occurrences") > 0
    )
