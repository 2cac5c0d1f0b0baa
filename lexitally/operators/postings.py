"""Build postings (per-document term frequencies), the input to most analyses.

Shuffling one row per word and document moves several times more data than the raw text. Short
documents are therefore grouped first, and their words are counted within a single array. Only
documents over the size limit are exploded, aggregated map-side and shuffled by word and document.
This avoids skew even when one document makes up most of the corpus.
"""

from collections.abc import Callable, Sequence
from enum import Enum, auto

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import words
from lexitally.operators.tokenize import drop_null_docs
from lexitally.session import (
    BROADCAST_LIMIT,
    DOCUMENT_LIMIT,
    get_limit,
    num_partitions_for_bytes,
)

# Turns the text of one line into an array of terms.
TermExtractor = Callable[[Column], Column]

_ROW_OVERHEAD_BYTES = 16


class Layout(Enum):
    """Storage layout of a corpus, which determines the cheapest way to deduplicate postings."""

    # A document's rows may be anywhere in a table. Correct for any corpus.
    SCATTERED = auto()
    # Rows come from text files, which are expensive to scan twice. Correct for any corpus.
    FILES = auto()
    # Every document is exactly one row, so no text is shuffled. Overcounts on any other corpus.
    ONE_ROW = auto()


def postings(corpus: DataFrame) -> DataFrame:
    """Return (word, doc, occurrences) for each distinct word in each document."""
    return term_counts(drop_null_docs(corpus), ["doc"])


def held_words(
    corpus: DataFrame,
    group_cols: Sequence[str] = (),
    layout: Layout = Layout.SCATTERED,
    terms: TermExtractor = words,
) -> DataFrame:
    """Return distinct (word, *group_cols, doc) rows; cheaper than `postings`, without counts."""
    lines = drop_null_docs(corpus)
    keys = [*group_cols, "doc"]

    def explode_distinct(df: DataFrame, row_terms: Column) -> DataFrame:
        return df.select(F.explode(F.array_distinct(row_terms)).alias("word"), *keys)

    line_terms = terms(F.col("text"))
    if layout is Layout.ONE_ROW:
        return explode_distinct(lines, line_terms)
    if layout is Layout.FILES:
        return explode_distinct(lines, line_terms).distinct()
    term_arrays, large_group_lines = _collect_terms(lines, keys, terms)
    return explode_distinct(term_arrays, F.col("terms")).union(
        explode_distinct(large_group_lines, line_terms).distinct()
    )


def term_counts(
    lines: DataFrame, keys: Sequence[str], terms: TermExtractor = words
) -> DataFrame:
    """Return (word, *keys, occurrences) per term and group of lines. Keys may be null."""
    term_arrays, large_group_lines = _collect_terms(lines, keys, terms)
    large_group_counts = (
        large_group_lines.select(F.explode(terms(F.col("text"))).alias("word"), *keys)
        .groupBy("word", *keys)
        .agg(F.count("*").alias("occurrences"))
    )
    return _count_within_rows(term_arrays, keys).unionByName(large_group_counts)


def _collect_terms(
    lines: DataFrame, keys: Sequence[str], terms: TermExtractor
) -> tuple[DataFrame, DataFrame]:
    """Return (*keys, terms) for groups within the size limit, and the lines of all other groups."""
    lines = lines.select(*keys, "text").filter(F.col("text").isNotNull())
    small_group_lines, large_group_lines = split_by_size(lines, keys)
    all_terms = F.flatten(F.transform(F.collect_list("text"), terms))
    return (
        small_group_lines.groupBy(*keys).agg(all_terms.alias("terms")),
        large_group_lines,
    )


def split_by_size(lines: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split lines into small groups, repartitioned by `keys`, and groups over the size limit.

    If there are too many large groups to broadcast, all groups are treated as large.
    """
    spark = lines.sparkSession
    lines = lines.withColumn("group_hash", F.xxhash64(*keys))
    is_large = F.col("size") > get_limit(spark, DOCUMENT_LIMIT)
    max_groups = get_limit(spark, BROADCAST_LIMIT) // _ROW_OVERHEAD_BYTES
    # One row per large group, plus one row with a null hash for all small groups combined.
    sizes = (
        lines.groupBy("group_hash")
        .agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size"))
        .groupBy(F.when(is_large, F.col("group_hash")).alias("group_hash"))
        .agg(F.sum("size").alias("size"))
        .limit(max_groups + 1)
        .toArrow()
    )
    if sizes.num_rows > max_groups:
        return lines.limit(0), lines
    num_partitions = num_partitions_for_bytes(
        spark, pc.sum(sizes["size"], min_count=0).as_py()
    )
    large_groups = F.broadcast(
        spark.createDataFrame(sizes.select(["group_hash"]).drop_null())
    )
    return (
        lines.join(large_groups, "group_hash", "anti").repartition(
            num_partitions, *keys
        ),
        lines.join(large_groups, "group_hash", "semi"),
    )


def _count_within_rows(term_arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count terms by sorting and run-length encoding each row's array."""
    terms = F.col("terms")
    run_ends = F.array_compact(
        F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
        )
    )
    runs = (
        term_arrays.withColumn("terms", F.sort_array("terms"))
        .withColumn("run_ends", run_ends)
        .select("*", F.posexplode_outer("run_ends").alias("run_no", "run_end"))
        .filter(F.col("run_end").isNotNull())
    )
    previous_end = F.coalesce(F.get("run_ends", F.col("run_no") - 1), F.lit(-1))
    return runs.select(
        F.get(terms, F.col("run_end")).alias("word"),
        *keys,
        (F.col("run_end") - previous_end).cast("long").alias("occurrences"),
    )
