"""Mix data sources to target weights using Poisson resampling."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import join_lookup_columns, unique_column_name, let
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import materialize

# A count falls more than this many standard deviations from its mean with probability < 2**-53.
_POISSON_TAIL_WIDTH = 10
_COPIES_PER_BATCH = 64
_ANNOTATION_COLUMNS = ("rate", "copy_no", "shuffle_key")


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Return (source, weight), where the weight is the source's size raised to `exponent`.

    An exponent of 1 preserves the current proportions and 0 weights all sources equally. See
    `mix_sources` for `size`.
    """
    weight = F.pow("size", F.lit(exponent)).alias("weight")
    return _source_sizes(docs, size).select("key.source", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample and shuffle `docs` (doc_id, source, text) to match the target source proportions.

    `weights` (source, weight) need not sum to one. Proportions are measured by `size`, such as a
    token count, or by document count by default. The expected output size is `epochs` times the
    input size.

    Each document's copy count follows a Poisson distribution whose mean, `rate`, scales its source
    to the target. Sampling uses a hash of `seed` and the ID (or the text, if the ID is null), so it
    is deterministic across task retries and reruns. The result is globally sorted by a random
    `shuffle_key`. All input columns are preserved. If `annotate` is set, `rate`, a one-based
    `copy_no` and `shuffle_key` are added, overwriting existing columns with those names.

    Null is treated as a regular source. Multiple weights for a source are summed. Null, negative
    and non-finite weights and sizes count as zero, and sources with no weight or size are dropped.
    Duplicate rows get the same copy count. Text is never truncated. Empty input returns an empty
    DataFrame.
    """
    rates = materialize(
        _compute_sampling_rates(_source_sizes(docs, size), weights, epochs)
    )
    docs = docs.drop(*_ANNOTATION_COLUMNS) if annotate else docs
    rate_col, copy_no_col, shuffle_key_col = (
        unique_column_name(docs, name) for name in _ANNOTATION_COLUMNS
    )
    copies_col = unique_column_name(docs, "copies")
    batch_col = unique_column_name(docs, "batch")
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    sampled_docs = (
        join_lookup_columns(
            docs, F.struct("source"), rates.toDF("key", rate_col, copies_col)
        )
        .withColumn(
            copies_col, _inverse_cdf(F.col(copies_col), _hash_to_uniform(doc_hash))
        )
        .filter(F.col(copies_col) > 0)
        .withColumn(
            batch_col,
            F.explode(F.sequence(F.lit(1), copies_col, F.lit(_COPIES_PER_BATCH))),
        )
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    if not rates.filter(F.col("rate") > _COPIES_PER_BATCH).isEmpty():
        # Avoid skew: otherwise the few tasks that read a small source would write all its copies.
        sampled_docs = sampled_docs.repartition(num_partitions, doc_hash, batch_col)
    batch_end = F.least(F.col(copies_col), F.col(batch_col) + (_COPIES_PER_BATCH - 1))
    mixed_docs = (
        sampled_docs.withColumn(
            copy_no_col, F.explode(F.sequence(batch_col, batch_end))
        )
        .drop(copies_col, batch_col)
        .withColumn(
            shuffle_key_col, _hash_to_uniform(F.xxhash64(doc_hash, copy_no_col))
        )
        .repartitionById(
            num_partitions, (F.col(shuffle_key_col) * num_partitions).cast("int")
        )
        .sortWithinPartitions(shuffle_key_col)
    )
    return (
        mixed_docs
        if annotate
        else mixed_docs.drop(rate_col, copy_no_col, shuffle_key_col)
    )


def _positive_finite_or_zero(value: Column) -> Column:
    value = value.cast("double")
    return F.when((value > 0) & (value < math.inf), value).otherwise(0.0)


def _source_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    """Return (key, size) per source. The key is a struct so that joins on it are null-safe."""
    row_size = F.lit(1.0) if size is None else _positive_finite_or_zero(size)
    return docs.groupBy(F.struct("source").alias("key")).agg(
        F.sum(row_size).alias("size")
    )


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float
) -> DataFrame:
    """Return (key, rate, distribution) for each source with a positive size and weight."""
    target_weights = _source_sizes(weights, F.col("weight")).toDF("key", "weight")
    active_sources = sizes.join(target_weights, "key").filter("size > 0 AND weight > 0")
    target_fraction = F.col("weight") / active_sources.select(F.sum("weight")).scalar()
    rate = (
        epochs * target_fraction * sizes.select(F.sum("size")).scalar() / F.col("size")
    )
    poisson_cdf_udf = F.arrow_udf(
        _poisson_tables, "struct<least: bigint, cumulative: array<double>>"
    )
    return active_sources.select("key", rate.alias("rate")).withColumn(
        "distribution", poisson_cdf_udf("rate")
    )


def _poisson_tables(rates: pa.Array) -> pa.Array:
    return_type = pa.struct(
        [("least", pa.int64()), ("cumulative", pa.list_(pa.float64()))]
    )
    return pa.array([_poisson_table(rate) for rate in rates.to_pylist()], return_type)


def _poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count."""
    if rate <= 0:
        return 0, np.ones(1)
    half_width = _POISSON_TAIL_WIDTH * (math.sqrt(rate) + 1)
    min_count = max(0, math.floor(rate - half_width))
    # Work in log space because exp(-rate) underflows in double precision for rates above 745.
    log_ratios = np.log(rate / np.arange(min_count + 1, math.ceil(rate + half_width)))
    log_weights = np.cumsum(np.append(0.0, log_ratios))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count, cumulative / cumulative[-1]


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / 2.0**53


def _inverse_cdf(distribution: Column, uniform: Column) -> Column:
    def find_cdf_index(sample: Column) -> Column:
        return F.size(F.filter(distribution["cumulative"], lambda prob: prob <= sample))

    return distribution["least"] + let(uniform, find_cdf_index)
