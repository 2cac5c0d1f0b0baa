"""Skew-aware joins for data where one word, document or folder has a large share of the rows."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lexitally.session import (
    BROADCAST_LIMIT,
    bind_to_session,
    get_limit,
    override_settings,
    get_shuffle_partitions,
    clone_session,
    num_partitions_for_bytes,
)
from lexitally.sources.scratch import cached, checkpoint

JoinKind = Literal["inner", "left", "semi", "anti"]

_FIELD_BYTES = 8
_SPLITS_PER_TASK = 4
_SAMPLE_FRACTION = 0.02
# Minimum share of rows that hot keys must cover to justify the extra scan for broadcasting them.
_WORTHWHILE_SHARE = 0.3


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: JoinKind = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to `lookup`, which has few rows per key.

    `lookup` is eagerly checkpointed, unless it is already `stored`, and its size is measured. The
    join uses the first of these strategies that the broadcast limit allows:

    1. Broadcast the whole lookup table, avoiding a shuffle.
    2. Broadcast only the most frequent keys. For words, this keeps most rows and all hot keys out
       of the shuffle.
    3. Shuffle all rows, salting each hot key into splits of a quarter of a task's load.
    """
    keys = [on] if isinstance(on, str) else list(on)
    broadcast_limit = get_limit(rows.sparkSession, BROADCAST_LIMIT)
    if not stored:
        lookup = checkpoint(lookup)
    lookup_row_count, lookup_bytes = measure_table_size(lookup)
    if lookup_bytes <= broadcast_limit:
        return rows.join(F.broadcast(lookup), keys, how)

    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    max_broadcast_rows = lookup_row_count * broadcast_limit // lookup_bytes
    hot_keys = _find_hot_keys(rows, keys, at_most=max(max_broadcast_rows, num_splits))
    if (hot_keys.agg(F.sum("_share")).collect()[0][0] or 0) >= _WORTHWHILE_SHARE:
        hot_lookup = checkpoint(_filter_by_hot_keys(lookup, keys, hot_keys, "semi"))
        if measure_table_size(hot_lookup)[1] <= broadcast_limit:
            broadcast_joined = _filter_by_hot_keys(rows, keys, hot_keys, "semi").join(
                F.broadcast(hot_lookup), keys, how
            )
            merge_joined = _filter_by_hot_keys(rows, keys, hot_keys, "anti").join(
                lookup.hint("merge"), keys, how
            )
            return broadcast_joined.unionByName(merge_joined)

    salter = _KeySalter(keys, hot_keys, num_splits)
    return (
        salter.deal(rows)
        .join(salter.copy(lookup).hint("merge"), salter.on, how)
        .drop("_slot")
    )


@contextmanager
def reusable_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly inner-joining materialized `rows` to lookup tables on `key`.

    `rows` are salted, partitioned and cached once. Each join then shuffles only the lookup table,
    which must have one row per key. Results must be materialized before the context exits. They
    belong to a cloned session, so the settings tuned for iteration do not affect other queries.
    """
    spark = clone_session(rows.sparkSession)
    rows = bind_to_session(rows, spark)
    num_tasks = num_partitions_for_bytes(
        spark, rows.count() * _FIELD_BYTES * len(rows.columns)
    )
    num_splits = _SPLITS_PER_TASK * num_tasks
    salter = _KeySalter(
        [key], _find_hot_keys(rows, [key], at_most=num_splits), num_splits
    )
    partitioned = (
        salter.deal(rows)
        .repartition(num_tasks, *salter.on)
        .sortWithinPartitions("_slot")
    )

    def join(lookup: DataFrame) -> DataFrame:
        return partitioned.join(
            salter.copy(lookup).hint("shuffle_hash"), salter.on
        ).drop("_slot")

    settings = {
        # Every iteration has the same known plan, so adaptive re-planning gains nothing.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_tasks),
        # Omit stage IDs from generated class names so iterations reuse compiled, JIT-warmed code.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with override_settings(spark, settings), cached(partitioned):
        yield join


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Scan `df` and return its row count and uncompressed size in bytes."""
    row_bytes = _value_bytes(F.struct(*df.columns), df.schema)
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return row_count, total_bytes or 0


def _value_bytes(value: Column, dtype: DataType) -> Column:
    base_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            base_bytes,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value, base_bytes, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
        return base_bytes + F.coalesce(array_bytes, F.lit(0))
    if isinstance(dtype, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return base_bytes


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_key_hash")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """Return (_key_hash, _share) for the keys with at least 1/`at_most` of the rows.

    No more than `at_most` keys can qualify. Shares are estimated from a sample, which affects the
    load balance of a join but not its result.
    """
    key_counts = (
        rows.select(_key_hash(keys))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    # Discount each key's first occurrence in the sample, which is no evidence that the key repeats.
    share = ((F.col("count") - 1) / key_counts.select(F.sum("count")).scalar()).alias(
        "_share"
    )
    return checkpoint(
        key_counts.select("_key_hash", share).filter(F.col("_share") * at_most >= 1)
    )


def _filter_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, how: JoinKind
) -> DataFrame:
    hashes = F.broadcast(hot_keys.select("_key_hash"))
    return (
        df.select("*", _key_hash(keys)).join(hashes, "_key_hash", how).drop("_key_hash")
    )


class _KeySalter:
    """Adds a salted join key, `_slot`, to both sides of a join to split hot keys into buckets."""

    def __init__(self, keys: Sequence[str], hot_keys: DataFrame, num_splits: int):
        self.on = ["_slot", *keys]
        self._keys = keys
        num_buckets = F.ceil(F.col("_share") * num_splits).cast("int").alias("_slots")
        # Safe to collect: fewer than `num_splits` keys can need more than one salt bucket.
        salted_keys = (
            hot_keys.select("_key_hash", num_buckets)
            .filter(F.col("_slots") > 1)
            .toArrow()
        )
        self._hot_keys = F.broadcast(hot_keys.sparkSession.createDataFrame(salted_keys))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket of its key, deterministically across task retries."""
        # Exclude floating-point columns, since a sum can differ in its last bit between runs.
        stable_cols = [
            name for name, dtype in rows.dtypes if not re.search("float|double", dtype)
        ]
        return self._slotted(rows, F.pmod(F.hash(*stable_cols), "_slots"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._slotted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_slots") - 1))
        )

    def _slotted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", _key_hash(self._keys))
            .join(self._hot_keys, "_key_hash", "left")
            .fillna({"_slots": 1})
            .withColumn("_salt", salt)
            .select(
                *df.columns,
                F.col("_key_hash").bitwiseXOR(F.col("_salt")).alias("_slot")
            )
        )
