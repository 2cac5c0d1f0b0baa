"""Helpers for operators that add columns to an input DataFrame."""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lexitally.operators.joins import lookup_join

# Large enough to amortize numpy call overhead, small enough for the arrays to fit in CPU cache.
_BATCH_BYTES = 1 << 18


def null_to_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to each text's UTF-8 bytes as an Arrow UDF. Null is treated as empty."""
    return apply_batch_udf(partial(map, func), return_type, text)


def apply_batch_udf(
    func: Callable[[list[bytes]], Iterable], return_type: str, text: Column | str
) -> Column:
    """Like `apply_text_udf`, but `func` takes a batch of texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        values = [value for batch in _iter_batches(texts) for value in func(batch)]
        return pa.array(values, arrow_type)

    return F.arrow_udf(apply_to_texts, return_type)(null_to_empty(text).cast("binary"))


def _iter_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join `df` to `lookup_df`, matching `join_key` to its `key` column.

    `lookup_df` must have one row per key. Its non-key columns are added, replacing any of the same
    name, and are null for unmatched rows. Supports skewed keys and any column names in `df`.
    """
    lookup_cols = [name for name in lookup_df.columns if name != "key"]
    aliases = {f"column_{i}": name for i, name in enumerate(df.columns)}
    keyed_df = df.select("*", join_key).toDF(*aliases, "key")
    input_cols = [
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in lookup_cols
    ]
    return lookup_join(keyed_df, lookup_df, "key", "left").select(
        *input_cols, *lookup_cols
    )
