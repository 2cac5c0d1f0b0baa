"""Arithmetic and aggregates that stay exact and deterministic at any scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow on a large corpus."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def score_sort_key(score_col: str, decimals: int) -> Column:
    """Return a sort key that compares scores rounded to `decimals` places.

    This keeps floating-point noise from overriding the intended tiebreaker.
    """
    return F.rint(F.col(score_col) * 10**decimals)


def max_by_with_tiebreak(name_col: str, value_col: str) -> Column:
    """Aggregate to the `name_col` with the largest `value_col`, breaking ties by smallest name."""
    return F.min(
        F.struct((-F.col(value_col)).alias("deficit"), F.col(name_col).alias("name"))
    )["name"]
