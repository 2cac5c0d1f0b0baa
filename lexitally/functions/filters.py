"""Filter predicates that enable Parquet row group pruning."""

import math
from collections.abc import Collection
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_IN_LISTS = 32


def isin_with_pruning(column: str, values: Collection[str] | Collection[int]) -> Column:
    """Build an `isin` predicate optimized for a table sorted by `column`.

    Parquet checks only the min and max of a long IN list against row group statistics. Splitting
    the sorted values into several lists also lets it prune the row groups between those lists.
    """
    batches = batched(sorted(values), math.ceil(len(values) / _MAX_IN_LISTS) or 1)
    return reduce(or_, (F.col(column).isin(*batch) for batch in batches), F.lit(False))
