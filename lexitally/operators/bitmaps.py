"""Count itemset support with bitmaps, e.g. the number of documents containing a set of words.

Members are hash-partitioned into blocks, and each block stores one bitmap per item. An itemset's
common members are the bitwise AND of its bitmaps, computed 64 members per machine operation. A
member's item combinations are never enumerated, so its cost does not grow with its item count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import checkpoint

# Approximate size of a unit of work: the bits in a block, and the candidates to count against it.
_BITS_PER_BLOCK = 1 << 23
_CANDIDATES_PER_CHUNK = 1 << 20
# Number of 64-bit masks per vectorized operation; small enough to fit in the CPU cache.
_MASKS_PER_STEP = 1 << 16


class ItemBitmaps:
    """Bitmap index over (member, item) rows for support counting. Items are numbered from 0."""

    def __init__(self, df: DataFrame, item_count: int, member_count: int):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._item_count = item_count
        self._blocks = max(
            math.ceil(item_count * member_count / _BITS_PER_BLOCK), parallelism
        )

        def pack_block(block: pa.Table) -> pa.Table:
            member_ids = (
                block["member"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            bits = np.zeros((item_count, 64 * (member_ids.max() // 64 + 1)), dtype=bool)
            bits[block["item"].to_numpy(), member_ids] = True
            return pa.table(
                {"block": block["cell"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        block_id = F.pmod(F.xxhash64("member"), F.lit(self._blocks))
        grouped = _group_by_cell(df.select("member", "item"), block_id, self._blocks)
        self._bitmaps = checkpoint(
            grouped.applyInArrow(pack_block, "block int, bits binary")
        )

    def singletons(self, items: DataFrame) -> DataFrame:
        """Build 1-itemsets for `count_extensions`, with all later items as candidate extensions."""
        last_item = self._item_count - 1
        return items.filter(F.col("item") < last_item).select(
            "*",
            F.col("item").cast("long").alias("set_id"),
            F.array("item").alias("items"),
            F.sequence(F.col("item") + 1, F.lit(last_item)).alias("open"),
        )

    def count_extensions(self, itemsets: DataFrame) -> DataFrame:
        """Count the support of each itemset (set_id, items, open) extended by each item in `open`.

        Returns (set_id, item, members), omitting extensions with zero support. All itemsets must
        have the same number of items.
        """
        item_count = self._item_count
        num_blocks = self._blocks

        def count_support(chunk: pa.Table, block: pa.Table) -> pa.Table:
            packed = block["bits"][0].as_py() if len(block) else b""
            bitmaps = np.frombuffer(packed, np.uint64).reshape(item_count, -1)
            items, candidate_items = (
                chunk[name].combine_chunks() for name in ("items", "open")
            )
            prefixes = items.flatten().to_numpy().reshape(max(len(chunk), 1), -1)
            parent_indices = candidate_items.value_parent_indices().to_numpy()
            extensions = candidate_items.flatten().to_numpy()
            support = np.zeros(len(extensions), np.int64)
            batch_size = 1 + _MASKS_PER_STEP // (bitmaps.shape[1] + 1)
            for start in range(0, len(extensions), batch_size):
                batch = slice(start, start + batch_size)
                first, last = parent_indices[batch][[0, -1]]
                prefix_bits = np.bitwise_and.reduce(
                    bitmaps[prefixes[first : last + 1]], axis=1
                )
                extended = (
                    bitmaps[extensions[batch]]
                    & prefix_bits[parent_indices[batch] - first]
                )
                support[batch] = np.bitwise_count(extended).sum(axis=1)
            set_ids = chunk["set_id"].take(parent_indices)
            counts = {"set_id": set_ids, "item": extensions, "members": support}
            return pa.table(counts).filter(support > 0)

        num_candidates = itemsets.agg(F.sum(F.size("open"))).collect()[0][0] or 0
        num_chunks = 1 + num_candidates // _CANDIDATES_PER_CHUNK
        cell_id = F.col("chunk") * num_blocks + F.col("block")
        chunk_id = F.pmod(F.hash("set_id"), F.lit(num_chunks)).alias("chunk")
        replicated_sets = itemsets.select(
            "set_id",
            "items",
            "open",
            chunk_id,
            _explode_range(num_blocks).alias("block"),
        )
        replicated_bitmaps = self._bitmaps.withColumn(
            "chunk", _explode_range(num_chunks)
        )
        return (
            _group_by_cell(replicated_sets, cell_id, num_chunks * num_blocks)
            .cogroup(
                _group_by_cell(replicated_bitmaps, cell_id, num_chunks * num_blocks)
            )
            .applyInArrow(count_support, "set_id bigint, item int, members bigint")
            .groupBy("set_id", "item")
            .agg(F.sum("members").alias("members"))
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _group_by_cell(df: DataFrame, cell_id: Column, num_cells: int) -> GroupedData:
    """Group by cell (a unit of work), assigning cells to partitions round-robin however small."""
    num_partitions = min(num_cells, get_shuffle_partitions(df.sparkSession))
    return (
        df.withColumn("cell", cell_id.cast("int"))
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
    )
