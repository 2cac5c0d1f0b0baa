"""Frequent itemset mining over the words in each document."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.bitmaps import ItemBitmaps
from lexitally.operators.joins import lookup_join
from lexitally.operators.ordering import rows_before
from lexitally.operators.tokenize import get_document_names
from lexitally.sources.scratch import checkpoint, materialize


def find_frequent_word_sets(
    pairs: DataFrame, min_support: int, max_size: int = 5
) -> DataFrame:
    """Find sets of 2 to `max_size` words that co-occur in at least `min_support` documents.

    `pairs` must contain distinct (word, doc) rows. Returns (word_set, set_size, doc_freq), where
    `word_set` is the sorted words joined by spaces.

    If `min_support` is a fraction s of all documents, the number of frequent words is at most 1/s
    times the mean vocabulary size per document, regardless of corpus size. Itemsets are extended
    one word at a time, rarest first. A word remains a candidate only if it was a frequent
    extension of the itemset's prefix.
    """
    pairs = materialize(pairs)
    item_id = (F.row_number().over(Window.orderBy("count", "word")) - 1).alias("item")
    items = checkpoint(
        pairs.groupBy("word")
        .count()
        .filter(F.col("count") >= min_support)
        .select("word", item_id)
    )
    memberships = lookup_join(pairs, items, "word", stored=True).withColumnRenamed(
        "doc", "member"
    )
    bitmaps = ItemBitmaps(memberships, items.count(), get_document_names(pairs).count())

    itemsets = bitmaps.singletons(items).withColumn("words", F.array("word"))
    levels = []
    for _ in range(2, max_size + 1):
        extensions = bitmaps.count_extensions(itemsets).filter(
            F.col("members") >= min_support
        )
        levels.append(materialize(_extend_itemsets(itemsets, extensions, items)))
        itemsets = levels[-1].filter(F.size("open") > 0)
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(F.sort_array("words"), " ").alias("word_set"),
        F.size("words").alias("set_size"),
        F.col("members").alias("doc_freq"),
    )


def _extend_itemsets(
    itemsets: DataFrame, extensions: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the next level of itemsets by appending one frequent extension to each parent.

    `open` lists the remaining candidates: the parent's frequent extensions with higher item IDs.
    """
    candidate_items = F.collect_list("item").over(
        rows_before(["set_id"], F.desc("item"))
    )
    return (
        extensions.withColumn("open", candidate_items)
        .join(itemsets.select("set_id", "items", "words"), "set_id")
        .join(items, "item")
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            F.array_append("items", F.col("item")).alias("items"),
            F.array_append("words", F.col("word")).alias("words"),
            "open",
            "members",
        )
    )
