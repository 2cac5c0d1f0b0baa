"""Inverted index layouts. See `postings` for the flat layout, one row per word and document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import words
from lexitally.operators.ordering import paginate, running_total, split_by_group_size
from lexitally.operators.postings import split_by_size
from lexitally.operators.tokenize import drop_null_docs

_PART_COLUMNS = {"segment", "block_no", "first_doc", "last_doc"}


def index_blocks(pairs: DataFrame, block_size: int = 128) -> DataFrame:
    """Split each sorted posting list into blocks (word, block_no, first_doc, last_doc, docs).

    `pairs` are distinct (word, doc) rows. Row and task sizes do not grow with the longest posting
    list, and a reader can skip blocks by their first and last document.
    """
    return paginate(pairs, "word", "doc", block_size).select(
        "word",
        F.col("page_no").alias("block_no"),
        F.element_at("items", 1).alias("first_doc"),
        F.element_at("items", -1).alias("last_doc"),
        F.col("items").alias("docs"),
    )


def index_segments(pairs: DataFrame, num_segments: int) -> DataFrame:
    """Build an index (word, segment, docs), hash-partitioned by document into `num_segments`.

    `pairs` are distinct (word, doc) rows. A posting list is bounded by the size of its segment.
    """
    segment = (
        F.pmod(F.xxhash64("doc"), F.lit(num_segments)).cast("int").alias("segment")
    )
    return pairs.groupBy("word", segment).agg(
        F.sort_array(F.collect_list("doc")).alias("docs")
    )


def inverted_index(
    pairs: DataFrame, most_docs: int | None = None, sort_limit: int = 1 << 18
) -> DataFrame:
    """Build one sorted posting list (word, docs) per word from distinct (word, doc) rows.

    Lists longer than `sort_limit` are sorted in ranges across tasks, leaving a single task only to
    concatenate the ranges. Finding such lists takes an extra pass, which is skipped if `most_docs`,
    an upper bound on the document count, rules them out. The longest list must still fit into one
    value; if it may not, use `index_segments` or `index_blocks`.
    """
    if most_docs is not None and most_docs <= sort_limit:
        return _collect_posting_lists(pairs)
    small_groups, large_groups = split_by_group_size(
        pairs.select("word", "doc"), "word", sort_limit
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "items")))
    large_lists = (
        paginate(large_groups, "word", "doc", sort_limit)
        .groupBy("word")
        .agg(F.flatten(sorted_pages["items"]).alias("docs"))
    )
    return _collect_posting_lists(small_groups).union(large_lists)


def _collect_posting_lists(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("doc")).alias("docs"))


def posting_lengths(index: DataFrame) -> DataFrame:
    """Replace `docs` with `doc_freq`, the length of the word's posting list.

    The lengths of a list's segments or blocks are summed into one row.
    """
    lengths = index.withColumn("doc_freq", F.size("docs").cast("long")).drop("docs")
    if _PART_COLUMNS.isdisjoint(index.columns):
        return lengths
    group_keys = [
        name for name in lengths.columns if name not in {*_PART_COLUMNS, "doc_freq"}
    ]
    return lengths.groupBy(*group_keys).agg(F.sum("doc_freq").alias("doc_freq"))


def positional_index(lines: DataFrame) -> DataFrame:
    """Return (doc, word_no, word, line_id) with each token's 1-based position in its document.

    Lines are deduplicated and ordered by folder, byte offset and line ID. The text of a short
    document is shuffled once; only long documents are numbered in ranges across multiple tasks.
    """
    sort_keys = ["folder", "byte_offset", "line_id"]
    columns = ["doc", *sort_keys, "text"]
    text_lines = drop_null_docs(lines).select(*columns).dropna(subset="text")
    short_docs, long_docs = (
        df.select(*columns).distinct().withColumn("length", F.size(words("text")))
        for df in split_by_size(text_lines, ["doc"])
    )
    doc_window = Window.partitionBy("doc").orderBy(*sort_keys)
    running_count = F.sum("length").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = short_docs.withColumn("words_so_far", running_count).unionByName(
        running_total(long_docs, ["doc"], sort_keys, F.col("length"), "words_so_far")
    )
    occurrences = with_offsets.select(
        "*", F.posexplode(words("text")).alias("pos", "word")
    )
    word_no = F.col("words_so_far") - F.col("length") + F.col("pos") + 1
    return occurrences.select("doc", word_no.alias("word_no"), "word", "line_id")


def merge_indexes(indexes: DataFrame) -> DataFrame:
    """Merge rows (run_id, word, docs) into (word, doc, runs), counting the runs with each pair.

    Rows with the same run and word are assumed to be identical and are deduplicated.
    """
    distinct_docs = F.array_distinct(F.array_compact("docs"))
    return (
        indexes.dropDuplicates(["run_id", "word"])
        .select("word", F.explode(distinct_docs).alias("doc"))
        .groupBy("word", "doc")
        .agg(F.count("*").alias("runs"))
    )
