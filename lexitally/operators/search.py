"""Evaluate a batch of searches (search_id, terms, without_terms) in one pass."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lexitally.functions.filters import isin_with_pruning
from lexitally.functions.numeric import score_sort_key
from lexitally.functions.text import distinct_words, words
from lexitally.operators.joins import lookup_join
from lexitally.operators.ordering import running_total
from lexitally.operators.ranking import top_per_group
from lexitally.operators.tokenize import drop_null_docs, tokenize_with_context
from lexitally.session import override_settings, num_partitions_for_rows
from lexitally.sources.scratch import checkpoint, materialize

# Standard BM25 parameters: term-frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Above this many search words, predicate pushdown skips little data, so only the join is used.
_MOST_PUSHED_WORDS = 10_000
_ZONE_WORDS = 4096

_SKIP_PAGES_BY_WORD = {
    # For IN lists above this threshold, Parquet reads every page between the min and max word.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MOST_PUSHED_WORDS),
    # Each row group's dictionary would be decoded once per word, for little gain on a sorted index.
    "parquet.filter.dictionary.enabled": "false",
}


def required_words(searches: DataFrame) -> DataFrame:
    """Return (search_id, required, word) per distinct word in `terms`; `required` counts them."""
    search_words = distinct_words("terms")
    return searches.select(
        "search_id",
        F.size(search_words).alias("required"),
        F.explode(search_words).alias("word"),
    )


def _search_conditions(searches: DataFrame) -> DataFrame:
    """Return `required_words` plus the words in `without_terms`, marked by a null `required`."""
    excluded = searches.select(
        "search_id", F.explode(distinct_words("without_terms")).alias("word")
    )
    return required_words(searches).unionByName(excluded, allowMissingColumns=True)


def _lookup_index_rows(index: DataFrame, search_words: DataFrame) -> DataFrame:
    """Join a stored index to `search_words` on word, pushing the word filter down to the scan."""
    search_words = checkpoint(search_words)
    word_rows = (
        search_words.select("word").distinct().limit(_MOST_PUSHED_WORDS + 1).collect()
    )
    if len(word_rows) <= _MOST_PUSHED_WORDS:
        index = index.filter(isin_with_pruning("word", [word for (word,) in word_rows]))
    return lookup_join(index, search_words, "word", stored=True)


def _group_by_search_and_doc(hits: DataFrame) -> GroupedData:
    """Group hits by search and document, repartitioning first to bound the rows per task.

    A single index file can contain a very common word used by many searches. Its hits rarely share
    a group, so map-side aggregation would only fill that task's memory.
    """
    keys = ["doc", "search_id"]
    return hits.repartition(
        num_partitions_for_rows(hits.sparkSession, hits.count()), *keys
    ).groupBy(*keys)


def _filter_matching_docs(hits: DataFrame, *measures: Column) -> DataFrame:
    """Return (search_id, doc, *measures) for documents with all required and no excluded words.

    Taking the max of a struct forces a sort-based aggregation, which sorts the hits once. Numeric
    aggregates would use two hash tables, each with an entry for almost every hit.
    """
    # An excluded word sorts highest and yields null, which never equals the hit count.
    required_count = F.max(F.struct(F.isnull("required"), "required"))["required"]
    candidates = _group_by_search_and_doc(hits).agg(
        (F.count("*") == required_count).alias("satisfied"), *measures
    )
    measure_cols = candidates.drop("search_id", "doc", "satisfied").columns
    return candidates.filter("satisfied").select("search_id", "doc", *measure_cols)


def all_words_search(index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return (search_id, doc, hits) for documents with all of `terms` and none of `without_terms`.

    `index` contains postings. `hits` is the total number of occurrences of the required words.
    """
    hits = _lookup_index_rows(index, _search_conditions(searches))
    return _filter_matching_docs(hits, F.sum("occurrences").alias("hits"))


def prune_blocks(blocks: DataFrame, searches: DataFrame) -> DataFrame:
    """Return (search_id, required, word, block_no) for index blocks that can affect each search.

    Every match is in a block of the search's rarest required word (a lead block), so other blocks
    are needed only if their document range overlaps a lead block. No posting lists are read.
    """
    block_metadata = materialize(
        _lookup_index_rows(blocks.drop("docs"), _search_conditions(searches))
    )
    rarest_words = (
        block_metadata.dropna(subset="required")
        .groupBy("search_id", "required", "word")
        .count()
        .groupBy("search_id", "required")
        .agg(
            F.min(F.struct("count", "word"))["word"].alias("word"),
            F.count("*").alias("indexed"),
        )
        .filter("indexed = required")
    )
    lead_blocks = lookup_join(
        block_metadata, rarest_words, ["search_id", "required", "word"], "semi"
    )

    # Sweep line: a block overlaps the lead blocks that start by its end, minus those that end
    # before its start. Both are running counts in document order, which avoids a pairwise join.
    def to_sweep_events(df: DataFrame, stack_args: str) -> DataFrame:
        return df.selectExpr("*", f"stack(2, {stack_args}) AS (sign, doc, turn, step)")

    events = to_sweep_events(
        block_metadata, "1, last_doc, 1, 0, -1, first_doc, 0, 0"
    ).unionByName(
        to_sweep_events(lead_blocks, "1, first_doc, 0, 1, -1, last_doc, 1, 1")
    )
    block_key = ["required", "word", "block_no"]
    order_cols = ["doc", "turn", *block_key]
    return (
        running_total(
            events, ["search_id", "sign"], order_cols, F.col("step"), "leads_passed"
        )
        .filter("step = 0")
        .groupBy("search_id", *block_key)
        .agg(F.sum(F.col("sign") * F.col("leads_passed")).alias("overlaps"))
        .filter("overlaps > 0")
        .drop("overlaps")
    )


def block_search(blocks: DataFrame, searches: DataFrame) -> DataFrame:
    """Return (search_id, doc) as in `all_words_search`, from the blocks kept by `prune_blocks`."""
    candidate_blocks = materialize(prune_blocks(blocks, searches))
    posting_lists = _lookup_index_rows(
        blocks, candidate_blocks.select("word").distinct()
    )
    matched_blocks = lookup_join(
        posting_lists, candidate_blocks, ["word", "block_no"], stored=True
    )
    return _filter_matching_docs(matched_blocks.withColumn("doc", F.explode("docs")))


def compute_bm25_weights(stored_postings: DataFrame) -> DataFrame:
    """Return (word, doc, occurrences, weight) with each posting's BM25 score contribution."""
    doc_lengths = checkpoint(
        stored_postings.groupBy("doc").agg(F.sum("occurrences").alias("length"))
    )
    num_docs, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()
    doc_freq = F.count("*")
    idf = stored_postings.groupBy("word").agg(
        F.ln(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / F.lit(mean_length))
    weight = (
        F.col("idf")
        * (BM25_K1 + 1)
        * F.col("occurrences")
        / (F.col("occurrences") + length_norm)
    )
    joined = lookup_join(
        lookup_join(stored_postings, doc_lengths, "doc", stored=True), idf, "word"
    )
    return joined.select("word", "doc", "occurrences", weight.alias("weight"))


def ranked_search(index: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return (search_id, place, doc, score) for the top `k` documents per search.

    `index` is the output of `compute_bm25_weights` and is scanned once.
    """
    hits = _lookup_index_rows(index, required_words(searches))
    scores = _group_by_search_and_doc(hits).agg(F.sum("weight").alias("score"))
    top_docs = top_per_group(
        scores, ["search_id"], [score_sort_key("score", 6).desc(), "doc"], k
    )
    return top_docs.select("search_id", "place", "doc", "score")


def proximity_search(
    positions: DataFrame, searches: DataFrame, within: int = 10
) -> DataFrame:
    """Find documents where all of `terms` occur in a window of `within` consecutive words.

    `positions` is a stored positional index. Returns (search_id, doc, span, first_word_no), where
    `span` is the length of the shortest match and `first_word_no` is the start of the earliest
    match of that length. Documents are split into overlapping zones to distribute long ones across
    tasks. Matches are computed eagerly, reading only index pages that may contain a search word.
    """
    word_no = F.col("word_no")
    zone_size = max(_ZONE_WORDS, within)
    zones = F.sequence(
        F.floor((word_no - within + 1) / zone_size), F.floor(word_no / zone_size)
    )
    zone_window = Window.partitionBy("search_id", "doc", "zone").orderBy(word_no)
    candidate_spans = (
        _lookup_index_rows(
            positions, required_words(searches).filter(F.col("required") <= within)
        )
        .select(
            "search_id",
            "required",
            "doc",
            word_no,
            "word",
            F.explode(zones).alias("zone"),
        )
        .withColumn(
            "hits",
            F.collect_list(F.struct(word_no, "word")).over(
                zone_window.rangeBetween(0, within - 1)
            ),
        )
    )
    matched_words = F.array_distinct("hits.word")
    end_index = F.array_position("hits.word", F.element_at(matched_words, -1)).cast(
        "int"
    )
    span = (
        (F.element_at("hits.word_no", end_index) - word_no + 1)
        .cast("int")
        .alias("span")
    )
    matches = (
        candidate_spans.filter(F.size(matched_words) == F.col("required"))
        .groupBy("search_id", "doc")
        .agg(F.min(F.struct(span, word_no.alias("first_word_no"))).alias("shortest"))
        .select("search_id", "doc", "shortest.*")
    )
    with override_settings(positions.sparkSession, _SKIP_PAGES_BY_WORD):
        return checkpoint(matches)


def phrase_search(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return (search_id, doc, hits, first_line_id) where `terms` occurs as a phrase in one line.

    Tokens are joined on each phrase's first word and the following words are compared map-side,
    so only matches are shuffled. Overlapping matches all count; duplicate rows count once.
    """
    phrases = searches.select("search_id", words("terms").alias("phrase"))
    max_phrase_size = phrases.agg(F.max(F.size("phrase"))).collect()[0][0] or 0
    candidates = tokenize_with_context(drop_null_docs(lines), "doc", "line_id").select(
        "doc",
        "line_id",
        "pos",
        "word",
        F.slice("line_words", F.col("pos") + 1, max_phrase_size).alias("onward"),
    )
    return (
        lookup_join(
            candidates,
            phrases.withColumn("word", F.get("phrase", 0)),
            "word",
            stored=True,
        )
        # With plain equality, the optimizer's null check would compute `onward` for every token.
        .filter(F.slice("onward", 1, F.size("phrase")).eqNullSafe(F.col("phrase")))
        .select("search_id", "doc", "line_id", "pos")
        .distinct()
        .groupBy("search_id", "doc")
        .agg(F.count("*").alias("hits"), F.min("line_id").alias("first_line_id"))
    )
