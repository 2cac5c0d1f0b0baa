"""Summary statistics for a corpus, its folders and its documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.numeric import max_by_with_tiebreak
from lexitally.functions.text import words
from lexitally.operators.counts import document_frequency, word_count
from lexitally.operators.joins import lookup_join
from lexitally.operators.postings import Layout, postings
from lexitally.operators.tokenize import drop_null_docs, tokens
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import checkpoint, materialize

_RANKS_PER_ROW = 1 << 16


def grouping_level(first_dim: str, second_dim: str) -> Column:
    """Return an aggregate expression that labels each row's grouping set in a two-column cube."""
    names = [f"{first_dim}_{second_dim}", first_dim, second_dim, "all"]
    return F.get(F.array(*map(F.lit, names)), F.grouping_id().cast("int")).alias(
        "grain"
    )


def corpus_summary(
    documents: DataFrame, first_dim: str = "lang", second_dim: str = "source"
) -> DataFrame:
    """Summarize a corpus with one row per document by both dimensions, by each one and overall.

    Returns (grain, `first_dim`, `second_dim`, doc_count, occurrences, vocabulary, postings,
    single_doc_words). Subtotals are rolled up from word frequencies rather than raw tokens.
    """
    group_cols = ["grain", first_dim, second_dim]
    sizes = (
        documents.select(first_dim, second_dim, F.size(words("text")).alias("length"))
        .cube(first_dim, second_dim)
        .agg(
            grouping_level(first_dim, second_dim),
            F.count("*").alias("doc_count"),
            F.sum("length").alias("occurrences"),
        )
    )
    vocabularies = (
        document_frequency(documents, [first_dim, second_dim], Layout.ONE_ROW)
        .groupingSets(
            [
                ["word", first_dim, second_dim],
                ["word", first_dim],
                ["word", second_dim],
                ["word"],
            ],
            "word",
            first_dim,
            second_dim,
        )
        .agg(grouping_level(first_dim, second_dim), F.sum("doc_freq").alias("postings"))
        .select(
            *group_cols,
            F.lit(1).alias("vocabulary"),
            "postings",
            (F.col("postings") == 1).cast("int").alias("single_doc_words"),
        )
    )
    default_total_row = documents.sparkSession.sql("SELECT 'all' AS grain")
    measures = [
        "doc_count",
        "occurrences",
        "vocabulary",
        "postings",
        "single_doc_words",
    ]
    return (
        sizes.unionByName(vocabularies, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
                for measure in measures
            )
        )
    )


def document_profile(lines: DataFrame) -> DataFrame:
    """Return (doc, folders, line_count, occurrences, vocabulary, own_words, top_word) per document.

    `own_words` counts the words unique to the document. `top_word` is null if it has no words.
    """
    postings_df = materialize(postings(lines))
    line_stats = (
        drop_null_docs(lines)
        .groupBy("doc")
        .agg(
            F.count_distinct("folder").alias("folders"),
            F.count("*").alias("line_count"),
        )
    )
    word_stats = postings_df.groupBy("doc").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("vocabulary"),
        max_by_with_tiebreak("word", "occurrences").alias("top_word"),
    )
    exclusive_counts = (
        postings_df.groupBy("word")
        .agg(F.count("*").alias("doc_freq"), F.min("doc").alias("doc"))
        .filter(F.col("doc_freq") == 1)
        .groupBy("doc")
        .agg(F.count("*").alias("own_words"))
    )
    count_cols = ["occurrences", "vocabulary", "own_words"]
    profile = (
        line_stats.join(word_stats, "doc", "left")
        .join(exclusive_counts, "doc", "left")
        .fillna(0, count_cols)
    )
    return profile.select(*line_stats.columns, *count_cols, "top_word")


def frequency_spectrum(frequencies: DataFrame) -> DataFrame:
    """Return (doc_freq, word_count, words_kept, postings_share) per minimum frequency threshold.

    P postings have at most sqrt(2P) distinct frequencies, so an unpartitioned window is safe.
    """
    spectrum = frequencies.groupBy("doc_freq").agg(F.count("*").alias("word_count"))
    cumulative_window = Window.orderBy(F.desc("doc_freq"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_postings = F.sum(F.col("doc_freq") * F.col("word_count"))
    return spectrum.select(
        "*",
        F.sum("word_count").over(cumulative_window).alias("words_kept"),
        (num_postings.over(cumulative_window) / num_postings.over(global_window)).alias(
            "postings_share"
        ),
    )


def zipf_fit(lines: DataFrame) -> DataFrame:
    """Fit Zipf's law per folder by regressing ln(count) on ln(rank).

    Returns (folder, vocabulary, exponent, intercept, r_squared). Tied words get consecutive ranks,
    derived from the few distinct counts to avoid sorting the vocabulary. Folders whose words all
    have the same count are omitted.
    """
    count_histogram = (
        word_count(lines, ["folder"]).groupBy("folder", "occurrences").count()
    )
    last_rank = F.sum("count").over(
        Window.partitionBy("folder").orderBy(F.desc("occurrences"))
    )
    first_rank = F.col("last_rank") - F.col("count") + 1
    chunk_end = F.least("last_rank", F.col("piece_start") + (_RANKS_PER_ROW - 1))
    points = (
        count_histogram.withColumn("last_rank", last_rank)
        .withColumn(
            "piece_start",
            F.explode(F.sequence(first_rank, "last_rank", F.lit(_RANKS_PER_ROW))),
        )
        .repartition(
            get_shuffle_partitions(lines.sparkSession), "folder", "piece_start"
        )
        .withColumn("rank", F.explode(F.sequence("piece_start", chunk_end)))
    )
    y, x = F.ln("occurrences"), F.ln("rank")
    fits = points.groupBy("folder").agg(
        F.count("*").alias("vocabulary"),
        (-F.regr_slope(y, x)).alias("exponent"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        (F.min("occurrences") < F.max("occurrences")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")


def folder_vocabulary_overlap(lines: DataFrame) -> DataFrame:
    """Compute the vocabulary overlap for every pair of folders that contain words.

    Returns (folder_a, folder_b, shared_words, only_a, only_b, jaccard). Words are aggregated by
    their set of folders first, so pairs are generated once per distinct set rather than per word.
    """
    folder_words = materialize(tokens(lines, "folder").distinct())
    vocab_sizes = checkpoint(folder_words.groupBy("folder").count())
    folders = F.sort_array(F.collect_list("folder")).alias("folders")
    folder_sets = folder_words.groupBy("word").agg(folders).groupBy("folders").count()
    remaining_folders = F.slice("folders", F.col("pos") + 2, F.size("folders")).alias(
        "later"
    )
    pairs = (
        # Add the set of all folders with a zero count so pairs with no shared words get a row.
        folder_sets.union(vocab_sizes.agg(folders, F.lit(0)))
        .select("folders", "count", F.posexplode("folders").alias("pos", "folder_a"))
        .groupBy("folder_a", remaining_folders)
        .agg(F.sum("count").alias("count"))
        .select("folder_a", F.explode("later").alias("folder_b"), "count")
        .groupBy("folder_a", "folder_b")
        .agg(F.sum("count").alias("shared_words"))
    )
    overlap = lookup_join(
        pairs, vocab_sizes.toDF("folder_a", "size_a"), "folder_a", stored=True
    )
    overlap = lookup_join(
        overlap, vocab_sizes.toDF("folder_b", "size_b"), "folder_b", stored=True
    )
    shared = F.col("shared_words")
    return overlap.select(
        "folder_a",
        "folder_b",
        shared,
        (F.col("size_a") - shared).alias("only_a"),
        (F.col("size_b") - shared).alias("only_b"),
        (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("jaccard"),
    )
