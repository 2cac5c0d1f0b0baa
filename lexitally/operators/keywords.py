"""Extract keywords for documents and folders, and find co-occurring words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.numeric import exact_product, score_sort_key
from lexitally.operators.joins import lookup_join
from lexitally.operators.ranking import top_per_group
from lexitally.operators.tokenize import get_document_names
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import checkpoint, materialize


def compute_idf(stored_postings: DataFrame, num_docs: int) -> DataFrame:
    """Return (word, doc_freq, idf), where idf is ln(`num_docs` / doc_freq)."""
    doc_freqs = stored_postings.groupBy("word").agg(F.count("*").alias("doc_freq"))
    return doc_freqs.withColumn("idf", F.ln(num_docs / F.col("doc_freq")))


def document_keywords(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return each document's top `k` words by TF-IDF as (doc, place, word, occurrences, score)."""
    postings = materialize(postings)
    idf = compute_idf(postings, get_document_names(postings).count())
    with_idf = lookup_join(postings, idf.select("word", "idf"), "word")
    scored = with_idf.withColumn("score", F.col("occurrences") * F.col("idf"))
    top_k = top_per_group(
        scored, ["doc"], [score_sort_key("score", 6).desc(), "word"], k
    )
    return top_k.select("doc", "place", "word", "occurrences", "score")


def distinctive_words(counts: DataFrame, group_col: str, k: int = 25) -> DataFrame:
    """Return the `k` most overrepresented words in each group.

    `counts` has one row (`group_col`, word, occurrences) per group and word. The output is
    (`group_col`, place, word, occurrences, score), where the score is the log-likelihood ratio of
    the word's rate in the group against its rate in the rest of the corpus.
    """
    counts = materialize(counts)
    sizes = counts.groupBy(group_col).agg(F.sum("occurrences").alias("group_size"))
    sizes = sizes.withColumn("corpus_size", sizes.select(F.sum("group_size")).scalar())
    # A word has one row per group, so this window is small however common the word is.
    totals = counts.withColumn(
        "total", F.sum("occurrences").over(Window.partitionBy("word"))
    )

    group_count = F.col("occurrences")
    rest_count = F.col("total") - F.col("occurrences")
    group_size = F.col("group_size")
    rest_size = F.col("corpus_size") - F.col("group_size")
    corpus_rate = F.col("total") / F.col("corpus_size")

    def llr_term(count: Column, size: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / (size * corpus_rate))).otherwise(
            0.0
        )

    scored = (
        lookup_join(totals, sizes, group_col)
        .filter(
            exact_product(group_count, rest_size)
            > exact_product(rest_count, group_size)
        )
        .withColumn(
            "score",
            2 * (llr_term(group_count, group_size) + llr_term(rest_count, rest_size)),
        )
    )
    top_k = top_per_group(
        scored, [group_col], [score_sort_key("score", 4).desc(), "word"], k
    )
    return top_k.select(group_col, "place", "word", "occurrences", "score")


def related_words(
    pairs: DataFrame, watchlist: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top `k` co-occurring words for each watchlist word, by Jaccard similarity.

    `pairs` are distinct (word, doc) rows, and the output is (word, place, related, shared_docs,
    jaccard). A document is joined only to the watchlist words it contains, so the cost is at most
    the index size times the watchlist length.
    """
    pairs = materialize(pairs)
    doc_freqs = checkpoint(
        pairs.groupBy("word")
        .count()
        .filter(F.col("count") >= min_shared)
        .toDF("word", "doc_freq")
    )
    watchlist_pairs = checkpoint(
        lookup_join(pairs, doc_freqs.join(watchlist, "word", "semi"), "word")
    )
    cooccurring = lookup_join(
        pairs, watchlist_pairs.select("doc").distinct(), "doc", "semi"
    )
    candidates = (
        lookup_join(cooccurring, doc_freqs, "word", stored=True).select(
            "doc",
            F.col("word").alias("related"),
            F.col("doc_freq").alias("related_freq"),
        )
        # A huge document contains most watchlist words, so repartition before the join fans out.
        .repartition(get_shuffle_partitions(pairs.sparkSession), "related", "doc")
    )
    scored = (
        lookup_join(candidates, watchlist_pairs, "doc", stored=True)
        .filter(F.col("word") != F.col("related"))
        .groupBy(
            "word",
            "related",
            (F.col("doc_freq") + F.col("related_freq")).alias("both_freqs"),
        )
        .agg(F.count("*").alias("shared_docs"))
        .filter(F.col("shared_docs") >= min_shared)
        .withColumn(
            "jaccard",
            F.col("shared_docs") / (F.col("both_freqs") - F.col("shared_docs")),
        )
    )
    top_k = top_per_group(scored, ["word"], [F.desc("jaccard"), "related"], k)
    return top_k.select("word", "place", "related", "shared_docs", "jaccard")
