"""Word usage trends over time. Days and weeks are derived from `written_at` in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day, utc_week
from lexitally.functions.text import words
from lexitally.operators.counts import document_frequency
from lexitally.operators.joins import lookup_join
from lexitally.operators.ordering import number_rows
from lexitally.operators.ranking import TOP_WORDS, ranking_order, top_per_group
from lexitally.operators.tokenize import tokens
from lexitally.sources.scratch import checkpoint, materialize


def with_date_columns(lines: DataFrame) -> DataFrame:
    """Drop rows with a null `written_at`, then add `written_on` (date) and `week_start` (Monday)."""
    dated_lines = lines.filter(F.col("written_at").isNotNull())
    return dated_lines.withColumns(
        {"written_on": utc_day("written_at"), "week_start": utc_week("written_at")}
    )


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute daily and cumulative counts of tokens and new words.

    Returns (written_on, occurrences, new_words, total_occurrences, vocabulary) for each day with
    at least one token.
    """
    dated_lines = with_date_columns(lines)
    token_counts = (
        dated_lines.groupBy("written_on")
        .agg(F.sum(F.size(words("text"))).alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )
    new_word_counts = (
        tokens(dated_lines, "written_on")
        .groupBy("word")
        .agg(F.min("written_on").alias("written_on"))
        .groupBy("written_on")
        .agg(F.count("*").alias("new_words"))
    )
    daily_counts = token_counts.join(new_word_counts, "written_on", "left").fillna(
        0, "new_words"
    )
    cumulative_window = Window.orderBy("written_on")
    return daily_counts.select(
        "*",
        F.sum("occurrences").over(cumulative_window).alias("total_occurrences"),
        F.sum("new_words").over(cumulative_window).alias("vocabulary"),
    )


def compute_weekly_rank_changes(lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return (week_start, place, word, doc_freq, previous_place) for each week's top `k` words.

    `previous_place` is the rank in the previous calendar week, even outside the top `k`, or null
    if the word was absent. Ranking that week only requires words at or above the lowest frequency
    that any of the current top `k` had in it.
    """
    join_keys = ["week_start", "word"]
    weekly_freqs = materialize(
        document_frequency(with_date_columns(lines), ["week_start"])
    )
    top_words = checkpoint(
        top_per_group(weekly_freqs, ["week_start"], ranking_order(), k)
    )

    prev_week = weekly_freqs.withColumn("week_start", F.date_add("week_start", 7))
    cutoffs = (
        lookup_join(prev_week, top_words.select(*join_keys), join_keys, "semi")
        .groupBy("week_start")
        .agg(F.min("doc_freq").alias("floor"))
    )
    eligible = lookup_join(prev_week, cutoffs, "week_start").filter(
        F.col("doc_freq") >= F.col("floor")
    )
    prev_ranks = number_rows(
        eligible, ["week_start"], ranking_order(), "previous_place"
    )
    rank_changes = top_words.join(
        prev_ranks.select(*join_keys, "previous_place"), join_keys, "left"
    )
    rank = F.col("place").cast("long")
    return rank_changes.select("week_start", rank, "word", "doc_freq", "previous_place")


def find_trending_words(
    lines: DataFrame, k: int = 20, prior_days: int = 7, min_doc_freq: int = 2
) -> DataFrame:
    """Return (written_on, place, word, doc_freq, prior_freq, lift) for each day's top `k` by lift.

    `lift` is the day's document frequency divided by one plus its daily mean over the preceding
    `prior_days` days.
    """
    daily_freqs = document_frequency(with_date_columns(lines), ["written_on"])
    lookback = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("written_on"))
        .rangeBetween(-prior_days, -1)
    )
    scored_words = (
        daily_freqs.withColumn(
            "prior_freq", F.coalesce(F.sum("doc_freq").over(lookback), F.lit(0))
        )
        .filter(F.col("doc_freq") >= min_doc_freq)
        .withColumn(
            "lift", prior_days * F.col("doc_freq") / (F.col("prior_freq") + prior_days)
        )
    )
    top_words = top_per_group(scored_words, ["written_on"], ranking_order("lift"), k)
    return top_words.select(
        "written_on", "place", "word", "doc_freq", "prior_freq", "lift"
    )


def build_word_timeline(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return (word, written_on, occurrences, doc_freq) per watchlist word and day.

    Covers the corpus's full date range, filling missing counts with zero.
    """
    dated_lines = with_date_columns(lines)
    usage = (
        lookup_join(tokens(dated_lines, "written_on", "doc"), watchlist, "word", "semi")
        .groupBy("word", "written_on")
        .agg(
            F.count("*").alias("occurrences"), F.count_distinct("doc").alias("doc_freq")
        )
    )
    date_range = dated_lines.select(
        F.sequence(F.min("written_on"), F.max("written_on"))
    ).scalar()
    date_spine = watchlist.select("word", date_range.alias("days")).select(
        "word", F.explode("days").alias("written_on")
    )
    return date_spine.join(usage, ["word", "written_on"], "left").fillna(
        0, ["occurrences", "doc_freq"]
    )
