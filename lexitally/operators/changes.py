"""Apply a document change feed (change_id, doc, change_kind, text, changed_at).

A "put" replaces a document's text, an "append" adds to it and a "delete" removes it; changes take
effect in the order of `changed_at`, then `change_id`. No replay is needed: a put or delete *resets*
its document, and a text is live if and only if its document has no newer reset. The result is
therefore independent of the order in which changes arrive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_week
from lexitally.operators.counts import document_frequency
from lexitally.operators.joins import lookup_join
from lexitally.operators.ordering import rows_before
from lexitally.operators.ranking import TOP_WORDS, ranking_order, top_per_group
from lexitally.operators.tokenize import tokens
from lexitally.sources.scratch import checkpoint

# An index entry is a posting plus the change that produced it, or nulls if it is from the initial
# corpus. Every change also produces one entry with a null word: a reset marker if `occurrences` is
# also null, otherwise an append marker that only records that the change was received.
ENTRY_SCHEMA = "word string, doc string, occurrences bigint, changed_at timestamp, change_id bigint"
REJECTED_SCHEMA = (
    "change_id bigint, doc string, change_kind string, text string, changed_at timestamp, "
    "reason string"
)

_CHANGE_COLUMNS = ["change_id", "doc", "change_kind", "text", "changed_at"]


def _rejection_reason() -> Column:
    kind = F.col("change_kind")
    return F.when(F.col("doc").isNull(), "missing_doc").when(
        kind.isNull() | ~kind.isin("put", "append", "delete"), "unknown_change_kind"
    )


def _is_reset() -> Column:
    return F.col("change_kind") != "append"


def _adds_text() -> Column:
    return F.col("change_kind") != "delete"


def _change_order_key() -> Column:
    """Return the sort key of a change. Initial text has null fields, so it sorts first."""
    return F.struct("changed_at", "change_id")


def _is_at_or_after_reset() -> Column:
    return F.col("reset").isNull() | (_change_order_key() >= F.col("reset"))


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a non-null `doc` and a known `change_kind`."""
    return changes.filter(_rejection_reason().isNull()).select(*_CHANGE_COLUMNS)


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, with a rejection `reason`."""
    with_reason = changes.select(*_CHANGE_COLUMNS, _rejection_reason().alias("reason"))
    return with_reason.filter(F.col("reason").isNotNull()).distinct()


def initial_entries(postings: DataFrame) -> DataFrame:
    """Convert the initial postings to index entries with null change metadata."""
    return postings.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
    )


def change_entries(accepted: DataFrame) -> DataFrame:
    """Build index entries from accepted changes, which must already be deduplicated."""
    change_keys = ["doc", "changed_at", "change_id"]
    new_postings = (
        tokens(accepted.filter(_adds_text()), *change_keys)
        .groupBy("word", *change_keys)
        .agg(F.count("*").alias("occurrences"))
    )
    markers = accepted.select(
        *change_keys, F.when(~_is_reset(), 0).alias("occurrences")
    )
    return new_postings.unionByName(markers, allowMissingColumns=True)


def _with_latest_reset(entries: DataFrame) -> DataFrame:
    """Add the latest `reset` of each entry's document, and a flag for whether it has `changed`."""
    changed_docs = (
        entries.filter(F.col("change_id").isNotNull())
        .select(
            "doc",
            F.when(F.col("occurrences").isNull(), _change_order_key()).alias("reset"),
        )
        .distinct()
        .groupBy("doc")
        .agg(F.max("reset").alias("reset"), F.lit(True).alias("changed"))
    )
    return lookup_join(entries, changed_docs, "doc", "left").fillna({"changed": False})


def live_entries(entries: DataFrame) -> DataFrame:
    """Drop append markers and superseded entries. Keep the latest reset to supersede late data."""
    entries = entries.filter("occurrences IS DISTINCT FROM 0")
    return (
        _with_latest_reset(entries)
        .filter(_is_at_or_after_reset())
        .select(*entries.columns)
    )


def current_postings(entries: DataFrame) -> DataFrame:
    """Return (word, doc, occurrences) after all changes, shuffling only changed documents' rows."""
    live = _with_latest_reset(entries).filter(
        _is_at_or_after_reset() & F.col("word").isNotNull()
    )
    changed = live.filter("changed").groupBy("word", "doc")
    aggregated = changed.agg(F.sum("occurrences").alias("occurrences"))
    return (
        live.filter(~F.col("changed"))
        .select(*aggregated.columns)
        .unionByName(aggregated)
    )


def pair_history(previous_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return (word, doc, held_before, held_now) from live `previous_entries` and `new_entries`."""
    entries = previous_entries.withColumn("is_earlier", F.lit(True)).unionByName(
        new_entries.withColumn("is_earlier", F.lit(False))
    )
    postings = _with_latest_reset(entries).filter(F.col("word").isNotNull())
    changed = (
        postings.filter("changed")
        .groupBy("word", "doc")
        .agg(
            F.bool_or("is_earlier").alias("held_before"),
            F.bool_or(_is_at_or_after_reset()).alias("held_now"),
        )
    )
    unchanged = postings.filter(~F.col("changed")).select(
        "word", "doc", F.lit(True), F.lit(True)
    )
    return changed.union(unchanged)


def top_words_history(
    corpus: DataFrame, changes: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top `k` words at the end of each week that has a change.

    The output is (week_start, place, word, doc_freq). All text is tokenized once. A document
    contains a word during intervals of weeks, so a word's document frequency in a week is the
    running sum of interval starts (+1) and ends (-1).
    """
    accepted = accepted_changes(changes).withColumn(
        "week_start", utc_week("changed_at")
    )
    weeks = accepted.agg(F.sort_array(F.collect_set("week_start"))).collect()[0][0]
    week_array = F.lit(weeks).cast("array<date>")
    accepted = accepted.withColumn(
        "week_no", F.array_position(week_array, F.col("week_start"))
    )

    word_window = Window.partitionBy("word").orderBy("week_no")
    freq_intervals = (
        _weekly_frequency_deltas(corpus.select("doc", "text"), accepted)
        .groupBy("word", F.greatest("week_no", F.lit(1)).cast("int").alias("week_no"))
        .agg(F.sum("step").alias("step"))
        .withColumn("doc_freq", F.sum("step").over(word_window))
        .withColumn("next_no", F.lead("week_no", 1, len(weeks) + 1).over(word_window))
        .filter((F.col("doc_freq") > 0) & (F.col("week_no") < F.col("next_no")))
    )
    active_weeks = F.slice(week_array, "week_no", F.col("next_no") - F.col("week_no"))
    weekly = freq_intervals.select(
        F.explode(active_weeks).alias("week_start"), "word", "doc_freq"
    )
    top_k = top_per_group(weekly, ["week_start"], ranking_order(), k)
    return top_k.select("week_start", "place", "word", "doc_freq")


def _weekly_frequency_deltas(corpus: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return document frequency deltas (word, week_no, step), with the initial corpus as week 0."""
    week_zero = F.lit(0).cast("long").alias("week_no")
    changed_docs = checkpoint(accepted.select("doc").distinct())
    later_weeks = rows_before(["doc"], F.desc("week_no"))
    next_reset = F.min(F.when(F.col("reset").isNotNull(), F.col("week_no"))).over(
        later_weeks
    )
    doc_weeks = (
        accepted.groupBy("doc", "week_no")
        .agg(F.max(F.when(_is_reset(), _change_order_key())).alias("reset"))
        .unionByName(changed_docs.select("doc", week_zero), allowMissingColumns=True)
        .withColumn("until", next_reset)
    )
    texts = corpus.select("doc", "text", week_zero).unionByName(
        accepted.filter(_adds_text()), allowMissingColumns=True
    )
    live_texts = lookup_join(texts, doc_weeks, ["doc", "week_no"]).filter(
        _is_at_or_after_reset()
    )
    intervals = (
        tokens(live_texts, "doc", "week_no", "until")
        .groupBy("word", "doc", "until")
        .agg(F.min("week_no").alias("since"))
    )
    deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "week_no", "step"
    )
    unchanged = document_frequency(
        lookup_join(corpus, changed_docs, "doc", "anti", stored=True)
    )
    return (
        intervals.select("word", deltas)
        .dropna(subset="week_no")
        .unionByName(
            unchanged.select("word", week_zero, F.col("doc_freq").alias("step"))
        )
    )
