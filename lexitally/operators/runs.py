"""Compare consecutive runs using only their stored outputs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.numeric import max_by_with_tiebreak
from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import checkpoint, materialize

_RUN_PAIR_KEY = ["run_id", "previous_run_id"]


def _align_with_previous_run(df: DataFrame, value_col: str) -> DataFrame:
    """Return (run_id, previous_run_id, word, now, before) per word in a run or the previous run.

    Input rows (run_id, word, `value_col`) with the same run and word are treated as duplicates.
    Missing values are null.
    """
    run_window = Window.orderBy("run_id")
    runs = (
        df.select("run_id")
        .distinct()
        .select(
            "run_id",
            F.lag("run_id").over(run_window).alias("earlier"),
            F.lead("run_id").over(run_window).alias("later"),
        )
    )
    null = F.lit(None)
    stacked = F.stack(
        F.lit(2),
        "run_id",
        "earlier",
        value_col,
        null,
        "later",
        "run_id",
        null,
        value_col,
    )
    return (
        lookup_join(df, runs, "run_id")
        .select("word", stacked.alias(*_RUN_PAIR_KEY, "now", "before"))
        .dropna(subset=_RUN_PAIR_KEY)
        .groupBy(*_RUN_PAIR_KEY, "word")
        .agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in ("now", "before"))
        )
    )


def index_differences(indexes: DataFrame) -> DataFrame:
    """Diff each run's index (run_id, word, docs) against the previous run's, in `run_id` order.

    Returns (run_id, previous_run_id, doc, outcome, kept_words, added_words, removed_words) for
    every document in either index. The outcome is "added", "removed", "changed" or "unchanged".
    A word's two posting lists are compared within one row, so only counts are shuffled by document.
    """
    current, previous = (
        F.array_compact(F.coalesce(side, F.array())) for side in ("now", "before")
    )
    diffs = {
        "kept_words": F.array_intersect(current, previous),
        "added_words": F.array_except(current, previous),
        "removed_words": F.array_except(previous, current),
    }
    kept, added, removed = map(F.col, diffs)
    outcome = (
        F.when(kept + removed == 0, "added")
        .when(kept + added == 0, "removed")
        .when(added + removed == 0, "unchanged")
        .otherwise("changed")
    )
    return (
        _align_with_previous_run(indexes, "docs")
        .select(
            *_RUN_PAIR_KEY, F.posexplode(F.array(*diffs.values())).alias("fate", "docs")
        )
        .select(*_RUN_PAIR_KEY, "fate", F.explode("docs").alias("doc"))
        .groupBy(*_RUN_PAIR_KEY, "doc")
        .agg(
            *(
                F.count_if(F.col("fate") == i).alias(name)
                for i, name in enumerate(diffs)
            )
        )
        .select(*_RUN_PAIR_KEY, "doc", outcome.alias("outcome"), *diffs)
    )


def count_drift(counts: DataFrame) -> DataFrame:
    """Measure drift between consecutive runs, given distinct (run_id, word, occurrences) rows.

    Returns (run_id, previous_run_id, divergence, top_mover). `divergence` is the Jensen-Shannon
    divergence of the word distributions in bits, from 0 (identical) to 1 (no words in common).
    `top_mover` is the word whose relative frequency changed most. Changes are rounded to nine
    decimals, and ties are broken by word in ascending order.
    """
    counts = materialize(counts)
    totals = checkpoint(
        counts.groupBy("run_id").agg(F.sum("occurrences").alias("total"))
    )
    word_probs = lookup_join(counts, totals, "run_id", stored=True).selectExpr(
        "run_id", "word", "occurrences / total AS share"
    )
    current, previous = F.col("now"), F.col("before")

    def kl_term(prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (current + previous))
        ).otherwise(0.0)

    return (
        _align_with_previous_run(word_probs, "share")
        .fillna(0.0, ["now", "before"])
        .withColumn("move", F.round(F.abs(current - previous), 9))
        .groupBy(*_RUN_PAIR_KEY)
        .agg(
            (F.sum(kl_term(current) + kl_term(previous)) / 2).alias("divergence"),
            max_by_with_tiebreak("word", "move").alias("top_mover"),
        )
    )
