"""Streaming jobs over lines of text (line_id, doc, text, written_at, arrived_at).

The source may deliver duplicate or arbitrarily late lines, and results are independent of row order
and batching. That rules out watermarks, which drop rows depending on arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.filters import isin_with_pruning
from lexitally.functions.text import distinct_words
from lexitally.operators.counts import word_count
from lexitally.operators.joins import lookup_join
from lexitally.operators.postings import held_words
from lexitally.operators.ranking import (
    TOP_WORDS,
    ranking_order,
    numbered_listing,
    top_k,
    top_per_group,
)
from lexitally.operators.sketches import update_frequent_words
from lexitally.operators.tokenize import get_document_names, drop_null_docs
from lexitally.sources.scratch import cached
from lexitally.sources.stored import DOC_FREQ_SCHEMA
from lexitally.streaming.base import StreamJob

_COUNTS_SCHEMA = "word string, occurrences bigint"


def _sum_occurrences(rows: DataFrame) -> DataFrame:
    keys = [column for column in rows.columns if column != "occurrences"]
    return rows.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


class RunningWordCount(StreamJob):
    """Maintain running totals (word, occurrences), deduplicating lines by `line_id`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = self._open_table("totals", _COUNTS_SCHEMA, _sum_occurrences)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line_id", "text").dropDuplicates(["line_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, word_count(batch))


class RunningTopWords(StreamJob):
    """Publish the top `k` words by document frequency (line_no, word, doc_freq) after each batch.

    A document counts once per word, so a state table stores the (word, doc) pairs already counted.
    Each batch looks up only its previously seen documents, and only in the batches that contained
    them. Frequencies never decrease, so the only candidates for the new top `k` are the previous
    top `k` and the words updated by the batch.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_WORDS):
        super().__init__(spark, path)
        self._k = k
        self._documents = self._open_table("documents", "doc string, batch_id bigint")
        self._counted = self._open_table(
            "counted", "word string, doc string, batch_id bigint", sort_by="batch_id"
        )
        self._frequencies = self._open_table(
            "frequencies", DOC_FREQ_SCHEMA, self._totals
        )
        self.table = self._open_table("ranking", DOC_FREQ_SCHEMA)

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("doc_freq").alias("doc_freq"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self._frequencies.version() < self.table.version():
            raise ValueError(
                f"{self._path} has a ranking without its counts; use a new path"
            )
        return drop_null_docs(stream).select(F.col("doc").cast("string"), "text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        self._documents.append(
            batch_id, get_document_names(batch).select("doc", batch_id_col)
        )
        new_pairs = self._not_counted(held_words(batch), batch_id)
        self._counted.append(batch_id, new_pairs.select("word", "doc", batch_id_col))
        increments = self._counted.appended_after(batch_id - 1).withColumn(
            "doc_freq", F.lit(1)
        )
        self._frequencies.append(batch_id, self._totals(increments))

        candidates = self._frequencies.appended_after(batch_id - 1).union(
            self.table.read()
        )
        totals = self._totals(
            self._frequencies.read_unmerged().join(candidates, "word", "semi")
        )
        self.table.replace(batch_id, top_k(totals, self._k))

    def _not_counted(self, pairs: DataFrame, batch_id: int) -> DataFrame:
        batch_docs = self._documents.appended_after(batch_id - 1)
        seen_docs = self._documents.read(as_of=batch_id - 1).join(
            batch_docs, "doc", "semi"
        )
        batch_ids = [
            prior_id
            for (prior_id,) in seen_docs.select("batch_id").distinct().collect()
        ]
        if not batch_ids:
            return pairs
        counted = self._counted.read_unmerged().filter(
            isin_with_pruning("batch_id", batch_ids)
        )
        seen_pairs = lookup_join(
            counted, get_document_names(seen_docs), "doc", "semi", stored=True
        )
        return pairs.join(seen_pairs.select("word", "doc"), ["word", "doc"], "anti")

    def result(self) -> DataFrame:
        return numbered_listing(self.table.read())


class WindowTopWords(StreamJob):
    """Rank the top non-stop words per sliding window as (window_start, place, word, occurrences).

    A window spans `panes` consecutive panes, and each occurrence is counted once, in its pane.
    Lines with no `written_at`, or delayed by more than `max_delay`, are quarantined in `set_aside`.
    Each batch re-ranks only the affected windows, reading only the counts for their panes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: DataFrame,
        k: int = 10,
        pane: timedelta = timedelta(hours=6),
        panes: int = 4,
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, path)
        self._stop_words = stop_words
        self._k = k
        self._pane_seconds = int(pane.total_seconds())
        self._panes = panes
        self._max_delay_micros = max_delay // timedelta(microseconds=1)
        self.set_aside = self._open_table(
            "set_aside",
            "line_id bigint, doc string, text string, written_at timestamp, arrived_at timestamp, "
            "reason string",
        )
        schema = f"pane_no bigint, {_COUNTS_SCHEMA}"
        self._counts = self._open_table(
            "panes", schema, _sum_occurrences, sort_by="pane_no"
        )
        self.table = self._open_table(
            "rankings",
            f"first_pane bigint, place int, {_COUNTS_SCHEMA}, batch_id bigint",
            self._newest_rankings,
        )

    @staticmethod
    def _newest_rankings(rows: DataFrame) -> DataFrame:
        # A window's ranking never shrinks, so a newer version overwrites every earlier rank.
        latest_entry = F.max(F.struct("batch_id", "word", "occurrences")).alias(
            "newest"
        )
        latest = rows.groupBy("first_pane", "place").agg(latest_entry)
        return latest.select("first_pane", "place", "newest.*").select(*rows.columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
        reason = F.when(delay.isNull(), "undated").when(
            delay > self._max_delay_micros, "late"
        )
        lines = stream.select("line_id", "doc", "text", "written_at", "arrived_at")
        return lines.dropDuplicates(["line_id"]).withColumn("reason", reason)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.set_aside.append(batch_id, batch.filter(F.col("reason").isNotNull()))
            pane_no = F.floor(F.unix_seconds("written_at") / self._pane_seconds)
            on_time = batch.filter(F.col("reason").isNull()).withColumn(
                "pane_no", pane_no
            )
            counts = lookup_join(
                word_count(on_time, ["pane_no"]), self._stop_words, "word", "anti"
            )
            self._counts.append(batch_id, counts)
        # Safe to collect: only a few panes per day of event time, regardless of the line count.
        updated = (
            self._counts.appended_after(batch_id - 1)
            .select("pane_no")
            .distinct()
            .collect()
        )
        windows = {
            pane_no - offset for (pane_no,) in updated for offset in range(self._panes)
        }
        rankings = self._rank(windows).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        self.table.append(batch_id, rankings)

    def _rank(self, first_panes: set[int]) -> DataFrame:
        required_panes = {
            first + offset for first in first_panes for offset in range(self._panes)
        }
        window_starts = F.sequence(F.col("pane_no") - (self._panes - 1), "pane_no")
        window_counts = _sum_occurrences(
            self._counts.read_unmerged()
            .filter(isin_with_pruning("pane_no", required_panes))
            .select(F.explode(window_starts).alias("first_pane"), "word", "occurrences")
            .filter(isin_with_pruning("first_pane", first_panes))
        )
        return top_per_group(
            window_counts, ["first_pane"], ranking_order("occurrences"), self._k
        )

    def result(self) -> DataFrame:
        start = F.timestamp_seconds(F.col("first_pane") * self._pane_seconds).alias(
            "window_start"
        )
        return self.table.read().select(start, "place", "word", "occurrences")


class FirstOccurrences(StreamJob):
    """Track each word's earliest line (word, written_at, line_id, doc), allowing for late data."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = self._open_table(
            "sightings",
            "word string, written_at timestamp, line_id bigint, doc string",
            self._earliest,
        )

    @staticmethod
    def _earliest(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("written_at", "line_id", "doc")).alias("first")
        return rows.groupBy("word").agg(first).select("word", "first.*")

    def prepare(self, stream: DataFrame) -> DataFrame:
        word = F.explode(distinct_words("text")).alias("word")
        return stream.dropna(subset="written_at").select(
            word, "written_at", "line_id", "doc"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, self._earliest(batch))


class HeavyHitters(StreamJob):
    """Report (word, occurrences_estimate) for words with a relative frequency above 1 / `one_in`.

    The state is a Misra-Gries summary with 4 * `one_in` counters, plus a null-word row holding the
    total word count T. With s = T / `one_in`, every word with a count above s is reported, none
    below s / 2 is reported, and estimates undercount by at most s / 4.
    """

    def __init__(self, spark: SparkSession, path: str, one_in: int = 1000):
        super().__init__(spark, path)
        self._one_in = one_in
        self.table = self._open_table("summary", _COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        summary = update_frequent_words(
            self.table.read(), batch, counters=4 * self._one_in
        )
        self.table.replace(batch_id, summary)

    def result(self) -> DataFrame:
        summary = self.table.read()
        total = (
            summary.filter(F.col("word").isNull()).select(F.sum("occurrences")).scalar()
        )
        is_heavy = F.col("word").isNotNull() & (
            F.col("occurrences") * 2 * self._one_in >= total
        )
        return summary.filter(is_heavy).toDF("word", "occurrences_estimate")
