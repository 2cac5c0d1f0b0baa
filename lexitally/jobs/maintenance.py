"""Incrementally update a stored index and its document frequencies from a file change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import changes as feed
from lexitally.operators.joins import lookup_join
from lexitally.operators.postings import postings
from lexitally.operators.tokenize import get_document_names
from lexitally.sources.scratch import checkpoint
from lexitally.sources.stored import DOC_FREQ_SCHEMA
from lexitally.sources.versioned import VersionedTable


class IncrementalIndex:
    """A stored inverted index whose merge cost is proportional to the size of the changes.

    A merge reads only the changed text and appends its entries as a new version, so the previous
    version stays readable after an interruption. Readers skip superseded entries, and compaction
    drops them. Merged change ids are tracked in `applied`, and rejected changes in `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = VersionedTable(
            spark, f"{path}/entries", feed.ENTRY_SCHEMA, merge=feed.live_entries
        )
        self.applied = VersionedTable(spark, f"{path}/applied", "change_id bigint")
        self.quarantine = VersionedTable(
            spark, f"{path}/rejected", feed.REJECTED_SCHEMA
        )

    def build(self, corpus: DataFrame) -> None:
        """Build the initial index version from `corpus` if none exists."""
        if self.entries.version() < 0:
            self.entries.replace(0, feed.initial_entries(postings(corpus)))

    def apply(self, changes: DataFrame) -> None:
        """Merge `changes` idempotently, allowing late, duplicate and already applied records."""
        rejected_df = _filter_new_changes(
            feed.rejected_changes(changes), self.quarantine
        )
        if not rejected_df.isEmpty():
            self.quarantine.append(self.quarantine.version() + 1, rejected_df)
        self._record_applied()
        accepted_df = _filter_new_changes(
            feed.accepted_changes(changes).distinct(), self.applied
        )
        if not accepted_df.isEmpty():
            self.entries.append(
                self.entries.version() + 1, feed.change_entries(accepted_df)
            )
            self._record_applied()

    def _record_applied(self) -> None:
        """Record newly merged change ids, including any missed by an interrupted run."""
        applied_version = self.applied.version()
        latest_version = self.entries.version()
        if applied_version < latest_version:
            markers_df = self.entries.appended_after(applied_version).filter(
                F.col("word").isNull()
            )
            self.applied.append(latest_version, markers_df.select("change_id"))

    def postings(self) -> DataFrame:
        """Return the current index as (word, doc, occurrences)."""
        return feed.current_postings(self.entries.read_unmerged())

    def compared_with(self, version: int) -> DataFrame:
        """Return (word, doc, held_before, held_now) for pairs present in `version` or later."""
        base_df = self.entries.read(as_of=version)
        delta_df = self.entries.appended_after(version)
        return feed.pair_history(base_df, delta_df)

    def differences_from(self, version: int) -> DataFrame:
        """Return the added and removed pairs of `compared_with`, using only changed documents."""
        delta_df = self.entries.appended_after(version)
        base_df = lookup_join(
            self.entries.read(as_of=version),
            get_document_names(delta_df),
            "doc",
            "semi",
        )
        return feed.pair_history(base_df, delta_df).filter(
            F.col("held_before") != F.col("held_now")
        )


def _filter_new_changes(changes: DataFrame, table: VersionedTable) -> DataFrame:
    return checkpoint(changes.join(table.read_unmerged(), "change_id", "anti"))


class FrequencyTable:
    """A versioned document frequency table kept in sync with an `IncrementalIndex`."""

    def __init__(self, spark: SparkSession, path: str):
        self.frequencies = VersionedTable(
            spark, path, DOC_FREQ_SCHEMA, _sum_frequency_deltas
        )

    def follow(self, index: IncrementalIndex) -> None:
        """Sync with `index` by merging the frequency deltas of changed documents."""
        current_version = self.frequencies.version()
        target_version = index.entries.version()
        if current_version >= target_version:
            return
        if current_version < 0:
            pairs_df = index.postings().select("word", F.lit(1).alias("doc_freq"))
            self.frequencies.replace(target_version, _sum_frequency_deltas(pairs_df))
        else:
            diff_df = index.differences_from(current_version)
            delta = F.when(F.col("held_now"), 1).otherwise(-1).alias("doc_freq")
            self.frequencies.append(
                target_version, _sum_frequency_deltas(diff_df.select("word", delta))
            )

    def report(self, since: int) -> DataFrame:
        """Return (word, old_doc_freq, new_doc_freq, outcome) for changes after version `since`."""
        base_df = self.frequencies.read(as_of=since)
        delta_df = _sum_frequency_deltas(self.frequencies.appended_after(since)).toDF(
            "word", "step"
        )
        old = F.coalesce("doc_freq", F.lit(0))
        new = old + F.col("step")
        outcome = (
            F.when(old == 0, "inserted").when(new == 0, "deleted").otherwise("updated")
        )
        report_df = delta_df.join(base_df, "word", "left").select(
            "word", old, new, outcome
        )
        return report_df.toDF("word", "old_doc_freq", "new_doc_freq", "outcome")


def _sum_frequency_deltas(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("word").agg(F.sum("doc_freq").alias("doc_freq"))
    return totals_df.filter(F.col("doc_freq") != 0)
