"""Streaming job that consumes the file change feed described in `operators.changes`."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.maintenance import IncrementalIndex
from lexitally.operators.changes import (
    accepted_changes,
    change_entries,
    rejected_changes,
)
from lexitally.sources.scratch import cached
from lexitally.streaming.base import StreamJob


class IndexUpdates(StreamJob):
    """Maintain `index` as (word, doc, occurrences), handling late and duplicate changes.

    Each micro-batch appends entries for its own changes without reading the index.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.index = IncrementalIndex(spark, f"{path}/index")
        self.table = self.index.entries

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["change_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.index.quarantine.append(batch_id, rejected_changes(batch))
            self.table.append(batch_id, change_entries(accepted_changes(batch)))

    def result(self) -> DataFrame:
        return self.index.postings()
