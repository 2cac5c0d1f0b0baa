"""Streaming jobs that ingest text files on arrival, using `sources.text_files.watch_files`."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import distinct_words
from lexitally.operators.counts import word_count
from lexitally.operators.tokenize import tokens
from lexitally.sources import filesystem
from lexitally.sources.scratch import cached
from lexitally.sources.task_files import is_pyarrow_readable
from lexitally.sources.text_files import register_new_files, watch_files
from lexitally.streaming.base import StreamJob
from lexitally.streaming.combining import map_side_combine


class FileStreamJob(StreamJob):
    """A streaming job whose source is `watch_files`."""

    def ledger(self, input_path: str) -> str | None:
        """Return the ledger path for watching `input_path`. The ledger shares the checkpoint's lifetime.

        Return None if the job first started without a ledger, or if only Spark can read its input.
        """
        ledger_path = f"{self._path}/ledger"
        if filesystem.exists(self._spark, ledger_path):
            return ledger_path
        has_checkpoint = filesystem.exists(self._spark, f"{self._path}/checkpoint")
        return (
            ledger_path
            if not has_checkpoint and is_pyarrow_readable(self._spark, input_path)
            else None
        )

    @contextmanager
    def watching(self, input_path: str, interval: str = "1 minute") -> Iterator[None]:
        """Within this context, poll for new files every `interval` and process them in the background.

        One streaming query updates the ledger and another consumes it.
        `spark.streams.awaitAnyTermination` raises if either query fails.
        """
        spark = self._spark
        ledger = self.ledger(input_path)
        with ExitStack() as stack:
            processing_query = self.start(
                watch_files(spark, input_path, ledger=ledger), interval
            )
            stack.callback(processing_query.stop)
            if ledger is not None:
                ticks = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
                listing_query = (
                    ticks.writeStream.option(
                        "checkpointLocation", f"{self._path}/ticks"
                    )
                    .trigger(processingTime=interval)
                    .foreachBatch(
                        lambda *_: register_new_files(spark, input_path, ledger)
                    )
                    .start()
                )
                stack.callback(listing_query.stop)
            yield


class NewFilesWordCount(FileStreamJob):
    """Maintain word totals (word, occurrences, last_week), counting only new files on each run.

    Create the job with the scheduled run's logical date and call `catch_up`. `last_week` is the
    Monday of the week of the last run that counted the word. The ledger, or the checkpoint if there
    is none, tracks every ingested file, and the `counted_files` table lists the non-empty ones.
    """

    def __init__(self, spark: SparkSession, path: str, run_date: date | None = None):
        super().__init__(spark, path)
        self._week = F.trunc(F.lit(run_date or datetime.now(UTC).date()), "week")
        self.counted_files = self._open_table(
            "files", "file_path string, week_start date"
        )
        self.table = self._open_table(
            "totals", "word string, occurrences bigint, last_week date", self._totals
        )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences"),
            F.max("last_week").alias("last_week"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_path", "text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            files = batch.select("file_path").distinct()
            self.counted_files.append(
                batch_id, files.withColumn("week_start", self._week)
            )
            self.table.append(
                batch_id, word_count(batch).withColumn("last_week", self._week)
            )


class FolderWordCount(FileStreamJob):
    """Maintain running totals (word, occurrences, doc_freq) for watched folders.

    A file with the same base name can arrive later, so (word, doc) pairs are kept in state and
    deduplicated across micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = self._open_table(
            "totals", "word string, occurrences bigint, doc_freq bigint", self._totals
        )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("doc_freq").alias("doc_freq"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        occurrences = tokens(
            stream, F.lit(1).alias("occurrences"), F.lit(0).alias("doc_freq")
        )
        word_doc_pairs = stream.select(
            F.explode(distinct_words("text")).alias("word"), "doc"
        )
        doc_freq_increments = (
            map_side_combine(word_doc_pairs, word_doc_pairs.columns)
            .dropDuplicates()
            .select("word", F.lit(0).alias("occurrences"), F.lit(1).alias("doc_freq"))
        )
        return occurrences.unionByName(doc_freq_increments)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, self._totals(batch))
