"""Base class for streaming jobs, providing state storage and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexitally.session import is_local, override_settings
from lexitally.sources.versioned import VersionedTable

# Defaults that the session can override. RocksDB keeps state off-heap, so it can exceed the heap size.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing speeds up commits but slows restarts, which suits long-running jobs.
_STATE_CHANGELOG_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path` on a shared file system.

    Micro-batch N is stored as version N of the job's tables, with `table` written last. Spark
    replays uncommitted batches and table writes are idempotent per version, so no data is lost or
    duplicated. To resume, recreate the job with the same path.
    """

    output_mode = "append"
    table: VersionedTable

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def result(self) -> DataFrame:
        """Return the result as of the last stored micro-batch. Safe to call while the stream runs."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process `stream` in the background, triggering a micro-batch every `interval`."""
        with override_settings(
            self._spark,
            self._settings(_STATE_STORE_SETTINGS | _STATE_CHANGELOG_SETTINGS),
        ):
            return self._launch(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with override_settings(self._spark, self._settings(_STATE_STORE_SETTINGS)):
            self._launch(stream, availableNow=True).awaitTermination()

    def _open_table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._path}/{name}", schema, merge, sort_by=sort_by
        )

    def _settings(self, state_settings: dict[str, str]) -> dict[str, str]:
        # By default, a file stream launches one task per file just to look up its size.
        cores = str(self._spark.sparkContext.defaultParallelism)
        defaults = {**state_settings, _LISTING_PARALLELISM_SETTING: cores}
        settings = {
            key: self._spark.conf.get(key, value) for key, value in defaults.items()
        }
        if is_local(self._spark):
            # Every partition commits a state store per micro-batch; local mode needs only one per core.
            settings["spark.sql.shuffle.partitions"] = cores
        return settings

    def _launch(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .trigger(**trigger_options)
            .foreachBatch(self._take_batch)
            .start()
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() < batch_id:
            self.store(batch, batch_id)
        else:
            # This batch is already stored, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
