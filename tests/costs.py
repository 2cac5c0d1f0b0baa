"""Measure execution cost using the task metrics in Spark's in-process status store."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ExecutionMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    # Total size of the shuffle files remaining on disk after execution.
    left_bytes: int = 0
    # Total size of the task results sent to the driver.
    result_bytes: int = 0
    # Maximum across stages of the mean number of shuffle rows written per task.
    shuffled_rows_per_task: float = 0


@contextmanager
def capture_metrics(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the `with` block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_stage = context.dagScheduler().nextStageId()
    sizes_before = _get_shuffle_file_sizes(spark)
    yield metrics
    sizes_after = _get_shuffle_file_sizes(spark)
    metrics.left_bytes = sum(
        sizes_after[file] for file in sizes_after.keys() - sizes_before.keys()
    )
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.result_bytes += stage.resultSize()
            rows_per_task = stage.shuffleWriteRecords() / max(stage.numTasks(), 1)
            metrics.shuffled_rows_per_task = max(
                metrics.shuffled_rows_per_task, rows_per_task
            )


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for folder in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for file in Path(folder.getPath()).glob("*/shuffle_*.data"):
            # Spark may concurrently clean up shuffle files from an earlier test.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def random_lines(
    spark: SparkSession, num_docs: int, num_words: int, vocab_size: int
) -> DataFrame:
    """Generate single-line documents of `num_words` pseudorandom words each."""
    word_expr = f"concat('w', pmod(xxhash64(id, place), {vocab_size}))"
    return spark.range(0, num_docs, 1, 2).selectExpr(
        "id AS line_id",
        "'folder' AS folder",
        "concat('d', id) AS doc",
        "0L AS byte_offset",
        "timestamp_seconds(id) AS written_at",
        f"array_join(transform(sequence(1, {num_words}), place -> {word_expr}), ' ') AS text",
    )
