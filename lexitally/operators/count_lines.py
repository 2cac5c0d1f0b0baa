"""Parse the text output of earlier word count runs, given as rows (run_id, line_no, raw_line)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN
from lexitally.sources.stored import MAX_INT32


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add `word`, `count` and a rejection `reason`, which is null for valid lines."""
    line = F.col("raw_line")
    word = F.substring_index(line, "\t", 1)
    raw_count = F.substring_index(line, "\t", -1)
    count = raw_count.try_cast("long")
    reason = (
        F.when(line.isNull() | (line == ""), "empty_line")
        .when(F.size(F.split(line, "\t")) != 2, "not_two_fields")
        .when(~word.rlike(rf"\A{WORD_PATTERN}\z"), "bad_word")
        .when(raw_count.rlike(r"\A-[0-9]+\z"), "negative_count")
        .when(~raw_count.rlike(r"\A[0-9]+\z"), "bad_count")
        .when(count.isNull() | ~count.between(1, MAX_INT32), "count_out_of_range")
    )
    return lines.withColumns({"word": word, "count": count, "reason": reason})


def rejected_count_lines(lines: DataFrame) -> DataFrame:
    """Return (run_id, line_no, raw_line, reason) for malformed lines and overflowed counts."""
    rejected = _parse_lines(lines).filter(F.col("reason").isNotNull())
    return rejected.select("run_id", "line_no", "raw_line", "reason").distinct()


def _valid_lines(lines: DataFrame) -> DataFrame:
    valid = _parse_lines(lines).filter(F.col("reason").isNull())
    return valid.select("run_id", "line_no", "word", "count").distinct()


def counts_per_run(lines: DataFrame) -> DataFrame:
    """Aggregate the deduplicated valid lines into (run_id, word, occurrences)."""
    return (
        _valid_lines(lines)
        .groupBy("run_id", "word")
        .agg(F.sum("count").alias("occurrences"))
    )


def merge_count_lines(lines: DataFrame) -> DataFrame:
    """Aggregate the deduplicated valid lines across runs into (word, occurrences, runs)."""
    return (
        _valid_lines(lines)
        .groupBy("word")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("run_id").alias("runs"),
        )
    )
