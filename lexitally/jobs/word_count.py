"""Jobs that write word counts as TSV, sorted by word."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.count_lines import merge_count_lines, rejected_count_lines
from lexitally.operators.counts import word_count
from lexitally.operators.ranking import sort_by_word
from lexitally.sources.filesystem import require_absent
from lexitally.sources.listings import write_tsv
from lexitally.sources.scratch import materialize
from lexitally.sources.tables import save_table
from lexitally.sources.text_files import read_lines


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count words in text files and write the counts to `output_path`, which must not exist."""
    require_absent(spark, output_path)
    write_tsv(sort_by_word(word_count(read_lines(spark, input_path))), output_path)


def merge_count_outputs(
    lines: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Sum previous word count outputs, given as (run_id, line_no, raw_line), into a new output.

    Invalid lines are written to a table at `quarantine_path` with a rejection reason.
    Returns (word, occurrences, runs).
    """
    require_absent(lines.sparkSession, output_path, quarantine_path)
    save_table(rejected_count_lines(lines), quarantine_path)
    merged_df = materialize(merge_count_lines(lines))
    write_tsv(sort_by_word(merged_df), output_path, "occurrences")
    return merged_df
