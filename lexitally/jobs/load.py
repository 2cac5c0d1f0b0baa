"""Compact many small text files into one table for faster downstream scans."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.filesystem import require_absent
from lexitally.sources.tables import save_table
from lexitally.sources.text_files import read_files


def load_text_files(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write one row (folder, doc, text) per line to `table_path` and return the table."""
    require_absent(spark, table_path)
    return save_table(
        read_files(spark, input_path).select("folder", "doc", "text"), table_path
    )
