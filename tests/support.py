"""Helpers for building small inputs and for comparing results."""

import io
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally.session import build_session
from lexitally.sources.scratch import CHECKPOINT_SETTING


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session with a large UTC offset to catch time-zone-dependent results."""
    spark = build_session(
        "lexitally tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not spark.conf.get(CHECKPOINT_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_tables_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL with each table in `tables_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, tables_dir))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    schema = pa.schema(
        (field.name, _normalize_type(field.type)) for field in table.schema
    )
    sort_keys = [
        f.name
        for f in schema
        if f.type != pa.float64() and not pa.types.is_list(f.type)
    ]
    return table.cast(schema).sort_by([(key, "ascending") for key in sort_keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            pytest.fail(
                f"{actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with `sort_nulls_first`."""
    return sort_nulls_first(_to_tuples(df.toArrow()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with None before any other value."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_corpus(
    spark: SparkSession, lines: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    """Build a corpus DataFrame (line_id, doc, text) from (doc, text) pairs."""
    rows = [(line_id, doc, text) for line_id, (doc, text) in enumerate(lines)]
    return make_df(spark, rows, "line_id bigint, doc string, text string")


def make_arrow_table(data: Iterable[tuple], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    return spark.createDataFrame(
        make_arrow_table(data, schema), StructType.fromDDL(schema)
    )


def split_words(text: str | None) -> list[str]:
    """Tokenize text into words. This is the pure-Python reference implementation."""
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def corrupt_parquet_pages(parquet_file: Path) -> None:
    """Deliberately corrupt all but the footer, so that a scan fails unless it skips the file."""
    content = parquet_file.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    parquet_file.write_bytes(
        content[:4].ljust(footer_start, b"\xff") + content[footer_start:]
    )
    parquet_file.with_name(f".{parquet_file.name}.crc").unlink()


def read_part_files(directory: Path | str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()
