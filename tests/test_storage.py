"""Test TSV files, stored tables, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexitally import (
    load_doc_freq,
    load_index,
    read_tsv,
    save_doc_freq,
    save_index,
    write_tsv,
)
from lexitally.operators.index import index_blocks
from lexitally.session import override_settings
from lexitally.sources.listings import write_tsv_per_group
from lexitally.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_workspace,
)
from lexitally.sources.stored import DOC_FREQ_SCHEMA, fetch_blocks, save_sorted_index
from lexitally.sources.tables import read_table
from lexitally.sources.versioned import VersionedTable
from tests.support import (
    make_df,
    read_part_files,
    get_query_plan,
    collect_sorted,
    write_files,
)

EDGE_CASE_ROWS = [
    ('"q"', 1),
    ("a\\b", 2**31 - 1),
    ("null", 3),
    ("\ufeffmark", 4),
    ("\U0001f33f", 5),
]


def test_tsv_is_unquoted_and_sorted_across_part_files(spark, tmp_path):
    path = str(tmp_path / "out")
    write_tsv(
        make_df(spark, EDGE_CASE_ROWS, DOC_FREQ_SCHEMA).repartitionByRange(5, "word"),
        path,
    )
    assert len(list(Path(path).glob("part-*"))) == 5
    assert read_part_files(path) == "".join(
        f"{word}\t{n}\n" for word, n in EDGE_CASE_ROWS
    )
    assert collect_sorted(read_tsv(spark, path, "n")) == [
        (i, *row) for i, row in enumerate(EDGE_CASE_ROWS, 1)
    ]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [f"w{n}\t{n}\n" for n in range(1, 3001)]
    path = write_files(
        tmp_path, {"part-0": "".join(lines[:100]), "part-1": "".join(lines[100:])}
    )
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_sorted(read_tsv(spark, path, "n")) == [
            (n, f"w{n}", n) for n in range(1, 3001)
        ]


def test_writes_sorted_tsv_per_group(spark, tmp_path):
    data = [
        (group, f"w{n}", n * 37 % 50)
        for n in range(50)
        for group in ("x", "y z", "b", "c")
    ]
    df = make_df(spark, data, f"folder string, {DOC_FREQ_SCHEMA}")
    write_tsv_per_group(df, str(tmp_path / "out"), "folder", "doc_freq", ["doc_freq"])
    expected = "".join(
        f"{word}\t{n}\n" for n, word in sorted({(n, word) for _, word, n in data})
    )
    for group in ("x", "y z", "b", "c"):
        assert read_part_files(tmp_path / "out" / f"folder={group}") == expected


@pytest.mark.parametrize("data", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize("format", ["parquet", "sequencefile"])
def test_doc_freq_round_trip(spark, tmp_path, format, data):
    path = str(tmp_path / "table")
    doc_freq_df = make_df(spark, data, DOC_FREQ_SCHEMA)
    save_doc_freq(doc_freq_df.repartition(3), path, format)
    with pytest.raises(FileExistsError):
        save_doc_freq(doc_freq_df, path, format)
    assert collect_sorted(load_doc_freq(spark, path, format)) == data


@pytest.mark.parametrize("load", [load_doc_freq, load_index])
def test_load_rejects_incomplete_write_or_unknown_layout(spark, tmp_path, load):
    save_doc_freq(
        make_df(spark, EDGE_CASE_ROWS, DOC_FREQ_SCHEMA), str(tmp_path / "table")
    )
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))
    (tmp_path / "table/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "table"))


def test_sequence_files_have_text_keys_and_32_bit_values(spark, tmp_path):
    save_doc_freq(
        make_df(spark, EDGE_CASE_ROWS, DOC_FREQ_SCHEMA),
        str(tmp_path / "t"),
        "sequencefile",
    )
    header = next((tmp_path / "t").glob("part-*")).read_bytes()[:80]
    assert header.startswith(b"SEQ")
    assert b"org.apache.hadoop.io.Text org.apache.hadoop.io.IntWritable" in header


def test_sequence_file_raises_clear_error_on_32_bit_overflow(spark, tmp_path):
    doc_freq_df = make_df(spark, [("a", 1), ("big", 2**31)], DOC_FREQ_SCHEMA)
    with pytest.raises(Exception, match="2147483648 of 'big' does not fit"):
        save_doc_freq(doc_freq_df, str(tmp_path / "t"), "sequencefile")


def test_index_word_lookup_uses_predicate_pushdown(spark, tmp_path):
    path = str(tmp_path / "index")
    index_df = make_df(
        spark, [("b", ["x"]), ("a", ["x", "y"])], "word string, docs array<string>"
    )
    save_index(index_df, path)
    result_df = load_index(spark, path).filter(F.col("word") == "a")
    assert collect_sorted(result_df) == [("a", ["x", "y"])]
    assert "EqualTo(word,a)" in get_query_plan(result_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_index(index_df, path)


def test_blocks_are_clustered_by_word_for_data_skipping(spark, tmp_path):
    path = str(tmp_path / "blocks")
    pairs = [(f"w{word}", f"d{doc}") for word in range(200) for doc in range(5)]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = index_blocks(make_df(spark, pairs, "word string, doc string"), 2)
        save_sorted_index(blocks_df, path, "block_no")
    assert collect_sorted(fetch_blocks(spark, path, "w77", from_doc="d3")) == [
        ("w77", 2, "d2", "d3", ["d2", "d3"]),
        ("w77", 3, "d4", "d4", ["d4"]),
    ]
    footers = [pq.read_metadata(file) for file in Path(path).glob("part-*")]
    word_stats = [footer.row_group(0).column(0).statistics for footer in footers]
    assert (
        sum(stats.min <= "w77" <= stats.max for stats in word_stats)
        <= 2
        < len(word_stats)
    )


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 999, 1, 1).write.parquet(str(tmp_path / "few.parquet"))
    spark.range(0, 999, 1, parallelism).write.parquet(str(tmp_path / "many.parquet"))
    assert (
        read_table(spark, str(tmp_path), "few", spread=True).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_query_plan(
        read_table(spark, str(tmp_path), "many", spread=True)
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_doc_freq(df):
            return df.groupBy("word").agg(F.sum("doc_freq").alias("doc_freq"))

        return VersionedTable(
            spark, str(tmp_path), DOC_FREQ_SCHEMA, sum_doc_freq, compact_after=3
        )

    @pytest.fixture
    def one(self, spark):
        return make_df(spark, [("a", 1)], DOC_FREQ_SCHEMA)

    def test_starts_empty(self, table):
        assert (table.version(), collect_sorted(table.read())) == (-1, [])

    def test_append_is_idempotent_per_version(self, table, one):
        for version in (0, 0, 1, 0, 1):
            table.append(version, one)
        assert collect_sorted(table.read()) == [("a", 2)]
        assert (
            collect_sorted(table.read(as_of=0))
            == collect_sorted(table.appended_after(0))
            == [("a", 1)]
        )

    def test_failed_write_preserves_previous_version(self, spark, table, one):
        table.append(0, one)
        failing_df = spark.range(1).select(
            F.raise_error("stop").cast("string").alias("word"), "id"
        )
        with pytest.raises(Exception, match="stop"):
            table.append(1, failing_df)
        assert (table.version(), collect_sorted(table.read())) == (0, [("a", 1)])
        table.append(1, one)
        assert collect_sorted(table.read()) == [("a", 2)]

    def test_compaction_bounds_read_amplification(self, table, one):
        for version in range(7):
            table.append(version, one)
        assert collect_sorted(table.read()) == [("a", 7)]
        assert collect_sorted(table.read_unmerged()) == [("a", 1), ("a", 6)]
        obsolete_versions = {
            int(Path(path).name[:10]) for path in table.obsolete_folders(keep_from=6)
        }
        assert obsolete_versions == {0, 1, 2, 3, 4}

    def test_small_appends_do_not_rewrite_large_table(
        self, spark, table, one, tmp_path
    ):
        table.replace(
            0, spark.range(50_000).selectExpr("string(id) AS word", "id AS doc_freq")
        )
        for version in range(1, 9):
            table.append(version, one)
            assert (
                len({Path(file).parent for file in table.read_unmerged().inputFiles()})
                <= 3
            )
        assert len(list(tmp_path.glob("*-full-*"))) == 1
        for version in (2, 4, 8):
            assert collect_sorted(table.read(as_of=version).filter("word = 'a'")) == [
                ("a", version)
            ]
        assert collect_sorted(table.appended_after(2)) == [("a", 1)] * 6
        active_dirs = {
            Path(file).parent.name for file in table.read_unmerged().inputFiles()
        }
        assert active_dirs.isdisjoint(
            Path(path).name for path in table.obsolete_folders(keep_from=6)
        )


def test_scratch_workspace_cleans_up_and_preserves_settings(spark):
    settings = spark.conf.getAll
    with scratch_workspace(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        files = [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]
        assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
        assert spark.conf.getAll == settings
    assert files and not any(file.exists() for file in files)


def _session_stub(master: str, settings: dict[str, str], checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_dir():
    session = _session_stub(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"}, "hdfs:///shared/app"
    )
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first != second
    assert first.startswith("hdfs:///shared/lexitally-step-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(_session_stub(master, {}, None), "step")
