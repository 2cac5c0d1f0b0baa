"""Test the jobs end to end through the CLI, checking their text output byte for byte."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import lexitally
from lexitally.cli import main
from lexitally.jobs.resumable import ensure_doc_freq, resume_top_words
from lexitally.jobs.word_count import merge_count_outputs
from lexitally.plans import rankings
from tests.support import (
    make_corpus,
    make_df,
    read_part_files,
    collect_sorted,
    write_files,
)

FILES = {
    "a.txt": "red fox\n\nred Red fox.",
    "b.txt": "red\thare  fox\n",
    "c.txt": " red owl owl owl owl owl",
    "d.txt": "",
}
WORD_COUNTS = "Red\t1\nfox\t2\nfox.\t1\nhare\t1\nowl\t5\nred\t4\n"
DOC_FREQ = {"Red": 1, "fox": 2, "fox.": 1, "hare": 1, "owl": 1, "red": 3}
TOP_THREE = "Red\t1\nfox\t2\nred\t3\n"
RANKING_JOBS = [
    "top-words",
    "top-words-direct",
    "top-words-via-index",
    "top-words-resume",
]


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_files(tmp_path / "in", FILES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def _list_names(directory) -> set[str]:
    return {child.name for child in Path(directory).iterdir()}


def test_word_count(source, output):
    assert main(["word-count", source, output]) == 0
    assert read_part_files(output) == WORD_COUNTS


@pytest.mark.parametrize("job", RANKING_JOBS)
def test_ranks_by_doc_freq_breaks_ties_and_sorts_ascending(source, output, job):
    assert main([job, source, output, "-k", "3"]) == 0
    assert read_part_files(output) == TOP_THREE


@pytest.mark.parametrize("format", ["parquet", "sequencefile"])
def test_default_job_saves_all_document_frequencies(spark, source, output, format):
    assert main([source, output, "-k", "3", "--format", format]) == 0
    assert read_part_files(output) == TOP_THREE
    saved_doc_freq = dict(
        collect_sorted(lexitally.load_doc_freq(spark, f"{output}-doc-freq", format))
    )
    assert saved_doc_freq == DOC_FREQ


def test_index_job_saves_full_index(spark, source, output, tmp_path):
    index_path = str(tmp_path / "index")
    assert (
        main(["top-words-via-index", source, output, "--index", index_path, "-k", "1"])
        == 0
    )
    postings_df = lexitally.load_index(spark, index_path).select(
        "word", F.explode("docs")
    )
    assert collect_sorted(postings_df) == sorted(
        {(w, name) for name, text in FILES.items() for w in text.split()}
    )
    doc_freq_df = lexitally.posting_lengths(lexitally.load_index(spark, index_path))
    assert collect_sorted(doc_freq_df) == sorted(DOC_FREQ.items())
    assert collect_sorted(lexitally.top_k(doc_freq_df, 1)) == [("red", 3)]
    assert read_part_files(output) == "red\t3\n"


def test_direct_job_saves_no_intermediate_data(source, output, tmp_path):
    assert main(["top-words-direct", source, output]) == 0
    assert _list_names(tmp_path) == {"in", "out"}


def test_files_with_same_name_count_as_one_document(spark, tmp_path, output):
    root = write_files(tmp_path / "in", {"x/same": "a b", "y/same": "a", "y/Same": "b"})
    assert main(["top-words-direct", f"{root}/*", output]) == 0
    assert read_part_files(output) == "a\t1\nb\t2\n"


def test_load_and_incremental_count(spark, source, output):
    assert main(["load", source, f"{output}/lines"]) == 0
    assert collect_sorted(spark.read.parquet(f"{output}/lines")) == sorted(
        ("in", name, line) for name, text in FILES.items() for line in text.splitlines()
    )
    for run in ("first", "second"):
        listing_path = f"{output}/{run}"
        assert (
            main(
                [
                    "count-new-files",
                    source,
                    f"{output}/totals",
                    "--listing",
                    listing_path,
                ]
            )
            == 0
        )
        assert read_part_files(listing_path) == WORD_COUNTS


def test_runs_predefined_query_by_name(spark, odd_dir, output):
    assert main(["query", "ranked_vocabulary", odd_dir, output]) == 0
    result = collect_sorted(
        spark.read.parquet(f"{output}/result").select("line_no", "word", "doc_freq")
    )
    assert read_part_files(f"{output}/stored") == "".join(
        f"{word}\t{n}\n" for _, word, n in result
    )
    assert main(["query", "ranked_vocabulary", odd_dir, output]) == 1
    assert (
        main(["query", "unheard_of", odd_dir, output]),
        main(["query", "--help"]),
    ) == (1, 0)


@pytest.mark.parametrize("job", [*RANKING_JOBS, "word-count", "load"])
def test_failures_exit_with_1_without_modifying_files(source, output, tmp_path, job):
    assert main([job, f"{source}/absent", output]) == 1
    assert _list_names(tmp_path) == {"in"}
    write_files(Path(output), {"part-0": "mine"})
    assert main([job, source, output]) == 1
    assert (_list_names(tmp_path), read_part_files(output)) == ({"in", "out"}, "mine")


@pytest.mark.parametrize(
    ("job", "option"), [("top-words", "--table"), ("top-words-via-index", "--index")]
)
def test_skips_ranking_when_intermediate_write_fails(
    source, output, tmp_path, job, option
):
    assert main([job, source, output, option, source]) == 1
    # Synthetic corrupt gzip file.
    write_files(Path(source), {"broken.gz": b"not gzip at all"})
    assert main([job, source, output]) == 1
    assert not Path(output).exists()


def test_usage_errors_exit_with_1():
    assert (main([]), main(["only-input"]), main(["--help"])) == (1, 1, 0)


def test_runs_as_python_module(source, output):
    command = [sys.executable, "-m", "lexitally", source, output, "-k", "3"]
    root = Path(lexitally.__file__).parents[1]
    assert (
        subprocess.run(command, cwd=root, timeout=300, capture_output=True).returncode
        == 0
    )
    assert read_part_files(output) == TOP_THREE


@pytest.mark.parametrize(
    ("vocabulary", "second_text", "expected"),
    [
        (0, "", []),
        (99, "", range(99)),
        (100, "", range(100)),
        (101, "", range(100)),
        (101, "w100", [*range(99), 100]),
    ],
)
def test_top_words_returns_at_most_100_by_default(
    spark, vocabulary, second_text, expected
):
    text = " ".join(f"w{n:03}" for n in range(vocabulary))
    top_words_df = lexitally.top_words(
        make_corpus(spark, [("a", text), ("b", second_text)])
    )
    assert [row.word for row in top_words_df.collect()] == [
        f"w{n:03}" for n in expected
    ]


class TestResume:
    @staticmethod
    def unreadable():
        raise AssertionError("the text must not be read")

    def test_rebuilds_incomplete_table(self, spark, source, output):
        table_path = f"{output}-doc-freq"
        stale_df = make_corpus(spark, [(doc, "stale") for doc in "abcd"])
        lexitally.save_doc_freq(lexitally.document_frequency(stale_df), table_path)
        Path(table_path, "_SUCCESS").unlink()
        assert main(["top-words-resume", source, output, "-k", "3"]) == 0
        assert read_part_files(output) == TOP_THREE
        assert (
            dict(collect_sorted(lexitally.load_doc_freq(spark, table_path))) == DOC_FREQ
        )

    def test_reuses_completed_table_and_output(self, spark, source, output, tmp_path):
        table_path = str(tmp_path / "table")
        ensure_doc_freq(
            spark, source, lambda: lexitally.read_corpus(spark, source), table_path
        )
        resume_top_words(spark, source, self.unreadable, output, table_path, k=3)
        original_files = _list_names(output)
        resume_top_words(spark, source, self.unreadable, output, table_path, k=3)
        for other_source, k in [(source, 1), ("elsewhere", 3)]:
            with pytest.raises(FileExistsError, match="is not the top"):
                resume_top_words(
                    spark, other_source, self.unreadable, output, table_path, k
                )
        with pytest.raises(FileExistsError, match="holds the frequencies of"):
            resume_top_words(
                spark, "elsewhere", self.unreadable, f"{output}2", table_path
            )
        assert (_list_names(output), read_part_files(output)) == (
            original_files,
            TOP_THREE,
        )

    def test_reuses_table_and_output_from_default_job(self, source, output):
        assert main([source, output, "-k", "3"]) == 0
        write_files(Path(source), {f"later{i}": "unseen" for i in range(9)})
        for target in (output, f"{output}2"):
            options = ["-k", "3", "--table", f"{output}-doc-freq"]
            assert main(["top-words-resume", source, target, *options]) == 0
            assert read_part_files(target) == TOP_THREE

    def test_rejects_output_from_different_job(self, source, output):
        assert main(["word-count", source, output]) == 0
        assert main(["top-words-resume", source, output]) == 1
        assert read_part_files(output) == WORD_COUNTS


def test_merge_counts_quarantines_malformed_lines_with_reason(spark, output, tmp_path):
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    reasons = {
        None: "empty_line",
        "a 1": "not_two_fields",
        "\t1": "bad_word",
        "a\t-7": "negative_count",
        "a\t1\r": "bad_count",
        "a\t2147483648": "count_out_of_range",
    }
    lines = [(1, line_no, line) for line_no, line in enumerate(reasons)]
    lines += [(2, 1, "b\t2147483647"), (3, 1, "b\t2147483647"), (3, 2, '"a\t01')]
    df = make_df(spark, lines * 2, "run_id bigint, line_no bigint, raw_line string")
    merged_df = merge_count_outputs(df, output, str(tmp_path / "rejected"))
    assert collect_sorted(merged_df) == [('"a', 1, 1), ("b", 4294967294, 2)]
    assert read_part_files(output) == '"a\t1\nb\t4294967294\n'
    assert collect_sorted(spark.read.parquet(str(tmp_path / "rejected"))) == [
        (1, line_no, line, reason)
        for line_no, (line, reason) in enumerate(reasons.items())
    ]


def test_stored_index_rankings_are_partitioned_by_run_id(spark, odd_dir, output):
    rows = collect_sorted(rankings.top_words_from_stored_index(spark, odd_dir, output))
    for run_id in {run_id for run_id, *_ in rows}:
        expected = "".join(
            f"{word}\t{n}\n" for row_run_id, _, word, n in rows if row_run_id == run_id
        )
        assert read_part_files(f"{output}/run_id={run_id}") == expected
