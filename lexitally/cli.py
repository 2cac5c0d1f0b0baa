"""Command-line interface: `python -m lexitally [JOB] INPUT OUTPUT`. Exits 0 on success, else 1."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from lexitally.jobs import top_words
from lexitally.jobs.load import load_text_files
from lexitally.jobs.resumable import resume_top_words
from lexitally.jobs.word_count import word_count_job
from lexitally.operators.postings import Layout
from lexitally.operators.ranking import TOP_WORDS, sort_by_word
from lexitally.plans.catalog import all_queries
from lexitally.session import build_session
from lexitally.sources.filesystem import qualify_path, require_absent
from lexitally.sources.listings import write_tsv
from lexitally.sources.tables import save_table
from lexitally.sources.text_files import read_corpus, watch_files
from lexitally.streaming.files import FolderWordCount, NewFilesWordCount

DEFAULT_JOB = "top-words"

_log = logging.getLogger("lexitally")


def _sibling_output_path(args: argparse.Namespace, suffix: str) -> str:
    return f"{args.output.rstrip('/')}-{suffix}"


def _run_top_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the words found in the most files and save every word's document frequency."""
    table = args.table or _sibling_output_path(args, "doc-freq")
    top_words.top_words_via_doc_freq_job(
        spark, args.input, args.output, table, args.k, args.format
    )


def _run_top_words_direct(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the words found in the most files without saving intermediate results."""
    top_words.top_words_direct_job(spark, args.input, args.output, args.k)


def _run_top_words_via_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the words found in the most files and save the inverted index."""
    index = args.index or _sibling_output_path(args, "index")
    top_words.top_words_via_index_job(spark, args.input, args.output, index, args.k)


def _run_top_words_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like top-words, but resumes an interrupted run and skips completed stages."""
    table = args.table or _sibling_output_path(args, "doc-freq")
    source = qualify_path(spark, args.input)
    corpus_reader = partial(read_corpus, spark, args.input)
    resume_top_words(
        spark, source, corpus_reader, args.output, table, args.k, Layout.FILES
    )


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """List how often every word occurs, sorted by word."""
    word_count_job(spark, args.input, args.output)


def _run_count_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the word counts in OUTPUT from unprocessed files."""
    job = NewFilesWordCount(spark, args.output)
    job.catch_up(watch_files(spark, args.input, ledger=job.ledger(args.input)))
    if args.listing:
        write_tsv(sort_by_word(job.result()), args.listing, "occurrences")


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update word counts and document frequencies in OUTPUT until stopped."""
    spark.streams.resetTerminated()
    with FolderWordCount(spark, args.output).watching(args.input, args.interval):
        spark.streams.awaitAnyTermination()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the files' lines as a Parquet table (folder, doc, text)."""
    load_text_files(spark, args.input, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables and write to OUTPUT/result."""
    require_absent(spark, args.output)
    query = all_queries()[args.name]
    accepts_path = "path" in inspect.signature(query).parameters
    options = {"path": f"{args.output}/stored"} if accepts_path else {}
    save_table(query(spark, args.tables, **options), f"{args.output}/result")


_OPTIONS = {
    "-k": {
        "type": int,
        "default": TOP_WORDS,
        "help": "words to list (default: %(default)s)",
    },
    "--table": {"help": "where to keep the frequencies (default: OUTPUT-doc-freq)"},
    "--index": {"help": "where to keep the index (default: OUTPUT-index)"},
    "--format": {"choices": ["parquet", "sequencefile"], "default": "parquet"},
    "--listing": {"help": "a new folder in which to list the totals as text"},
    "--interval": {
        "default": "1 minute",
        "help": "time between batches (default: %(default)s)",
    },
}

_JOBS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], list[str]]
] = {
    DEFAULT_JOB: (_run_top_words, ["-k", "--table", "--format"]),
    "top-words-direct": (_run_top_words_direct, ["-k"]),
    "top-words-via-index": (_run_top_words_via_index, ["-k", "--index"]),
    "top-words-resume": (_run_top_words_resume, ["-k", "--table"]),
    "word-count": (_run_word_count, []),
    "count-new-files": (_run_count_new_files, ["--listing"]),
    "watch": (_run_watch, ["--interval"]),
    "load": (_run_load, []),
}


def _parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="lexitally",
        description=f"Word statistics of text files. Default job: {DEFAULT_JOB}.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "input", metavar="INPUT", help="a text file, a folder or a wildcard"
        )
        subparser.add_argument("output", metavar="OUTPUT", help="the folder to write")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)

    queries = all_queries()
    summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    subparser = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        description=_run_query.__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", metavar="NAME", choices=queries, help="one of the queries below"
    )
    subparser.add_argument("tables", metavar="TABLES", help="the folder of tables")
    subparser.add_argument("output", metavar="OUTPUT", help="the folder to write")
    subparser.set_defaults(run=_run_query)

    if argv and argv[0] not in (*subparsers.choices, "-h", "--help"):
        argv = [DEFAULT_JOB, *argv]
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    logging.basicConfig(format="%(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args = _parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    start_time = time.monotonic()
    try:
        args.run(
            SparkSession.getActiveSession() or build_session(f"lexitally {args.job}"),
            args,
        )
    except Exception as error:
        _log.error("%s failed: %s", args.job, error)
        return 1
    _log.info("%s took %.1f s", args.job, time.monotonic() - start_time)
    return 0
