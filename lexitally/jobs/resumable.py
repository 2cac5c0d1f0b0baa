"""A version of the two-stage ranking job that can resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counts import document_frequency
from lexitally.operators.postings import Layout
from lexitally.operators.ranking import TOP_WORDS, sort_by_frequency, top_k
from lexitally.sources import filesystem
from lexitally.sources.listings import write_tsv
from lexitally.sources.origins import read_provenance, write_provenance
from lexitally.sources.stored import (
    REBUILT_SUFFIX,
    find_committed_table,
    load_doc_freq,
    save_doc_freq,
)


def ensure_doc_freq(
    spark: SparkSession,
    source: str,
    read_corpus: Callable[[], DataFrame],
    table_path: str,
    layout: Layout = Layout.SCATTERED,
) -> DataFrame:
    """Load the committed frequency table at `table_path`, building it from the corpus if missing.

    `source` identifies the corpus. Raises `FileExistsError` if the table's provenance names another
    source. A partially written table is left untouched and rebuilt in a subdirectory that the
    loaders also check.
    """
    if table_dir := find_committed_table(spark, table_path):
        if (
            recorded_source := read_provenance(spark, table_dir).get("source", source)
        ) != source:
            raise FileExistsError(
                f"{table_path} holds the frequencies of {recorded_source}"
            )
        return load_doc_freq(spark, table_path)
    names = filesystem.list_child_names(spark, table_path)
    if not all(name.startswith(("part-", "_", ".")) for name in names):
        raise FileExistsError(f"{table_path} holds something other than a table")
    table_dir = (
        f"{table_path}/{REBUILT_SUFFIX}"
        if filesystem.exists(spark, table_path)
        else table_path
    )
    doc_freq_df = document_frequency(read_corpus(), layout=layout)
    with filesystem.atomic_output_path(spark, table_dir) as staging_path:
        save_doc_freq(doc_freq_df, staging_path)
        write_provenance(spark, staging_path, source=source)
    return load_doc_freq(spark, table_path)


def resume_top_words(
    spark: SparkSession,
    source: str,
    read_corpus: Callable[[], DataFrame],
    output_path: str,
    table_path: str,
    k: int = TOP_WORDS,
    layout: Layout = Layout.SCATTERED,
) -> None:
    """Save the document frequencies of `source` and write the top `k`, skipping completed stages.

    Also resumes an interrupted `top_words_via_doc_freq_job`. Existing output whose provenance
    matches `source` and `k` is left untouched; any other existing output raises `FileExistsError`.
    """
    if read_provenance(spark, output_path) == {"source": source, "k": k}:
        return
    if filesystem.exists(spark, output_path):
        raise FileExistsError(
            f"{output_path} exists and is not the top {k} of {source}"
        )
    doc_freq_df = ensure_doc_freq(spark, source, read_corpus, table_path, layout)
    with filesystem.atomic_output_path(spark, output_path) as staging_path:
        write_tsv(sort_by_frequency(top_k(doc_freq_df, k)), staging_path)
        write_provenance(spark, staging_path, source=source, k=k)
