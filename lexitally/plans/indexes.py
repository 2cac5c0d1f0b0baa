"""Inverted index queries. Those with a `path` write a table there and return it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import index, runs
from lexitally.operators.postings import held_words, postings
from lexitally.operators.tokenize import count_tokens
from lexitally.plans.inputs import corpus_lines
from lexitally.plans.sql_parts import LINES_CTE, POSTINGS_CTE
from lexitally.session import override_settings
from lexitally.sources.scratch import new_scratch_path
from lexitally.sources.stored import save_index, save_sorted_index
from lexitally.sources.tables import read_table

# Use small Parquet pages: even a rare-word lookup reads a full page (20,000 rows by default).
_SHORT_PAGES = {"parquet.page.row.count.limit": "2048"}


def inverted_index(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the sorted posting list and document frequency of each word in `corpus_lines`."""
    lines = corpus_lines(spark, tables_dir)
    posting_lists = index.inverted_index(held_words(lines), most_docs=lines.count())
    index_df = posting_lists.withColumn("doc_freq", F.size("docs").cast("long"))
    return save_index(index_df, path or new_scratch_path(spark, "index"))


INVERTED_INDEX_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT word, list(doc ORDER BY doc) AS docs, count(*) AS doc_freq FROM posting GROUP BY word"""


def word_doc_counts(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write a flat index of `corpus_lines` with the term frequency of each (word, doc) pair."""
    lines = corpus_lines(spark, tables_dir)
    path = path or new_scratch_path(spark, "postings")
    return save_sorted_index(postings(lines), path, "doc", entries=count_tokens(lines))


WORD_DOC_COUNTS_SQL = f"WITH {LINES_CTE}, {POSTINGS_CTE} SELECT * FROM posting"


def index_blocks(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the index of `corpus_lines` in blocks of 128 documents for lookup by word."""
    lines = corpus_lines(spark, tables_dir)
    path = path or new_scratch_path(spark, "index-blocks")
    blocks = index.index_blocks(held_words(lines))
    return save_sorted_index(blocks, path, "block_no", entries=count_tokens(lines))


INDEX_BLOCKS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT word, (n - 1) // 128 + 1 AS block_no, min(doc) AS first_doc, max(doc) AS last_doc,
       list(doc ORDER BY doc) AS docs
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc) AS n FROM posting)
GROUP BY ALL"""


def positional_index(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write an index of every token in `corpus_lines` with its position in the document."""
    lines = corpus_lines(spark, tables_dir)
    path = path or new_scratch_path(spark, "positions")
    positions = index.positional_index(lines)
    with override_settings(spark, _SHORT_PAGES):
        return save_sorted_index(
            positions, path, "doc", "word_no", entries=count_tokens(lines)
        )


POSITIONAL_INDEX_SQL = f"""
WITH {LINES_CTE}
SELECT doc,
       row_number() OVER (PARTITION BY doc ORDER BY folder, byte_offset, line_id, pos) AS word_no,
       word, line_id
FROM (SELECT DISTINCT * FROM occurrence WHERE doc IS NOT NULL)"""


def posting_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive document frequencies from posting list lengths for each run in `stored_index`."""
    return index.posting_lengths(
        read_table(spark, tables_dir, "stored_index")
    ).distinct()


POSTING_LENGTHS_SQL = (
    "SELECT DISTINCT run_id, word, len(docs) AS doc_freq FROM stored_index"
)


def merge_stored_indexes(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Merge all runs of `stored_index` into one flat index without reading the source text."""
    merged = index.merge_indexes(read_table(spark, tables_dir, "stored_index"))
    return save_index(merged, path or new_scratch_path(spark, "merged-index"))


MERGE_STORED_INDEXES_SQL = """
SELECT word, doc, count(DISTINCT run_id) AS runs
FROM (SELECT run_id, word, unnest(docs) AS doc FROM stored_index)
WHERE doc IS NOT NULL GROUP BY ALL"""


def stored_index_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff consecutive runs in `stored_index` to identify added, removed and changed documents."""
    return runs.index_differences(read_table(spark, tables_dir, "stored_index"))


STORED_INDEX_DIFF_SQL = """
WITH step AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT run_id FROM stored_index) QUALIFY previous_run_id IS NOT NULL),
held AS (
  SELECT step.*, doc, word, bool_or(run = run_id) AS is_held, bool_or(run < run_id) AS was_held
  FROM step JOIN (SELECT run_id AS run, word, unnest(docs) AS doc FROM stored_index)
    ON run BETWEEN previous_run_id AND run_id
  WHERE doc IS NOT NULL GROUP BY ALL)
SELECT run_id, previous_run_id, doc,
       CASE WHEN NOT bool_or(was_held) THEN 'added' WHEN NOT bool_or(is_held) THEN 'removed'
            WHEN bool_and(is_held = was_held) THEN 'unchanged' ELSE 'changed' END AS outcome,
       count(*) FILTER (is_held AND was_held) AS kept_words,
       count(*) FILTER (NOT was_held) AS added_words, count(*) FILTER (NOT is_held) AS removed_words
FROM held GROUP BY run_id, previous_run_id, doc"""
