"""Queries that apply the `doc_changes` feed (put, append, delete) to `corpus_lines` documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.maintenance import IncrementalIndex, FrequencyTable
from lexitally.operators import changes
from lexitally.plans.inputs import corpus_lines
from lexitally.plans.sql_parts import (
    VALID_CHANGES_CTE,
    LINES_CTE,
    POSTINGS_CTE,
    tokenize_sql,
)
from lexitally.sources.scratch import new_scratch_path
from lexitally.sources.tables import read_table

_WRITTEN_PAIRS = f"""{LINES_CTE}, {POSTINGS_CTE}, {VALID_CHANGES_CTE},
written AS (
  SELECT word, doc, 0 AS step FROM posting
  UNION SELECT unnest({tokenize_sql("text")}), doc, step FROM accepted WHERE change_kind <> 'delete')"""

_FINAL_PAIRS = """final AS (
  SELECT DISTINCT word, doc FROM written w WHERE NOT EXISTS (
    SELECT 1 FROM accepted a
    WHERE a.doc = w.doc AND a.step > w.step AND change_kind <> 'append'))"""


def index_upsert(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the index, merge the changes into it, and flag new (word, doc) pairs.

    Idempotent: rerunning with the same `path` reuses the index without modifying it.
    """
    index = IncrementalIndex(spark, path or new_scratch_path(spark, "changing-index"))
    index.build(corpus_lines(spark, tables_dir))
    index.apply(read_table(spark, tables_dir, "doc_changes"))
    current_pairs = index.compared_with(version=0).filter("held_now")
    return current_pairs.select("word", "doc", (~F.col("held_before")).alias("is_new"))


INDEX_UPSERT_SQL = f"""
WITH {_WRITTEN_PAIRS}, {_FINAL_PAIRS}
SELECT word, doc, occurrences IS NULL AS is_new FROM final LEFT JOIN posting USING (word, doc)"""


def doc_freq_upsert(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write document frequencies, merge the changes into them, and report the affected words.

    Idempotent: rerunning with the same `path` reuses the tables without modifying them.
    """
    path = path or new_scratch_path(spark, "changing-doc-freq")
    index = IncrementalIndex(spark, f"{path}/index")
    freq_table = FrequencyTable(spark, f"{path}/doc_freq")
    index.build(corpus_lines(spark, tables_dir))
    freq_table.follow(index)
    index.apply(read_table(spark, tables_dir, "doc_changes"))
    freq_table.follow(index)
    return freq_table.report(since=0)


DOC_FREQ_UPSERT_SQL = f"""
WITH {_WRITTEN_PAIRS}, {_FINAL_PAIRS}
SELECT word, coalesce(doc_freq, 0) AS old_doc_freq, coalesce(n, 0) AS new_doc_freq,
       CASE WHEN doc_freq IS NULL THEN 'inserted' WHEN n IS NULL THEN 'deleted' ELSE 'updated' END
         AS outcome
FROM freq FULL JOIN (SELECT word, count(*) AS n FROM final GROUP BY word) USING (word)
WHERE doc_freq IS DISTINCT FROM n"""


def top_words_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an end-of-week snapshot of the top 100 words for each week with document changes."""
    change_feed = read_table(spark, tables_dir, "doc_changes")
    return changes.top_words_history(corpus_lines(spark, tables_dir), change_feed)


TOP_WORDS_HISTORY_SQL = f"""
WITH {_WRITTEN_PAIRS},
week_end AS (SELECT week_start, max(step) AS last_step FROM accepted GROUP BY week_start),
weekly AS (
  SELECT e.week_start, word, count(DISTINCT doc) AS doc_freq
  FROM week_end e JOIN written w ON w.step <= last_step
  WHERE NOT EXISTS (
    SELECT 1 FROM accepted a
    WHERE a.doc = w.doc AND a.step > w.step AND a.step <= last_step AND change_kind <> 'append')
  GROUP BY ALL)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY doc_freq DESC, word)::INT AS place,
       word, doc_freq
FROM weekly QUALIFY place <= 100"""
