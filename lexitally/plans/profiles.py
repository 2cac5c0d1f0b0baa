"""Data profiling queries for input files, corpora, folders and documents."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import profiles
from lexitally.operators.audit import audit_files
from lexitally.operators.counts import document_frequency
from lexitally.operators.postings import Layout
from lexitally.plans.inputs import corpus_lines, documents
from lexitally.plans.sql_parts import DOCUMENTS_CTE, LINES_CTE, POSTINGS_CTE
from lexitally.sources.tables import read_table


def input_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which `raw_files` a job would read, skip, merge by name, decode lossily or fail on."""
    return audit_files(read_table(spark, tables_dir, "raw_files", spread=True))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the size of `documents` and its index by language and source, with subtotals."""
    return profiles.corpus_summary(documents(spark, tables_dir))


CORPUS_SUMMARY_SQL = f"""
WITH {DOCUMENTS_CTE}, {POSTINGS_CTE},
member AS (
  SELECT 'lang_source' AS grain, lang, source, doc_id AS doc FROM documents
  UNION ALL SELECT 'lang', lang, NULL, doc_id FROM documents
  UNION ALL SELECT 'source', NULL, source, doc_id FROM documents
  UNION ALL SELECT 'all', NULL, NULL, doc_id FROM documents
  UNION ALL SELECT 'all', NULL, NULL, NULL)
SELECT grain, lang, source, count(DISTINCT doc) AS doc_count,
       coalesce(sum(occurrences), 0)::BIGINT AS occurrences, count(DISTINCT word) AS vocabulary,
       count(word) AS postings, count(word) FILTER (holders = 1) AS single_doc_words
FROM (SELECT *, count(*) OVER (PARTITION BY grain, lang, source, word) AS holders
      FROM member LEFT JOIN posting USING (doc))
GROUP BY ALL"""


def document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each document in `corpus_lines`.

    Includes its length, vocabulary size, count of words unique to it and most frequent word.
    """
    return profiles.document_profile(corpus_lines(spark, tables_dir))


DOCUMENT_PROFILE_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT doc, folders, line_count, coalesce(sum(p.occurrences), 0)::BIGINT AS occurrences,
       count(word) AS vocabulary, count(word) FILTER (doc_freq = 1) AS own_words,
       first(word ORDER BY p.occurrences DESC, word) AS top_word
FROM (SELECT doc, count(DISTINCT folder) AS folders, count(*) AS line_count
      FROM corpus_lines WHERE doc IS NOT NULL GROUP BY doc)
LEFT JOIN posting p USING (doc) LEFT JOIN freq USING (word)
GROUP BY ALL"""


def frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the vocabulary and postings of `documents` retained at each minimum `doc_freq`."""
    frequencies = document_frequency(
        documents(spark, tables_dir), layout=Layout.ONE_ROW
    )
    return profiles.frequency_spectrum(frequencies)


FREQUENCY_SPECTRUM_SQL = f"""
WITH {DOCUMENTS_CTE}, {POSTINGS_CTE}
SELECT doc_freq, count(*) AS word_count,
       (sum(count(*)) OVER (ORDER BY doc_freq DESC))::BIGINT AS words_kept,
       sum(sum(doc_freq)) OVER (ORDER BY doc_freq DESC) / sum(sum(doc_freq)) OVER ()
         AS postings_share
FROM freq GROUP BY doc_freq"""


def zipf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit Zipf's law to the word frequencies in each folder of `corpus_lines`."""
    return profiles.zipf_fit(corpus_lines(spark, tables_dir, spread=True))


ZIPF_FIT_SQL = f"""
WITH {LINES_CTE},
point AS (
  SELECT folder, ln(count(*)) AS y,
         ln(row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC)) AS x
  FROM occurrence GROUP BY folder, word)
SELECT folder, count(*) AS vocabulary, -regr_slope(y, x) AS exponent,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM point GROUP BY folder HAVING min(y) < max(y)"""


def folder_vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the vocabulary overlap for each pair of folders in `corpus_lines`."""
    return profiles.folder_vocabulary_overlap(
        corpus_lines(spark, tables_dir, spread=True)
    )


FOLDER_VOCABULARY_OVERLAP_SQL = f"""
WITH {LINES_CTE},
held AS (SELECT DISTINCT folder, word FROM occurrence),
sized AS (SELECT folder, count(*) AS size FROM held GROUP BY folder),
common AS (
  SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS n
  FROM held a JOIN held b USING (word) GROUP BY ALL)
SELECT a.folder AS folder_a, b.folder AS folder_b, coalesce(n, 0) AS shared_words,
       a.size - shared_words AS only_a, b.size - shared_words AS only_b,
       shared_words / (shared_words + only_a + only_b) AS jaccard
FROM sized a JOIN sized b ON a.folder < b.folder
LEFT JOIN common ON common.folder_a = a.folder AND common.folder_b = b.folder"""
