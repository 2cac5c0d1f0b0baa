"""Queries that rank words by document frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs import top_words as ranking_jobs
from lexitally.operators import ranking
from lexitally.operators.counts import document_frequency
from lexitally.operators.index import posting_lengths
from lexitally.operators.postings import Layout, postings
from lexitally.plans.inputs import corpus_lines, documents, read_word_list
from lexitally.plans.sql_parts import (
    DOCUMENTS_CTE,
    LINES_CTE,
    POSTINGS_CTE,
    TOP_LISTING_SQL,
    WORD_LISTS_CTE,
)
from lexitally.sources.scratch import new_scratch_path
from lexitally.sources.tables import read_table


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 words in `documents` by document frequency, numbered highest last."""
    top_words_df = ranking.top_words(
        documents(spark, tables_dir), layout=Layout.ONE_ROW
    )
    return ranking.numbered_listing(top_words_df)


TOP_WORDS_SQL = f"WITH {DOCUMENTS_CTE}, {POSTINGS_CTE} {TOP_LISTING_SQL}"


def top_words_via_index(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write an intermediate inverted index and compute the `top_words` result from it."""
    path = path or new_scratch_path(spark, "index")
    corpus = documents(spark, tables_dir)
    top_words_df = ranking_jobs.top_words_via_index(corpus, path, layout=Layout.ONE_ROW)
    return ranking.numbered_listing(top_words_df)


def top_words_via_doc_freq(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write intermediate document frequencies and compute the `top_words` result from them."""
    path = path or new_scratch_path(spark, "doc-freq")
    corpus = documents(spark, tables_dir)
    top_words_df = ranking_jobs.top_words_via_doc_freq(
        corpus, path, layout=Layout.ONE_ROW
    )
    return ranking.numbered_listing(top_words_df)


def _rank_stored_runs(stored: DataFrame, path: str | None) -> DataFrame:
    frequencies = stored.select(
        "run_id", "word", F.col("doc_freq").cast("long")
    ).distinct()
    path = path or new_scratch_path(stored.sparkSession, "run-rankings")
    top_words_df = ranking_jobs.rank_each_group(frequencies, "run_id", path)
    return ranking.numbered_listing(top_words_df, ["run_id"])


_RUN_LISTINGS = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY doc_freq, word) AS line_no,
       word, doc_freq::BIGINT AS doc_freq
FROM (SELECT * FROM freq
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY doc_freq DESC, word) <= 100)"""


def top_words_from_stored_index(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Return the top 100 words per run in `stored_index`, ranked by posting list length."""
    return _rank_stored_runs(
        posting_lengths(read_table(spark, tables_dir, "stored_index")), path
    )


TOP_WORDS_FROM_STORED_INDEX_SQL = f"""
WITH freq AS (SELECT DISTINCT run_id, word, len(docs) AS doc_freq FROM stored_index)
{_RUN_LISTINGS}"""


def top_words_from_stored_doc_freq(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Return the top 100 words per run in `stored_doc_freq`, deduplicating reimported rows."""
    return _rank_stored_runs(read_table(spark, tables_dir, "stored_doc_freq"), path)


TOP_WORDS_FROM_STORED_DOC_FREQ_SQL = f"""
WITH freq AS (SELECT DISTINCT run_id, word, doc_freq FROM stored_doc_freq)
{_RUN_LISTINGS}"""


def top_words_per_folder(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Return the top 100 words per folder in `corpus_lines`."""
    frequencies = document_frequency(corpus_lines(spark, tables_dir), ["folder"])
    path = path or new_scratch_path(spark, "folder-rankings")
    return ranking_jobs.rank_each_group(frequencies, "folder", path)


TOP_WORDS_PER_FOLDER_SQL = f"""
WITH {LINES_CTE}
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY doc_freq DESC, word)::INT AS place,
       word, doc_freq
FROM (SELECT folder, word, count(DISTINCT doc) AS doc_freq
      FROM occurrence WHERE doc IS NOT NULL GROUP BY ALL)
QUALIFY place <= 100"""


def ranked_vocabulary(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Return every word in `corpus_lines` with its document frequency rank and line number."""
    frequencies = document_frequency(corpus_lines(spark, tables_dir))
    return ranking_jobs.rank_vocabulary(
        frequencies, path or new_scratch_path(spark, "vocabulary")
    )


RANKED_VOCABULARY_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT word, doc_freq, row_number() OVER (ORDER BY doc_freq DESC, word) AS place,
       row_number() OVER (ORDER BY doc_freq, word) AS line_no
FROM freq"""


def top_content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 non-stop words by document frequency, with their share of documents."""
    stop_words = read_word_list(spark, tables_dir, "stop")
    return ranking.top_content_words(corpus_lines(spark, tables_dir), stop_words)


TOP_CONTENT_WORDS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}, {WORD_LISTS_CTE}
SELECT row_number() OVER (ORDER BY doc_freq DESC, word)::INT AS place, word, doc_freq,
       doc_freq / (SELECT count(DISTINCT doc) FROM corpus_lines) AS doc_share
FROM freq ANTI JOIN stop USING (word)
QUALIFY place <= 100"""


def ranking_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the top 100 words by occurrence count with the top 100 by document frequency."""
    return ranking.compare_rankings(postings(corpus_lines(spark, tables_dir)))


RANKING_COMPARISON_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE},
placed AS (
  SELECT *, row_number() OVER (ORDER BY occurrences DESC, word)::INT AS by_count,
         row_number() OVER (ORDER BY doc_freq DESC, word)::INT AS by_docs
  FROM (SELECT word, sum(occurrences)::BIGINT AS occurrences, count(*) AS doc_freq
        FROM posting GROUP BY word))
SELECT word, occurrences, doc_freq, CASE WHEN by_count <= 100 THEN by_count END AS count_place,
       CASE WHEN by_docs <= 100 THEN by_docs END AS doc_place
FROM placed WHERE least(by_count, by_docs) <= 100"""
