"""Keyword extraction and related-word queries over `corpus_lines`."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import keywords
from lexitally.operators.counts import word_count
from lexitally.operators.postings import held_words, postings
from lexitally.plans.inputs import corpus_lines, read_word_list
from lexitally.plans.sql_parts import LINES_CTE, POSTINGS_CTE, WORD_LISTS_CTE


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's top 10 words by TF-IDF."""
    return keywords.document_keywords(postings(corpus_lines(spark, tables_dir)))


DOCUMENT_KEYWORDS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word)::INT AS place,
       word, occurrences, score
FROM (SELECT *, occurrences * ln((SELECT count(DISTINCT doc) FROM posting) / doc_freq) AS score
      FROM posting JOIN freq USING (word))
QUALIFY place <= 10"""


def folder_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each folder's top 25 keywords by log-likelihood against the rest of the corpus."""
    counts = word_count(corpus_lines(spark, tables_dir, spread=True), ["folder"])
    return keywords.distinctive_words(counts, "folder")


FOLDER_KEYWORDS_SQL = f"""
WITH {LINES_CTE},
counted AS (
  SELECT folder, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) - count(*) AS b,
         sum(count(*)) OVER (PARTITION BY folder) AS here, sum(count(*)) OVER () AS total
  FROM occurrence GROUP BY folder, word),
scored AS (
  SELECT *, (a + b) / total AS p,
         2 * (a * ln(a / (here * p))
              + CASE WHEN b > 0 THEN b * ln(b / ((total - here) * p)) ELSE 0 END) AS score
  FROM counted WHERE a * (total - here) > b * here)
SELECT folder,
       row_number() OVER (PARTITION BY folder ORDER BY round(score, 4) DESC, word)::INT AS place,
       word, a AS occurrences, score
FROM scored QUALIFY place <= 25"""


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 words per watchlist word by Jaccard similarity of their document sets."""
    watchlist = read_word_list(spark, tables_dir, "watch")
    return keywords.related_words(
        held_words(corpus_lines(spark, tables_dir)), watchlist
    )


RELATED_WORDS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}, {WORD_LISTS_CTE},
held AS (SELECT * FROM posting JOIN freq USING (word)),
overlap AS (
  SELECT w.word, r.word AS related, count(*) AS shared_docs,
         count(*) / (w.doc_freq + r.doc_freq - count(*)) AS jaccard
  FROM (SELECT * FROM held SEMI JOIN watch USING (word)) w JOIN held r USING (doc)
  WHERE w.word <> r.word GROUP BY w.word, r.word, w.doc_freq, r.doc_freq HAVING count(*) >= 2)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY jaccard DESC, related)::INT AS place,
       related, shared_docs, jaccard
FROM overlap QUALIFY place <= 10"""
