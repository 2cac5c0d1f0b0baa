"""Graph queries over `corpus_lines`."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import graphs
from lexitally.plans.inputs import corpus_lines
from lexitally.plans.sql_parts import LINES_CTE, POSTINGS_CTE


def word_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each word's PageRank with 20 iterations over the word adjacency graph."""
    return graphs.word_centrality(corpus_lines(spark, tables_dir, spread=True))


WORD_CENTRALITY_SQL = f"""
WITH RECURSIVE {LINES_CTE},
ahead AS (SELECT * FROM (SELECT unnest(ws) AS a, unnest(ws[2:]) AS b FROM lines) WHERE a <> b),
link AS MATERIALIZED (
  SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
  FROM (SELECT a, b FROM ahead UNION ALL SELECT b, a FROM ahead) GROUP BY a, b),
scored(word, score, uniform, step) AS (
  SELECT a, 1 / count(*) OVER (), 1 / count(*) OVER (), 0 FROM link GROUP BY a
  UNION ALL
  SELECT b, 0.15 * uniform + 0.85 * sum(score * share), uniform, step + 1
  FROM scored JOIN link ON a = word WHERE step < 20 GROUP BY b, uniform, step)
SELECT word, score FROM scored WHERE step = 20"""


def linked_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents linked by shared rare words."""
    return graphs.linked_document_groups(corpus_lines(spark, tables_dir))


LINKED_DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE {LINES_CTE}, {POSTINGS_CTE},
rare AS (
  SELECT word, doc, count(*) OVER (PARTITION BY doc) AS rare_words
  FROM posting JOIN freq USING (word) WHERE doc_freq BETWEEN 2 AND 5),
link AS MATERIALIZED (
  SELECT a.doc, b.doc AS other FROM rare a JOIN rare b USING (word) WHERE a.doc <> b.doc
  GROUP BY a.doc, b.doc, a.rare_words, b.rare_words
  HAVING count(*) >= 2 AND 10 * count(*) >= greatest(a.rare_words, b.rare_words)),
reach(doc, reached) AS (
  SELECT DISTINCT doc, doc FROM corpus_lines WHERE doc IS NOT NULL
  UNION
  SELECT reach.doc, other FROM reach JOIN link ON link.doc = reached)
SELECT doc, min(reached) AS group_doc, count(*) AS group_size FROM reach GROUP BY doc"""
