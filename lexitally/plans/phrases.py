"""N-gram, phrase, co-occurrence and frequent itemset queries over `corpus_lines`."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import neighbors, phrases, word_sets
from lexitally.operators.joins import lookup_join
from lexitally.operators.postings import held_words
from lexitally.operators.tokenize import get_document_names
from lexitally.plans.inputs import corpus_lines, read_word_list
from lexitally.plans.sql_parts import LINES_CTE, POSTINGS_CTE, WORD_LISTS_CTE


def ngram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of every bigram and trigram."""
    return neighbors.ngram_count(corpus_lines(spark, tables_dir))


NGRAM_COUNT_SQL = f"""
WITH {LINES_CTE},
gram AS (
  SELECT doc, n,
         unnest([array_to_string(ws[i:i + n - 1], ' ') FOR i IN range(1, len(ws) - n + 2)]) AS ngram
  FROM (SELECT doc, ws, unnest([2, 3]) AS n FROM lines))
SELECT ngram, n, count(*) AS occurrences, count(DISTINCT doc) AS doc_freq FROM gram GROUP BY ALL"""


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find bigrams with at least five occurrences and a PMI of at least 3 (eight times chance)."""
    return neighbors.collocations(corpus_lines(spark, tables_dir, spread=True))


COLLOCATIONS_SQL = f"""
WITH {LINES_CTE},
pair AS (
  SELECT first_word, second_word, count(*) AS occurrences, sum(count(*)) OVER () AS total,
         sum(count(*)) OVER (PARTITION BY first_word) AS starting,
         sum(count(*)) OVER (PARTITION BY second_word) AS ending
  FROM (SELECT unnest(ws) AS first_word, unnest(ws[2:]) AS second_word FROM lines)
  WHERE second_word IS NOT NULL GROUP BY first_word, second_word)
SELECT first_word, second_word, occurrences, log2(occurrences * total / (starting * ending)) AS pmi
FROM pair WHERE occurrences >= 5 AND occurrences * total >= 8 * starting * ending"""


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count word co-occurrences within a window of two tokens on either side."""
    return neighbors.word_cooccurrence(corpus_lines(spark, tables_dir, spread=True))


WORD_COOCCURRENCE_SQL = f"""
WITH {LINES_CTE},
ahead AS (
  SELECT * FROM (SELECT unnest(ws) AS word, unnest(ws[2:]) AS neighbor FROM lines
                 UNION ALL SELECT unnest(ws), unnest(ws[3:]) FROM lines)
  WHERE neighbor IS NOT NULL)
SELECT word, neighbor, count(*) AS together,
       count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM (SELECT * FROM ahead UNION ALL SELECT neighbor, word FROM ahead) GROUP BY word, neighbor"""


def _compute_min_support(
    lines: DataFrame, min_docs: int, min_fraction: Fraction
) -> int:
    return max(min_docs, math.ceil(min_fraction * get_document_names(lines).count()))


def frequent_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sets of two to five words, excluding stop words, in at least max(6, 3%) of documents."""
    lines = corpus_lines(spark, tables_dir)
    pairs = lookup_join(
        held_words(lines), read_word_list(spark, tables_dir, "stop"), "word", "anti"
    )
    return word_sets.find_frequent_word_sets(
        pairs, _compute_min_support(lines, 6, Fraction(3, 100))
    )


FREQUENT_WORD_SETS_SQL = f"""
WITH RECURSIVE {LINES_CTE}, {POSTINGS_CTE}, {WORD_LISTS_CTE},
item AS (
  SELECT word, list(doc) AS docs,
         (SELECT greatest(6, (3 * count(DISTINCT doc) + 99) // 100) FROM corpus_lines) AS needed
  FROM posting ANTI JOIN stop USING (word) GROUP BY word HAVING count(*) >= needed),
grown(word_set, set_size, last_word, docs) AS (
  SELECT word, 1, word, docs FROM item
  UNION ALL
  SELECT word_set || ' ' || word, set_size + 1, word, list_intersect(grown.docs, item.docs)
  FROM grown JOIN item ON word > last_word
  WHERE set_size < 5 AND len(list_intersect(grown.docs, item.docs)) >= needed)
SELECT word_set, set_size, len(docs) AS doc_freq FROM grown WHERE set_size > 1"""


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find maximal phrases that appear in at least three documents and 0.1% of all documents."""
    lines = corpus_lines(spark, tables_dir)
    return phrases.frequent_phrases(
        lines, _compute_min_support(lines, 3, Fraction(1, 1000))
    )


FREQUENT_PHRASES_SQL = f"""
WITH RECURSIVE {LINES_CTE},
placed AS (SELECT DISTINCT doc, line_id, pos, word FROM occurrence WHERE doc IS NOT NULL),
span(doc, line_id, last_pos, phrase, phrase_size) AS (
  SELECT doc, line_id, pos, word, 1 FROM placed
  UNION ALL
  SELECT span.doc, span.line_id, pos, phrase || ' ' || word, phrase_size + 1
  FROM span JOIN placed ON placed.line_id = span.line_id AND pos = last_pos + 1
  QUALIFY count(DISTINCT span.doc) OVER (PARTITION BY phrase, word)
          >= (SELECT greatest(3, (count(DISTINCT doc) + 999) // 1000) FROM corpus_lines)),
frequent AS (
  SELECT phrase, phrase_size, count(DISTINCT doc) AS doc_freq
  FROM span WHERE phrase_size > 1 GROUP BY ALL)
SELECT * FROM frequent ANTI JOIN (
  SELECT unnest([regexp_replace(phrase, '^[^ ]+ ', ''), regexp_replace(phrase, ' [^ ]+$', '')])
         AS phrase
  FROM frequent) USING (phrase)"""
