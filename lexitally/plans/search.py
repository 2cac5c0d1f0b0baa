"""Full-text search, autocomplete and spelling suggestion queries over `corpus_lines`."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import neighbors, search, suggestions
from lexitally.operators.counts import document_frequency
from lexitally.operators.postings import postings
from lexitally.plans.indexes import index_blocks, positional_index, word_doc_counts
from lexitally.plans.inputs import corpus_lines, read_word_list
from lexitally.plans.sql_parts import (
    LINES_CTE,
    POSTINGS_CTE,
    SEARCH_TERMS_CTE,
    WORD_LISTS_CTE,
    tokenize_sql,
)
from lexitally.sources.scratch import materialize, new_scratch_path
from lexitally.sources.stored import save_sorted_index
from lexitally.sources.tables import read_table


def all_words_search(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the index and find documents with all required and no excluded terms per search."""
    index = word_doc_counts(spark, tables_dir, path)
    return search.all_words_search(
        index, read_table(spark, tables_dir, "saved_searches")
    )


ALL_WORDS_SEARCH_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}, {SEARCH_TERMS_CTE},
barred AS (SELECT search_id, unnest({tokenize_sql("without_terms")}) AS word FROM saved_searches)
SELECT search_id, doc, sum(occurrences)::BIGINT AS hits
FROM wanted JOIN posting USING (word)
ANTI JOIN (SELECT search_id, doc FROM barred JOIN posting USING (word)) USING (search_id, doc)
GROUP BY search_id, doc, required HAVING count(*) = required"""


def index_block_search(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the index in blocks and run each search, pruning blocks that cannot affect it."""
    blocks = index_blocks(spark, tables_dir, path)
    return search.block_search(blocks, read_table(spark, tables_dir, "saved_searches"))


INDEX_BLOCK_SEARCH_SQL = f"SELECT search_id, doc FROM ({ALL_WORDS_SEARCH_SQL})"


def proximity_search(
    spark: SparkSession, tables_dir: str, path: str | None = None, within: int = 10
) -> DataFrame:
    """Write a positional index and match each search's terms in a window of `within` words."""
    positions = positional_index(spark, tables_dir, path)
    searches = read_table(spark, tables_dir, "saved_searches")
    return search.proximity_search(positions, searches, within)


PROXIMITY_SEARCH_SQL = f"""
WITH {LINES_CTE}, {SEARCH_TERMS_CTE},
placed AS (
  SELECT doc, word,
         row_number() OVER (PARTITION BY doc ORDER BY folder, byte_offset, line_id, pos) AS word_no
  FROM (SELECT DISTINCT * FROM occurrence WHERE doc IS NOT NULL)),
nearest AS (
  SELECT search_id, required, doc, word_no - back AS start, word, min(back) AS distance
  FROM wanted JOIN placed USING (word), range(10) AS steps(back) GROUP BY ALL)
SELECT search_id, doc, (max(distance) + 1)::INT AS span, start AS first_word_no
FROM nearest GROUP BY search_id, required, doc, start HAVING count(*) = required
QUALIFY row_number() OVER (PARTITION BY search_id, doc ORDER BY span, start) = 1"""


def ranked_search(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the index and return the top 10 documents by BM25 score for each saved search."""
    weights = search.compute_bm25_weights(
        materialize(postings(corpus_lines(spark, tables_dir)))
    )
    index = save_sorted_index(
        weights, path or new_scratch_path(spark, "weighted-postings"), "doc"
    )
    return search.ranked_search(index, read_table(spark, tables_dir, "saved_searches"))


RANKED_SEARCH_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}, {SEARCH_TERMS_CTE},
sized AS (
  SELECT doc, sum(occurrences) AS length, count(*) OVER () AS n,
         avg(sum(occurrences)) OVER () AS mean
  FROM posting GROUP BY doc),
scored AS (
  SELECT search_id, doc,
         sum(ln(1 + (n - doc_freq + 0.5) / (doc_freq + 0.5)) * 2.2 * occurrences
             / (occurrences + 1.2 * (0.25 + 0.75 * (length / mean)))) AS score
  FROM wanted JOIN posting USING (word) JOIN freq USING (word) JOIN sized USING (doc) GROUP BY ALL)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc)::INT AS place,
       doc, score
FROM scored QUALIFY place <= 10"""


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that match each saved search as an exact phrase."""
    searches = read_table(spark, tables_dir, "saved_searches")
    return search.phrase_search(corpus_lines(spark, tables_dir), searches)


PHRASE_SEARCH_SQL = f"""
WITH {LINES_CTE},
term AS (
  SELECT search_id, len(ws) AS size, unnest(ws) AS word, generate_subscripts(ws, 1) AS nth
  FROM (SELECT search_id, {tokenize_sql("terms")} AS ws FROM saved_searches)),
hit AS (
  SELECT search_id, doc, line_id FROM occurrence JOIN term USING (word) WHERE doc IS NOT NULL
  GROUP BY search_id, doc, line_id, pos - nth, size HAVING count(DISTINCT nth) = size)
SELECT search_id, doc, count(*) AS hits, min(line_id) AS first_line_id FROM hit GROUP BY ALL"""


def concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occurrence of a watchlist word with up to five words of context per side."""
    watch_words = read_word_list(spark, tables_dir, "watch")
    return neighbors.concordance(corpus_lines(spark, tables_dir), watch_words)


CONCORDANCE_SQL = f"""
WITH {LINES_CTE}, {WORD_LISTS_CTE}
SELECT DISTINCT line_id, pos::INT AS word_no, lines.doc,
       coalesce(array_to_string(ws[greatest(pos - 5, 1):pos - 1], ' '), '') AS left_words, word,
       coalesce(array_to_string(ws[pos + 1:pos + 5], ' '), '') AS right_words
FROM (SELECT DISTINCT line_id, pos, word FROM occurrence SEMI JOIN watch USING (word))
JOIN lines USING (line_id)"""


def prefix_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five words by document frequency for each prefix of up to four characters."""
    return suggestions.build_prefix_completions(
        document_frequency(corpus_lines(spark, tables_dir))
    )


PREFIX_COMPLETION_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY doc_freq DESC, word)::INT AS place,
       word, doc_freq
FROM (SELECT DISTINCT unnest([word[1:n] FOR n IN range(1, 5)]) AS prefix, * FROM freq)
QUALIFY place <= 5"""


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest spelling corrections for words that appear in only one document.

    The suggestion is the common word at edit distance 1 with the highest document frequency.
    """
    return suggestions.suggest_spellings(
        document_frequency(corpus_lines(spark, tables_dir))
    )


SPELLING_SUGGESTIONS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE},
gap AS (
  SELECT word, doc_freq, word[1:i] AS head, unnest([word[i + 1:], word[i + 2:]]) AS tail
  FROM (SELECT *, unnest(range(length(word) + 1)) AS i FROM freq)),
fit AS (
  SELECT DISTINCT rare.word, common.word AS suggestion, common.doc_freq
  FROM gap rare JOIN gap common USING (head, tail)
  WHERE rare.doc_freq = 1 AND common.doc_freq >= 5)
SELECT word, first(suggestion ORDER BY doc_freq DESC, suggestion) AS suggestion,
       max(doc_freq) AS suggestion_doc_freq, count(*) AS candidates
FROM fit GROUP BY word"""
