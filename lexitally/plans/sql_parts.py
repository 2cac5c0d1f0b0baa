"""Common table expressions shared by the queries' SQL definitions."""

from lexitally.functions.text import WORD_PATTERN


def tokenize_sql(column: str) -> str:
    """Return a SQL expression that tokenizes a text column into a list of words."""
    return f"regexp_extract_all(coalesce({column}, ''), '{WORD_PATTERN}')"


def utc_timestamp_sql(column: str) -> str:
    """Return a SQL expression that converts `column` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


LINES_CTE = f"""lines AS (
  SELECT *, {tokenize_sql("text")} AS ws,
         CAST({utc_timestamp_sql("written_at")} AS DATE) AS written_on,
         CAST(date_trunc('week', {utc_timestamp_sql("written_at")}) AS DATE) AS week_start
  FROM corpus_lines),
occurrence AS (
  SELECT * EXCLUDE (text, ws), unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM lines)"""

DOCUMENTS_CTE = f"""occurrence AS (
  SELECT doc_id AS doc, lang, source, unnest({tokenize_sql("text")}) AS word FROM documents)"""

POSTINGS_CTE = """posting AS (
  SELECT word, doc, count(*) AS occurrences FROM occurrence WHERE doc IS NOT NULL GROUP BY ALL),
freq AS (SELECT word, count(*) AS doc_freq FROM posting GROUP BY word)"""

TOP_LISTING_SQL = """SELECT row_number() OVER (ORDER BY doc_freq, word) AS line_no, word, doc_freq
FROM (SELECT * FROM freq ORDER BY doc_freq DESC, word LIMIT 100)"""

WORD_LISTS_CTE = """stop AS (
  SELECT DISTINCT word FROM word_lists WHERE list_name = 'stop' AND word IS NOT NULL),
watch AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'watch' AND word IS NOT NULL)"""

SEARCH_TERMS_CTE = f"""wanted AS (
  SELECT *, count(*) OVER (PARTITION BY search_id) AS required
  FROM (SELECT DISTINCT search_id, unnest({tokenize_sql("terms")}) AS word FROM saved_searches))"""

VALID_CHANGES_CTE = f"""accepted AS (
  SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step,
         CAST(date_trunc('week', {utc_timestamp_sql("changed_at")}) AS DATE) AS week_start
  FROM (SELECT DISTINCT * FROM doc_changes)
  WHERE doc IS NOT NULL AND change_kind IN ('put', 'append', 'delete'))"""
