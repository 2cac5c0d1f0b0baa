"""Time series queries on word usage in `corpus_lines`."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import trends
from lexitally.plans.inputs import corpus_lines, read_word_list
from lexitally.plans.sql_parts import LINES_CTE, WORD_LISTS_CTE


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily and cumulative counts of word occurrences and new words."""
    return trends.compute_vocabulary_growth(
        corpus_lines(spark, tables_dir, spread=True)
    )


VOCABULARY_GROWTH_SQL = f"""
WITH {LINES_CTE},
daily AS (
  SELECT written_on, count(*) AS occurrences,
         count(DISTINCT word) FILTER (written_on = first_on) AS new_words
  FROM (SELECT word, written_on, min(written_on) OVER (PARTITION BY word) AS first_on
        FROM occurrence WHERE written_on IS NOT NULL)
  GROUP BY written_on)
SELECT *, (sum(occurrences) OVER (ORDER BY written_on))::BIGINT AS total_occurrences,
       (sum(new_words) OVER (ORDER BY written_on))::BIGINT AS vocabulary
FROM daily"""


def weekly_top_word_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each week's top 100 words with their rank in the previous week."""
    return trends.compute_weekly_rank_changes(corpus_lines(spark, tables_dir))


WEEKLY_TOP_WORD_MOVES_SQL = f"""
WITH {LINES_CTE},
placed AS (
  SELECT week_start, word, count(DISTINCT doc) AS doc_freq,
         row_number() OVER (PARTITION BY week_start ORDER BY doc_freq DESC, word) AS place
  FROM occurrence WHERE doc IS NOT NULL AND week_start IS NOT NULL GROUP BY week_start, word)
SELECT now.week_start, now.place, now.word, now.doc_freq, earlier.place AS previous_place
FROM placed now
LEFT JOIN placed earlier ON earlier.word = now.word AND earlier.week_start = now.week_start - 7
WHERE now.place <= 100"""


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each day's top 20 words by document frequency lift over the previous seven days."""
    return trends.find_trending_words(corpus_lines(spark, tables_dir))


TRENDING_WORDS_SQL = f"""
WITH {LINES_CTE},
daily AS (
  SELECT written_on, word, count(DISTINCT doc) AS doc_freq
  FROM occurrence WHERE doc IS NOT NULL AND written_on IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT d.written_on, d.word, d.doc_freq, coalesce(sum(p.doc_freq), 0)::BIGINT AS prior_freq
  FROM daily d
  LEFT JOIN daily p ON p.word = d.word AND d.written_on - p.written_on BETWEEN 1 AND 7
  WHERE d.doc_freq >= 2 GROUP BY ALL)
SELECT written_on,
       row_number() OVER (PARTITION BY written_on ORDER BY lift DESC, word)::INT AS place,
       word, doc_freq, prior_freq, lift
FROM (SELECT *, 7 * doc_freq / (prior_freq + 7) AS lift FROM compared)
QUALIFY place <= 20"""


def watch_word_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily counts for each watchlist word, zero-filling days with no occurrences."""
    watch_words = read_word_list(spark, tables_dir, "watch")
    return trends.build_word_timeline(corpus_lines(spark, tables_dir), watch_words)


WATCH_WORD_TIMELINE_SQL = f"""
WITH {LINES_CTE}, {WORD_LISTS_CTE},
calendar AS (
  SELECT word, CAST(unnest(
    (SELECT generate_series(min(written_on), max(written_on), INTERVAL 1 DAY) FROM lines)) AS DATE)
    AS written_on
  FROM watch)
SELECT word, written_on, count(pos) AS occurrences, count(DISTINCT doc) AS doc_freq
FROM calendar LEFT JOIN occurrence USING (word, written_on) GROUP BY ALL"""
