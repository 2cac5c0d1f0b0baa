"""Word count and document frequency queries."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import WORD_PATTERN
from lexitally.jobs import word_count as count_jobs
from lexitally.operators import count_lines, counts, runs, tokenize
from lexitally.operators.postings import Layout, postings
from lexitally.plans.inputs import corpus_lines, documents
from lexitally.plans.sql_parts import DOCUMENTS_CTE, LINES_CTE, POSTINGS_CTE
from lexitally.sources.scratch import new_scratch_path
from lexitally.sources.stored import save_doc_freq
from lexitally.sources.tables import read_table


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per token in `corpus_lines`."""
    return tokenize.tokens(corpus_lines(spark, tables_dir))


TOKENS_SQL = f"WITH {LINES_CTE} SELECT word FROM occurrence"


def word_doc_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return (word, doc) for each token in `corpus_lines` with a non-null `doc`."""
    return tokenize.word_doc_pairs(corpus_lines(spark, tables_dir))


WORD_DOC_PAIRS_SQL = (
    f"WITH {LINES_CTE} SELECT word, doc FROM occurrence WHERE doc IS NOT NULL"
)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each word in `corpus_lines`, including duplicate rows and rows with a null `doc`."""
    return counts.word_count(corpus_lines(spark, tables_dir, spread=True))


WORD_COUNT_SQL = f"WITH {LINES_CTE} SELECT word, count(*) AS occurrences FROM occurrence GROUP BY word"


def document_frequency(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the document frequencies of `corpus_lines` and read them back."""
    frequencies = counts.document_frequency(corpus_lines(spark, tables_dir))
    return save_doc_freq(frequencies, path or new_scratch_path(spark, "doc-freq"))


DOCUMENT_FREQUENCY_SQL = f"WITH {LINES_CTE}, {POSTINGS_CTE} SELECT * FROM freq"


def doc_freq_sequencefile(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the document frequencies of `documents` as SequenceFiles and read them back."""
    frequencies = counts.document_frequency(
        documents(spark, tables_dir), layout=Layout.ONE_ROW
    )
    return save_doc_freq(
        frequencies, path or new_scratch_path(spark, "doc-freq"), "sequencefile"
    )


DOC_FREQ_SEQUENCEFILE_SQL = f"WITH {DOCUMENTS_CTE}, {POSTINGS_CTE} SELECT * FROM freq"


def frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the vocabulary of `corpus_lines` by document frequency, in pages of 10,000 words."""
    return counts.frequency_buckets(
        counts.document_frequency(corpus_lines(spark, tables_dir))
    )


FREQUENCY_BUCKETS_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT doc_freq, (n - 1) // 10000 + 1 AS page_no, list(word ORDER BY word) AS words
FROM (SELECT *, row_number() OVER (PARTITION BY doc_freq ORDER BY word) AS n FROM freq)
GROUP BY ALL"""


def word_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's count, document frequency and the document where it occurs most."""
    return counts.word_dispersion(postings(corpus_lines(spark, tables_dir)))


WORD_DISPERSION_SQL = f"""
WITH {LINES_CTE}, {POSTINGS_CTE}
SELECT word, sum(p.occurrences)::BIGINT AS occurrences, count(*) AS doc_freq,
       first(doc ORDER BY p.occurrences DESC, doc) AS top_doc,
       max(p.occurrences) / sum(p.occurrences) AS top_share
FROM posting p GROUP BY word"""


def folded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words ignoring case and surrounding punctuation, and summarize their surface forms."""
    return counts.normalized_word_count(corpus_lines(spark, tables_dir))


FOLDED_WORD_COUNT_SQL = rf"""
WITH {LINES_CTE}, {POSTINGS_CTE},
stripped AS (
  SELECT *, regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS core,
         sum(occurrences) OVER (PARTITION BY word) AS form_count
  FROM posting),
-- DuckDB lowers letter by letter; Unicode has two more rules, for a dotted I and a final sigma.
spelled AS (
  SELECT *, regexp_replace(replace(core, 'İ', 'i' || chr(775)),
                           '([\p{{Lu}}\p{{Ll}}]\pM*)Σ(\pM*(?:$|[^\pL\pM]))', '\1ς\2', 'g') AS form
  FROM stripped WHERE core <> '')
SELECT lower(form) AS folded, sum(occurrences)::BIGINT AS occurrences,
       count(DISTINCT doc) AS doc_freq, count(DISTINCT word) AS forms,
       first(word ORDER BY form_count DESC, word) AS usual_form
FROM spelled GROUP BY ALL"""


def merge_count_outputs(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Sum `count_outputs` into `<path>/counts` and write invalid lines to `<path>/rejected`."""
    path = path or new_scratch_path(spark, "merged-counts")
    lines = read_table(spark, tables_dir, "count_outputs", spread=True)
    return count_jobs.merge_count_outputs(lines, f"{path}/counts", f"{path}/rejected")


_VALID_COUNTS = rf"""valid AS (
  SELECT DISTINCT run_id, line_no, split_part(raw_line, chr(9), 1) AS word,
         try_cast(split_part(raw_line, chr(9), 2) AS BIGINT) AS n
  FROM count_outputs
  WHERE regexp_full_match(raw_line, '{WORD_PATTERN}\t[0-9]+') AND n BETWEEN 1 AND 2147483647)"""

MERGE_COUNT_OUTPUTS_SQL = f"""
WITH {_VALID_COUNTS}
SELECT word, sum(n)::BIGINT AS occurrences, count(DISTINCT run_id) AS runs
FROM valid GROUP BY word"""


def count_output_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure word distribution drift between consecutive runs in `count_outputs`."""
    lines = read_table(spark, tables_dir, "count_outputs", spread=True)
    return runs.count_drift(count_lines.counts_per_run(lines))


COUNT_OUTPUT_DRIFT_SQL = f"""
WITH {_VALID_COUNTS},
shares AS (
  SELECT run_id AS run, word, sum(n) / sum(sum(n)) OVER (PARTITION BY run_id) AS part
  FROM valid GROUP BY run_id, word),
step AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT run_id FROM valid) QUALIFY previous_run_id IS NOT NULL),
paired AS (
  SELECT step.*, word, sum(if(run = run_id, part, 0)) AS p, sum(if(run < run_id, part, 0)) AS q
  FROM step JOIN shares ON run BETWEEN previous_run_id AND run_id GROUP BY ALL)
SELECT run_id, previous_run_id,
       sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2
         AS divergence,
       first(word ORDER BY round(abs(p - q), 9) DESC, word) AS top_mover
FROM paired GROUP BY ALL"""
