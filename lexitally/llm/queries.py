"""Table-level queries built on the operators. Each query takes `(spark, tables_dir)`.

Queries that can be expressed in SQL have a matching `*_SQL` constant: a DuckDB reference
implementation that is not designed to scale. It returns the query's leading columns and provides
the expected results in tests.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import near_duplicates, quality, vector_search, warc
from lexitally.llm.bpe import BytePairCodec, encode_documents
from lexitally.llm.license_scan import scan_licenses
from lexitally.llm.linking import LinkRule
from lexitally.llm.mixing import mix_sources, temperature_weights
from lexitally.llm.secret_scan import KNOWN_PATTERNS, RANDOM_KIND, find_secrets
from lexitally.llm.url_filter import ALLOW, BLOCK, filter_urls
from lexitally.operators.joins import lookup_join
from lexitally.sources import filesystem
from lexitally.sources.scratch import materialize, new_scratch_path
from lexitally.sources.tables import read_table

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
# All license notices are labeled; counts and word positions are also reported for these.
CORE_NOTICES = ["cc by", "general public license", "all rights reserved"]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding.

    Embeddings are quantized in steps of 1/256, and self-matches are excluded.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    vectors = vectors.withColumn("embedding", vector_search.quantize("embedding"))
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, p.vec_id, list_dot_product(q.v, p.v)::BIGINT AS score
  FROM vectors q JOIN vectors p ON q.vec_id % 50 = 0 AND q.vec_id != p.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
  vec_id, score
FROM scores QUALIFY rank <= 5"""


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON suffix('.' || p.host, '.' || r.host) AND prefix(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on three-word shingles."""
    rule = LinkRule(shingle_words=3, threshold=0.85)
    return near_duplicates.near_duplicate_groups(
        _read_texts(spark, tables_dir), rule
    ).drop("n_rows")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY ALL),
shared AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (SELECT one, other FROM shared s, sizes a, sizes b
  WHERE a.doc_id = one AND b.doc_id = other AND 100 * s.n >= 85 * (a.n + b.n - s.n)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the BPE codec from `RANK_FILE` in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _token_id_digests(rows: pa.Array) -> pa.Array:
    packed_ids = (ids.values.to_numpy().astype("<u4") for ids in rows)
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in packed_ids], pa.string()
    )


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    codec = multilingual_codec(spark, tokenizer_dir)
    return encode_documents(_read_texts(spark, tables_dir), codec).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(_token_id_digests, "string")("token_ids").alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, temperature_weights(docs))


def archive_round_trip(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata.

    The archive is written to `path`, or to a scratch directory by default. Each revisit record is
    resolved to the payload size, digest and page ID of the response it references.
    """
    archive_dir = path or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), archive_dir)
    if not path:
        filesystem.delete_on_exit(spark, archive_dir)
    records = materialize(
        warc.read_archive(spark, archive_dir, payloads=False).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
            "payload_bytes",
            "payload_digest",
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = lookup_join(
        responses, revisits.select("holder").distinct(), "holder", "semi"
    )
    originals = (
        originals.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved_revisits = lookup_join(revisits, originals, "holder", "left")
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
linked AS (
  SELECT *, if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
    AS refers_to
  FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""


def is_held_out() -> Column:
    """Return a predicate matching the 25% of `doc_id`s held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a quality model on the training split and return each document's score and prediction."""
    features = quality.extract_document_features(_read_texts(spark, tables_dir))
    model = quality.train_quality_model(features, training_labels(spark, tables_dir))
    scored = features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("features").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, formatted as `kind:start:end`.

    For known secret patterns, also return a count per kind and a digest of their spans.
    """

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(_read_texts(spark, tables_dir)).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license labels, `CORE_NOTICES` positions and restriction score."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")

    findings = F.col("license.findings")
    core_findings = F.filter(
        findings, lambda finding: finding["phrase"].isin(CORE_NOTICES)
    )
    return scan_licenses(_read_texts(spark, tables_dir)).select(
        "doc_id",
        "license.n_words",
        F.size(core_findings).cast("long").alias("n_base"),
        F.array_min(core_findings["word"]).alias("first_word"),
        F.array_max(core_findings["word"]).alias("last_word"),
        format_labels(core_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        F.col("license.restriction").alias("score"),
    )
