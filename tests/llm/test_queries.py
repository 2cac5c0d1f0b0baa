"""Test queries against reference SQL, on empty tables, and end to end in the corpus pipeline."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexitally.llm import queries
from tests.llm.made_up import random_junk_text, random_prose
from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_sorted,
    run_sql,
    sample_tables_dir,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, n_chars bigint, kept int, rate int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}


def _write_tables(tables_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "url_verdicts",
        "near_duplicate_groups",
        "archive_round_trip",
    ],
)
def test_query_matches_sql_on_sample_tables(spark, name):
    tables_dir = sample_tables_dir("sf0.01")
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), tables_dir)
    assert_same_table(getattr(queries, name)(spark, tables_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.token_round_trip,
        queries.source_mixture,
        queries.archive_round_trip,
        queries.quality_scores,
        queries.secret_spans,
        queries.license_notices,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, query):
    assert collect_sorted(query(spark, _write_tables(tmp_path))) == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: random_prose(rng, 20) for doc_id in range(200)}
    # Fake credential used only for this test.
    with_secret = {200: random_prose(rng, 20) + ' token = "5d1c0b9e7a3f48e2b6d4" end'}
    duplicates = {
        300: clean[0],
        301: clean[1] + " More.",
        302: clean[1] + " Still more.",
    }
    junk = {doc_id: random_junk_text(rng) for doc_id in range(400, 460)}
    edge_cases = [
        (500, None),
        (501, ""),
        (None, random_prose(rng, 20)),
        (2, clean[2]),
        (502, random_prose(rng, 20_000)),
    ]
    documents = [
        (doc_id, text, "web" if (doc_id or 0) % 10 else None, len(text or ""), 1, 2)
        for doc_id, text in [
            *(clean | with_secret | duplicates | junk).items(),
            *edge_cases,
        ]
    ]
    labels = [(doc_id, int(doc_id not in junk)) for doc_id, *_ in documents]
    tables_dir = _write_tables(tmp_path, documents=documents, labels=labels)

    result = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")
    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert {stage.schema for stage in stages[:-1]} == {
        spark.read.parquet(f"{tables_dir}/documents.parquet").schema
    }
    filtered, deduplicated, redacted, mixed = (
        collect_sorted(stage) for stage in stages[:-1]
    )
    filtered_ids = {row[0] for row in filtered}
    assert (
        filtered_ids >= {*clean, *with_secret, *duplicates}
        and not filtered_ids & junk.keys()
    )
    assert Counter(row[0] for row in deduplicated) == Counter(
        filtered_ids - duplicates.keys()
    )

    expected = {row[0]: row[1] for row in deduplicated}
    expected[200] = with_secret[200].split("token =")[0] + '[SECRET]" end'
    assert {row[0]: row[1] for row in redacted} == expected
    assert all(row[3] == len(row[1]) for row in redacted if row[1] is not None)

    assert set(mixed) <= set(redacted)
    assert sum(row[2] is None for row in mixed) / len(mixed) == pytest.approx(
        0.25, abs=0.09
    )
    decoded = queries.multilingual_codec(spark).decode("token_ids").cast("string")
    assert collect_sorted(result.select("doc_id", decoded)) == [
        (row[0], row[1] or "") for row in mixed
    ]
