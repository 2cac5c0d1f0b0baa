"""Test the quality ranker on held-out labels and pairwise preferences with known weights."""

import random
import zlib

import numpy as np
import pytest

from lexitally.llm.quality import (
    extract_document_features,
    fit_pairwise_ranker,
    filter_quality_documents,
    text_features,
    train_quality_model,
)
from lexitally.llm.queries import quality_scores, training_labels
from tests.llm.made_up import DOCS_SCHEMA, random_junk_text, random_prose
from tests.support import make_df, collect_sorted, sample_tables_dir, collect_sql_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def docs(spark):
    """Create a corpus in which every fifth document is junk."""
    rng = random.Random(1)
    texts = [
        random_prose(rng, rng.randint(3, 30)) if doc_id % 5 else random_junk_text(rng)
        for doc_id in range(600)
    ]
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def described(docs):
    return extract_document_features(docs)


@pytest.fixture(scope="module")
def labels(spark):
    """Label the first half of the corpus, adding wrong, duplicate, conflicting and invalid rows."""
    correct = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(3, 300)]
    noisy = [
        (0, 1),
        (1, 0),
        (2, 0),
        (5, 1),
        (None, 1),
        (400, None),
        (401, 7),
        (9999, 0),
    ]
    return make_df(spark, correct + correct[:50] + noisy, LABELS_SCHEMA)


def test_ranker_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.standard_normal((50_000, 3))
    prefers_first = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted = fit_pairwise_ranker(
        np.where(prefers_first[:, None], differences, -differences)
    )
    assert fitted == pytest.approx(true_weights, abs=0.06)


@pytest.mark.parametrize("max_examples", [40, 10_000])
def test_filter_drops_unlabeled_junk_and_keeps_unlabeled_prose(
    docs, described, labels, max_examples
):
    model = train_quality_model(described, labels, max_examples=max_examples)
    accepted_ids = {
        doc_id for doc_id, _ in collect_sorted(filter_quality_documents(docs, model))
    }
    assert (
        np.mean(
            [(doc_id in accepted_ids) == (doc_id % 5 > 0) for doc_id in range(300, 600)]
        )
        >= 0.98
    )
    assert model.rejected_share == pytest.approx(1 - len(accepted_ids) / 600)


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_threshold_is_quantile_of_all_documents(docs, described, labels, share):
    model = train_quality_model(described, labels, reject_share=share)
    assert 1 - filter_quality_documents(docs, model).count() / 600 == pytest.approx(
        share, abs=0.02
    )


def test_edge_case_scores_use_full_text_and_ignore_other_columns(
    spark, described, labels
):
    model = train_quality_model(described, labels)
    clean = random_prose(random.Random(2))
    texts = [None, "", clean, clean, clean + " buy###" * 200_000]
    df = make_df(
        spark,
        [(*row, "x") for row in enumerate(texts)],
        f"{DOCS_SCHEMA}, features string",
    )
    scores = [
        s
        for _, s in collect_sorted(
            df.select("doc_id", model.score(text_features("text")))
        )
    ]
    assert 0 <= scores[0] == scores[1] <= 1
    assert 0 <= scores[4] < 0.7 <= scores[2] == scores[3] <= 1
    assert {(2, clean, "x"), (3, clean, "x")} <= set(
        collect_sorted(filter_quality_documents(df, model))
    )


@pytest.mark.parametrize(
    "given", [[], [(0, 0), (5, 0)]], ids=["no labels", "one quality"]
)
def test_keeps_all_documents_without_preference_pairs(spark, docs, described, given):
    model = train_quality_model(described, make_df(spark, given, LABELS_SCHEMA))
    assert filter_quality_documents(docs, model).count() == 600


def test_held_out_accuracy_on_sample_documents(spark):
    tables_dir = sample_tables_dir("sf0.1")
    true_labels = dict(
        collect_sql_rows("SELECT doc_id, quality FROM labels", tables_dir)
    )
    scored = collect_sorted(quality_scores(spark, tables_dir))
    held_out = {doc_id for doc_id, *_ in scored if zlib.crc32(b"%d" % doc_id) % 4 == 2}
    assert all(
        row[1] == (row[0] in held_out) and row[3] == (row[2] >= 0.7) for row in scored
    )
    assert {
        row[0] for row in collect_sorted(training_labels(spark, tables_dir))
    } == true_labels.keys() - held_out
    for quality in (0, 1):
        predictions = [
            row[3] for row in scored if row[1] and true_labels.get(row[0]) == quality
        ]
        assert predictions.count(quality) / len(predictions) >= 0.97
