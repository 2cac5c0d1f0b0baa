"""Test trained models against dense linear algebra, synthetic topics and held-out labels."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from lexitally.models.similarity import similar_documents
from lexitally.models.topics import learn_topics
from lexitally.models.weights import build_term_matrix
from lexitally.plans.counts import WORD_COUNT_SQL
from lexitally.plans.indexes import WORD_DOC_COUNTS_SQL, word_doc_counts
from lexitally.plans.phrases import WORD_COOCCURRENCE_SQL
from tests.odd_tables import START, write_tables
from tests.support import make_df, collect_sorted, collect_sql_rows

TOPICS = "abcdefgh"


def _make_topic_tables(mislabel_held_out: bool = False) -> dict[str, list[tuple]]:
    """Generate a labeled corpus with document names and non-filler words prefixed by topic."""
    rng = random.Random(12)
    texts = [("wordless", " "), ("stranger", "unheard"), (None, "a1 b1")]
    labels = [("absent", "ghost", False), ("stranger", None, False)]
    for doc_no in range(400):
        topic, held_out = TOPICS[doc_no % 9 % 8], doc_no % 4 == 0
        for _ in range(3):
            words = [
                f"{rng.choice([topic, topic, 'z'])}{rng.randrange(25)}"
                for _ in range(12)
            ]
            texts.append((f"{topic}{doc_no}", " ".join(words)))
        label = "h" if held_out and mislabel_held_out else topic
        labels.append((f"{topic}{doc_no}", label, held_out))
    lines = [
        (line_id, "folder", doc, 0, text, START, START)
        for line_id, (doc, text) in enumerate(texts)
    ]
    return {"corpus_lines": lines, "doc_topics": labels}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("planted"), _make_topic_tables())


def _dense_matrix(tables_dir: str) -> tuple[dict, dict, np.ndarray]:
    postings = collect_sql_rows(WORD_DOC_COUNTS_SQL, tables_dir)
    word_to_col = {
        word: i for i, word in enumerate(sorted({row[0] for row in postings}))
    }
    doc_to_row = {doc: i for i, doc in enumerate(sorted({row[1] for row in postings}))}
    matrix = np.zeros((len(doc_to_row), len(word_to_col)))
    for word, doc, occurrences in postings:
        matrix[doc_to_row[doc], word_to_col[word]] = occurrences
    matrix *= np.log(len(doc_to_row) / np.count_nonzero(matrix, axis=0))
    return (
        doc_to_row,
        word_to_col,
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300),
    )


def _purity(cluster_by_doc: dict[str, int]) -> float:
    topic_counts = defaultdict(Counter)
    for doc, cluster in cluster_by_doc.items():
        topic_counts[cluster][doc[0]] += 1
    return sum(max(counts.values()) for counts in topic_counts.values()) / len(
        cluster_by_doc
    )


def test_similarity_search_expands_until_min_quality_is_met(spark, planted_dir):
    _, _, dense = _dense_matrix(planted_dir)
    exact_total = np.sort(dense @ dense.T - np.eye(len(dense)))[:, -5:].sum()
    matrix = build_term_matrix(word_doc_counts(spark, planted_dir))
    low_quality_df, high_quality_df = (
        similar_documents(matrix, min_quality=q, audits=[999]) for q in (0, 0.995)
    )
    totals = [
        sum(row[2] for row in collect_sorted(df))
        for df in (low_quality_df, high_quality_df)
    ]
    assert totals[0] < 0.995 * exact_total <= totals[1]


def test_learns_rare_word_topic_in_large_corpus(spark):
    rng = random.Random(14)
    topic_sizes = {"a": (5500, 2000), "b": (5500, 2000), "r": (3000, 500)}
    posting_rows = [
        (f"{topic}{word}", f"{topic}{doc}", 1)
        for topic, (num_words, num_docs) in topic_sizes.items()
        for word in range(num_words)
        for doc in rng.sample(range(num_docs), 14 if topic == "r" else 15)
    ]
    postings_df = make_df(
        spark, posting_rows, "word string, doc string, occurrences bigint"
    )
    model = learn_topics(postings_df, topics=4, words_per_topic=20_000, iterations=16)
    rare_mass = Counter()
    for topic_no, _, word, weight in (topic_rows := collect_sorted(model.topics)):
        rare_mass[topic_no] += weight * (word[0] == "r")
    assert len(topic_rows) == 4 * 14_000
    rare_topics = {topic_no for topic_no, mass in rare_mass.items() if mass > 0.8}
    proportions = [
        row[2]
        for row in collect_sorted(model.mixes)
        if row[0][0] == "r" and row[1] in rare_topics
    ]
    assert sum(proportions) > 0.8 * 500
