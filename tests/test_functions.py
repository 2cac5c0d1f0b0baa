"""Test the column expression helpers."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day, utc_week
from lexitally.functions.numeric import max_by_with_tiebreak, exact_product
from lexitally.functions.text import fold, ngrams, words
from tests.support import make_df, split_words


def _evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a b\tc\nd\re\ff", ["a", "b", "c", "d", "e", "f"]),
        ("  of   off ", ["of", "off"]),
        ("a\x0bb", ["a\x0bb"]),
        ("a\xa0b c\u3000d", ["a\xa0b", "c\u3000d"]),
        ('"Go" - go, go', ['"Go"', "-", "go,", "go"]),
        (" \t ", []),
        ("", []),
        (None, []),
    ],
)
def test_words(spark, text, expected):
    assert _evaluate_expression(spark, words("value"), [text]) == [expected]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \t\n\r\f\x0b\x00\x85\xa0ab\\\U0001f33f")), min_size=20
    )
)
def test_words_match_reference_tokenizer(spark, texts):
    assert _evaluate_expression(spark, words("value"), texts) == [
        split_words(text) for text in texts
    ]


def test_ngrams_overlap_and_require_at_least_n_words(spark):
    actual = _evaluate_expression(
        spark, ngrams("value", [3]), ["a  b\tc d", "a b", None]
    )
    assert actual == [["a b c", "b c d"], [], []]


def test_fold_strips_only_outer_punctuation(spark):
    cases = {'"It\'s,"': "it's", "(007)": "007", "--": ""}
    cases |= {"É!": "é", "A B.": "a b"}
    assert _evaluate_expression(spark, fold("value"), cases) == list(cases.values())


def test_days_and_weeks_are_utc_in_any_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 2, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 3, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    expected_days = [date(2025, 3, 2), date(2025, 3, 3), date(1969, 12, 31)]
    expected_week_starts = [date(2025, 2, 24), date(2025, 3, 3), date(1969, 12, 29)]
    assert (
        _evaluate_expression(spark, utc_day("value"), timestamps, "timestamp")
        == expected_days
    )
    assert (
        _evaluate_expression(spark, utc_week("value"), timestamps, "timestamp")
        == expected_week_starts
    )


def test_exact_product_exceeds_64_bits(spark):
    squared = exact_product(F.col("value"), F.col("value"))
    assert _evaluate_expression(spark, squared, [10**15 + 1], "bigint") == [
        (10**15 + 1) ** 2
    ]


def test_max_by_breaks_ties_by_utf8_bytes(spark):
    df = make_df(
        spark, [("\U0001f33f", 2), ("\uff21", 2), ("a", 1)], "name string, n bigint"
    )
    assert df.select(max_by_with_tiebreak("name", "n")).first()[0] == "\uff21"
