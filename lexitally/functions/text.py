"""Column expressions for tokenization, n-grams and word normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, carriage return and form feed.
SEPARATORS = " \t\n\r\f"
WORD_PATTERN = r"[^ \t\n\r\f]+"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches from the first to the last Unicode letter, mark or number.
_WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def words(text: Column | str) -> Column:
    """Split `text` into words, preserving order. Null or blank text yields an empty array.

    Nothing is normalized: case and punctuation are preserved, and vertical tabs and Unicode spaces
    are not delimiters. Splitting on a single literal character avoids regex matching.
    """
    space_delimited = F.coalesce(text, F.lit(""))
    for separator in SEPARATORS.lstrip(" "):
        space_delimited = F.replace(space_delimited, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(space_delimited, " "), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in `text`."""
    return F.array_distinct(words(text))


def ngrams(text: Column | str, sizes: Sequence[int]) -> Column:
    """Return the space-joined word n-grams of `text` for each n in `sizes`."""
    # Bind the tokens to a lambda variable so the text is split once rather than once per use.
    wrapped = F.array(words(text))
    return F.transform(
        wrapped, lambda tokens: F.concat(*(_ngrams_of_size(tokens, n) for n in sizes))
    )[0]


def _ngrams_of_size(tokens: Column, n: int) -> Column:
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    grams = F.slice(tokens, 1, ngram_count)
    for start in range(2, n + 1):
        next_words = F.slice(tokens, start, ngram_count)
        grams = F.zip_with(
            grams, next_words, lambda gram, word: F.concat(gram, F.lit(" "), word)
        )
    return grams


def fold(word: Column | str) -> Column:
    """Lowercase `word` and strip surrounding punctuation, which may leave an empty string."""
    return F.lower(F.regexp_extract(word, _WORD_CORE_PATTERN, 0))
