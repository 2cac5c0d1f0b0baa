"""Statistical randomness tests for tokens, implemented entirely as Spark SQL expressions."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.llm.columns import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "lower base32": _LOWER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base58": "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed": _UPPER + _LOWER + _DIGITS + "+/-_",
}

# Character classes coarse enough for even a short token to populate every bin: uppercase letters,
# lowercase vowels, lowercase consonants, and digits plus punctuation. Words and identifiers are far
# from uniform over these.
_CHAR_CLASSES = [_UPPER, "aeiou", "bcdfghjklmnpqrstvwxyz", _DIGITS + "+/-_"]


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet in `ENCODINGS` containing every character of `token`, or null.

    Tokens without digits are matched to a mixed-case alphabet. Otherwise any long word would fit
    base32 and look nearly uniform, whereas a real base32 key almost always contains digits.
    """
    required_chars = F.when(token.rlike("[0-9]"), token).otherwise(
        F.concat(token, F.lit("aA"))
    )
    alphabets = F.lit(list(ENCODINGS.values()))
    return F.get(
        F.filter(alphabets, lambda alphabet: F.btrim(required_chars, alphabet) == ""), 0
    )


def randomness_p_values(token: Column) -> Column:
    """Return the (uniformity, runs, serial, combined) p-values for a token of 2+ characters.

    The null hypothesis is that symbols are drawn uniformly and independently from the inferred
    alphabet, so p-values are spread over [0, 1] for keys and near 0 for words and patterns.
    """
    return let(
        token,
        lambda text: let(
            infer_alphabet(text), lambda alphabet: _run_randomness_tests(text, alphabet)
        ),
    )


def _run_randomness_tests(token: Column, alphabet: Column) -> Column:
    size = F.length(alphabet)
    centered = F.transform(
        F.split(token, ""), lambda c: F.position(c, alphabet) - (size + 1) / 2
    )

    def compute_p_values(symbols: Column) -> Column:
        return F.struct(
            _fisher_combined_p_value(
                _symbol_test(token, alphabet), _char_class_test(token, alphabet)
            ).alias("uniformity"),
            _runs_test(symbols).alias("runs"),
            _serial_test(symbols, size).alias("serial"),
        )

    def with_combined(p: Column) -> Column:
        # The runs and serial correlation tests are strongly dependent, so combine them with a
        # Bonferroni correction.
        independence_p = F.least(F.lit(1.0), 2 * p["runs"], 2 * p["serial"])
        return p.withField(
            "combined", _fisher_combined_p_value(p["uniformity"], independence_p)
        )

    return let(let(centered, compute_p_values), with_combined)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _symbol_test(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for individual symbol frequencies."""

    def squared_deviation(symbol: Column) -> Column:
        observed = F.octet_length(token) - F.octet_length(F.replace(token, symbol))
        return F.pow(observed - expected, 2)

    expected = F.octet_length(token) / F.length(alphabet)
    statistic = (
        _array_sum(F.transform(F.split(alphabet, ""), squared_deviation)) / expected
    )
    return _chi_squared_tail(statistic, F.length(alphabet) - 1)


def _char_class_test(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value over the character classes present in the alphabet."""

    def count_chars(text: Column, char_class: str) -> Column:
        return F.length(text) - F.length(F.translate(text, char_class, ""))

    def chi_squared_term(char_class: str) -> Column:
        expected = (
            count_chars(alphabet, char_class) / F.length(alphabet) * F.length(token)
        )
        return let(
            expected,
            lambda e: F.try_divide(F.pow(count_chars(token, char_class) - e, 2), e),
        )

    def compute_p_value(terms: Column) -> Column:
        return _chi_squared_tail(
            _array_sum(terms), F.greatest(F.size(terms) - 1, F.lit(1))
        )

    return let(
        F.array_compact(F.array(*map(chi_squared_term, _CHAR_CLASSES))), compute_p_value
    )


def _adjacent_products(symbols: Column) -> Column:
    return F.transform(
        F.slice(symbols, 2, F.size(symbols)), lambda s, i: s * symbols[i]
    )


def _runs_test(symbols: Column) -> Column:
    """Return the p-value for runs in the lower and upper halves of the alphabet.

    Under the null hypothesis, each transition ends a run with probability 1/2.
    """
    sign_sum = _array_sum(
        F.transform(_adjacent_products(symbols), lambda product: F.signum(product))
    )
    return 2 * _normal_tail(F.abs(sign_sum) / F.sqrt(F.size(symbols) - 1))


def _serial_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value for lag-1 autocorrelation of the symbols' alphabet positions."""
    variance = (F.pow(alphabet_size, 2) - 1) / 12
    covariance = _array_sum(_adjacent_products(symbols))
    return 2 * _normal_tail(F.abs(covariance) / variance / F.sqrt(F.size(symbols) - 1))


def _fisher_combined_p_value(p1: Column, p2: Column) -> Column:
    """Combine two independent p-values using Fisher's method."""
    return let(
        F.greatest(p1 * p2, F.lit(1e-300)),
        lambda product: product * (1 - F.log(product)),
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper tail using the Wilson-Hilferty (1931) cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate P(Z > z_score) to 0.3%, even far into the tail (Börjesson and Sundberg, 1979)."""

    def survival_function(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z < 0, 1 - tail_prob).otherwise(F.least(tail_prob, F.lit(0.5)))

    return let(z_score, survival_function)
