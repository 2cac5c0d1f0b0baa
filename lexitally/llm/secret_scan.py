"""Detect and redact credentials using known patterns and randomness tests.

Detection and redaction use row-level Spark SQL expressions, so no text is shuffled.
"""

from collections.abc import Callable
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import let, null_to_empty
from lexitally.llm.randomness import infer_alphabet, randomness_p_values


class KnownPattern(NamedTuple):
    """A regex whose match is a secret if capture `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = [
    KnownPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    KnownPattern("access", r"AKIA[A-Z0-9]{14,}", group=0, min_chars=18),
    KnownPattern("hex", r"[0-9a-f]{16,}", group=0, min_chars=16),
]
RANDOM_KIND = "random"
SECRET_KINDS = [*(known.kind for known in KNOWN_PATTERNS), RANDOM_KIND]
REDACTION_MARKER = "[SECRET]"

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_MIN_BITS = 80
# P-values are binned on a log scale, with a factor of 2**(1/8) per bin, down to 2**-64.
_STEPS_PER_HALVING = 8
_LAST_STEP = 64 * _STEPS_PER_HALVING
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan each row's full `text` and add a `secrets` array of (kind, start, end) spans.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then in `SECRET_KINDS` order; spans of different kinds may overlap.

    In addition to the known patterns, every token of 20 or more characters that could encode 80
    bits is reported as `random`, unless the randomness tests reject it. The tests have less power
    on short tokens, so each length class gets its own threshold, computed over the whole table with
    the Benjamini-Hochberg procedure: among tokens classified as non-random, the expected fraction
    that are truly random is at most `false_discovery_rate`.

    Null or empty text has no spans. All rows are preserved, including duplicates, and an existing
    `secrets` column is replaced. Empty input returns an empty DataFrame.
    """

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span["rank"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = _find_all_spans(
        null_to_empty("text"), compute_fdr_thresholds(docs, false_discovery_rate)
    )
    return docs.withColumn("secrets", F.transform(spans, resolve_kind))


def redact_secrets(
    docs: DataFrame, marker: str = REDACTION_MARKER, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each span that `find_secrets` reports in `text` with `marker`.

    Overlapping or adjacent spans share one marker. Text without secrets (including nulls) and all
    other columns are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        # Slicing a character array is O(slice length), whereas taking a substring has to scan
        # from the start of the string.
        redacted = let(
            F.split(text, ""), lambda chars: _redact_spans(chars, spans, marker)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    spans = _find_all_spans(
        null_to_empty(text), compute_fdr_thresholds(docs, false_discovery_rate)
    )
    return docs.withColumn("text", let(spans, redact))


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, float]:
    """Return the largest p-value treated as non-random per length class, floor(log2(length)).

    The Benjamini-Hochberg step-up procedure runs on a histogram of the p-values, which has at most
    513 bins per class.
    """
    token = F.col("token")
    bin_idx = F.floor(
        -F.log2(randomness_p_values(token)["combined"]) * _STEPS_PER_HALVING
    )
    histogram = (
        docs.select(
            F.explode(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias(
                "token"
            )
        )
        .filter(_has_min_bits(token))
        .select(
            _length_class(token).alias("class"),
            F.least(bin_idx, F.lit(_LAST_STEP)).alias("step"),
        )
        .groupBy("class", "step")
        .count()
        .collect()
    )
    thresholds = {}
    for length_class, bins in groupby(sorted(histogram, reverse=True), itemgetter(0)):
        counts = {
            2 ** (-bin_idx / _STEPS_PER_HALVING): count for _, bin_idx, count in bins
        }
        n_tests = sum(counts.values())
        cumulative_count = 0
        for p_value, count in counts.items():
            cumulative_count += count
            if p_value <= false_discovery_rate * cumulative_count / n_tests:
                thresholds[length_class] = p_value
    return thresholds


def _length_class(token: Column) -> Column:
    return F.length(F.bin(F.octet_length(token))) - 1


def _has_min_bits(token: Column) -> Column:
    return (
        F.round(F.length(token) * F.log2(F.length(infer_alphabet(token)))) >= _MIN_BITS
    )


def _find_all_spans(text: Column, thresholds: dict[int, float]) -> Column:
    class_thresholds = F.lit(
        [thresholds.get(length_class, 0.0) for length_class in range(32)]
    )

    def is_random(token: Column) -> Column:
        passes_tests = (
            randomness_p_values(token)["combined"]
            > class_thresholds[_length_class(token)]
        )
        return _has_min_bits(token) & passes_tests

    def find_known_spans(known: KnownPattern) -> Column:
        def has_min_chars(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, known.pattern, known.group))
                >= known.min_chars
            )

        return _find_pattern_spans(text, known.kind, known.pattern, has_min_chars)

    span_arrays = [
        *map(find_known_spans, KNOWN_PATTERNS),
        _find_pattern_spans(text, RANDOM_KIND, _TOKEN_PATTERN, is_random),
    ]
    return F.sort_array(F.concat(*span_arrays))


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (start, rank, end) for each leftmost match that satisfies `predicate`.

    Spark returns regex matches without their offsets. The matches and the gaps between them cover
    the text, so the offsets are recovered from cumulative sums of their lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return F.when(predicate(match), F.struct(end - F.length(match), rank, end))

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, _prefix_scan(lengths, add), to_span)
        ).cast(_SPANS_TYPE)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    rank = F.lit(SECRET_KINDS.index(kind))
    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array in log2(n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(x, acc[i - offset])),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _redact_spans(chars: Column, spans: Column, marker: str) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(chars, start + 1, end - start), "")

    def rebuild_text(max_ends: Column) -> Column:
        def emit_gap_and_marker(span: Column, i: Column) -> Column:
            needs_marker = (i == 0) | (span["start"] > max_ends[i])
            return F.when(
                needs_marker,
                F.concat(slice_text(max_ends[i], span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, emit_gap_and_marker), ""), tail)

    return let(
        _prefix_scan(F.concat(F.lit([0]), spans["end"]), F.greatest), rebuild_text
    )
