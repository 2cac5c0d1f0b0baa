"""Document quality filtering with a pairwise ranking model (Bradley and Terry, 1952).

A document's raw score is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their raw score difference. Raw scores rank
documents but have no natural zero, so the filter threshold is a quantile over the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import apply_text_udf
from lexitally.llm.shingles import distinct_shingle_hashes, hash_words
from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7

# Byte classes whose relative frequencies are used as features. All other bytes, including
# lowercase letters and non-ASCII bytes, fall into the default class.
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+=@^~`",
    "|/\\<>[]{}_",
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

_NEGATIVES_PER_POSITIVE = 4
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 100
# Raw scores in [-128, 128] are counted in bins of width 1/32, so quantiles are accurate to one bin.
_BINS_PER_UNIT = 32
_RAW_SCORE_LIMIT = 128


def _extract_features(text: bytes) -> np.ndarray:
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    byte_ratios = np.bincount(class_ids, minlength=len(_BYTE_CLASSES) + 1)[1:] / max(
        len(text), 1
    )
    words = text.lower().split()
    hashes = hash_words(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = [
        np.count_nonzero(lengths == 1),
        np.count_nonzero((lengths == 2) | (lengths == 3)),
        np.count_nonzero(lengths > 15),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        *(
            max(0, len(words) - n + 1 - len(distinct_shingle_hashes(hashes, n)))
            for n in (1, 2, 5)
        ),
    ]
    lines = [line for line in text.splitlines() if line]
    duplicate_line_ratio = (len(lines) - len(set(lines))) / max(len(lines), 1)
    word_ratios = np.array(word_counts) / max(len(words), 1)
    ratios = np.concatenate((byte_ratios, word_ratios, [duplicate_line_ratio]))
    # Ratios are noisy for very short texts, so shrink them toward zero.
    ratios *= len(words) / (len(words) + 2)
    length_features = [math.log1p(len(words)), 1 / (len(words) + 2)]
    return np.concatenate((ratios, np.sqrt(ratios), length_features), dtype=np.float32)


_FEATURE_COUNT = len(_extract_features(b""))


def text_features(text: Column | str) -> Column:
    """Extract character class, word length and repetition ratios from the full text.

    The features do not depend on any language's vocabulary. Null is treated as empty text.
    """
    return apply_text_udf(_extract_features, "array<float>", text)


def fit_pairwise_ranker(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize logistic loss on feature differences (preferred minus rejected).

    Uses Newton's method. A ridge penalty on the scaled features keeps the weights finite when the
    data is linearly separable.
    """
    pair_count, feature_count = feature_diffs.shape
    if not pair_count:
        return np.zeros(feature_count)
    scale = np.maximum(np.sqrt(np.mean(feature_diffs**2, axis=0)), 0.05)
    scaled = feature_diffs / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(scaled @ weights)).mean()
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(feature_count)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _RIDGE_PENALTY * weights - error_prob @ scaled / pair_count
        hessian = (
            _RIDGE_PENALTY * np.eye(feature_count)
            + (scaled.T * (error_prob * (1 - error_prob))) @ scaled / pair_count
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights / scale
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("the ranking did not converge")


def _raw_score(weights: tuple[float, ...], features: Column | str) -> Column:
    terms = F.zip_with(
        features, F.lit(list(weights)), lambda value, weight: value * weight
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.greatest(F.lit(-_RAW_SCORE_LIMIT), F.least(F.lit(_RAW_SCORE_LIMIT), total))


@dataclass(frozen=True)
class QualityModel:
    """A linear quality model with feature `weights` and a raw score threshold, `cut`.

    `rejected_share` is the fraction of the training corpus that scored below the threshold.
    """

    weights: tuple[float, ...]
    cut: float
    rejected_share: float

    def score(self, features: Column | str) -> Column:
        """Return a 0-1 score that increases with raw score and is `QUALITY_THRESHOLD` at `cut`."""
        odds_against = (1 - QUALITY_THRESHOLD) / QUALITY_THRESHOLD
        return 1 / (
            1 + odds_against * F.exp(self.cut - _raw_score(self.weights, features))
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize (doc_id, features) for every row of `docs` (doc_id, text)."""
    return materialize(docs.select("doc_id", text_features("text").alias("features")))


def train_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train a ranker on the output of `extract_document_features` and `labels` (doc_id, quality).

    Each positive example (quality 1) is paired with several negatives (quality 0). The weights are
    fitted on at most `max_examples` documents per class, sampled by a hash of the ID.

    The threshold is the raw score quantile over all documents that is closest to `reject_share`;
    ties are never split. By default, it is chosen to misclassify the fewest labeled documents.

    Labels with a null or unknown ID, or a quality other than 0 or 1, are ignored, as are IDs with
    conflicting labels. Duplicate labels count once. If either class has no examples, as with empty
    input, there are no training pairs and the model rejects nothing.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
    )
    docs_with_labels = lookup_join(doc_features, valid_labels, "doc_id", "left")
    positives, negatives = (
        _collect_examples(docs_with_labels, quality, max_examples) for quality in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return QualityModel((0.0,) * _FEATURE_COUNT, cut=-1.0, rejected_share=0.0)
    positive_idx = np.arange(
        _NEGATIVES_PER_POSITIVE * max(len(positives), len(negatives))
    )
    negative_idx = np.random.default_rng(0).permutation(positive_idx)
    feature_diffs = (
        positives[positive_idx % len(positives)]
        - negatives[negative_idx % len(negatives)]
    )
    weights = tuple(fit_pairwise_ranker(feature_diffs).tolist())
    return QualityModel(
        weights, *_quantile_threshold(docs_with_labels, weights, reject_share)
    )


def _collect_examples(
    docs_with_labels: DataFrame, quality: int, max_examples: int
) -> np.ndarray:
    examples = docs_with_labels.filter(F.col("quality") == quality).orderBy(
        F.xxhash64("doc_id"), "features"
    )
    features = (
        examples.limit(max_examples)
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
    )
    return features.flatten().to_numpy().reshape(-1, _FEATURE_COUNT).astype(np.float64)


def _quantile_threshold(
    docs_with_labels: DataFrame, weights: tuple[float, ...], reject_share: float | None
) -> tuple[float, float]:
    """Return a raw score threshold and the fraction of all documents below it.

    The threshold is placed midway between two non-empty histogram bins.
    """
    histogram = (
        docs_with_labels.groupBy(
            F.floor(_raw_score(weights, "features") * _BINS_PER_UNIT)
        )
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
        .collect()
    )
    bins, *counts = np.array(sorted(histogram)).T
    total_below, positives_below, negatives_below = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    midpoints = (bins[:-1] + 1 + bins[1:]) / 2
    thresholds = (
        np.concatenate(([bins[0] - 1], midpoints, [bins[-1] + 2])) / _BINS_PER_UNIT
    )
    rejection_rates = total_below / total_below[-1]
    if reject_share is None:
        # Break ties by choosing the threshold in the widest gap, which maximizes the margin.
        gaps = np.concatenate(([0], np.diff(bins), [0]))
        reject_share = rejection_rates[
            np.lexsort((-gaps, positives_below - negatives_below))[0]
        ]
    nearest_idx = np.argmin(np.abs(rejection_rates - reject_share))
    return float(thresholds[nearest_idx]), float(rejection_rates[nearest_idx])


def filter_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter `docs` to rows whose `text` scores at least `QUALITY_THRESHOLD`, keeping all columns.

    The score depends only on the full text, with null treated as empty, so rows with identical text
    are either all kept or all dropped.
    """
    return docs.filter(model.score(text_features("text")) >= QUALITY_THRESHOLD)
