"""Autocomplete and spelling suggestions computed from document frequencies (word, doc_freq)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numeric import max_by_with_tiebreak
from lexitally.operators.joins import lookup_join
from lexitally.operators.ranking import ranking_order, top_per_group
from lexitally.sources.scratch import materialize

# Words never contain spaces, so a space is safe to use as a single-character wildcard.
_WILDCARD = " "
_DIGEST_BYTES = 32


def build_prefix_completions(
    frequencies: DataFrame, k: int = 5, max_length: int = 4
) -> DataFrame:
    """Return (prefix, place, word, doc_freq) for the top `k` words per prefix up to `max_length`."""
    lengths = F.sequence(F.lit(1), F.least(F.char_length("word"), F.lit(max_length)))
    completions = frequencies.select(
        "word", "doc_freq", F.explode(lengths).alias("length")
    ).select(F.left("word", "length").alias("prefix"), "word", "doc_freq")
    top_completions = top_per_group(completions, ["prefix"], ranking_order(), k)
    return top_completions.select("prefix", "place", "word", "doc_freq")


def suggest_spellings(frequencies: DataFrame, min_doc_freq: int = 5) -> DataFrame:
    """Return (word, suggestion, suggestion_doc_freq, candidates) for words in only one document.

    Candidates appear in at least `min_doc_freq` documents and are at edit distance 1 (one code
    point inserted, deleted or substituted). Words at that distance share an edit pattern, used as
    the join key. Common words are pre-aggregated by pattern to avoid generating word pairs.
    """
    vocabulary = materialize(frequencies).withColumn("length", F.char_length("word"))
    common_words = vocabulary.filter(F.col("doc_freq") >= min_doc_freq)
    length_range = F.explode(
        F.sequence(F.col("length") - 1, F.col("length") + 1)
    ).alias("length")
    rare_words = lookup_join(
        vocabulary.filter(F.col("doc_freq") == 1),
        common_words.select(length_range).distinct(),
        "length",
        "semi",
    )
    candidates = (
        _build_edit_patterns(common_words, longer="common", shorter="rare")
        .groupBy("pattern", "edit")
        .agg(
            F.count("*").alias("fits"),
            F.max("doc_freq").alias("best_freq"),
            max_by_with_tiebreak("word", "doc_freq").alias("best"),
        )
    )
    rare_patterns = _build_edit_patterns(
        rare_words, longer="rare", shorter="common"
    ).drop("doc_freq")
    return (
        lookup_join(rare_patterns, candidates, ["pattern", "edit"])
        .groupBy("word")
        .agg(
            max_by_with_tiebreak("best", "best_freq").alias("suggestion"),
            F.max("best_freq").alias("suggestion_doc_freq"),
            F.sum("fits").alias("candidates"),
        )
    )


def _build_edit_patterns(vocabulary: DataFrame, longer: str, shorter: str) -> DataFrame:
    """Return (word, doc_freq, edit, pattern); words at edit distance 1 share exactly one join key.

    The key is (edit, pattern). `edit` is "same" for words of equal length. Otherwise it labels the
    join side with the longer word: `longer` if that is this word, `shorter` if it is the other.
    """
    word, position = F.col("word"), F.col("at")
    prefix = F.left(word, position - 1)
    suffix = F.substr(word, position + 1)
    # Deleting any character of a run such as "oo" gives the same pattern, so emit it only once.
    is_run_start = ~prefix.endswith(word.substr(position, F.lit(1)))

    def build_variant(edit: str, condition: Column, pattern: Column) -> Column:
        return F.struct(
            F.lit(edit).alias("edit"), F.when(condition, pattern).alias("pattern")
        )

    variants = F.array(
        build_variant("same", F.lit(True), F.concat(prefix, F.lit(_WILDCARD), suffix)),
        build_variant(longer, is_run_start, F.concat(prefix, suffix)),
        build_variant(shorter, position == 1, word),
    )
    return (
        vocabulary.withColumn("at", F.explode(F.sequence(F.lit(1), "length")))
        .select("word", "doc_freq", F.inline(variants))
        .filter(F.col("pattern").isNotNull())
        .withColumn("pattern", _hash_if_long(F.col("pattern").cast("binary")))
    )


def _hash_if_long(pattern: Column) -> Column:
    """Hash long patterns. Unhashed patterns are shorter than a digest, so cannot collide with one."""
    digest = F.unhex(F.sha2(pattern, 8 * _DIGEST_BYTES))
    return F.when(F.octet_length(pattern) < _DIGEST_BYTES, pattern).otherwise(digest)
