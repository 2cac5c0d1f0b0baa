"""Match URLs against allowlists and blocklists of any size by joining on hash prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import join_lookup_columns, lower_ascii, null_to_empty
from lexitally.operators.joins import lookup_join
from lexitally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url` in `pages`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters
    lowercased. The path extends from there to the next `?` or `#`. Both are empty if the URL is
    null or has no `://`.

    Each (host, path, verdict) row in `rules` matches URLs on that host or its subdomains whose path
    starts with the rule's path. The longest match takes precedence; ties go to block rules, then to
    the greatest rule in byte order. If nothing matches, `rule` is null and the verdict is `default`.
    A null rule path matches all paths, rules without a host are ignored, and any verdict other than
    "allow" blocks.

    All rows of `pages` are preserved, including duplicates, and the four output columns replace any
    existing ones. URLs may have any length, and either table may be empty. The join key is the
    first `prefix_bytes` bytes of each SHA-256 digest. This only affects performance, since every
    match is verified against the full digest.
    """
    url = null_to_empty("url")
    pages = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, _URL_PARTS, 1)),
            "path": F.regexp_extract(url, _URL_PARTS, 2),
        }
    )
    rules = materialize(_normalize_rules(rules))
    rule_digests = rules.select(
        F.substring(_url_digest("host", "path"), 1, prefix_bytes).alias("prefix"),
        _url_digest("host", "path").alias("listed_digest"),
        F.struct(F.length("rule").alias("length"), "verdict", "rule").alias(
            "precedence"
        ),
    )
    lookup_digests = _build_lookup_digests(
        pages.select("host", "path").distinct(), rules
    )
    lookup_digests = lookup_digests.withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )
    best_matches = (
        lookup_join(lookup_digests, rule_digests, "prefix", stored=True)
        .filter("digest = listed_digest")
        .groupBy("key")
        .agg(F.max("precedence").alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    annotated = join_lookup_columns(pages, F.concat("host", "path"), best_matches)
    return annotated.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _url_digest(host: Column | str, path: Column | str) -> Column:
    # A URL's host and path cannot contain '#', so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    return (
        rules.select(lower_ascii("host"), null_to_empty("path"), verdict)
        .toDF("host", "path", "verdict")
        .filter("host != ''")
        .distinct()
        .withColumn("rule", F.concat("host", "path"))
    )


def _host_label_count() -> Column:
    return F.size(F.split("host", r"\."))


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (key, digest) for each (host suffix, path prefix) pair that matches a rule's shape.

    A shape consists of a host label count, a path length, and whether all such paths end in `/`.
    The number of lookups per URL is therefore bounded by the rules, regardless of URL length.
    """
    rule_shapes = (
        rules.groupBy(
            _host_label_count().alias("labels"), F.length("path").alias("chars")
        )
        .agg(F.bool_and(F.col("path").endswith("/")).alias("folders_only"))
        .groupBy("labels")
        .agg(F.collect_list(F.struct("chars", "folders_only")).alias("shapes"))
    )

    def matches_shape(shape: Column) -> Column:
        ends_with_slash = F.substring("path", shape["chars"], 1) == "/"
        return (shape["chars"] <= F.length("path")) & (
            ends_with_slash | ~shape["folders_only"]
        )

    suffixes = urls.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), _host_label_count()))
    )
    suffix = F.expr("substring_index(host, '.', -labels)")
    return (
        lookup_join(suffixes, rule_shapes, "labels")
        .withColumn("chars", F.explode(F.filter("shapes", matches_shape)["chars"]))
        .select(F.concat("host", "path"), _url_digest(suffix, F.left("path", "chars")))
        .toDF("key", "digest")
    )
