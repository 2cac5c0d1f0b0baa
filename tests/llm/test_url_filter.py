"""Test URL filtering against explicit cases and a brute-force reference. All URLs are synthetic."""

import random

from lexitally.llm.url_filter import filter_urls
from tests.support import make_df, sort_nulls_first, collect_sorted

RULES_SCHEMA = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.test", "/en/", "block"),
        ("www.shop.test", "/en/", "allow"),
        ("shop.test", "/ad", "block"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", None),
        ("any.test", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    long_host = "a." * 20_000 + "shop.test"
    long_path = "/en" + "/x" * 200_000
    cases = [
        ("http://SHOP.test/en/A?q=/#f", "shop.test", "/en/A", "shop.test/en/", "block"),
        (
            "http://m.www.shop.test/en/",
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("http://shop.test/en", "shop.test", "/en", "test/", "allow"),
        ("http://shop.test/adverts", "shop.test", "/adverts", "shop.test/ad", "block"),
        ("http://shop.test?/en/", "shop.test", "", None, "review"),
        ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "review"),
        ("x://tie.test/\n://b/", "tie.test", "/\n://b/", "tie.test/", "block"),
        ("://É.any.test#/", "É.any.test", "", "any.test", "block"),
        (f"s://{long_host}{long_path}", long_host, long_path, "shop.test/en/", "block"),
        *((url, "", "", None, "review") for url in (None, None, "", "shop.test/en/")),
    ]
    schema = "url string, key int, Verdict int, host int"
    pages_df = make_df(spark, [(url, 1, 2, 3) for url, *_ in cases], schema)
    result_df = filter_urls(
        pages_df, make_df(spark, rules * 2, RULES_SCHEMA), default="review"
    )
    assert sorted(result_df.columns) == [
        "host",
        "key",
        "path",
        "rule",
        "url",
        "verdict",
    ]
    actual_df = result_df.filter("key = 1").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert collect_sorted(actual_df) == sort_nulls_first(cases)


def test_handles_prefix_collisions_and_skew_without_broadcast(spark, as_if_large):
    rng = random.Random(1)

    def random_address() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(*random_address(), rng.choice(["allow", "block"])) for _ in range(400)]
    addresses = [random_address() for _ in range(400)] + [rules[0][:2]] * 200
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    pages_df = make_df(spark, [row[:1] for row in expected], "url string")
    result_df = filter_urls(
        pages_df, make_df(spark, rules, RULES_SCHEMA), prefix_bytes=1
    )
    assert collect_sorted(result_df) == sort_nulls_first(expected)


def test_applies_default_verdict_when_rules_are_empty(spark):
    pages_df = make_df(spark, [("http://a.test/",)], "url string")
    result_df = filter_urls(pages_df, make_df(spark, [], RULES_SCHEMA))
    assert collect_sorted(result_df) == [
        ("http://a.test/", "a.test", "/", None, "allow")
    ]
