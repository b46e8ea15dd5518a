"""Test sweep-based URL rule matching against a brute-force check of every rule."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import row_multiset, table, with_conflicting_columns
from tillwatch.llm.urls import apply_url_rules

RULE_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "net", "/en/much/longer"),
    ("allow", "net", "/en/12345678"),
    ("allow", "tied.org", "/"),
    ("block", "tied.org", "/"),
]
URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://net/",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/Page?x=/de/#y",
    "http://www.example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.net?to=http://tied.org/",
    "http://example.net/en/much/longer/still",
    "http://example.net/en/12345678",
    "http://É.tied.org/😀\n",
    "http://" + "a." * 5000 + "net/" + "b" * 50_000,
]


def assert_matches_brute_force(spark, urls, rules, invalid_rules=()):
    rows = [*enumerate(urls), *((None, url) for url in urls[-2:] * 2)]
    pages_df = with_conflicting_columns(table(spark, rows, "page_id long, url string"))
    verdicts_df = apply_url_rules(
        pages_df, table(spark, [*rules, *rules[:1], *invalid_rules], RULE_SCHEMA)
    )
    assert verdicts_df.columns == pages_df.columns
    assert row_multiset(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(
        (page_id, *brute_force.url_verdict(url, rules)) for page_id, url in rows
    )


def test_edge_cases_ties_and_invalid_rules(spark):
    invalid_rules = [(None, "org", "/"), ("block", None, "/"), ("block", "", "")]
    invalid_rules += [("maybe", "net", "/EN/")]
    assert_matches_brute_force(spark, URLS, RULES, invalid_rules)


def test_deeply_nested_rules_match_across_partitions(spark, as_if_huge):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    assert_matches_brute_force(
        spark,
        ["http://" + "".join(generate_host_and_path()) for _ in range(1500)],
        rules,
    )


def test_rule_without_path_matches_entire_host(spark):
    pages_df = table(spark, [("http://a.org",), ("http://b.org/",)], "url string")
    verdicts_df = apply_url_rules(
        pages_df, table(spark, [("allow", "A.org")], RULE_SCHEMA), default="block"
    )
    assert row_multiset(verdicts_df, "rule", "verdict") == Counter(
        [("a.org", "allow"), (None, "block")]
    )


@pytest.mark.parametrize(
    ("urls", "rules"), [([], RULES), (URLS, [])], ids=["urls", "rules"]
)
def test_empty_tables(spark, urls, rules):
    assert_matches_brute_force(spark, urls, rules)
