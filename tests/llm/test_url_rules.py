"""Tests for URL rule matching, using a linear scan of the rules as the reference. All URLs are fictitious."""

import itertools
from contextlib import nullcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from casemill.llm.url_rules import build_trie, find_matching_entries, apply_url_rules
from casemill.sources.tables import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import without_broadcasts

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("Shop.TEST", "/en/", "allow"),
    ("shop.test", "/en/ad", "block"),
    ("tie.test", "/x", "allow"),
    ("tie.test", "/x", "block"),
    ("test", "/de/abcd/", "block"),
    ("shop.test", "/de/", "allow"),
    ("whole.example", None, "block"),
    (None, "/wp-admin/", "block"),
]

# Each case is (URL, host, path, applied rule, verdict).
CASES = [
    (
        "https://WWW.Shop.test/en/Page?q=/de/#x",
        "www.shop.test",
        "/en/Page",
        "shop.test/en/",
        "allow",
    ),
    (
        "http://shop.test/en/advert",
        "shop.test",
        "/en/advert",
        "shop.test/en/ad",
        "block",
    ),
    ("http://shop.test/en", "shop.test", "/en", "test/", "block"),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
    ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
    ("http://shop.test/de/abcd/", "shop.test", "/de/abcd/", "shop.test/de/", "allow"),
    ("http://tie.test/x", "tie.test", "/x", "tie.test/x", "block"),
    ("http://shop.test?/en/", "shop.test", "", None, "allow"),
    ("http://a.whole.example#/", "a.whole.example", "", "whole.example", "block"),
    ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
    (
        "x://É.example/wp-admin/\n://b",
        "É.example",
        "/wp-admin/\n://b",
        "/wp-admin/",
        "block",
    ),
    (
        f"http://{'a.' * 20_000}test{'/b' * 20_000}",
        f"{'a.' * 20_000}test",
        "/b" * 20_000,
        "test/",
        "block",
    ),
    ("shop.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]

hosts = st.text("ab.", max_size=5)
paths = st.text("ab/", max_size=5)


@given(
    st.sets(st.tuples(hosts, paths)),
    st.lists(hosts, min_size=5),
    st.lists(paths, min_size=5),
)
def test_trie_lookup_matches_linear_scan(rules, query_hosts, query_paths):
    trie = build_trie((*rule, rule) for rule in rules)
    for host, path in itertools.product(query_hosts, query_paths):
        host_rules = [
            rule for rule in rules if not rule[0] or f".{host}".endswith(f".{rule[0]}")
        ]
        assert set(find_matching_entries(trie, host, path)) == {
            rule for rule in host_rules if path.startswith(rule[1])
        }


@pytest.mark.parametrize("settings", [nullcontext, without_broadcasts])
def test_longest_matching_rule_takes_precedence(spark, settings):
    pages_df = create_small_df(spark, [case[:1] for case in CASES * 2], "url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "row", "entry"], lit("extra"))
    )
    with settings(spark):
        result_df = apply_url_rules(
            pages_df, create_small_df(spark, RULES, RULE_SCHEMA)
        )
        assert result_df.columns == [
            "url",
            "row",
            "entry",
            "host",
            "path",
            "rule",
            "verdict",
        ]
        assert_rows(
            result_df, [(url, "extra", "extra", *rest) for url, *rest in CASES * 2]
        )


def test_empty_inputs_and_invalid_verdict(spark):
    page_df = create_small_df(spark, [("http://a.test/",)], "url string")
    assert (
        apply_url_rules(
            page_df, create_small_df(spark, [], RULE_SCHEMA), default="block"
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(
            page_df.limit(0), create_small_df(spark, RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            page_df, create_small_df(spark, [("test", "/", None)], RULE_SCHEMA)
        )
        .first()
        .rule
        is None
    )
    with pytest.raises(Exception, match="verdict must be"):
        apply_url_rules(
            page_df, create_small_df(spark, [("test", "/", "deny")], RULE_SCHEMA)
        )
