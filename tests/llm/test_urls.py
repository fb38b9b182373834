"""Tests for URL rules and block propagation to aliases. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.page_links import extract_aliases
from skyledger.llm.queries import URL_RULES
from skyledger.llm.urls import normalize_url, apply_url_rules
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

BLOCKED_URL = "http://bad.net/es/1"


def make_pages_df(spark, rows):
    return make_df(spark, list(rows), "url string, html string")


def make_url_rules_df(spark, *extra_rules):
    return make_df(
        spark, [*URL_RULES, *extra_rules], "host string, path string, action string"
    )


def make_canonical_html(target):
    return (
        f'<html><head><link rel="canonical" href="{target}"></head><body></body></html>'
    )


def test_longest_matching_rule_takes_precedence(spark_without_broadcasts):
    spark = spark_without_broadcasts
    long_host = "a." * 50_000 + "net"
    expected = {
        "HTTP://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://net/fr/a://b\n": ("net", "/fr/a://b\n", "net/fr/", "block"),
        "http://É.net:81/es/": ("É.net:81", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        **dict.fromkeys(["example.net/es/", "", None], ("", "", None, "allow")),
    }
    edge_case_rules = [
        ("tie.org", "/", "block"),
        ("TIE.org", "/", "allow"),
        (None, "/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in expected] * 2), "host", "verdict"
    )
    result = apply_url_rules(
        pages_df, make_url_rules_df(spark, *edge_case_rules)
    ).collect()
    assert len(result) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in result
    )
    assert_conflicting_columns_preserved(result)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop{n}.org/" for n in range(60)]
    alias_pages = {
        **{
            url: make_canonical_html(target)
            for url, target in zip(chain, [*chain[1:], BLOCKED_URL])
        },
        **{f"http://crowd.org/{n}": make_canonical_html(chain[0]) for n in range(200)},
        "http://behind.org/": '<meta http-equiv="refresh" content="0;url=http://fine.com/">',
        "https://www.hop3.org:443/?utm_source=x#top": "",
        "http://named.org/": None,
        "http://short.org/x": None,
    }
    other_pages = {
        "http://fine.com/": make_canonical_html(chain[5]),
        "http://worse.net/fr/": make_canonical_html("//named.org")
        + make_canonical_html("http://ignored.org/"),
        "http://ignored.org/": make_canonical_html("http://loop.org/"),
        "http://loop.org/": make_canonical_html("http://ignored.org/"),
        "http://hop3.org/?page=2": "",
    }
    redirect_rows = [
        ("http://short.org/x", "http://gone.org/"),
        ("http://gone.org/", BLOCKED_URL),
    ]
    redirects_df = make_df(
        spark, [*redirect_rows, (None, BLOCKED_URL)], "url string, target string"
    )
    result_df = apply_url_rules(
        make_pages_df(spark, (alias_pages | other_pages).items()),
        make_url_rules_df(spark),
        redirects_df,
    )
    blocked = dict(
        collect_sorted_rows(
            result_df.filter("verdict = 'block'"), "url", "blocked_alias"
        )
    )
    assert blocked == dict.fromkeys(alias_pages, BLOCKED_URL) | {
        "http://named.org/": "http://worse.net/fr/",
        "http://worse.net/fr/": None,
    }


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    expected_targets = {
        "<LINK HREF='../c?x=1&amp;y=2' REL='alternate Canonical'/>": "http://a.org/c?x=1&y=2",
        "<base href=//b.org/d/><link rel=canonical href=e>": "http://b.org/d/e",
        "<meta content=\"5; URL='/f'\" http-equiv=Refresh>": "http://a.org/f",
        "<meta http-equiv=refresh content=30>": None,
        f"<!-- {make_canonical_html('/g')} --><script>'{make_canonical_html('/h')}'</script>": None,
        "<link rel=canonical><link rel=canonical href='http://['><![bogus": None,
        "<title>"
        + "x" * 10**6
        + "</title><link rel=canonical href=/i>": "http://a.org/i",
    }
    aliases_df = extract_aliases(
        make_pages_df(spark, [("http://a.org/b/1", html) for html in expected_targets])
    )
    assert collect_sorted_rows(aliases_df, "target") == [
        (url,) for url in sorted(filter(None, expected_targets.values()))
    ]


@pytest.mark.parametrize(
    ("other", "same"),
    [
        ("https://me@WWW.a.org.:80/p/?y=2&gclid=3&x=1#f", True),
        ("http://a.org/P?x=1&y=2", False),
    ],
)
def test_normalize_url_matches_only_equivalent_urls(spark, other, same):
    is_equal = normalize_url(lit("http://a.org/p?x=1&y=2")) == normalize_url(lit(other))
    assert spark.range(1).select(is_equal).first()[0] is same
