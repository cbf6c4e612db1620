"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from flightloom.llm.queries import URL_RULES
from flightloom.llm.urls import (
    extract_alias_links,
    apply_url_rules,
    normalise_url,
    build_rule_table,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df


def run_decide_urls(spark, pages, rules=URL_RULES, redirects=()):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", pages)
    )
    redirects_df = create_df(spark, "url string, target string", list(redirects))
    return apply_url_rules(pages_df, build_rule_table(spark, rules), redirects_df)


def make_canonical_html(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://É.net/es/?to=http://b.com/": ("É.net", "/es/", "net/es/", "block"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://b.com": ("b.com", "", None, "allow"),
        "http://b.net#/es/": ("b.net", "", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    page_ids = [*range(len(cases) - 1), None]
    actual_df = run_decide_urls(
        spark, [(page_id, url, None) for page_id, url in zip(page_ids, cases)] * 2
    ).drop("alias_rule")
    assert_same_rows(
        actual_df,
        [(page_id, *case) for page_id, case in zip(page_ids, cases.values())] * 2,
    )


def test_block_rules_propagate_to_aliases_unless_an_alias_is_allowed(spark):
    blocked_url = "https://a.net/es/1"
    allowed_url = "https://a.com/1"
    hops = [f"https://short.org/{n}" for n in range(200)]
    pages = [
        (1, "https://mirror.org/1", "x" * 1_000_000 + make_canonical_html(blocked_url)),
        (2, hops[0], None),
        (3, "https://new.org/home", ""),
        (
            4,
            "https://old.net/fr/",
            '<meta http-equiv="refresh" content="0; url=//new.org/home">',
        ),
        (5, "http://user@MIRROR.org.:80/1?utm_source=feed#top", None),
        (6, "https://mirror.org/1?page=2", None),
        (7, "https://b.net:443/es/9", None),
        (8, "https://both.org/", make_canonical_html("https://c.net/es/2")),
        (9, "https://c.net/es/2", make_canonical_html(allowed_url)),
        (10, None, make_canonical_html(blocked_url)),
        (11, "nowhere", None),
    ]
    redirects = [
        *zip(hops, [*hops[1:], blocked_url]),
        (None, blocked_url),
        (hops[5], hops[5]),
    ]
    actual_df = run_decide_urls(spark, pages, redirects=redirects).select(
        "page_id", "verdict", "alias_rule"
    )
    expected = [(page_id, "block", "net/es/") for page_id in (1, 2, 5, 7)]
    expected += [(3, "block", "net/fr/"), (4, "block", None), (8, "allow", "com/")]
    expected += [
        (9, "block", None),
        *((page_id, "allow", None) for page_id in (6, 10, 11)),
    ]
    assert_same_rows(actual_df, expected)


def test_block_rules_propagate_in_skewed_alias_graph(spark):
    html_variants = [
        make_canonical_html("https://hub.net/es/"),
        make_canonical_html(""),
        None,
    ]
    pages = [(n, f"https://site{n}.org/", html_variants[n % 3]) for n in range(3000)]
    counts_df = run_decide_urls(spark, pages).groupBy("verdict").count()
    assert_same_rows(counts_df, [("block", 1000), ("allow", 2000)])


def test_extracts_and_resolves_alias_links(spark):
    base_url = "https://a.org/one/two/three?q=1"
    targets = ["x", "./x", "../x/./y", "../../../x", "/x"]
    targets += ["//b.org/x", "?p=2", "http://c.org/?a=/../"]
    cases = {
        make_canonical_html(target): [urljoin(base_url, target)] for target in targets
    } | {
        "<LINK href='/x?a=1&amp;b=2' REL=Canonical />": ["https://a.org/x?a=1&b=2"],
        "<meta content=\"5;URL='/moved'\" http-equiv=Refresh>": ["https://a.org/moved"],
        '<meta http-equiv="refresh" content="30">': [],
        '<link rel="stylesheet" href="/canonical.css">': [],
        f"<!-- {make_canonical_html('/x')} --><script>{make_canonical_html('/y')}</script><!-- {make_canonical_html('/z')}": [],
    }
    df = create_df(spark, "html string", [(html,) for html in cases])
    assert (
        dict(
            df.select(
                "html", extract_alias_links(F.lit(base_url), F.col("html"))
            ).collect()
        )
        == cases
    )


def test_normalises_urls(spark):
    cases = {
        "http://A.org": "https://a.org/",
        "http://a.org:8080/X/": "https://a.org:8080/X/",
        "http://a.org/?utm_a=1&b=2&gclid=3#c": "https://a.org/?b=2",
        "http://a.org/x#?b=2": "https://a.org/x",
        "mailto:someone": None,
    }
    df = create_df(spark, "url string", [(url,) for url in cases])
    assert dict(df.select("url", normalise_url(F.col("url"))).collect()) == cases


def test_conflicting_rules_empty_inputs_and_invalid_verdict(spark):
    pages = [(1, "http://a.org/x", None)]
    conflicting_rules = [("block", "a.org/"), ("allow", "A.org/")]
    assert_same_rows(
        run_decide_urls(spark, pages, conflicting_rules).select("rule", "verdict"),
        [("a.org/", "allow")],
    )
    assert_same_rows(
        run_decide_urls(spark, pages, []).select("rule", "verdict"), [(None, "allow")]
    )
    assert run_decide_urls(spark, []).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, [("deny", "a.org/")])
