"""All URLs in these tests are synthetic."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq

from garoa.llm.queries import URL_RULES, url_filter_results
from garoa.llm.url_filter import evaluate_urls, create_rule_table
from tests.llm.support import make_pages_df
from tests.support import assert_rows_equal, collect_sorted_tuples


def test_longest_matching_rule_takes_precedence(spark, corpus):
    expected = []
    for page_id, url in collect_sorted_tuples(
        pq.read_table(f"{corpus}/pages.parquet"), "page_id", "url"
    ):
        _, host, path, *_ = urlsplit(url or "")
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        longest_match = max(matching_rules, key=len, default=None)
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match,
                matching_rules.get(longest_match, "allow"),
                None,
            )
        )
    assert_rows_equal(
        collect_sorted_tuples(url_filter_results(spark, corpus)), expected
    )


def test_handles_url_edge_cases(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (
            "HTTP://M.Example.NET/en/x?y=/z#w",
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://É.internet/", "É.internet", "/", None, "allow"),
        ("http://a.com?to=http://b.net/", "a.com", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "block"),
        ("https://me@a.net.:443/x", "me@a.net.:443", "/x", None, "block"),
    ] * 2
    pages_df = make_pages_df(spark, [(None, case[0]) for case in cases])
    result_df = evaluate_urls(pages_df, create_rule_table(spark, URL_RULES))
    assert sorted(result_df.columns) == sorted([*pages_df.columns, "alias_rule"])
    assert_rows_equal(
        collect_sorted_tuples(result_df, "url", "host", "path", "rule", "verdict"),
        cases,
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    def make_canonical_link(target):
        return f'<head><LINK href="{target}" REL="Canonical"></head>'

    cases = [
        ("http://mirror.com/a", make_canonical_link("//spam.net/a"), "block", "net/"),
        (
            "http://mirror.com/b/c",
            make_canonical_link("../a?utm_source=x#top"),
            "block",
            "net/",
        ),
        (
            "http://go.com/1",
            "<meta http-equiv=refresh content=\"0; URL='/0'\">",
            "block",
            "net/",
        ),
        (
            "http://both.com/",
            make_canonical_link("http://example.net/en/"),
            "allow",
            "example.net/en/",
        ),
        ("http://bad.net/x", make_canonical_link("http://both.com"), "block", None),
        (
            "http://site.org/fr/",
            make_canonical_link("http://other.net/"),
            "allow",
            None,
        ),
        (
            "http://quoted.com/",
            f"<!-- {make_canonical_link('http://spam.net/a')} -->",
            "allow",
            None,
        ),
        ("http://broken.com/", make_canonical_link("http://[bad"), "allow", None),
        (None, make_canonical_link("http://spam.net/a"), "allow", None),
    ]
    hops = [
        "https://go.com/0",
        *(f"http://hop.com/{n}" for n in range(12)),
        "http://end.net/",
    ]
    redirects_df = spark.createDataFrame(
        [*zip(hops, hops[1:]), (None, hops[0])], ["source", "target"]
    )
    pages_df = make_pages_df(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    )
    result_df = evaluate_urls(
        pages_df, create_rule_table(spark, URL_RULES), redirects_df
    )
    assert_rows_equal(
        collect_sorted_tuples(result_df, "url", "html", "verdict", "alias_rule"), cases
    )


def test_empty_pages_and_rules_return_empty_result(spark):
    assert evaluate_urls(
        make_pages_df(spark, []), create_rule_table(spark, [])
    ).isEmpty()
