"""All URLs and pages in these tests are synthetic."""

import re
from urllib.parse import urljoin

import pytest

from tablecare.llm import queries
from tablecare.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from tests.llm.corpus import documents, read_table, with_conflicting_columns
from tests.support import to_multiset, get_query_plan

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
REDIRECTS_SCHEMA = "url STRING, target STRING"


def compute_expected_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else ALLOW,
        None,
    )


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_edge_case_urls_are_parsed_and_classified_as_documented(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://planet/",
            "http://a.net?x=/en/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/A?b#c",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "x://É.net/\n",
        ),
        *(
            "http://example.com/de",
            "http://example.com/de/#://a.org/fr/",
            "a://b://c.net/",
            "http://a.net:80/",
        ),
    ]
    rows = [(index % 5 or None, url) for index, url in enumerate(urls * 2)]
    pages_df = with_conflicting_columns(
        documents(spark, [(*row, None) for row in rows], PAGES_SCHEMA)
    )
    verdicts_df = classify_pages(
        pages_df.selectExpr("*", "1 AS host", "2 AS node", "3 AS verdict"),
        queries.URL_RULES,
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [compute_expected_verdict(*row) for row in rows]
    )


def test_blocks_propagate_to_aliases_without_overriding_allow_rules(spark, as_if_large):
    pages = [
        (1, "http://a.org/1", make_canonical_link_html("http://b.org/2#top")),
        (2, "http://B.org/2", "<META content='0; URL=//c.org' HTTP-EQUIV=Refresh>"),
        (3, "http://d.org/fr/3", make_canonical_link_html("http://a.org/1")),
        (4, "http://e.org/4", make_canonical_link_html("http://d.org/fr/3")),
        (
            5,
            "http://f.org/5",
            f"<!-- {make_canonical_link_html('//spam.net/')} --><script>'{make_canonical_link_html('//a.org/1')}'</script>",
        ),
        (
            6,
            "http://g.org/6",
            '<link rel="stylesheet" href="http://spam.net/"><a href="http://spam.net/">',
        ),
        (7, "http://h.org/7", make_canonical_link_html("http://h.org/8")),
        (
            8,
            "http://h.org/8",
            make_canonical_link_html("7") + make_canonical_link_html(""),
        ),
        (9, None, make_canonical_link_html("http://spam.net/")),
        (10, "http://i.net/10", make_canonical_link_html("http://example.net/en/")),
    ]
    spam_redirects = [
        (f"http://short.org/{index}", "http://spam.net/") for index in range(60)
    ]
    redirects_df = documents(
        spark,
        [
            ("http://c.org/", "http://short.org/1"),
            *spam_redirects,
            (None, None),
            ("", ""),
        ],
        REDIRECTS_SCHEMA,
    )
    verdicts = sorted(
        classify_pages(
            documents(spark, pages, PAGES_SCHEMA), queries.URL_RULES, redirects_df
        ).collect()
    )
    assert [row.page_id for row in verdicts if row.verdict == BLOCK] == [1, 2, 4, 10]
    assert {
        row.page_id: row.blocked_alias for row in verdicts if row.blocked_alias
    } == dict.fromkeys((1, 2, 4), "http://spam.net/")
    assert len(verdicts) == len(pages)


def test_relative_link_resolution_matches_urljoin(spark):
    targets = [
        "x",
        "./x",
        "../x",
        "../../../x",
        "/x/./y/../z?q=/../",
        "?other=1",
        "..",
        ".",
        "x/",
        "/",
    ]
    base_urls = [f"https://site{index}.org/a/b/c?d=e" for index in range(len(targets))]
    pages_df = documents(
        spark,
        [
            (1, base_url, make_canonical_link_html(target))
            for base_url, target in zip(base_urls, targets)
        ],
        PAGES_SCHEMA,
    )
    redirects = [
        (urljoin(base_url, target), "http://spam.net/")
        for base_url, target in zip(base_urls, targets)
    ]
    verdicts_df = classify_pages(
        pages_df, queries.URL_RULES, documents(spark, redirects, REDIRECTS_SCHEMA)
    )
    assert [row.host for row in verdicts_df.collect() if row.verdict != BLOCK] == []


def test_handles_empty_inputs_tied_rules_and_invalid_verdict(spark):
    assert (
        classify_pages(documents(spark, [], PAGES_SCHEMA), queries.URL_RULES).collect()
        == []
    )
    pages_df = documents(spark, [(1, "http://a.net/", None)], PAGES_SCHEMA)
    for rules in ([], [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "net")]):
        assert classify_pages(pages_df, rules).first().verdict == ALLOW
    with pytest.raises(ValueError):
        UrlRule("deny", "net")


def test_sample_pages_are_classified_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert to_multiset(verdicts_df) == to_multiset(
        [
            compute_expected_verdict(row["page_id"], row["url"])
            for row in read_table(sample_dir, "pages")
        ]
    )
    assert "Python" not in get_query_plan(verdicts_df)
