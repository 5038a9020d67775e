import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.crawl.url_filter import evaluate_url_rules, parse_url_rules

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http:///x",
        "http://net",
        "http://net/",
        "http://subnet/",
        "ftp://a.net?x/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://İ.É.net/#/",
    ),
    *(
        "http://a.example.com/de/?q=1",
        "http://example.com/de",
        "http://a.org/fr/\n",
        "a://b://c.net/",
    ),
    "x://" + "." * 9999,
]


def reference_verdict(page_id, url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(pattern), pattern, action)
        for action, pattern in map(str.split, jobs.URL_RULES)
        if f".{host}".endswith("." + pattern.split("/")[0])
        and path.startswith(pattern[pattern.index("/") :])
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def canonical(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def collect_verdicts(
    spark, pages, redirects=None, rules=("block bad.test", "allow good.test")
):
    pages_df = corpora.frame(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    redirects = redirects and spark.createDataFrame(
        redirects, "url string, target string"
    )
    return [
        row.verdict
        for row in evaluate_url_rules(
            pages_df, parse_url_rules(spark, rules), redirects
        )
        .orderBy("page_id")
        .collect()
    ]


@pytest.fixture
def odd_pages(tmp_path):
    pages = [
        (page_id, url, None)
        for page_id, url in enumerate(EDGE_CASE_URLS)
        if url != "http://net"
    ]
    return corpora.write(
        tmp_path,
        "pages",
        [*pages, *pages[-3:], (None, "http://b.net", "<!--" * 50_000)],
    )


@pytest.mark.parametrize("tables", ["sample_corpus", "odd_pages", "empty_corpus"])
def test_longest_matching_rule_takes_precedence(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        reference_verdict(page_id, url)
        for page_id, url, _ in corpora.read(data_dir, "pages")
    ]
    assert_same_rows(
        jobs.url_verdicts(spark, data_dir).drop("blocked_through"), expected
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    cases = [
        ("http://mirror.test/1", canonical("https://bad.test/1"), "block"),
        (
            "http://mirror.test/a/2",
            "<LINK href='../1?utm_source=x#top' REL='Canonical'>",
            "block",
        ),
        (
            "http://short.test/3",
            '<meta http-equiv="Refresh" content="0; URL=\'//MIRROR.test:80/a/2\'">',
            "block",
        ),
        (
            "http://based.test/4",
            '<base href="http://bad.test/"><link rel=canonical href=4>',
            "block",
        ),
        ("http://hop.test/5", None, "block"),
        ("http://bad.test/6", canonical("http://target.test/6?a=1&amp;b=2"), "block"),
        ("http://target.test/6?a=1&b=2", "", "block"),
        ("http://target.test/6?a=2", "", "allow"),
        ("http://good.test/7", canonical("http://bad.test/7"), "allow"),
        ("http://bad.test/7", "", "block"),
        ("http://mirror.test/7", canonical("http://bad.test/7"), "allow"),
        (
            "http://quoted.test/8",
            f"<!-- {canonical('//bad.test/1')} --><script>{canonical('//bad.test/1')}",
            "allow",
        ),
        (
            "http://styled.test/9",
            '<link rel="stylesheet" href="http://bad.test/canonical.css">',
            "allow",
        ),
        ("http://broken.test/10", canonical("http://[oops"), "allow"),
        (None, canonical("http://bad.test/1"), "allow"),
    ]
    redirects = [
        ("http://hop.test/5", "http://uncrawled.test/"),
        ("http://uncrawled.test", "http://bad.test/5"),
    ]
    redirects.append((None, ""))
    assert collect_verdicts(spark, [case[:2] for case in cases], redirects) == [
        case[2] for case in cases
    ]


def test_block_propagates_through_long_chain_and_hub(spark, large_input_plans):
    chain = [(f"http://chain.test/{i}", canonical(f"/{i + 1}")) for i in range(50)]
    hub = [
        (f"http://leaf{i}.test/", canonical("http://chain.test/0")) for i in range(50)
    ]
    pages = [
        *chain,
        *hub,
        ("http://bad.test/", canonical("http://chain.test/50")),
        ("http://other.test/", ""),
    ]
    assert collect_verdicts(spark, pages) == ["block"] * 101 + ["allow"]


def test_tied_or_empty_rules_default_to_allow(spark):
    assert collect_verdicts(
        spark, [("http://a.test/x", "")], rules=["block a.test/x", "allow a.test/x"]
    ) == ["allow"]
    assert collect_verdicts(spark, [("http://a.test/x", "")], rules=[]) == ["allow"]
    with pytest.raises(ValueError):
        parse_url_rules(spark, ["deny a.test/"])
