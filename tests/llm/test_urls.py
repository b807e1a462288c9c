"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import as_multiset
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.urls import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlRule,
    UrlVocabulary,
    classify_urls,
)
from tillhouse.runtime.frames import create_literal_df

COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string")
    )


def collect_verdicts(spark, urls, *options) -> list[str]:
    classified_df = classify_urls(make_pages_df(spark, enumerate(urls)), *options)
    return [row.verdict for row in sorted(classified_df.collect())]


def reference_url_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matching_rules:
        return host, path, *max(matching_rules)[1:]
    words = f" {' '.join(re.findall('[a-zé]+', (url or '').lower()))} "
    soft_weights = [
        weight for term, weight in SOFT_TERMS.items() if f" {term} " in words
    ]
    has_strict_term = any(f" {term} " in words for term in STRICT_TERMS)
    return (
        host,
        path,
        None,
        (
            "block"
            if has_strict_term or (len(soft_weights) > 1 and sum(soft_weights) >= 4)
            else "allow"
        ),
    )


def test_samples_match_brute_force(spark, larger_samples):
    rows = read_stored_rows(larger_samples, "pages", "page_id", "url")
    result = url_verdicts(spark, larger_samples)
    assert result.columns[:5] == COLUMNS
    assert as_multiset(result.select(COLUMNS)) == as_multiset(
        (page_id, *reference_url_verdict(url)) for page_id, url in rows
    )


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://borg/",
        ),
        *("HTTP://WWW.Example.ORG/es/1?x#y", "http://example.org/ES/"),
        "http://É.example.org/en/12",
        *(
            "http://myexample.org/es/",
            "http://a.com?u=b://c.com/de/",
            "http://a.com:80/de/",
        ),
        *(
            "http://casino.com/fr/",
            "http://casino.com/it/",
            "x\n://a.com/de/\n",
            "a" * 10**5,
        ),
    ]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[5])]
    result = classify_urls(make_pages_df(spark, rows), URL_RULES).select(COLUMNS)
    assert as_multiset(result) == as_multiset(
        (page_id, *reference_url_verdict(url)) for page_id, url in rows
    )
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []


def test_blocks_urls_with_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocked = [
        "a.test/CASINO77",
        "a.test/%63asino",
        "a.test/link_farm",
        "cheap.test/?q=pills",
    ]
    allowed = [
        "essex.test/sextant",
        "occasinos.test",
        "pills.test/pills",
        "a.test/free-diet",
    ]
    assert collect_verdicts(spark, blocked + allowed) == ["block"] * 4 + ["allow"] * 4


def test_custom_vocabularies_and_rule_tie_breaking(spark):
    urls = ["http://a.test/tea", "http://b.test/casino"]
    assert collect_verdicts(spark, urls, (), UrlVocabulary(["Tea"], {"tea": 1})) == [
        "block",
        "allow",
    ]
    tied_rules = [UrlRule("allow", "B.test"), UrlRule("block", "b.test")]
    assert collect_verdicts(spark, urls, tied_rules, UrlVocabulary([], {})) == [
        "allow",
        "block",
    ]
