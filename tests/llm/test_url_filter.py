"""Tests for URL rules and the learned template tree. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultlog.llm.queries import URL_RULES
from faultlog.llm.url_filter import classify_urls, generate_weak_labels
from tests.llm.corpus import sort_rows
from tests.support import frame

PAGES = "page_id long, url string"
LABELS = "page_id long, is_bad boolean"

CASES = {
    "http://WWW.Example.com/en/?x/#y": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/fr/a\nb#c://d": ("net", "/fr/a\nb", "net/fr/", "block"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
    "http://a.org" + "/d" * 800: ("a.org", "/d" * 800, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_defaults_to_allow_without_labels(spark):
    rows = [*enumerate(CASES), *enumerate(CASES), (None, "")]
    pages = frame(spark, PAGES, rows).withColumn("host", F.lit("clash"))
    verdicts = classify_urls(pages, frame(spark, LABELS, []), URL_RULES).drop(
        "template", "purity"
    )
    assert sort_rows(verdicts.collect()) == sort_rows(
        (i, *CASES[url]) for i, url in rows
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_classifies_unlabelled_pages_by_template(request, session):
    spark = request.getfixturevalue(session)
    url_patterns = {
        "a.org/promo/{}": (True, "/promo/*"),
        "a.org/news/{}": (False, "/news/*"),
        "a.org/shop/ads/{}.html": (True, "/shop/ads/*"),
        "a.org/shop/books/{}.html": (False, "/shop/books/*"),
        "b.org/promo/{}": (False, "/*/*"),
        "b.org/news/{}": (False, "/*/*"),
        "c.org/{name}/feed": (True, "/*/feed"),
        "c.org/{name}/about": (False, "/*/about"),
    }
    pages, labels, expected = [], [], {}
    for pattern, (is_bad, template) in url_patterns.items():
        for n in range(60):
            page_id = len(pages)
            pages.append((page_id, "http://" + pattern.format(n, name="x" * (n + 1))))
            labels += [(page_id, None if n % 2 else is_bad != (n == 0))] * 2
            expected[page_id] = (template, "block" if is_bad else "allow")
    pages.append((-1, "http://once.org/a"))
    labels += [(-1, True), (-1, False)]
    expected[-1] = ("/*", "allow")
    verdicts = classify_urls(
        frame(spark, PAGES, pages), frame(spark, LABELS, labels)
    ).collect()
    assert {row.page_id: (row.template, row.verdict) for row in verdicts} == expected


def test_weak_labels_use_visible_text_and_whole_word_spam_matches(spark):
    cases = [
        ("http://roads.org/", '<a href="#!#!#!">Fish &amp; chips</a>', False),
        ("http://a.org/", "<p>WIN!! $$$</p>", True),
        ("http://a.org/Casino-1", None, True),
        ("http://a.org/", "", False),
        (None, None, None),
    ]
    pages = frame(
        spark, f"{PAGES}, html string", [(i, *case[:2]) for i, case in enumerate(cases)]
    )
    assert sort_rows(generate_weak_labels(pages).collect()) == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        frame(spark, PAGES, []), frame(spark, LABELS, [(1, True)])
    ).isEmpty()
