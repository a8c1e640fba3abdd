import random

import pytest

from seismart.llm.url_filter import classify_urls, build_rule_table
from tests.llm.support import make_corpus

PAGES = "page_id long, url string"
REVIEWS = "url string, bad boolean"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "com/de/": "block",
    "a.com/d": "allow",
    "b.com/": "allow",
}
# All URLs are synthetic.
CASES = [
    ("https://Example.ORG/es/1?q=/x#y", "example.org", "/es/1", "example.org/es/"),
    ("http://www.example.org/es/", "www.example.org", "/es/", "example.org/es/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://example.org?/es/", "example.org", "", None),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://a.com/de/", "a.com", "/de/", "a.com/d"),
    ("http://b.com/de/", "b.com", "/de/", "com/de/"),
    ("x://É.Net#a://b.org/", "É.net", "", None),
    ("a\nb://c.org/d\ne", "c.org", "/d\ne", "org/"),
    (
        "http://" + "a." * 3000 + "org/" + "p" * 50_000,
        "a." * 3000 + "org",
        "/" + "p" * 50_000,
        "org/",
    ),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_rule_matching_on_edge_case_rows(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] + [
        (None, CASES[0][0])
    ] * 2
    results = classify_urls(
        make_corpus(spark, rows, PAGES), build_rule_table(spark, RULES)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.host, row.path, row.rule) == CASES[row.page_id or 0][1:]
        assert row.verdict == RULES.get(row.rule, "allow")


def make_url_reviews(
    extra_hosts: dict[str, tuple[int, float]],
) -> list[tuple[str, bool]]:
    """Generate page reviews for 12 domains with 8 hosts each, plus ``extra_hosts``. The first domain is mostly bad."""
    rng = random.Random(0)
    default_hosts = {
        f"h{host}.site{domain}.co.uk": (30, 0.1 if domain else 0.95)
        for domain in range(12)
        for host in range(8)
    }
    host_specs = {**default_hosts, **extra_hosts}.items()
    return [
        (f"http://{host}/", rng.random() < bad_rate)
        for host, (num_pages, bad_rate) in host_specs
        for _ in range(num_pages)
    ]


def run_url_filter(spark, hosts: list[str], reviews) -> list:
    pages_df = make_corpus(spark, enumerate(f"http://{host}/" for host in hosts), PAGES)
    rules_df = build_rule_table(spark, {"ruled.site0.co.uk/": "allow"})
    return sorted(
        classify_urls(
            pages_df, rules_df, make_corpus(spark, reviews, REVIEWS)
        ).collect()
    )


def test_unseen_host_inherits_bad_rate_from_consistently_bad_domain(spark):
    hosts = [
        "new.site0.co.uk",
        "me@x.site0.co.uk:8080",
        "ruled.site0.co.uk",
        "new.site1.co.uk",
        "unknown.co.uk",
    ]
    results = run_url_filter(spark, hosts, make_url_reviews({}))
    assert [row.verdict for row in results] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert results[0].bad_rate == results[1].bad_rate == results[2].bad_rate > 0.9


def test_host_overrides_domain_prior_only_with_enough_reviews(spark):
    outlier_hosts = {
        "once.site1.co.uk": (1, 1),
        "often.site1.co.uk": (500, 1),
        "clean.site0.co.uk": (500, 0),
    }
    bad_suffix_hosts = {
        f"h{host}.site{domain}.test": (30, 1 - domain / 30)
        for domain in range(12)
        for host in range(8)
    }
    reviews = make_url_reviews(outlier_hosts | bad_suffix_hosts)
    reviews += [(None, None), ("http://once.site1.co.uk/", None)]
    results = run_url_filter(
        spark,
        [
            *outlier_hosts,
            "new.site1.co.uk",
            "new.site0.co.uk",
            "unknown.co.uk",
            "unknown.test",
        ],
        reviews,
    )

    (
        flagged_once,
        flagged_often,
        never_flagged,
        good_sibling,
        bad_sibling,
        good_suffix,
        bad_suffix,
    ) = results
    assert [row for row in results if row.verdict == "block"] == [
        flagged_often,
        bad_sibling,
    ]
    assert (
        good_sibling.bad_rate
        < flagged_once.bad_rate
        < 0.5
        < bad_sibling.bad_rate
        < 0.95
        < flagged_often.bad_rate
    )
    assert (
        never_flagged.bad_rate < 0.05
        and good_suffix.bad_rate < 0.3
        and bad_suffix.bad_rate > 0.7
    )
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in results)


def test_empty_rules_and_empty_pages(spark):
    row = classify_urls(
        make_corpus(spark, [(1, "http://a.test/")], PAGES), build_rule_table(spark, {})
    ).first()
    assert (row.rule, row.verdict, row.bad_rate) == (None, "allow", 0.5)
    assert classify_urls(
        make_corpus(spark, [], PAGES), build_rule_table(spark, RULES)
    ).isEmpty()


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        build_rule_table(spark, {"org/": "maybe"})
