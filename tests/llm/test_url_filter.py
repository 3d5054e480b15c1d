"""Tests for site rules (hand-written cases) and rule mining (brute force). All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.corpus import read
from lapsewatch.llm.url_filter import (
    MiningSettings,
    TokenRule,
    classify_urls,
    mine_rules,
)
from lapsewatch.sources.literals import create_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"

# Each case is a URL followed by its expected host, path, site rule and verdict.
SITE_CASES = [
    ("http://a.net/x?q#f", "a.net", "/x", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    (
        "https://WWW.Example.NET/en/Page",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://counterexample.net/en/", "counterexample.net", "/en/", "net/", "block"),
    (
        "x://example.com/de/a://b\nc",
        "example.com",
        "/de/a://b\nc",
        "example.com/de/",
        "block",
    ),
    ("http://Ü.org/fr/", "Ü.org", "/fr/", "org/fr/", "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "http://planet/" + "long/" * 50_000,
        "planet",
        "/" + "long/" * 50_000,
        None,
        "allow",
    ),
    ("a.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls(seed, count):
    """Generate (url, tokens, verdict) rows, blocking only casino.test and free.test/Pills."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["free", "good", "casino", "news"])
        section = rng.choice("abc")
        topic = rng.choice(["pills", "books", "maps"])
        tokens = {f"host:{host}", "host:test", f"path:{topic}", f"query:{section}"}
        is_blocked = host == "casino" or (host, topic) == ("free", "pills")
        url = f"https://{host}.test/{topic.title()}?{section}"
        rows.append((url, tokens, "block" if is_blocked else "allow"))
    return rows


def test_longest_matching_site_rule_takes_precedence(spark):
    rows = [(n, case[0]) for n, case in enumerate(SITE_CASES)]
    pages_df = create_dataframe(spark, [*rows, rows[0], (None, rows[0][1])], PAGES)
    conflicting_cols_df = pages_df.selectExpr(
        "*", "1 AS host", "'x' AS verdict", "NULL AS tokens", "2 AS rule"
    )
    actual = collect_sorted_rows(
        classify_urls(conflicting_cols_df, queries.SITE_RULES, [])
    )
    expected = [(n, *case) for n, case in enumerate(SITE_CASES)] + [
        (None, *SITE_CASES[0])
    ]
    assert [row[:6] for row in actual] == expected


@pytest.mark.parametrize("wordy_from", [MiningSettings.wordy_from, 1])
def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, wordy_from):
    training = make_labelled_urls(1, 800)
    training[::100] = [(url, tokens, "block") for url, tokens, _ in training[::100]]
    rows = [(url, verdict) for url, _, verdict in training] + [
        ("https://free.test/", None)
    ]
    settings = MiningSettings(min_support=0.02, wordy_from=wordy_from)
    rules = mine_rules(create_dataframe(spark, rows, LABELLED), settings)

    itemset_counts, rule_counts = Counter(), Counter()
    for _, tokens, verdict in training:
        for itemset in (
            frozenset(c) for size in range(4) for c in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    confidences = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= 16
    }
    expected = {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidence > c
            for (itemset, v), c in confidences.items()
            if itemset < tokens and v == verdict
        )
    }
    actual = {(frozenset(rule.tokens), rule.verdict): rule.confidence for rule in rules}
    assert actual == pytest.approx(expected)
    assert (frozenset({"host:free", "path:pills"}), "block") in expected

    holdout = make_labelled_urls(2, 100)
    classified_df = classify_urls(
        create_dataframe(spark, enumerate(u[0] for u in holdout), PAGES), [], rules
    )
    assert "NestedLoop" not in get_physical_plan(classified_df)
    assert [row[5] for row in collect_sorted_rows(classified_df)] == [
        verdict for _, _, verdict in holdout
    ]


def test_site_rules_take_precedence_over_first_matching_token_rule(spark):
    rules = [
        TokenRule(("path:x", "path:y"), "allow", 1, 1),
        TokenRule(("path:x",), "block", 1, 1),
    ]
    urls = ["http://a.org/fr/x", "http://a.org/x", "http://a.org/y/x", "http://a.org/y"]
    classified_df = classify_urls(
        create_dataframe(spark, enumerate(urls), PAGES), queries.SITE_RULES, rules
    )
    assert [row[5:7] for row in collect_sorted_rows(classified_df)] == [
        ("allow", None),
        ("block", "path:x"),
        ("allow", "path:x path:y"),
        ("allow", None),
    ]


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.test/" + "/".join("x" * n for n in range(1, 80))
    rows = [(long_url, "block")] * 30 + [("http://fine.test/", "allow")] * 60
    rules = mine_rules(create_dataframe(spark, rows, LABELLED))
    classified_df = classify_urls(
        create_dataframe(spark, [(1, long_url)], PAGES), [], rules
    )
    assert len(rules) < 20 and classified_df.first().verdict == "block"


@pytest.mark.parametrize("wordy", [2, 5, 10])
def test_rule_support_is_counted_across_short_and_long_urls(spark, wordy):
    rng = random.Random(3)
    fillers = ["x" * n for n in range(1, 21)]

    def make_rows(path, verdict, num_short, num_long):
        long_paths = [
            "/".join([path, *rng.sample(fillers, 14)]) for _ in range(num_long)
        ]
        return [
            (f"http://shop.test/{url_path}", verdict)
            for url_path in [path] * num_short + long_paths
        ]

    # Neither token predicts "block" alone, and the pair has exactly the minimum support.
    rows = make_rows("free/pills", "block", 10 - wordy, wordy) + make_rows(
        "", "block", 5, 5
    )
    rows += make_rows("free", "allow", 15, 15) + make_rows("pills", "allow", 15, 15)
    rules = mine_rules(
        create_dataframe(spark, rows, LABELLED), MiningSettings(min_urls=10)
    )
    block_rules = [rule[:4] for rule in rules if rule.verdict == "block"]
    assert block_rules == [(("path:free", "path:pills"), "block", 1, 10 / len(rows))]


def test_single_labelled_section_does_not_block_entire_site(spark):
    rows = [("http://forum.test/ads", "block"), ("http://paper.test/ads", "allow")] * 9
    rules = mine_rules(create_dataframe(spark, rows, LABELLED))
    urls = ["http://forum.test/ads/new", "http://forum.test/recipes"]
    classified_df = classify_urls(
        create_dataframe(spark, enumerate(urls), PAGES), [], rules
    )
    assert [row[5] for row in collect_sorted_rows(classified_df)] == ["block", "allow"]


@pytest.mark.parametrize(
    "rows", [[], [("http://a/", "block")] * 9, [(None, "block"), ("", "allow")] * 9]
)
def test_uninformative_training_data_yields_no_rules(spark, rows):
    assert mine_rules(create_dataframe(spark, rows, LABELLED)) == []


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            create_dataframe(spark, [], PAGES), queries.SITE_RULES, []
        ).collect()
        == []
    )


def test_url_verdicts_query_classifies_every_page(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.SITE_RULES
    }
    assert (
        len({row.page_id for row in verdicts})
        == read(spark, medium_dir, "pages").count()
    )
    assert all(row.verdict == verdict_by_rule[row.rule] for row in verdicts if row.rule)
    assert {row.verdict for row in verdicts if row.mined_rule} == {"allow", "block"}
