"""Tests for listed URL rules, association rule mining and the rule index."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from labelmill.cluster import create_local_dataframe
from labelmill.llm import queries
from labelmill.llm.recipe import URL_RULES
from labelmill.llm.url_rules import classify_urls, mine_rules, tokenize_url
from tests.llm.corpora import stored, with_colliding_columns

# Each case is a synthetic URL followed by its expected host, path and matching listed rule.
URL_CASES = [
    ("https://A.Example.ORG/es/x?q=1#f", "a.example.org", "/es/x", "example.org/es/"),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://example.org?x=/es/", "example.org", "", None),
    ("x://É.com/de/#a://b.org/", "É.com", "/de/", "com/de/"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None),
    ("http://a.org/\nb" + "/c" * 50_000, "a.org", "/\nb" + "/c" * 50_000, "org/"),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def create_pages_df(spark, urls):
    rows = [(None, url, "mine", "mine") for url in urls]
    schema = "page_id bigint, url string, verdict string, tokens string"
    return with_colliding_columns(create_local_dataframe(spark, rows, schema))


def test_listed_rules_handle_edge_case_urls(spark):
    rows = classify_urls(
        create_pages_df(spark, [case[0] for case in URL_CASES]), URL_RULES
    ).collect()
    assert [(row.url, row.host, row.path, row.rule) for row in rows] == URL_CASES
    assert [row.verdict for row in rows] == [
        URL_RULES.get(case[3], "allow") for case in URL_CASES
    ]


def test_mined_token_combinations_apply_to_unlisted_hosts(spark):
    blocked_pairs = {("bets", "win"), ("news", "help")}
    pairs = [(host, path) for host in ("bets", "news") for path in ("win", "help")]
    rules = {
        f"{h}.com/{p}/": "block" if (h, p) in blocked_pairs else "allow"
        for h, p in pairs
    }
    urls = [
        f"http://{h}.{t}/{p}/{n}"
        for h, p in pairs
        for t in ("com", "net")
        for n in range(9)
    ]
    unlisted_df = classify_urls(create_pages_df(spark, urls), rules).filter(
        "rule IS NULL"
    )
    assert set(unlisted_df.select("mined_rule", "verdict").collect()) == {
        (f"host:{h} path:{p}", rules[f"{h}.com/{p}/"]) for h, p in pairs
    }


def test_strongest_rule_matches_brute_force_itemset_search(spark):
    rng, rows = random.Random(1), set()
    while len(rows) < 200:
        a, b, c, d = (rng.choice("abcde") for _ in range(4))
        is_blocked = (a == "a" and b < "d") or c == d or rng.random() < 0.05
        rows.add((f"http://{a}.x/{b}/{c}?{d}", "block" if is_blocked else "allow"))
    labelled_df = create_local_dataframe(
        spark, sorted(rows), "url string, verdict string"
    )
    index = mine_rules(labelled_df, min_support=0.02, min_confidence=0.8)

    def list_itemsets(tokens):
        return [
            itemset for n in range(1, 6) for itemset in combinations(sorted(tokens), n)
        ]

    baskets = labelled_df.select(tokenize_url(labelled_df.url), "verdict").collect()
    itemset_counts = Counter(
        itemset for tokens, _ in baskets for itemset in list_itemsets(tokens)
    )
    rule_counts = Counter(
        (itemset, verdict)
        for tokens, verdict in baskets
        for itemset in list_itemsets(tokens)
    )
    for tokens, _ in baskets:
        candidates = [
            (rule_counts[s, v], itemset_counts[s])
            for s in list_itemsets(tokens)
            for v in ("allow", "block")
        ]
        strong_rules = [
            (n / total, n / 200)
            for n, total in candidates
            if n >= 4 and n / total >= 0.8
        ]
        rule = index.strongest(tokens)
        assert (rule and (rule.confidence, rule.support)) == max(
            strong_rules, default=None
        )


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://spam.x/{template}/{n}", "block") for n in range(20)]
    index = mine_rules(
        create_local_dataframe(spark, rows, "url string, verdict string")
    )
    assert 0 < len(index.rules) <= 10
    for token in (f"path:{segment}" for segment in template.split("/")):
        assert index.strongest([token]) == ((token,), "block", 1, 1)


@pytest.mark.parametrize("long_urls", [2, 40, 120])
def test_mining_uses_every_token_of_long_urls(spark, long_urls):
    rng = random.Random(2)
    segments = "abcdefghijklmnopqrst"
    rows = set()
    while len(rows) < 120:
        path = rng.sample(segments, 15 if len(rows) < long_urls else 6)
        is_blocked = ("s" in path and "t" in path) or rng.random() < 0.1
        rows.add((f"http://x/{'/'.join(path)}", "block" if is_blocked else "allow"))
    labelled_df = create_local_dataframe(
        spark, sorted(rows), "url string, verdict string"
    )
    index = mine_rules(
        labelled_df, min_support=0.05, min_confidence=0.8, tokens_per_rule=3
    )

    def list_itemsets(tokens):
        return [
            itemset for n in (1, 2, 3) for itemset in combinations(sorted(tokens), n)
        ]

    baskets = labelled_df.select(tokenize_url(labelled_df.url), "verdict").collect()
    itemset_counts = Counter(
        itemset for tokens, _ in baskets for itemset in list_itemsets(tokens)
    )
    rule_counts = Counter(
        (itemset, verdict)
        for tokens, verdict in baskets
        for itemset in list_itemsets(tokens)
    )
    for tokens in itemset_counts:
        candidates = [
            (rule_counts[s, v], itemset_counts[s])
            for s in list_itemsets(tokens)
            for v in ("allow", "block")
        ]
        strong_rules = [
            (n / total, n / 120)
            for n, total in candidates
            if n >= 6 and n / total >= 0.8
        ]
        rule = index.strongest(tokens)
        assert (rule and (rule.confidence, rule.support)) == max(
            strong_rules, default=None
        )
    assert index.strongest(["path:s", "path:t"]).verdict == "block"


def test_finds_host_rules_when_both_verdicts_share_a_large_template(spark):
    template = "/".join(map(str, range(3_000)))
    host_verdicts = {"good": "allow", "bad": "block"}
    rows = [
        (f"http://{h}/{template}?{n}", v)
        for h, v in host_verdicts.items()
        for n in range(5)
    ]
    index = mine_rules(
        create_local_dataframe(spark, rows, "url string, verdict string")
    )
    assert {rule[:2] for rule in index.rules} == {
        ((f"host:{h}",), v) for h, v in host_verdicts.items()
    }


def test_frequent_tokens_without_frequent_verdict_produce_no_rules(spark):
    rows = [
        (f"http://x/{n}", verdict) for n, verdict in enumerate(["allow", "block"] * 2)
    ]
    assert not mine_rules(
        create_local_dataframe(spark, rows, "url string, verdict string")
    ).rules


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(create_pages_df(spark, []), URL_RULES).isEmpty()


def test_query_classifies_every_page(spark, supplied_folder):
    rows = queries.url_verdicts(spark, supplied_folder).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        stored(supplied_folder, "pages", "page_id")
    )
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
