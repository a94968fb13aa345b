"""Explicit URL rules take precedence, and mined rules match brute-force itemset counting."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from belfry.llm.queries import URL_RULES
from belfry.llm.url_rules import (
    MiningConfig,
    classify_urls,
    match_rules,
    mine_rules,
    tokenize_url,
)
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import collect_multiset, collect_by_key, make_df, collect_rows

LABEL_SCHEMA = "url string, verdict string"


def test_parses_urls_and_applies_longest_matching_explicit_rule(spark):
    expected = [
        (
            "http://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "://É.com/de/\n://b.com/fr/",
            "É.com",
            "/de/\n://b.com/fr/",
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_colliding_columns(
        make_df(spark, "url string, verdict int", [(row[0], 7) for row in expected])
    )
    classified_df = classify_urls(pages_df, URL_RULES, mining=MiningConfig(min_urls=50))
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert_colliding_columns_preserved(classified_df)
    assert collect_rows(classify_urls(pages_df.limit(0), [])) == []


def test_mining_and_matching_equal_brute_force(spark):
    rng, labels = random.Random(1), []
    for i in range(300):
        site = rng.choice(["bets", "news", "shop"])
        section = rng.choice(["win", "faq", "help"])
        is_blocked = (site, section) == ("bets", "win") or (
            site == "shop" and rng.random() < 0.5
        )
        labels.append(
            (f"http://{site}.test/{section}/{i}", "block" if is_blocked else "allow")
        )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [*labels, *labels[:9], (None, "block"), ("http://x", None)]
    )
    tokens_by_url = dict(
        collect_rows(labels_df.dropna().select("url", tokenize_url(col("url"))))
    )
    counts = Counter(
        (itemset, label)
        for url, verdict in labels
        for size in range(1, 5)
        for itemset in itertools.combinations(sorted(tokens_by_url[url]), size)
        for label in (verdict, None)
    )
    candidate_rules = {
        (itemset, verdict): count / counts[itemset, None]
        for (itemset, verdict), count in counts.items()
        if verdict and count >= 15 and count >= 0.8 * counts[itemset, None]
    }
    expected = {
        (itemset, verdict): confidence
        for (itemset, verdict), confidence in candidate_rules.items()
        if all(
            candidate_rules.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(itemset, len(itemset) - 1)
        )
    }
    rules_df = mine_rules(labels_df, MiningConfig(min_support=0.05, min_confidence=0.8))
    mined_rules = {(tuple(row[0]), row[1]): row[2] for row in collect_rows(rules_df)}
    assert mined_rules == pytest.approx(expected)
    assert (("host:bets", "path:win"), "block") in mined_rules

    best_rule_by_url = {}
    for (itemset, verdict), confidence in expected.items():
        for url in (
            url for url in tokens_by_url if set(itemset) <= set(tokens_by_url[url])
        ):
            rule = confidence, counts[itemset, verdict], verdict, " ".join(itemset)
            best_rule_by_url[url] = max(best_rule_by_url.get(url, rule), rule)
    matches = collect_by_key(
        match_rules(labels_df, rules_df), "url", "verdict", "mined_rule"
    )
    assert matches == {url: rule[2:] for url, rule in best_rule_by_url.items()}


def test_falls_back_to_rules_mined_from_urls_with_many_shared_tokens(spark):
    template = "/".join(f"part{i}" for i in range(60))
    labels = [(f"http://s{n}.test/casino/{template}", "block") for n in range(10)]
    labels += [(f"http://s{n}.test/garden/{template}", "allow") for n in range(10)]
    urls = ["http://new.net/casino", "http://new.org/casino", "http://new.net/other"]
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    classified_df = classify_urls(
        pages_df, URL_RULES, make_df(spark, LABEL_SCHEMA, labels)
    )
    assert collect_by_key(classified_df, "url", "verdict", "mined_rule") == {
        urls[0]: ("block", "path:casino"),
        urls[1]: ("allow", "path:casino"),
        urls[2]: ("allow", None),
    }


def test_rules_mined_from_long_urls_match_brute_force(spark):
    # Synthetic sites whose URLs have 11 or 12 frequent tokens.
    rng, labels = random.Random(2), []
    for i in range(120):
        site = rng.choice(["bets.test/a/b/c/d/e/f"] * 2 + ["news.test/a/g/h/i/j/k"])
        section = rng.choice(["win/big", "faq/all"])
        page_type = rng.choice(["live", "old", "spam/x"])
        block_probability = 0.95 if "bets" in site and "win" in section else 0.1
        is_blocked = "spam" in page_type or rng.random() < block_probability
        labels.append(
            (
                f"http://{site}/{section}/{page_type}/{i}",
                "block" if is_blocked else "allow",
            )
        )
    labels += [(labels[0][0], "allow"), (labels[0][0], "block"), ("no tokens", "allow")]
    labels_df = make_df(spark, LABEL_SCHEMA, labels)
    tokens_by_url = dict(
        collect_rows(labels_df.select("url", tokenize_url(col("url"))))
    )
    counts = Counter(
        (itemset, label)
        for url, verdict in set(labels)
        for size in range(1, len(tokens_by_url[url]) + 1)
        for itemset in itertools.combinations(sorted(tokens_by_url[url]), size)
        for label in (verdict, None)
    )
    candidate_rules = {
        (itemset, verdict): count / counts[itemset, None]
        for (itemset, verdict), count in counts.items()
        if verdict and count >= 5 and count / counts[itemset, None] >= 0.8
    }
    expected = [
        (
            list(itemset),
            verdict,
            confidence,
            counts[itemset, verdict] / len(set(labels)),
            min(itemset, key=lambda token: counts[(token,), None]),
        )
        for (itemset, verdict), confidence in candidate_rules.items()
        if all(
            candidate_rules.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(itemset, len(itemset) - 1)
        )
    ]
    mined_rules = collect_rows(mine_rules(labels_df, MiningConfig(min_confidence=0.8)))
    assert len(mined_rules) == len(expected)
    assert sorted(mined_rules) == sorted(expected)


def test_mines_one_rule_per_token_of_long_varying_template(spark):
    # A synthetic blocked site where no two path segments occur in the same set of URLs.
    segments = [f"part{i}" for i in range(40)]
    labels = [
        (f"http://bets.test/{'/'.join(subset)}", "block")
        for subset in itertools.combinations(segments, len(segments) - 1)
    ]
    labels += [(f"http://news.test/{i}", "allow") for i in range(10)]
    mined_rules = collect_rows(
        mine_rules(make_df(spark, LABEL_SCHEMA, labels)), "tokens", "verdict"
    )
    expected = [([f"path:{segment}"], "block") for segment in segments]
    expected += [(["host:bets"], "block"), (["host:news"], "allow")]
    assert len(mined_rules) == len(expected)
    assert sorted(mined_rules) == sorted(expected)


def make_urls_with_optional_parameters(spark, num_params: int):
    """Build labelled URLs with `num_params` uninformative query parameters, each in ~90% of URLs."""
    rng, labels = random.Random(3), []
    for i in range(1000):
        section, verdict = rng.choice([("de", "block"), ("fr", "allow")])
        query = "&".join(
            f"p{param_index}" for param_index in range(num_params) if rng.random() < 0.9
        )
        labels.append((f"https://shop.test/{section}/item{i}?{query}", verdict))
    return make_df(spark, LABEL_SCHEMA, labels)


def test_mining_long_urls_completes_or_fails_fast_without_truncating(spark):
    rules_df = mine_rules(make_urls_with_optional_parameters(spark, 16))
    assert collect_by_key(rules_df, "verdict", "tokens") == {
        "block": ["path:de"],
        "allow": ["path:fr"],
    }
    with pytest.raises(Exception, match="over 10000 frequent combinations"):
        mine_rules(
            make_urls_with_optional_parameters(spark, 24),
            MiningConfig(max_itemsets=10_000),
        )
