from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from sharechatter.llm import url_filter
from sharechatter.llm.queries import URL_RULES
from sharechatter.llm.url_filter import filter_urls, apply_listed_rules, mine_rules
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"
LABELS_SCHEMA = "url string, verdict string"


def make_labelled_urls_df(spark, paths):
    """Build labelled URLs on a single synthetic host from (path segments, verdict) pairs."""
    return make_df(
        spark,
        [("http://site/" + "/".join(words), verdict) for words, verdict in paths],
        LABELS_SCHEMA,
    )


def expand_rules(mined):
    """Expand each rule over all combinations of equivalent tokens into (sorted tokens, support, confidence)."""
    equivalent_tokens = mined.twins.rows.collect()
    return sorted(
        (tuple(sorted(tokens)), rule.support, rule.confidence)
        for rule in mined.rules.collect()
        for tokens in product(
            *(
                [token for token, canonical in equivalent_tokens if canonical == item]
                for item in rule["items"]
            )
        )
    )


def test_listed_rules_handle_edge_case_urls(spark):
    cases = {
        "https://Example.ORG/es/1?x#y": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/12": (
            "a.b.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://com/de/a://org/": ("com", "/de/a://org/", "com/de/", "block"),
        "x://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "http://"
        + "a." * 50_000
        + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, None), *enumerate(cases), (13, None)]
    pages_df = make_df(spark, rows, PAGES_SCHEMA)
    rules_df = spark.createDataFrame(
        [*URL_RULES, ("allow", "com", "/de/"), ("block", None, "/")], RULES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df,
        apply_listed_rules(pages_df, rules_df),
        mine_rules(make_df(spark, [], LABELS_SCHEMA)),
    )
    expected = [(page_id, *cases[url]) for page_id, url in rows]
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_mined_rules_match_brute_force_and_block_unseen_urls(spark):
    # The sites and their labels are synthetic.
    rng, labelled_urls = random.Random(1), []
    for _ in range(1_500):
        site = rng.choice(["casino", "news", "shop", "wiki"])
        words = rng.sample(["free", "pills", "games", "recipes", "sport"], 2)
        is_blocked = (site == "casino" or set(words) == {"free", "pills"}) != (
            rng.random() < 0.01
        )
        tokens = {f"host:{site}", "host:test", *(f"path:{word}" for word in words)}
        labelled_urls.append(
            (f"http://{site}.test/{words[0]}?{words[1]}", tokens, is_blocked)
        )
    expected = {}
    for size in range(1, 5):
        for itemset in combinations(
            sorted(set().union(*(tokens for _, tokens, _ in labelled_urls))), size
        ):
            matched_labels = [
                is_blocked
                for _, tokens, is_blocked in labelled_urls
                if tokens.issuperset(itemset)
            ]
            if sum(matched_labels) >= max(15, 0.9 * len(matched_labels)) and not any(
                set(rule) < set(itemset) for rule in expected
            ):
                expected[itemset] = sum(matched_labels) / len(matched_labels)

    rows = [
        (url, "block" if is_blocked else "allow")
        for url, _, is_blocked in labelled_urls
    ]
    mined = mine_rules(
        make_df(spark, [*rows, ("http://casino.test/", None)], LABELS_SCHEMA),
        min_support=0.01,
    )
    assert {
        tokens: confidence for tokens, _, confidence in expand_rules(mined)
    } == pytest.approx(expected)

    unseen_urls = [
        "http://CASINO.other/x",
        "http://new.site/pills/are/free",
        "http://new.site/free",
        "http://casino.org/",
    ]
    pages_df = make_df(spark, list(enumerate(unseen_urls)), PAGES_SCHEMA)
    verdicts_df = filter_urls(
        pages_df,
        apply_listed_rules(pages_df, spark.createDataFrame(URL_RULES, RULES_SCHEMA)),
        mined,
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:casino"),
        (1, "block", "path:free path:pills"),
        (2, "allow", None),
        (3, "allow", None),
    ]


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "http://spam.test/" + "/".join(f"word{index}" for index in range(200))
    rows = (
        [(template, "block")] * 50
        + [("http://good.test/", "allow")] * 50
        + [(None, "block")]
    )
    assert {
        len(tokens)
        for tokens, *_ in expand_rules(mine_rules(make_df(spark, rows, LABELS_SCHEMA)))
    } == {1}


def test_mines_rules_from_tokens_after_long_shared_prefix(spark):
    # The sites and their labels are synthetic.
    rows = [
        (f"http://shop.com/de/a/b/c/d/e/f/g/free/pills/{index}", "block")
        for index in range(100)
    ]
    rows += [
        (f"http://x.org/{word}/{index}", "allow")
        for word in ("free", "pills")
        for index in range(100)
    ]
    pages_df = make_df(
        spark,
        list(
            enumerate(
                ["http://y.net/pills/free", "http://y.net/g", "http://y.net/free"]
            )
        ),
        PAGES_SCHEMA,
    )
    listed_df = apply_listed_rules(pages_df, spark.createDataFrame([], RULES_SCHEMA))
    verdicts_df = filter_urls(
        pages_df, listed_df, mine_rules(make_df(spark, rows, LABELS_SCHEMA))
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "mined_rule") == [
        (0, "path:free path:pills"),
        (1, "path:g"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("min_confidence", "widest"), [(0.7, 16), (0.9, 16), (1.0, 16), (0.7, 3)]
)
def test_rules_mined_from_long_urls_match_brute_force(
    spark, monkeypatch, min_confidence, widest
):
    monkeypatch.setattr(url_filter, "WIDEST_BASKET", widest)
    monkeypatch.delattr(url_filter, "FPGrowth" if widest < 9 else "_rules_by_length")
    rng = random.Random(2)
    paths = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(120):
        words = rng.sample("abcdefghijklm", 9)
        words += [word * 2 for word in words if word in "ab"]
        is_blocked = set("abc") <= set(words) or rng.random() < 0.3
        paths += [(words, "block" if is_blocked else "allow")] * rng.choice([1, 1, 3])
        paths += [(words, "allow")] * (rng.random() < 0.1)
    for words, verdict in paths:
        tokens = sorted(["host:site", *(f"path:{word}" for word in words)])
        subsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets if verdict == "block" else [])
    expected = []
    for itemset in sorted(blocked_counts, key=len):
        confidence = blocked_counts[itemset] / total_counts[itemset]
        if blocked_counts[itemset] >= 5 and confidence >= min_confidence:
            if not any(set(rule[0]) < set(itemset) for rule in expected):
                expected.append(
                    (itemset, blocked_counts[itemset] / len(paths), confidence)
                )

    mined = mine_rules(
        make_labelled_urls_df(spark, paths), min_confidence=min_confidence
    )
    assert expected
    assert expand_rules(mined) == sorted(expected)
    assert all(
        rule.rarest == min(rule["items"], key=lambda item: total_counts[item,])
        for rule in mined.rules.collect()
    )


def test_mines_rule_that_requires_many_tokens(spark):
    words = "abcdefghij"
    paths = [(words, "block")] * 5 + [
        (subset, "allow") for subset in combinations(words, 9)
    ]
    rules = mine_rules(make_labelled_urls_df(spark, paths)).rules.collect()
    assert [rule["items"] for rule in rules] == [[f"path:{word}" for word in words]]


def test_equivalent_tokens_collapse_into_one_rule_matching_any_combination(
    spark, staged_counts
):
    templates = [[f"{name}{index}" for index in range(10)] for name in "abcde"]
    paths = [(sum(templates, []), "block")] * 5 + [
        (sum(subset, []), "allow") for subset in combinations(templates, 4)
    ]
    counts = staged_counts(url_filter)
    mined = mine_rules(make_labelled_urls_df(spark, paths))
    assert collect_sorted_rows(mined.rules, "items") == [
        ([f"path:{name}0" for name in "abcde"],)
    ]
    assert max(counts) < 100
    urls_df = spark.createDataFrame(
        [("x://y/e9/d1/c5/b0/a7/a3",), ("x://y/a1/a2/b1/c1/d1",)], "url string"
    )
    assert collect_sorted_rows(mined.fitting(urls_df), "tokens") == [
        ([f"path:{word}" for word in ("a3", "b0", "c5", "d1", "e9")],)
    ]


def test_long_template_without_equivalent_tokens_avoids_combinatorial_explosion(spark):
    words = [f"word{index}" for index in range(40)]
    paths = [(words, "block")] * 5 + [([word], "allow") for word in words]
    assert (
        mine_rules(make_labelled_urls_df(spark, paths))
        .rules.filter("size(items) = 2")
        .count()
        == 40 * 39 // 2
    )


def test_drops_rules_that_fail_validation_on_held_out_urls(spark):
    mined = mine_rules(
        make_labelled_urls_df(
            spark, [([word], "block") for word in ("sure", "chance", "rare")] * 5
        )
    )
    held_out = [
        (["sure"], "block"),
        (["chance"], "block"),
        (["chance"], "allow"),
    ] * 5 + [(["rare"], "block")]
    assert collect_sorted_rows(
        mined.confirmed(make_labelled_urls_df(spark, held_out)).rules, "items"
    ) == [(["path:sure"],)]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    listed_df = apply_listed_rules(pages_df, spark.createDataFrame([], RULES_SCHEMA))
    assert filter_urls(pages_df, listed_df, mine_rules(listed_df)).collect() == []
