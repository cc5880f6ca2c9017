"""Test rule mining against brute force, and the allow/block list against hand-checked URLs.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import pytest

from stumpline.llm.urls import classify_urls, mine_block_rules
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, make_records, collect_tuples

LONG_PATH = "/" + "/".join(
    a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz"
)


def labelled(spark, rows: list[tuple]):
    return make_dataframe(
        spark, "url string, is_bad boolean", make_records("url is_bad", *rows)
    ).coalesce(2)


def make_url_rules(spark, *rows: tuple):
    records = make_records("verdict host path", *rows)
    return make_dataframe(spark, "verdict string, host string, path string", records)


def nonempty_subsets(tokens) -> list[tuple]:
    return [
        subset
        for size in range(len(tokens))
        for subset in combinations(sorted(tokens), size + 1)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("basket_size", "broadcast_bytes"), [(8, 2**24), (2, 0)])
def test_rules_and_verdicts_match_brute_force(
    spark, monkeypatch, basket_size, broadcast_bytes
):
    monkeypatch.setattr("stumpline.llm.urls._BROADCAST_BYTES", broadcast_bytes)
    rng, labels, tokens = random.Random(11), {}, {}
    for number in range(600):
        host = rng.sample(["free", "news", "shop", "win", "cash"], 2)
        path = rng.sample(["deal", "blog", "prize", "help"], 2)
        url = f"https://{'-'.join(host)}.test/{'/'.join(path)}/{number}"
        is_bad = {"free", "cash"} == set(host) or ("win" in host and "prize" in path)
        labels[url] = is_bad != (rng.random() < 0.02)
        tokens[url] = {
            "host:test",
            *(f"host:{w}" for w in host),
            *(f"path:{w}" for w in path),
        }
    total_counts = Counter(
        itemset for url in labels for itemset in nonempty_subsets(tokens[url])
    )
    bad_counts = Counter(
        itemset
        for url in labels
        if labels[url]
        for itemset in nonempty_subsets(tokens[url])
    )
    qualifying_itemsets = {
        itemset
        for itemset, count in bad_counts.items()
        if count >= 5 and count / total_counts[itemset] >= 0.9
    }
    minimal_itemsets = [
        itemset
        for itemset in qualifying_itemsets
        if not qualifying_itemsets & set(nonempty_subsets(itemset)[:-1])
    ]
    rows = [
        *labels.items(),
        *list(labels.items())[:50],
        (None, True),
        ("http://win.test", None),
    ]
    urls_df = add_conflicting_columns(labelled(spark, rows), "tokens items anchor")

    rules = mine_block_rules(urls_df, min_urls=5, basket_size=basket_size)

    assert {("host:cash", "host:free"), ("host:win", "path:prize")} <= set(
        minimal_itemsets
    )
    expected = [
        (
            list(itemset),
            bad_counts[itemset],
            bad_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_itemsets
    ]
    assert_same_rows(rules.drop("anchor"), expected)
    blocked_df = classify_urls(urls_df, make_url_rules(spark), rules).filter(
        "verdict = 'block'"
    )
    expected_blocked = {
        (url,)
        for url in labels
        if any(set(itemset) <= tokens[url] for itemset in minimal_itemsets)
    }
    assert set(collect_tuples(blocked_df.select("url"))) == expected_blocked


def test_longest_matching_list_rule_wins_and_overrides_mined_rules(spark):
    training_rows = [(f"http://spam.test/{n}", True) for n in range(3)] + [
        ("http://ham.test/", False)
    ]
    list_rules = make_url_rules(
        spark,
        ("allow", "com", "/"),
        ("block", "Example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        *[("allow", "tie.org", None), ("block", "tie.org", "")] * 2,
        ("block", None, "/"),
        ("maybe", "org", "/"),
    )
    cases = [
        (
            "https://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?u=http://b/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://É.tie.org#/", "É.tie.org", "", "tie.org", "block"),
        ("http://spam.com/", "spam.com", "/", "com/", "allow"),
        *[(f"http://spam.org{LONG_PATH}", "spam.org", LONG_PATH, None, "block")] * 2,
        (f"http://{'a.' * 9_000}com/", f"{'a.' * 9_000}com", "/", "com/", "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "spam.com/en/", "://")),
    ]
    urls_df = add_conflicting_columns(
        labelled(spark, [(case[0], None) for case in cases]), "host verdict entry"
    )

    classified_df = classify_urls(
        urls_df, list_rules, mine_block_rules(labelled(spark, training_rows))
    )

    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert (
        collect_tuples(classified_df.select("mined_rule").dropna())
        == [("host:spam",)] * 3
    )


def test_mines_rule_for_each_predictive_token_in_long_url(spark):
    rows = [(f"http://x.test{LONG_PATH}/{n}", True) for n in range(5)] + [
        ("http://x.test", False)
    ]
    rules = mine_block_rules(labelled(spark, rows), basket_size=4)
    expected = [[f"path:{word}"] for word in LONG_PATH.split("/")[1:]]
    assert sorted(row.items for row in rules.collect()) == expected


def test_finds_rule_among_hundreds_of_higher_confidence_tokens(spark):
    rows = [(f"http://x.test{LONG_PATH}/{n}?win&big&now", True) for n in range(5)]
    rows += [(f"http://x.test{LONG_PATH}", False)]
    benign_pairs = combinations(["win", "big", "now"], 2)
    rows += [
        (f"http://x.test/{n}?{a}&{b}", False) for a, b in benign_pairs for n in range(3)
    ]

    rules = mine_block_rules(labelled(spark, rows)).collect()

    assert Counter(len(row.items) for row in rules) == {
        2: 3 * LONG_PATH.count("/"),
        3: 1,
    }
    assert ["query:big", "query:now", "query:win"] in [row.items for row in rules]


def test_mines_rule_for_low_volume_host_despite_skew(spark):
    bad_counts = {"large": 2_000, "small": 3, "tiny": 2, "mixed": 4}
    rows = [
        (f"http://{host}.test/{n}", True)
        for host, count in bad_counts.items()
        for n in range(count)
    ]
    rows += [(f"http://mixed.test/{n}", False) for n in range(4, 1_000)]

    rules = mine_block_rules(labelled(spark, rows))

    assert_same_rows(
        rules.drop("anchor"), [(["host:large"], 2_000, 1.0), (["host:small"], 3, 1.0)]
    )


def test_empty_tables(spark):
    rules = mine_block_rules(labelled(spark, []))
    assert (
        rules.isEmpty()
        and classify_urls(labelled(spark, []), make_url_rules(spark), rules).isEmpty()
    )
