from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from feedlens.llm.url_filter import apply_url_rules
from tests.llm.corpora import collect_multiset, table

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}
RULE_SCHEMA = dict.fromkeys(("host", "path", "verdict"), pa.string())


def test_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(5)

    # The hosts and paths are synthetic.
    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 2))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    urls = [generate_host_and_path(4) for _ in range(600)] + [("a.b", "/x/")] * 300
    expected = Counter()
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected[
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        ] += 1
    pages_df = table(
        spark, [(i, f"x://{''.join(url)}?q") for i, url in enumerate(urls)], PAGE_SCHEMA
    )
    assert (
        collect_multiset(
            apply_url_rules(pages_df, table(spark, rules, RULE_SCHEMA), default="block")
        )
        == expected
    )


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("NET", "/", "block"),
        (None, "", "block"),
        ("org", None, "block"),
        ("com", "", None),
    ]
    long_host = "a." * 5_000 + "net"
    cases = [
        (
            1,
            "HTTP://WWW.Éxample.NET/A?b://c/#d",
            "www.Éxample.net",
            "/A",
            "net/",
            "block",
        ),
        (2, "http://example.net", "example.net", "", None, "allow"),
        (3, "http://examplenet/", "examplenet", "/", None, "allow"),
        (4, "http://example.org#/a", "example.org", "", "org", "block"),
        (5, "http://example.com/\n", "example.com", "/\n", None, "allow"),
        (6, f"://{long_host}/", long_host, "/", "net/", "block"),
        *[(7, "example.net/", "", "", None, "allow")] * 2,
        (8, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    result_df = apply_url_rules(pages_df, table(spark, rules, RULE_SCHEMA))
    assert collect_multiset(result_df) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_tables(spark):
    empty_rules_df = table(spark, [], RULE_SCHEMA)
    pages_df = table(spark, [(1, "x://a/b")], PAGE_SCHEMA)
    assert (
        apply_url_rules(table(spark, [], PAGE_SCHEMA), empty_rules_df).collect() == []
    )
    assert apply_url_rules(pages_df, empty_rules_df).collect() == [
        (1, "a", "/b", None, "allow")
    ]
