"""Test URL allow and block rules. All hostnames are synthetic."""

from __future__ import annotations

import random

import pytest

from claimloom.llm.queries import URL_RULES
from claimloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def judged(spark, urls, rules, **options):
    return apply_url_rules(
        create_df(spark, "url string", zip(urls)),
        create_url_rules(spark, rules),
        **options,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [
        (
            "https://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com/en?/", "example.com", "/en", "com/", ALLOW),
        ("http://example.com#/en/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("x://net/es/\n?to=http://b.com/", "net", "/es/\n", "net/es/", BLOCK),
        ("://É..net/fr/", "É..net", "/fr/", "net/fr/", BLOCK),
        ("://É..net/fr/", "É..net", "/fr/", "net/fr/", BLOCK),
        (
            f"h://{'a.' * 50_000}net/fr/",
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            BLOCK,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(create_df(spark, "url string", rows))
    result_df = apply_url_rules(pages_df, create_url_rules(spark, URL_RULES))
    assert sorted(result_df.columns) == sorted(pages_df.columns)
    assert_same_rows(result_df.select(*VERDICT_COLUMNS), rows)


def test_ties_resolve_to_block_and_invalid_rules_never_match(spark):
    rules = [
        (ALLOW, "a.org", "/"),
        (BLOCK, "ORG", "/ab"),
        (ALLOW, "b.io", None),
        (BLOCK, "b.io", ""),
        (ALLOW, None, "/"),
        ("maybe", "c.io", "/"),
        (ALLOW, "c.i", "o/"),
    ]
    result_df = judged(
        spark, ["h://a.org/abc", "h://b.io", "h://c.io/"], rules, default=BLOCK
    )
    assert collect_sorted_rows(result_df.select("rule", "verdict")) == [
        (None, BLOCK),
        ("b.io", BLOCK),
        ("org/ab", BLOCK),
    ]


def test_hash_prefix_collisions_and_host_skew_do_not_affect_verdicts(
    spark, no_broadcast
):
    rng = random.Random(4)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3, 3)) for _ in range(700)
    ]
    host_paths = [generate_host_and_path(5, 6) for _ in range(400)] + [
        ("a.b", f"/x{n}") for n in range(200)
    ]

    def build_expected_row(host: str, path: str) -> tuple:
        matches = [
            (
                len(suffix + prefix),
                action == BLOCK,
                len(suffix),
                suffix + prefix,
                action,
            )
            for action, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return (
            f"h://{host}{path}",
            host,
            path,
            *max(matches, default=(None, ALLOW))[-2:],
        )

    expected = [build_expected_row(*pair) for pair in host_paths]
    assert_same_rows(
        judged(spark, [row[0] for row in expected], rules, prefix_bytes=1), expected
    )


def test_empty_pages_and_empty_rules(spark):
    assert judged(spark, [], URL_RULES).collect() == []
    assert collect_sorted_rows(judged(spark, ["h://a/"], [])) == [
        ("h://a/", "a", "/", None, ALLOW)
    ]
    with pytest.raises(ValueError, match="default"):
        judged(spark, [], [], default="deny")
