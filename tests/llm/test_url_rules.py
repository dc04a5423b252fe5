"""Tests that the token index finds every matching rule. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm.url_rules import (
    ALLOW,
    BLOCK,
    index_rules,
    classify_urls,
    pattern_rule,
    site_rule,
)
from tests.compare import rows_of
from tests.llm import corpus

SCHEMA = "page_id bigint, url string"


def test_indexed_classification_matches_brute_force(spark):
    rng = random.Random(21)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    urls = [
        f"{random_string(['a', 'b', 'ab', '.', '.'], 5)}/{random_string('aAb//.?-=', 8)}"
        for _ in range(400)
    ]
    globs = {
        rng.choice(["", "||"]) + random_string("aab^^*/.-", 6) + rng.choice(["", "|"])
        for _ in range(150)
    }
    rules = [pattern_rule(rng.choice([ALLOW, BLOCK]), glob) for glob in sorted(globs)]
    rules += [
        site_rule(
            rng.choice([ALLOW, BLOCK]),
            random_string("ab.", 3),
            f"/{random_string('aAb/', 3)}",
        )
        for _ in range(60)
    ]

    def classify_brute_force(url):
        matching_rules = [
            rule for rule in rules if re.search(rule.regex.replace(r"\z", r"\Z"), url)
        ]
        site_match, pattern_match = (
            max(
                (
                    (len(r.name), r.verdict, r.name)
                    for r in matching_rules
                    if r.is_site == is_site
                ),
                default=[None] * 3,
            )
            for is_site in (True, False)
        )
        return (
            site_match[2],
            pattern_match[2],
            site_match[1] or pattern_match[1] or ALLOW,
        )

    pages = corpus.make_dataframe(
        spark, corpus.numbered(f"http://{url}" for url in urls), SCHEMA
    )
    actual = rows_of(classify_urls(pages, rules).orderBy("page_id"))
    assert [(row["rule"], row["pattern"], row["verdict"]) for row in actual] == list(
        map(classify_brute_force, urls)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = [
        "http://shop.example/cart/1",
        "http://shop.example/cart/2",
        "http://news.example/ad",
    ]
    rules = [
        pattern_rule(BLOCK, glob)
        for glob in ("||shop.example/ad^", "/cart/zz", "track*")
    ]
    index = index_rules(
        corpus.make_dataframe(spark, corpus.numbered(urls), SCHEMA),
        [*rules, site_rule(ALLOW, "news.example")],
    )
    expected_tokens = {
        "||shop.example/ad^": "ad",
        "/cart/zz": "cart",
        "track*": "",
        "news.example": "news",
    }
    assert {row["name"]: row["token"] for row in rows_of(index)} == expected_tokens


def test_default_rules_handle_edge_case_pages(spark):
    cases = [
        (1, "https://M.Casino-win.example/", BLOCK),
        (1, "https://M.Casino-win.example/", BLOCK),
        (1, "https://montecasino.example/casino", ALLOW),
        (None, "http://roads.example/ads", ALLOW),
        (None, "http://ads.example", BLOCK),
        (2, f"http://a.example/{'long/' * 30_000}setup.EXE", BLOCK),
        (3, "http://a.example/setup.exe.html", ALLOW),
        (4, "ads.example", ALLOW),
        (5, None, ALLOW),
    ]
    actual = rows_of(
        classify_urls(corpus.make_dataframe(spark, [row[:2] for row in cases], SCHEMA))
    )
    assert Counter((row["page_id"], row["verdict"]) for row in actual) == Counter(
        row[::2] for row in cases
    )


def test_tie_resolves_to_block_and_unmatched_url_uses_default(spark):
    pages = corpus.make_dataframe(spark, [(1, "http://a.example/x")], SCHEMA)
    assert (
        classify_urls(
            pages, [site_rule(BLOCK, "example"), site_rule(ALLOW, "example")]
        ).first()["verdict"]
        == BLOCK
    )
    assert classify_urls(pages, [], default=BLOCK).first()["verdict"] == BLOCK


@pytest.mark.parametrize(
    "arguments", [("deny", "a"), (ALLOW, "A"), (ALLOW, "a", "x"), (ALLOW, "a", "/x?y")]
)
def test_rejects_invalid_site_rule(arguments):
    with pytest.raises(ValueError):
        site_rule(*arguments)
