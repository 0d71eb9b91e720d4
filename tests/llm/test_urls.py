import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import bloom
from orderloom.llm.bloom import MAX_CASCADE_BYTES, build_cascade, contains
from orderloom.llm.queries import URL_RULES
from orderloom.llm.urls import apply_url_rules
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import assert_same_rows, get_physical_plan, table

# All URLs, rules and blocklists in this file are synthetic test data.
RULES_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules, blocklist=(), **options):
    pages = with_colliding_columns(
        table(spark, "url string", zip(urls)), "host", "VERDICT"
    )
    return apply_url_rules(
        pages,
        table(spark, RULES_SCHEMA, rules),
        table(spark, "host string", zip(blocklist)),
        **options,
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(100_000).toDF("key")
    is_member = F.col("key") % 50 == 0
    cascade = build_cascade(
        universe.filter(is_member), universe.union(universe), 100_000
    )
    first_level_agg, cascade_agg = (
        F.count_if(contains(levels, F.col("key")) != is_member)
        for levels in (cascade[:1], cascade)
    )
    first_level_errors, cascade_errors = universe.agg(
        first_level_agg, cascade_agg
    ).first()
    assert len(cascade) >= 3 and first_level_errors > 300 and cascade_errors == 0
    assert sum(len(level.bits) for level in cascade) < 2 * 2000


def test_bloom_filter_is_independent_of_page_size(spark, monkeypatch):
    keys = spark.range(500).toDF("key")
    single_page_cascade = build_cascade(keys, keys, 500)
    monkeypatch.setattr(bloom, "PAGE_WORDS", 3)
    assert (
        build_cascade(keys, keys, 500) == single_page_cascade
        and len(single_page_cascade) == 1
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/1" + "x" * 200_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/en/12?q=/es/#x",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("https://m.spam.com/fr/1", "m.spam.com", "/fr/1", "com/fr/", "allow"),
        ("https://m.spam.com#http://a.org/", "m.spam.com", "", None, "block"),
        ("https://nospam.com/", "nospam.com", "/", None, "allow"),
        ("://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        (
            "https://example.org" + long_path,
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]
    result = judged(
        spark, [row[0] for row in expected], URL_RULES, ["SPAM.com", None, ""]
    )
    rows = result.collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
    assert_colliding_columns_preserved(rows)
    assert not any(
        node in get_physical_plan(result) for node in ("Join", "Exchange", "Python")
    )


def test_userinfo_port_and_trailing_dot_do_not_bypass_blocklist(spark):
    blocked = [
        "spam.com:8080",
        "ann@spam.com",
        "www.spam.com.",
        "good.com:1@m.spam.com.:",
        "[::1]:80",
        "junk.net",
    ]
    allowed = ["spam.com@good.com", "spam.com.good.com", "good.com:spam.com", "[::2]"]
    result = judged(
        spark,
        [f"http://{host}/" for host in blocked + allowed],
        [],
        ["spam.com", "[::1]", "junk.net."],
    )
    assert dict(result.select("host", "verdict").collect()) == {
        **dict.fromkeys(blocked, "block"),
        **dict.fromkeys(allowed, "allow"),
    }


@pytest.mark.parametrize("max_cascade_bytes", [MAX_CASCADE_BYTES, 8])
def test_cascade_and_join_strategies_match_brute_force_on_random_rules(
    spark, max_cascade_bytes
):
    rng = random.Random(5)

    def generate_location(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )
        return host, ("/" + "".join(rng.choices("xy/", k=3)))[: rng.randint(0, 4)]

    locations = [generate_location(1) for _ in range(2000)]
    blocklist = [generate_location(3)[0] for _ in range(30)]
    rules, expected = [
        (*generate_location(2), rng.choice(["allow", "block"])) for _ in range(150)
    ], []
    for host, path in locations:
        matches = [
            (len(h + p), v, h, p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        fallback = (
            "block"
            if any(f".{host}".endswith(f".{domain}") for domain in blocklist)
            else "allow"
        )
        expected.append(
            (
                host,
                path,
                *(
                    ("".join(max(matches)[2:]), max(matches)[1])
                    if matches
                    else (None, fallback)
                ),
            )
        )
    rules += [(None, "/", "block"), ("a", "/", None), ("a", "/", "ask"), *rules[:9]]
    urls = [f"http://{host}{path}" for host, path in locations]
    result = judged(spark, urls, rules, blocklist, max_cascade_bytes=max_cascade_bytes)
    assert_same_rows(result.select("host", "path", "rule", "verdict"), expected)


def test_empty_inputs_and_rule_with_null_path(spark):
    assert judged(spark, [], URL_RULES).collect() == []
    assert_same_rows(
        judged(spark, ["http://a.com/de/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )
    domain_rule_result = judged(spark, ["http://a.com"], [("com", None, "block")])
    assert_same_rows(domain_rule_result.select("rule", "verdict"), [("com", "block")])
