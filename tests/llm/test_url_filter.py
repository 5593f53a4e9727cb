"""Tests for URL verdicts against brute-force matching and the Bloom filter cascade against a set. All URLs are synthetic."""

import itertools
import re

from pyspark.sql.functions import col, lit

from flickfactor.llm import bloom_cascade
from flickfactor.llm.url_filter import apply_url_rules
from tests.support import assert_same_rows, make_df, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "Example.com", "/de/"),
    ("allow", "org", "/fr/"),
    ("block", "a.org", "/f"),
    ("allow", "a.example.net", None),
]
SITES = ["spam.org", "a.example.com"]


def run_url_filter(spark, urls: list[str | None]):
    rules = [*RULES, RULES[0], ("block", None, "/"), (None, "com", "/")]
    pages = make_df(spark, enumerate(urls), PAGES_SCHEMA).withColumns(
        {"rule": lit("clash"), "_0": lit("kept")}
    )
    sites = make_df(spark, zip([*SITES, None, ""]), "host string")
    return apply_url_rules(
        pages, make_df(spark, rules, "verdict string, host string, path string"), sites
    )


def brute_force_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = re.sub(
        "[A-Z]", lambda match: match[0].lower(), host_and_path.partition("/")[0]
    )
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(rule := rule_host.lower() + (path_prefix or "")), verdict, rule)
        for verdict, rule_host, path_prefix in RULES
        if f".{host}".endswith(f".{rule_host.lower()}")
        and path.startswith(path_prefix or "")
    ]
    is_blocklisted = any(f".{host}".endswith(f".{site}") for site in SITES)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict


def test_example_urls_get_expected_verdicts_without_join_or_shuffle(spark):
    expected = {
        "https://WWW.example.NET/en/1?to=http://b.org/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://m.spam.org/de/": ("m.spam.org", "/de/", None, "block"),
        "http://m.spam.org/fr/": ("m.spam.org", "/fr/", "org/fr/", "allow"),
        "http://a.org/fr/": ("a.org", "/fr/", "a.org/f", "block"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, list(expected))
    assert_same_rows(
        result.select("host", "path", "rule", "verdict"), expected.values()
    )
    assert not re.search("Join|Exchange", get_physical_plan(result))


def test_verdicts_match_brute_force(spark):
    host_prefixes = [
        "",
        "a.",
        "É.",
        "example.",
        "A.Example.",
        "spam.",
        "user@",
        "x." * 300,
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/x\ny",
        "/fr/?q",
        "?/fr/",
        "#/en/",
        "/" + "f" * 5000,
    ]
    urls = list(
        map(
            "".join,
            itertools.product(
                ["http://", ""],
                host_prefixes,
                ["net", "com", "org", "net:80", ""],
                paths,
            ),
        )
    )
    actual = run_url_filter(spark, urls).select(
        "page_id", "_0", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        actual, [(n, "kept", *brute_force_verdict(url)) for n, url in enumerate(urls)]
    )


def test_membership_is_exact_with_one_or_multiple_cascades(spark, either_limits):
    key_lists = [
        [f"key {n}" for n in range(start, start + start % 9)]
        for start in range(0, 20_000, 5)
    ]
    listed_keys = {f"key {n}" for n in range(0, 22_000, 30)}
    df = make_df(
        spark, enumerate(key_lists), "row bigint, keys array<string>"
    ).coalesce(2)
    actual = bloom_cascade.filter_listed_keys(
        df, "keys", make_df(spark, zip(listed_keys), "key string")
    )
    assert_same_rows(
        actual,
        [
            (row_id, [key for key in keys if key in listed_keys])
            for row_id, keys in enumerate(key_lists)
        ],
    )


def test_cascade_has_multiple_levels_and_uses_under_three_bytes_per_listed_key(spark):
    all_keys = spark.range(200_000, numPartitions=2).select(
        col("id").cast("string").alias("key")
    )
    levels = bloom_cascade.build_cascade(
        all_keys.filter(col("key").endswith("00")), all_keys
    )
    assert len(levels) >= 3
    assert sum(level.words.value.nbytes for level in levels) < 3 * 2000
