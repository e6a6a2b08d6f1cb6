"""Tests for URL filtering. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from lossbook import InputRejected
from lossbook.llm.url_filter import (
    DEFAULT_RULES,
    SHARD_BYTES,
    DigestArray,
    filter_urls,
    judge_page_urls,
)
from tests.llm.corpora import (
    assert_matches_spec,
    has_clashing_columns,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
MORE_RULES = [
    ("Whole.NET", None, "block"),
    ("both.net", "/", "allow"),
    ("both.net", "/", "block"),
    ("a.tie", "/", "allow"),
    ("tie", "/ab", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
CASES = [
    (
        "https://Example.ORG/es/1?x=/y#z",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://m.example.org/en/17",
        "m.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://m.example.org/EN/17", "m.example.org", "/EN/17", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://É.com/de/é\nx://y", "É.com", "/de/é\nx://y", "com/de/", "block"),
    ("ftp://whole.net#top", "whole.net", "", "whole.net", "block"),
    ("http://both.net/", "both.net", "/", "both.net/", "block"),
    ("http://a.tie/abc", "a.tie", "/abc", "a.tie/", "allow"),
    (
        "x://" + "a." * 100_000 + "com/de/" + "b" * 100_000,
        "a." * 100_000 + "com",
        "/de/" + "b" * 100_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_applies_longest_matching_rule(spark, max_bytes):
    urls = spark.createDataFrame(
        [(None, case[0]) for case in CASES * 2], "page_id long, url string"
    )
    rules = spark.createDataFrame([*DEFAULT_RULES, *MORE_RULES], RULES_SCHEMA)
    rows = filter_urls(
        with_clashing_columns(urls, "host", "fit"), rules, max_bytes=max_bytes
    ).collect()
    assert {
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    } == set(CASES)
    assert len(rows) == 2 * len(CASES) and has_clashing_columns(rows)


def test_resolves_digest_collisions_by_comparing_keys(spark):
    entries = spark.range(0, 2000, 2).select(concat(lit("é"), "id").alias("key"), "id")
    digest_array = DigestArray.build(entries, size=3 * SHARD_BYTES, digest_bits=4)
    assert len(digest_array.files) == 3
    positions, ids = digest_array.look_up(
        pa.array([f"é{number}" for number in range(2000)]), "id"
    )
    assert dict(zip(positions, ids.to_pylist())) == {n: n for n in range(0, 2000, 2)}


@pytest.mark.parametrize(
    "url",
    [
        None,
        "http://far-too-long-for-any-rule/",
        "http://a.net/",
        "http://a.com/",
        "x://com/it/",
    ],
)
def test_batch_with_no_matching_rules_defaults_to_allow(spark, url):
    pages = spark.createDataFrame([(url,)], "url string").coalesce(1)
    assert filter_urls(
        pages, spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)
    ).first()[-2:] == (None, "allow")


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = spark.createDataFrame([], RULES_SCHEMA)
    assert filter_urls(pages, rules, default="block").first()[-2:] == (None, "block")
    assert filter_urls(pages.limit(0), rules).collect() == []
    with pytest.raises(InputRejected, match="2 URL rules"):
        filter_urls(
            pages,
            spark.createDataFrame(
                [("org", "/", "deny"), ("org", "es", "block")], RULES_SCHEMA
            ),
        )


def test_job_matches_sql_spec(spark, data_root):
    assert_matches_spec(
        judge_page_urls(spark, str(data_root / "sf0.1")),
        "url_verdicts",
        data_root / "sf0.1",
    )


def test_rule_selection_matches_brute_force_on_random_urls(spark):
    rng = random.Random(0)

    def make_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))

    rules = {make_host_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [make_host_path() for _ in range(1000)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )

    pages = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    result = filter_urls(
        pages,
        spark.createDataFrame(
            [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
    )
    verdicts = {
        (row.host, row.path): (row.rule, row.verdict) for row in result.collect()
    }
    assert verdicts == {url: get_expected_verdict(*url) for url in urls}
