"""Tests for the Bloom filter cascade, and for URL classification against a brute-force rule search."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm.bloom_cascade import BloomCascade
from martwright.llm.recipe import URL_RULES
from martwright.llm.url_filter import classify_urls
from tests.llm import brute_force
from tests.support import to_multiset, get_final_plan, table

RULES_SCHEMA = "host string, path string, verdict string"
# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/Page?x=/de/#y",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://example.com?next=http://example.com/de/",
    "http://ÄB.example.com/de/ä\nb",
    "http://a..org/fr/#",
    "http://" + "a." * 20_000 + "net/" + "p/" * 20_000,
]


def keys(spark, count: int):
    return spark.range(count).select(col("id").cast("string").alias("key"))


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    members_df = keys(spark, 60_000).where("key % 20 = 0")
    cascade = BloomCascade.build(members_df, keys(spark, 60_000), error_rate=1 / 8)
    is_member = cascade.contains(pa.array(map(str, range(60_000))))
    assert is_member.tolist() == [n % 20 == 0 for n in range(60_000)]
    assert len(cascade.levels) >= 4
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * 3_000


def test_rejects_cascade_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="over 100 bytes"):
        BloomCascade.build(keys(spark, 1_000), keys(spark, 2_000), max_bytes=100)


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    pages_df = table(spark, "url string", zip(EDGE_CASE_URLS * 2)).withColumn(
        "Host", lit(1)
    )
    classified_df = classify_urls(pages_df, table(spark, RULES_SCHEMA, URL_RULES))
    assert classified_df.columns == ["url", "host", "path", "rule", "verdict"]
    assert to_multiset(classified_df) == to_multiset(
        (url, *brute_force.classify_url(url, URL_RULES)) for url in EDGE_CASE_URLS * 2
    )
    assert not any(
        operator in get_final_plan(classified_df) for operator in ("Join", "Exchange")
    )


def test_overlapping_tied_and_conflicting_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=9)))[: rng.randint(0, max_path_length)],
        )

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path(4, 6)) for _ in range(1_500)]
    pages_df = table(spark, "url string", zip(urls))
    rules_df = table(spark, RULES_SCHEMA, rules)
    classified_df = classify_urls(pages_df, rules_df, unlisted="block")
    assert to_multiset(classified_df) == to_multiset(
        (url, *brute_force.classify_url(url, rules, "block")) for url in urls
    )


def test_handles_empty_pages_and_empty_or_partial_rules(spark):
    pages_df = table(spark, "url string", [("http://a.net",)])
    assert (
        classify_urls(pages_df.limit(0), table(spark, RULES_SCHEMA, URL_RULES)).count()
        == 0
    )
    unmatched_df = classify_urls(pages_df, table(spark, RULES_SCHEMA, []))
    assert to_multiset(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}
    partial_rules_df = table(
        spark, RULES_SCHEMA, [(None, "/", "block"), ("NET", None, "block")]
    )
    assert to_multiset(
        classify_urls(pages_df, partial_rules_df), "rule", "verdict"
    ) == {("net", "block"): 1}


@pytest.mark.parametrize(
    "rule", [("net", "/", "maybe"), ("net", "/", None), ("net", "x", "block")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        classify_urls(
            table(spark, "url string", []), table(spark, RULES_SCHEMA, [rule])
        )
