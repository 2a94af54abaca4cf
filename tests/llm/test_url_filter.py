"""Test URL classification against hand-computed verdicts, and Bloom filter guarantees. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from crowdgauge import SettingsError
from crowdgauge.llm import bloom
from crowdgauge.llm.url_filter import canonical_url, classify_urls
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows, table

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(*rows):
    return table("page_id bigint, url string", *rows)


def test_longest_matching_rule_takes_precedence_over_blocklist():
    rules_df = table(
        RULES_SCHEMA,
        ("org", "/", "allow"),
        *[("example.org", "/es/", "block"), ("example.org", "/en/1", "block")],
        *[("Tie.test", None, "allow"), ("tie.test", "", "block")],
        *[(None, "/", "block"), ("net", "/", None)],
    )
    blocklist_df = make_pages_df(
        *enumerate(["http://bad.net/x", "http://a.org/listed", None, "junk"])
    )
    long_path = "/" + "p" * 100_000
    cases = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.borg/\n?u=http://a.org/": ("É.borg", "/\n", None, "allow"),
        "http://a.org/listed": ("a.org", "/listed", "org/", "allow"),
        "https://www.bad.net/x/?utm_source=a": ("www.bad.net", "/x/", None, "block"),
        "http://bad.net/xy": ("bad.net", "/xy", None, "allow"),
        f"http://tie.test{long_path}": ("tie.test", long_path, "tie.test", "block"),
        **dict.fromkeys(["example.org/es/", "junk", "", None], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), (None, "junk"), (0, next(iter(cases)))]
    classified_df = classify_urls(
        *map(with_clashing_columns, (make_pages_df(*rows), rules_df, blocklist_df))
    )
    assert_rows_equal(
        classified_df.drop("is_listed"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_canonicalizes_urls():
    cases = {
        "HTTPS://me@WWW.A.test.:443//b//C/?z=1&utm_x=2&a=&gclid=3#top": "a.test/b/C?a=&z=1",
        "http://a.test:8080": "a.test:8080",
        "http://a.test/#x?y=1": "a.test",
        "http:///path": None,
    }
    assert_rows_equal(
        make_pages_df(*enumerate(cases)).select("url", canonical_url(F.col("url"))),
        cases.items(),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    hits_df = bloom.BlockedBloomFilter(keys_df.filter("id < 20000")).possible_hits(
        keys_df
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 400


def test_removes_false_positives_from_saturated_bloom_filter(scattered, monkeypatch):
    monkeypatch.setattr(bloom, "_MOST_BROADCAST_BLOCKS", 0)
    pages_df = make_pages_df(
        *((n, f"http://{'hot' if n % 3 else n}.test/{n % 900}") for n in range(1_800))
    )
    rules_df = table(RULES_SCHEMA, ("hot.test", "/", "allow"))
    classified_df = classify_urls(
        pages_df, rules_df, pages_df.filter("page_id % 2 = 0"), bits_per_key=1
    )
    blocked_rows = collect_sorted_rows(
        classified_df.filter("verdict = 'block'"), "page_id"
    )
    assert sorted(blocked_rows) == [(n,) for n in range(0, 1_800, 6)]


def test_handles_empty_inputs_and_rejects_unknown_verdict():
    page_df = make_pages_df((1, "http://a.test/"))
    assert_rows_equal(
        classify_urls(page_df, table(RULES_SCHEMA), make_pages_df()),
        [(1, "a.test", "/", None, "allow", False)],
    )
    assert classify_urls(make_pages_df(), table(RULES_SCHEMA), page_df).count() == 0
    with pytest.raises(SettingsError):
        classify_urls(page_df, table(RULES_SCHEMA, ("test", "/", "maybe")), page_df)
