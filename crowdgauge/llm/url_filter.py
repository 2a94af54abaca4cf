"""Allow or block pages by URL, using only DataFrame functions.

Rules and blocklisted URLs form one lookup table, and each URL is expanded into the few join keys
that could match it. A blocked Bloom filter discards nearly all non-matching keys before the
shuffle, and an exact hash join removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.bloom import BlockedBloomFilter
from crowdgauge.llm.text import lower_ascii
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import (
    skew_aware_join,
    find_hot_keys,
    is_broadcastable,
    salted_join,
)
from crowdgauge.sources.files import materialize

# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, trailing dot or slash, repeated slashes,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _rule_entries(rules: DataFrame) -> DataFrame:
    """Convert rules to lookup entries keyed by `host#path`.

    The keys are unambiguous because hosts and canonical URLs never contain `#`.
    """
    rules = rules.filter("host IS NOT NULL AND verdict IS NOT NULL").select(
        lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    return rules.selectExpr(
        "concat(host, '#', path) AS key",
        "size(split(host, '[.]')) AS host_labels",
        "length(path) AS path_length",
        "concat(host, path) AS rule",
        "verdict",
    )


def _build_lookup_keys(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each URL into join keys: its canonical form and its host-suffix/path-prefix pairs.

    Only the suffix and prefix lengths that occur in the rules are generated.
    """
    rule_sizes = entries.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    url = F.col("url")
    parts = urls.select(
        "url",
        url_host(url),
        url_path(url),
        canonical_url(url),
        label_counts,
        path_lengths,
    )
    hosts = "array_distinct(transform(labels, n -> substring_index(host, '.', -n)))"
    paths = "array_distinct(transform(lengths, n -> left(path, n)))"
    rule_keys = (
        f"flatten(transform({hosts}, h -> transform({paths}, p -> concat(h, '#', p))))"
    )
    parts = parts.toDF("url", "host", "path", "canonical", "labels", "lengths")
    return parts.selectExpr(
        "url", f"explode(array_append({rule_keys}, canonical)) AS key"
    )


def _join_exact_matches(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    if is_broadcastable(entries):
        return candidates.join(F.broadcast(entries), "key")
    candidates = materialize(candidates)
    hot_keys = find_hot_keys(candidates, ["key"])
    return salted_join(candidates, entries, ["key"], hot_keys, strategy="shuffle_hash")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    bits_per_key: float = 16,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, applied `rule`, `verdict` and `is_listed` flag for each page.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`) columns. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest matching rule takes
    precedence; ties go to the longer host, then to `block`. If no rule matches, a page is blocked
    when its `canonical_url` equals that of a `url` in `blocklist`. Both tables may be of any size.

    A URL that is null or lacks `://` has an empty host and path, and is allowed. Rules without a
    host or verdict and blocklisted URLs without a host are ignored, and a null rule path matches
    every path. Duplicate rows and null ids are classified like any other, and URLs are never
    truncated. Other columns are ignored. Empty input returns no rows, and everything is allowed if
    both `rules` and `blocklist` are empty.
    """
    urls = pages.select(id_col, url_col).toDF("id", "url")
    with working_space(pages.sparkSession) as scratch:
        blocklist_keys = blocklist.select(
            canonical_url(F.col("url")).alias("key")
        ).filter("key IS NOT NULL")
        entries = materialize(
            union_all([_rule_entries(rules), blocklist_keys]).distinct()
        )
        if not entries.filter("verdict NOT IN ('allow', 'block')").isEmpty():
            raise SettingsError("the verdict of a URL rule must be allow or block")
        bloom = BlockedBloomFilter(entries.select("key"), bits_per_key)
        matches = _join_exact_matches(
            bloom.possible_hits(_build_lookup_keys(urls, entries)), entries
        )
        precedence = (
            "struct(length(rule) AS length, -path_length AS brevity, verdict, rule)"
        )
        best_matches = scratch.hand_out(
            matches.groupBy("url").agg(
                F.expr(f"max({precedence}) FILTER (WHERE rule IS NOT NULL) AS best"),
                F.expr("bool_or(rule IS NULL) AS is_listed"),
            )
        )
    return skew_aware_join(urls, best_matches, ["url"], "left").select(
        F.col("id").alias(id_col),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "best.rule",
        F.expr("coalesce(best.verdict, IF(is_listed, 'block', 'allow')) AS verdict"),
        F.expr("coalesce(is_listed, false) AS is_listed"),
    )
