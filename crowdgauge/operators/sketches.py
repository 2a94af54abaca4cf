"""Approximate aggregations using fixed-size sketches, where exact results need a much larger shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.functions.dates import period_start, utc_day
from crowdgauge.operators.behavior import (
    event_seconds,
    aggregate_source_metrics,
    profile_metrics,
)
from crowdgauge.operators.frames import explode_variants
from crowdgauge.operators.kpis import join_member_metrics, join_member_series
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric
from crowdgauge.windows import TimeWindow

# 2**12 registers: at most 4 KB per sketch and a relative standard error of 1.6%.
HLL_BITS = 12
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Segments with 70% similarity share one of 24 bands of three hashes with probability above 99.99%.
BANDS, HASHES_PER_BAND = 24, 3
# A sample of 2**10 members estimates similarity to within about 0.03, and is exact for smaller sets.
SAMPLE_BITS = 10

# Pairwise joins multiply the rows of a group, so salt them well before the input would fill a task.
_PAIR_FAN_OUT = 1_000


def _hll_sketch(key: str, condition: str = "true") -> Column:
    """Build an HLL sketch of `key`, hashing it first because the sketch skips empty strings."""
    return F.expr(
        f"hll_sketch_agg(xxhash64({key}), {HLL_BITS}) FILTER (WHERE {condition})"
    )


def approx_uniques(
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow,
) -> DataFrame:
    """Estimate the number of distinct active members per metric and segment.

    Sketches ignore duplicates, which avoids a shuffle to deduplicate the membership.
    """
    key = metrics[0].key
    members = membership.select(*SEGMENT, key).dropna(subset=key)
    return (
        skew_aware_join(members, profile_metrics(sources, metrics, window), [key])
        .groupBy(*SEGMENT)
        .agg(
            *(
                F.hll_sketch_estimate(_hll_sketch(key, m.active_sql)).alias(m.name)
                for m in metrics
            )
        )
        .unpivot(list(SEGMENT), None, "metric", "uniques")
        .filter("uniques > 0")
        .select("metric", *SEGMENT, "uniques")
    )


def daily_summaries(
    membership: DataFrame, events: DataFrame, metric: Metric, window: TimeWindow
) -> DataFrame:
    """Compute the metric's `total` and a mergeable `members` sketch per segment and `day`."""
    dated_events = events.withColumn(
        "day", utc_day(event_seconds(events, metric.time_col))
    )
    per_profile = aggregate_source_metrics(dated_events, [metric], window, by=["day"])
    return (
        join_member_series(membership, per_profile, metric.key)
        .groupBy(*SEGMENT, "day")
        .agg(
            F.sum(metric.name).alias("total"), _hll_sketch(metric.key).alias("members")
        )
    )


def _merge_summaries(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    uniques = F.hll_sketch_estimate(F.hll_union_agg("members"))
    return summaries.groupBy(*group_cols).agg(
        F.sum("total").alias("total"), uniques.alias("uniques")
    )


def range_uniques(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Roll up `daily_summaries` to each segment's `total` and estimated `uniques` for a date range."""
    return _merge_summaries(
        summaries.filter(F.col("day").between(first_day, last_day)), SEGMENT
    )


def period_uniques(summaries: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll up `daily_summaries` per segment and calendar period for each of the given grains."""
    periods = {
        grain: {"period_start": period_start(F.col("day"), grain)} for grain in grains
    }
    per_grain = summaries.select("*", explode_variants("grain", periods))
    return _merge_summaries(per_grain, ["grain", "period_start", *SEGMENT])


def approx_percentiles(
    membership: DataFrame,
    sources: Sources,
    metric: Metric,
    window: TimeWindow,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate metric percentiles (e.g. `p50`) per segment and count the `members` with a value."""
    values = profile_metrics(sources, [metric], window).dropna(subset=metric.name)
    values = values.select(metric.key, F.col(metric.name).cast("double").alias("value"))
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        join_member_metrics(membership, values, metric.key)
        .groupBy(*SEGMENT)
        .agg(F.count("*").alias("members"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def _member_sketches(membership: DataFrame, key: str) -> DataFrame:
    """Build a theta sketch (`sample`) and a MinHash signature (`minima`) per segment id.

    The low 16 bits of each minimum identify the member that produced it.
    """
    minhash_exprs = (
        f"min(xxhash64({seed}, member) & ~65535 | member & 65535)"
        for seed in range(BANDS * HASHES_PER_BAND)
    )
    return (
        membership.dropna(subset=key)
        .select("segment_id", F.xxhash64(key).alias("member"))
        .groupBy("segment_id")
        .agg(
            F.theta_sketch_agg("member", SAMPLE_BITS).alias("sample"),
            F.expr(f"array({', '.join(minhash_exprs)}) AS minima"),
        )
    )


def _lsh_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Assign each sketch (`original`) one LSH `bucket` per band, plus one so it matches itself.

    Bands whose minima all come from one member are skipped. They carry no similarity signal, and
    an id present in every segment would put all the small segments in the same bucket.
    """
    band_starts = f"sequence(1, size(minima), {HASHES_PER_BAND})"
    bands = (
        f"transform({band_starts}, start -> slice(minima, start, {HASHES_PER_BAND}))"
    )
    valid_bands = f"filter({bands}, band -> exists(band, minimum -> ((minimum ^ band[0]) & 65535) != 0))"
    buckets = (
        f"array_append(transform({valid_bands}, band -> xxhash64(band)), original)"
    )
    return distinct_sketches.selectExpr("original", f"explode({buckets}) AS bucket")


def _similar_pairs(distinct_sketches: DataFrame, threshold: float) -> DataFrame:
    """Return sketch pairs (`original_a` <= `original_b`) that share a bucket and meet `threshold`."""
    a, b = (
        _lsh_buckets(distinct_sketches).toDF(f"original_{side}", "bucket")
        for side in "ab"
    )
    pairs = skew_aware_join(a, b, ["bucket"], fan_out=_PAIR_FAN_OUT)
    pairs = pairs.filter("original_a <= original_b").drop("bucket").distinct()
    for side in "ab":
        samples = distinct_sketches.selectExpr(
            f"original AS original_{side}", f"sample AS sample_{side}"
        )
        pairs = pairs.join(samples, f"original_{side}")
    similarity = f"""least(1D, theta_sketch_estimate(theta_intersection(sample_a, sample_b))
                     / theta_sketch_estimate(theta_union(sample_a, sample_b, {SAMPLE_BITS + 1})))"""
    scored_pairs = pairs.selectExpr(
        "original_a", "original_b", f"{similarity} AS similarity"
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)


def approx_similar_segments(
    membership: DataFrame, threshold: float = 0.5, key: str = PROFILE_ID
) -> DataFrame:
    """Find segment id pairs, across all parents, with estimated Jaccard `similarity` >= `threshold`.

    A single scan reduces each segment to a sketch without shuffling member rows. Only segments that
    share a MinHash band are compared, and identical sketches are deduplicated before comparison.
    """
    sketches = materialize(
        _member_sketches(membership, key).withColumn(
            "original", F.xxhash64("sample", "minima")
        )
    )
    distinct_sketches = materialize(sketches.drop("segment_id").distinct())
    pairs = materialize(_similar_pairs(distinct_sketches, threshold))
    for side in "ab":
        segment_ids = sketches.selectExpr(
            f"original AS original_{side}", f"segment_id AS {side}"
        )
        pairs = skew_aware_join(
            segment_ids, pairs, [f"original_{side}"], fan_out=_PAIR_FAN_OUT
        )
    return pairs.filter("original_a != original_b OR a < b").selectExpr(
        "least(a, b) AS segment_a", "greatest(a, b) AS segment_b", "similarity"
    )
