"""Test sketch-based estimates against exact results."""

import math
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from crowdgauge.operators import sketches
from crowdgauge.plans.metrics import store_daily_summaries
from crowdgauge.presets import kpi_pageviews
from crowdgauge.queries import estimates
from crowdgauge.windows import ALL_TIME, DAY, to_epoch
from tests.support import (
    make_memberships_df,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


def assert_close_counts(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys() and min(estimated.values()) >= 1
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(5, 0.12 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.8 * len(
        errors
    )


def assert_similar_pairs(estimated, members):
    estimated = {
        (a, b): similarity for a, b, similarity in collect_sorted_rows(estimated)
    }
    assert all(a < b for a, b in estimated)
    for a, b in combinations(sorted(members), 2):
        exact_jaccard = len(members[a] & members[b]) / len(members[a] | members[b])
        assert (a, b) in estimated or exact_jaccard < 0.7
        if (a, b) in estimated:
            assert 0.5 <= estimated[a, b] <= 1
            assert abs(estimated[a, b] - exact_jaccard) <= (
                0 if exact_jaccard == 1 else 0.1
            )


def test_approx_uniques_are_within_tolerance(spark, data_dir):
    exact_counts = [row[:4] for row in run_reference_sql("metric_tables", data_dir)]
    assert_close_counts(
        collect_sorted_rows(estimates.approx_uniques(spark, data_dir)), exact_counts
    )


def test_empty_string_id_counts_as_member(at_scale):
    sources = {"pageviews": table("profile_id string, time bigint", ("", 0), (None, 0))}
    members_df = make_memberships_df({1: [""] * 20, 2: [None]})
    result_df = sketches.approx_uniques(
        members_df, sources, [kpi_pageviews()], ALL_TIME
    )
    assert collect_sorted_rows(result_df) == [("pageviews", "P", 1, 1)]


def test_approx_period_uniques_are_within_tolerance(spark, data_dir):
    exact_counts = run_reference_sql("exact_period_uniques", data_dir)
    assert_close_counts(
        collect_sorted_rows(estimates.approx_period_uniques(spark, data_dir)),
        exact_counts,
    )


def test_daily_summaries_are_compact_incremental_and_support_range_queries(
    spark, warehouse
):
    profiles_df = spark.range(60_000).selectExpr("id", "string(id) AS profile_id")
    members_df = profiles_df.selectExpr(
        "'P' AS ps_name", "1L AS segment_id", "profile_id"
    )
    # Each profile is active on two consecutive days, starting between 30 January and 1 February.
    views_df = profiles_df.selectExpr(
        "profile_id", "explode(array(id % 3, id % 3 + 1)) AS day"
    )
    views_df = views_df.selectExpr(
        "profile_id", f"{to_epoch('2025-01-30')} + day * {DAY} AS time"
    )
    sources = {"pageviews": views_df}
    for date_range in (("2025-01-01", "2025-02-02"), ("2025-02-02", "2025-02-03")):
        summaries_df = store_daily_summaries(
            warehouse, members_df, sources, kpi_pageviews(), *date_range
        )
    assert summaries_df.count() == 4
    assert summaries_df.select(F.max(F.length("members"))).first()[0] < 4_200
    result_df = sketches.range_uniques(
        summaries_df, date(2025, 1, 31), date(2025, 2, 1)
    )
    assert_close_counts(collect_sorted_rows(result_df), [("P", 1, 80_000, 60_000)])


def test_approx_percentiles_are_within_tolerance(spark, data_dir):
    spends = run_reference_sql("spend_per_buyer", data_dir)
    estimated = {
        r[:2]: r[2:]
        for r in collect_sorted_rows(
            estimates.approx_spend_percentiles(spark, data_dir)
        )
    }
    assert len(estimated) == len(spends)
    for ps_name, segment_id, sorted_spends in spends:
        buyer_count, *percentiles = estimated[ps_name, segment_id]
        assert buyer_count == len(sorted_spends)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * buyer_count))
            allowed_spends = sorted_spends[
                min_rank - 1 : math.ceil((quantile + 0.005) * buyer_count)
            ]
            assert any(abs(value - spend) < 0.005 for spend in allowed_spends)


def test_finds_similar_segments(spark, data_dir):
    member_lists = run_reference_sql("members_by_segment_id", data_dir)
    members = {segment_id: set(ids) for segment_id, ids in member_lists}
    assert_similar_pairs(estimates.approx_similar_segments(spark, data_dir), members)


def test_similarity_handles_segments_above_sample_size_and_many_duplicates(at_scale):
    id_ranges = [
        (0, 9000),
        (0, 9000),
        (0, 6400),
        (1000, 10_000),
        (6000, 15_000),
        (0, 1500),
        (0, 1500),
    ]
    members = {
        n: {str(member) for member in range(*id_range)}
        for n, id_range in enumerate(id_ranges)
    }
    members |= {n: {""} for n in range(100, 120)} | {
        n: {"", f"x{n}"} for n in range(120, 140)
    }
    # Identical segments must have a similarity of 1 regardless of how their rows are partitioned.
    multi_partition_df = make_memberships_df(
        {n: ids for n, ids in members.items() if n % 2}
    ).repartition(7)
    single_partition_df = make_memberships_df(
        {n: ids for n, ids in members.items() if not n % 2}
    ).repartition(1)
    assert_similar_pairs(
        sketches.approx_similar_segments(multi_partition_df.union(single_partition_df)),
        members,
    )
