"""Test running totals and medians across multiple partitions against a pure Python reference."""

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from crowdgauge.operators.behavior import aggregate_source_metrics
from crowdgauge.operators.running import median_per_key, with_running_totals
from crowdgauge.specs import Metric
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    spark_settings,
    table,
)

MULTI_PARTITION_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EVENTS_SCHEMA = "profile_id string, time bigint, value bigint"


@pytest.fixture(scope="module")
def events():
    rng = Random(1)
    profile_ids = ["kiosk"] * 300 + [None] * 81 + ["one", "two", "two", *"abc" * 5]
    rows = [
        (profile_id, n, rng.randint(-50, 50))
        for n, profile_id in enumerate(profile_ids)
    ]
    return [*rows, ("kiosk", -1, None), ("mute", -2, None)]


@pytest.mark.parametrize("series", [[], ["profile_id"]])
def test_running_totals_accumulate_across_partition_boundaries(spark, events, series):
    sums, expected = Counter(), []
    for profile_id, time, value in sorted(events, key=lambda row: -row[1]):
        key = profile_id if series else "all"
        sums[key] += value or 0
        expected.append((profile_id, time, value, sums[key]))
    with spark_settings(spark, MULTI_PARTITION_CONF):
        events_df = table(EVENTS_SCHEMA, *events)
        total_columns = {"so_far": "value"}
        assert_rows_equal(
            with_running_totals(events_df, total_columns, [F.desc("time")], series),
            expected,
        )


def test_median_per_key_handles_odd_and_even_counts_and_hot_keys(spark, events):
    values_by_profile = {}
    for profile_id, _, value in events:
        if value is not None:
            values_by_profile.setdefault(profile_id, []).append(value)
    with spark_settings(spark, MULTI_PARTITION_CONF):
        result_df = median_per_key(
            table(EVENTS_SCHEMA, *events), ["profile_id"], F.col("value"), "middle"
        )
        assert_rows_equal(
            result_df,
            [
                (profile_id, float(median(values)))
                for profile_id, values in values_by_profile.items()
            ],
        )


def test_hot_key_changes_median_metric_plan_but_not_results(spark, events):
    metrics = [
        Metric("typical", "events", agg="median", value="value / 4"),
        Metric("gains", "events", agg="median", value="value", where="value > 0"),
        Metric("seen", "events"),
    ]
    expected = collect_sorted_rows(
        aggregate_source_metrics(table(EVENTS_SCHEMA, *events), metrics)
    )
    with spark_settings(spark, MULTI_PARTITION_CONF):
        result_df = aggregate_source_metrics(table(EVENTS_SCHEMA, *events), metrics)
        assert "percentile" not in get_physical_plan(result_df)
        assert_rows_equal(result_df, expected)


def test_median_per_key_handles_empty_input():
    assert (
        median_per_key(
            table(EVENTS_SCHEMA), ["profile_id"], F.col("value"), "middle"
        ).count()
        == 0
    )
