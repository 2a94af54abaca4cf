"""Test operators on skewed inputs dominated by a single key, name or group of duplicates."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from crowdgauge.operators import folders, overlap
from crowdgauge.operators.campaigns import attribute_purchases
from crowdgauge.operators.components import connected_components
from crowdgauge.operators.identity import link_identities, linked_identity_counts
from crowdgauge.operators.overlap import (
    TILE_SIZE,
    duplicate_segment_groups,
    segment_overlap,
)
from crowdgauge.operators.skew import (
    ROWS_PER_TASK_CONF,
    skew_aware_join,
    find_hot_keys,
    with_previous_value,
)
from crowdgauge.windows import ALL_TIME
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    make_memberships_df,
    get_physical_plan,
    collect_sorted_rows,
    spark_settings,
    table,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(at_scale, how):
    df = table(
        "key string, n int", *[("hot", 0)] * 40, *[(None, 1)] * 40, ("a", 2), ("b", 3)
    )
    lookup_df = table(
        "key string, m int", ("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("c", 5)
    )
    joined_df = skew_aware_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salting_matches_keys_of_different_integer_types(at_scale):
    df = table("key int", *[(1,)] * 40).repartition(8)
    lookup_df = table("key bigint", (1,), (2**40,))
    assert skew_aware_join(df, lookup_df, ["key"]).count() == 40


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 90_000, 1, 30).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(90_000).toDF("key")
    settings = {
        **LARGE_SCALE_CONF,
        ROWS_PER_TASK_CONF: 1_000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, settings):
        counts_df = (
            skew_aware_join(df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 12_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10**6).toDF("key")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        for size, expected in ((1_000, True), (2_000, False)):
            joined_df = skew_aware_join(df, spark.range(size).toDF("key"), ["key"])
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_finds_all_hot_keys_regardless_of_count(spark):
    df = spark.range(40_000).selectExpr("IF(id < 30000, id % 300, id) AS key")
    with spark_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 250}
    ):
        assert list(find_hot_keys(df, ["key"]).values()) == [3] * 300


def test_exploded_lookup_above_threshold_is_not_broadcast(spark):
    df = spark.range(10**6).toDF("key")
    lookup_df = spark.range(1).selectExpr("explode(sequence(id, 50000)) AS key")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(df, lookup_df, ["key"])
        )


def test_connected_components_handles_long_chain_star_and_cycle():
    nodes = Random(1).sample(range(10_000), 900)
    chain = nodes[:300]
    star = nodes[300:897]
    cycle = nodes[897:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *combinations(cycle, 2),
    ]
    components = defaultdict(set)
    for node, label in connected_components(
        table("a int, b int", *edges, *edges[:50])
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [set(cycle), set(chain), set(star)]


def test_identities_link_through_non_members_but_not_blank_ids_or_cross_column_matches(
    at_scale,
):
    records_df = table(
        "profile_id string, alt_id string",
        *((f"crowd{n}", "kiosk") for n in range(200)),
        *[("a", "1"), ("outsider", "1"), ("outsider", "2"), ("b", "2")],
        *[("c", ""), ("d", ""), ("c", None), ("d", None), ("c", "d")],
    )
    members_df = make_memberships_df({1: "abcdz", 2: [f"crowd{n}" for n in range(150)]})
    counts_df = linked_identity_counts(members_df, link_identities([records_df]))
    assert_rows_equal(counts_df, [("P", 1, 5, 4, 2), ("P", 2, 150, 1, 150)])


@pytest.mark.parametrize("hub_rows", [1_024, 28])
def test_overlap_handles_id_shared_by_all_segments(monkeypatch, hub_rows):
    monkeypatch.setattr(overlap, "_HUB_ROWS", hub_rows)
    rng = Random(2)
    segments = {
        n: {"all", *map(str, rng.sample(range(30), 12))}
        for n in range(2 * TILE_SIZE + 5)
    }
    expected = [
        ("P", a, b, 13, 13, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(segments.items(), 2)
    ]
    assert_rows_equal(segment_overlap(make_memberships_df(segments)), expected)


def test_groups_exact_duplicates_and_transitive_near_duplicates():
    duplicates = {n: "xyz" for n in range(100, 400)}
    chain = {n: [str(member) for member in range(n, n + 9)] for n in range(6)}
    groups_df = duplicate_segment_groups(
        make_memberships_df({**duplicates, **chain, 50: "xy", 51: [None]})
    )
    expected = [("P", n, 100, 300, 3) for n in duplicates] + [
        ("P", n, 0, 6, 14) for n in chain
    ]
    assert_rows_equal(groups_df, [*expected, ("P", 50, 50, 1, 2)])


def test_hub_ids_count_towards_similarity_without_generating_pairs(at_scale):
    hub_ids = ["kiosk", "till", "office", "lobby"] * 3
    non_hub_ids = {1: "a", 2: "ab", 3: "cd", 4: "ce", 5: "f", 6: ""}
    groups_df = duplicate_segment_groups(
        make_memberships_df({n: [*hub_ids, *ids] for n, ids in non_hub_ids.items()})
    )
    assert dict(collect_sorted_rows(groups_df, "segment_id", "group_id")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 1,
        6: 1,
    }


def test_hub_id_expansion_is_repartitioned_and_adds_no_candidate_pairs():
    members_df = make_memberships_df(
        {n: ["all", f"a{n}", f"b{n // 2}"] for n in range(3_000)}
    )
    plan = get_physical_plan(overlap._count_shared_members(members_df, "profile_id"))
    assert "RoundRobinPartitioning(8), REPARTITION_BY_NUM" in plan
    members_with_size_df = members_df.withColumn("size", F.lit(3))
    assert (
        overlap._candidate_pairs(
            members_with_size_df, "profile_id", Fraction(4, 5)
        ).count()
        == 0
    )
    assert (
        overlap._candidate_pairs(
            members_with_size_df, "profile_id", Fraction(1, 2)
        ).count()
        == 1_500
    )


def make_entities_df(folder_rows, segment_rows):
    schema = "id long, type string, parent_folder_id long, attributes struct<population: long>"
    segments = (
        (n, "segment-batch", parent, {"population": 5}) for n, parent in segment_rows
    )
    return table(schema, *folder_rows, *segments)


def test_deep_folder_rollup_does_not_materialize_all_ancestor_pairs(monkeypatch):
    materialized_dfs = []
    original_materialize = folders.materialize
    monkeypatch.setattr(
        folders,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    chain_df = make_entities_df(
        [(n, "folder", n - 1) for n in range(2_000)], [(-5, 1_999)]
    )
    assert_rows_equal(
        folders.folder_rollup(chain_df), [(n, 1_999 - n, 1, 0, 5) for n in range(2_000)]
    )
    assert sum(df.count() for df in materialized_dfs) < 30_000


def test_folders_in_cycles_or_with_multiple_parents_are_counted_once():
    rng = Random(6)
    rows = [(n, "folder", rng.randrange(-3, 90)) for n in range(90)]
    rows += [(rng.randrange(90), "journey", rng.randrange(90)) for _ in range(8)]
    rows += [
        (90, "folder", 90),
        (91, "folder", 92),
        (92, "folder", 91),
        (93, "folder", 92),
    ]
    rows += [
        (94, "folder", 95),
        (95, "folder", 94),
        (94, "journey", 0),
        (96, "folder", None),
    ]
    expected = []
    for root in range(97):
        reachable = {root}
        while (
            frontier := {n for n, _, parent in rows if parent in reachable} - reachable
        ):
            reachable |= frontier
        expected.append(
            (root, len(reachable) - 1, len(reachable), 0, 5 * len(reachable))
        )
    assert_rows_equal(
        folders.folder_rollup(make_entities_df(rows, [(n, n) for n in range(97)])),
        expected,
    )


def test_with_previous_value_splits_long_series_into_blocks(at_scale):
    series = {"a": range(3), "hot": range(0, 1500, 3), "z": range(40)}
    df = table(
        "name string, n int", *((name, n) for name in series for n in series[name])
    )
    result_df = with_previous_value(df.union(df), "n", "before", "name", ["n"])
    assert "_block" in get_physical_plan(result_df)
    expected = [
        (name, *pair)
        for name, values in series.items()
        for pair in zip(values, [None, *values])
    ]
    assert_rows_equal(result_df, expected)


def test_attribution_crosses_block_boundaries_for_hot_profile():
    rng, max_age = Random(3), 10
    clicks = [(rng.randrange(-300, 300), rng.choice("abc")) for _ in range(60)]
    expected_orders = defaultdict(int)
    for purchase_time in range(-300, 300):
        eligible_clicks = [
            (-time, campaign)
            for time, campaign in clicks
            if 0 <= purchase_time - time <= max_age
        ]
        expected_orders[min(eligible_clicks)[1] if eligible_clicks else None] += 1
    views_df = table(
        "profile_id string, time bigint, url string",
        *(("p", time, f"/?utm_campaign={campaign}") for time, campaign in clicks),
    )
    purchases_df = table(
        "profile_id string, time bigint, order_value string",
        *(("p", purchase_time, "1") for purchase_time in range(-300, 300)),
    )
    attributed_df = attribute_purchases(purchases_df, views_df, ALL_TIME, max_age)
    assert (
        dict(collect_sorted_rows(attributed_df, "campaign", "orders"))
        == expected_orders
    )
