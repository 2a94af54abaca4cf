"""Test source mixing: targets against hand-computed values, thresholds against a sort by hash."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from crowdgauge.llm.mixing import cycle_weights, plan_mix
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def test_weights_cycle_in_code_point_order_with_nulls_last():
    docs = table(
        DOCUMENTS_SCHEMA,
        *((1, "", source) for source in ["b", None, "a10", "a2", "B", "b", "é"]),
    )
    expected = [
        ("B", 3.0),
        ("a10", 1.0),
        ("a2", 2.0),
        ("b", 3.0),
        ("é", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(cycle_weights(docs, [3, 1, 2]), expected)


def test_redistributes_excess_and_samples_each_source_closest_to_target(scattered):
    rng, rows = Random(1), []
    for source, remaining_words in {
        "a": 1_000,
        "b": 80_000,
        "c": 15_000,
        None: 24_000,
    }.items():
        while remaining_words:
            rows.append(
                (
                    len(rows),
                    "w " * (size := min(remaining_words, rng.randint(1, 40))),
                    source,
                )
            )
            remaining_words -= size
    docs = table(DOCUMENTS_SCHEMA, *rows)
    report = plan_mix(docs, cycle_weights(docs, [3, 1, 2]), 1.5, 2).report().collect()
    hash_by_doc_id = dict(
        collect_sorted_rows(
            docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text"))
        )
    )

    # With a 180,000-word budget, a and c hit their caps immediately, null after one redistribution.
    for source, target in {"a": 2_000, "b": 100_000, "c": 30_000, None: 48_000}.items():
        source_rows = [row for row in report if row.source == source]
        source_rows.sort(key=lambda row: hash_by_doc_id[row.doc_id] % 2**64)
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        copies = [row.copies for row in source_rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= 2
        cumulative_sizes = accumulate([row.size for row in source_rows] * 2, initial=0)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error == min(abs(size - target) for size in cumulative_sizes)


def test_targets_for_many_sources_match_iterative_redistribution(scattered):
    rng = Random(2)
    sizes = {f"site{n:03}": rng.randint(1, 60) for n in range(400)}
    weights = {source: [3, 1, 2][n % 3] for n, source in enumerate(sizes)}
    uncapped, budget = set(sizes), 1.5 * sum(sizes.values())
    while True:
        scale = budget / sum(weights[source] for source in uncapped)
        capped = {
            source for source in uncapped if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            break
        uncapped, budget = uncapped - capped, budget - 2 * sum(
            sizes[source] for source in capped
        )

    docs = table(
        DOCUMENTS_SCHEMA, *((1, "w " * size, source) for source, size in sizes.items())
    )
    weights_df = cycle_weights(docs, [3, 1, 2])
    assert "SinglePartition" not in get_physical_plan(weights_df)
    expected = [
        (source, min(scale * weights[source], 2.0 * sizes[source])) for source in sizes
    ]
    assert_rows_equal(
        plan_mix(docs, weights_df, 1.5, 2).report().select("source", "target"), expected
    )


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(small):
    docs = small["documents"]
    weights = table("source string, weight int", ("src0", 1), ("src1", 1))
    smaller_mix, larger_mix = (
        Counter(
            collect_sorted_rows(
                plan_mix(df, weights, share, 2).documents(), "doc_id", "source"
            )
        )
        for df, share in ((docs, 0.05), (docs.repartition(7), 0.12))
    )
    assert (
        smaller_mix
        and smaller_mix < larger_mix
        and {source for _, source in larger_mix} == {"src0", "src1"}
    )


def test_edge_case_rows():
    rows = [
        (1, None, "mute"),
        (2, "", "mute"),
        (None, "x\ty\x0bz\xa0z", "a"),
        (3, "same", "a"),
    ]
    docs = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *rows, rows[-1], (4, "w " * 500_000, None))
    )
    mix = plan_mix(docs, cycle_weights(docs, [1]), share=2, max_epochs=2)
    expected = [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0), (None, 3, 5, 10.0, 6)]
    expected += [
        (3, 1, 5, 10.0, 2),
        (3, 1, 5, 10.0, 2),
        (4, 500_000, 500_000, 1e6, 10**6),
    ]
    assert_rows_equal(mix.report().drop("copies", "source"), expected)
    assert mix.documents().columns == docs.columns and mix.documents().count() == 8


def test_empty_table():
    docs = table(DOCUMENTS_SCHEMA)
    assert plan_mix(docs, cycle_weights(docs, [1])).report().count() == 0
