"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from crowdgauge.llm import vector_dedup
from crowdgauge.llm.vector_dedup import PivotIndex, near_duplicate_vectors
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vectors_df(vectors, labels):
    return table(
        VECTORS_SCHEMA, *zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def brute_force_vector_dedup(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, min(component), n == min(component))
        for n, component in components.items()
    ]


@pytest.mark.parametrize(
    "count, length, offset", [(1_500, 64, 0), (400, 12, 0), (150, 256, 1)]
)
def test_high_recall_and_no_false_positives_near_threshold(count, length, offset):
    rng = np.random.default_rng(length)
    bases = unit(rng.normal(offset, size=(2 * count, length)))
    above = make_vectors_at_cosine(rng, bases[:count], 0.9301)
    below = make_vectors_at_cosine(rng, bases[count:], 0.9299)
    vectors = np.vstack([bases, above, below])
    labels = np.zeros(len(vectors), int)
    actual_counts = np.array(
        sorted(
            collect_sorted_rows(
                near_duplicate_vectors(make_vectors_df(vectors, labels))
            )
        )
    )[:, 1]
    exact_counts = np.array(brute_force_vector_dedup(vectors, labels))[:, 1]
    assert (
        actual_counts <= exact_counts
    ).all() and actual_counts.sum() >= 0.95 * exact_counts.sum()


@pytest.mark.parametrize("with_cores", [True, False])
def test_large_cluster_counts_are_exact_across_tiles(
    scattered, monkeypatch, with_cores
):
    if not with_cores:
        monkeypatch.setattr(vector_dedup, "_CORE_RADIUS", 0)
    rng = np.random.default_rng(1)
    bases = unit(rng.normal(size=(300, 32)))
    cluster = make_vectors_at_cosine(rng, np.tile(bases[0], (260, 1)), 0.998)
    chain = [bases[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [bases, cluster, np.tile(cluster[0], (40, 1)), 3 * cluster[:5], *chain[1:]]
    )
    labels = np.where(np.arange(len(vectors)) // 30 == 11, 1, 0)
    result_df = near_duplicate_vectors(
        make_vectors_df(vectors, labels), index=PivotIndex(block_size=50)
    )
    assert_rows_equal(result_df, brute_force_vector_dedup(vectors, labels))


def test_dense_cluster_skips_pairwise_comparison_but_matches_nearby_vectors(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    entry_counts = []
    original_gather_tiles = vector_dedup._gather_tiles
    bases = unit(rng.normal(size=(200, 64)))
    cluster = make_vectors_at_cosine(rng, np.tile(bases[0], (900, 1)), 0.999)
    nearby_vectors = [
        make_vectors_at_cosine(rng, bases[:1], cosine)
        for cosine in (0.975, 0.97, 0.965, 0.85)
    ]
    vectors = np.vstack([bases, cluster, *nearby_vectors])
    labels = np.zeros(len(vectors), int)
    index = PivotIndex(block_size=30)

    def gather_tiles_spy(entries_df):
        entry_counts.append(entries_df.count())
        return original_gather_tiles(entries_df)

    monkeypatch.setattr(vector_dedup, "_gather_tiles", gather_tiles_spy)
    assert_rows_equal(
        near_duplicate_vectors(make_vectors_df(vectors, labels), index=index),
        brute_force_vector_dedup(vectors, labels),
    )
    # Comparing the cluster's 30 blocks pairwise would need 30 entries per vector per index list.
    assert max(entry_counts) < 2 * len(vectors) * math.comb(index.indexed, 2)


def test_handles_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    rows += [(31, [1e-300, 2e-300], 1)]
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    result_df = near_duplicate_vectors(
        with_clashing_columns(table(VECTORS_SCHEMA, *rows))
    )
    assert_rows_equal(result_df, expected_singletons + expected_duplicates)


def test_handles_empty_input():
    assert near_duplicate_vectors(table(VECTORS_SCHEMA), label_col=None).count() == 0
