"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdgauge.llm import jaccard_join
from crowdgauge.llm.arrays import mix64
from crowdgauge.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from crowdgauge.llm.shingles import prefix_signatures
from tests.llm.support import (
    documents,
    find_connected_components,
    random_text,
    min_non_null_id,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_jaccard_clusters(rows, width=5, percent=80):
    sets = [shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for n, component in find_connected_components(range(len(rows)), edges).items():
        yield rows[n][0], len(sets[n]), min_non_null_id(
            rows[member][0] for member in component
        )


def apply_random_edits(rng, base, n_edits):
    words = list(base)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["one", "two", *random_words(rng, 1)]
        )
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.sampled_from([50, 80, 95, 100]), st.integers(0, 2**32))
def test_sets_at_threshold_share_prefix_signature_within_depth_bound(
    overlap, percent, seed
):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // percent
    split = rng.integers(overlap, union_size + 1)
    tokens = mix64(np.arange(union_size) + seed)
    frequencies = rng.choice([2, 40, 9_000], union_size, p=rng.dirichlet([0.3] * 3))
    # Make tokens unique to one set the rarest, so they occupy as much of the prefix as possible.
    frequencies[overlap:] -= 1
    signature_sets = []
    for indices in (np.arange(split), np.r_[:overlap, split:union_size]):
        shared = indices[frequencies[indices] > 1]
        signatures, depths = prefix_signatures(
            tokens[shared], frequencies[shared], len(indices), percent
        )
        signature_sets.append(
            set(signatures[depths <= len(indices) - overlap].tolist())
        )
    assert signature_sets[0] & signature_sets[1]


def test_threshold_transitivity_case_and_whitespace():
    base = random_words(Random(1), 200)
    texts = [
        " ".join(base[:104]),
        " ".join(base[:84]),
        " ".join(base[100:]),
        " ".join(base[120:]),
    ]
    texts += [
        " ".join(base[:68]),
        "One\ttwo\x0bTHREE",
        " one two three\r\n",
        "one two\xa0three",
    ]
    rows = list(enumerate([*texts, "É a", "é a", "a b a b a b a b", "b a b a b a"]))
    actual = near_duplicate_groups(documents(rows))
    assert_rows_equal(actual, brute_force_jaccard_clusters(rows))
    component_ids = [
        component_id for _, _, component_id in sorted(collect_sorted_rows(actual))
    ]
    assert component_ids == [0, 0, 2, 3, 0, 5, 5, 7, 8, 9, 10, 10]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_clusters_near_threshold_match_brute_force(scattered, width, percent):
    rng = Random(width)
    texts = []
    for length, copies in ((12, 30), (60, 40), (150, 560), (400, 5)):
        base = random_words(rng, length)
        edit_limit = length // (6 * width if width > 1 else 2) + 2
        texts += [
            apply_random_edits(rng, base, rng.randrange(1, edit_limit))
            for _ in range(copies)
        ]
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))
    actual = near_duplicate_groups(documents(rows), width, percent)
    assert_rows_equal(actual, brute_force_jaccard_clusters(rows, width, percent))


def test_finds_all_similar_pairs_of_distinct_texts():
    rng = Random(3)
    bases = [random_words(rng, length) for length in (40, 90)]
    texts = sorted(
        {
            apply_random_edits(rng, rng.choice(bases), rng.randrange(3))
            for _ in range(80)
        }
    )
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(
            enumerate(shingles(text, 5) for text in texts), 2
        )
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert len(expected) > 50
    assert_rows_equal(
        find_similar_pairs(documents(enumerate([*texts, *texts, None]))), expected
    )


def test_large_cluster_avoids_quadratic_comparisons(monkeypatch):
    rng = Random(4)
    original_verify = jaccard_join._verify
    comparison_counts = []
    base = random_words(rng, 200)

    def verify_spy(candidates, *args):
        comparison_counts.append(
            candidates.select("node", "other.node").distinct().count()
        )
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    actual = near_duplicate_groups(
        documents((n, apply_random_edits(rng, base, 2)) for n in range(2_000))
    )
    assert set(collect_sorted_rows(actual, "component_id")) == {(0,)}
    assert sum(comparison_counts) < 30 * 2_000


def test_edge_case_rows():
    rng = Random(5)
    text = random_text(rng, 50)
    other_text = random_text(rng, 50)
    long_text = random_text(rng, 80_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, text),
        (5, text),
        (None, text),
    ]
    rows += [
        (5, text + " more"),
        (5, other_text),
        (None, "alone"),
        (6, long_text),
        (7, long_text[:-9_000]),
    ]
    docs = with_clashing_columns(documents(rows))
    assert_rows_equal(near_duplicate_groups(docs), brute_force_jaccard_clusters(rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"), [(n,) for n in (1, 2, 3, 4, 5, 5, 6, None)]
    )


def test_empty_table():
    assert near_duplicate_groups(documents([])).count() == 0
