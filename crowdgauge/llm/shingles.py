"""Word shingling and token-combination prefix filtering for set similarity joins.

The prefix filter follows Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for
Unstructured Text" (SIGMOD 2016). A *token* is the 64-bit hash of a shingle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdgauge.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    substring_hashes,
    split_texts_by_bytes,
    unpack,
    word_bounds,
)

# Document frequency thresholds above which tokens are indexed in pairs and triples, respectively.
FREQUENCY_CLASS_BOUNDS = (16, 512)
BITMAP_WORDS = 16


def _shingle_sets_for_slice(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack(pc.ascii_lower(texts))
    starts, ends = word_bounds(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingle_starts = concat_ranges(first_word[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(np.minimum(n_words, width), n_shingles)
    tokens = substring_hashes(
        substring_hashes(data, starts, ends), shingle_starts, shingle_ends
    )
    token_offsets = counts_to_offsets(n_shingles)
    for lower, upper in pairwise(token_offsets.tolist()):
        tokens[lower:upper].sort()
    is_new = run_start_mask(tokens)
    is_new[token_offsets[:-1][n_shingles > 0]] = True
    return tokens[is_new], np.diff(counts_to_offsets(is_new)[token_offsets])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens, concatenated, and the token count per text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words produces a single token, and a text with no words produces none.
    """
    tokens, sizes = zip(
        *(
            _shingle_sets_for_slice(texts[batch], width)
            for batch in split_texts_by_bytes(texts)
        )
    )
    return np.concatenate(tokens), np.concatenate(sizes)


def _groups_per_class(set_size: int, threshold_pct: int) -> int:
    """Return the group count per high-frequency class, given the size of a pair's smaller set.

    Tokens are combined only within a group, which keeps the number of combinations linear in the
    set size. Grouping leaves at most half of the required overlap undetected. A result of 0 means
    that all tokens are indexed individually.
    """
    undetected_per_group = sum(range(len(FREQUENCY_CLASS_BOUNDS) + 1))
    return (
        1
        << (set_size * threshold_pct // (200 * undetected_per_group)).bit_length()
        >> 1
    )


def _combination_signatures(
    tokens: np.ndarray, arity: np.ndarray, n_groups: int, max_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and depths of a prefix long enough to tolerate `max_mismatches`."""
    group = np.where(
        arity > 1, arity * n_groups + (tokens % max(n_groups, 1)).astype(np.int64), 0
    )
    group_order = np.argsort(group, kind="stable")
    sorted_position = np.empty_like(group_order)
    sorted_position[group_order] = np.arange(len(tokens))
    group_start = np.searchsorted(group[group_order], group)

    # If no combination is shared, each token that completes one implies one more mismatch.
    last_index = np.flatnonzero(sorted_position - group_start >= arity - 1)[
        : max_mismatches + 1
    ]
    signature = tokens[last_index]
    depth = np.arange(len(last_index))
    cursor = sorted_position[last_index]
    signatures, depths = [], []
    for length in range(1, len(FREQUENCY_CLASS_BOUNDS) + 2):
        is_complete = arity[last_index] == length
        signatures.append(signature[is_complete])
        depths.append(depth[is_complete])
        n_preceding = np.where(is_complete, 0, cursor - group_start[last_index])
        cursor = concat_ranges(group_start[last_index], n_preceding)
        signature = (
            mix64(np.repeat(signature, n_preceding)) + tokens[group_order[cursor]]
        )
        depth = np.repeat(depth, n_preceding)
        last_index = np.repeat(last_index, n_preceding)
    return np.concatenate(signatures), np.concatenate(depths)


def prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, set_size: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix filter signatures and their depths for a set of `set_size` tokens.

    `tokens` contains only the tokens that also appear in another set. Two sets that are at least
    `threshold_pct` percent similar share a signature whose *depth* in each set is at most the
    number of that set's tokens missing from the other.
    """
    order = np.lexsort((tokens, frequencies))
    tokens, arity = tokens[order], 1 + np.searchsorted(
        FREQUENCY_CLASS_BOUNDS, frequencies[order]
    )
    n_unshared = set_size - len(tokens)
    min_overlap = -(-set_size * threshold_pct // 100)
    min_level, max_level = (
        _groups_per_class(n, threshold_pct).bit_length()
        for n in (min_overlap, set_size)
    )
    max_mismatches = len(tokens) - min_overlap
    level_results = [
        _combination_signatures(
            tokens,
            arity if level else np.ones_like(arity),
            1 << level >> 1,
            max_mismatches,
        )
        for level in range(min_level, max_level + 1)
    ]
    signatures, depths = map(np.concatenate, zip(*level_results))
    order = np.lexsort((depths, signatures))
    min_depth_indices = order[run_start_mask(signatures[order])]
    return signatures[min_depth_indices], depths[min_depth_indices] + n_unshared


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """
    n_bits = 64 * BITMAP_WORDS
    bucket_counts = np.bincount((tokens % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(bucket_counts & 1).view(np.int64)
