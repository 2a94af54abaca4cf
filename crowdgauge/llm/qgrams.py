"""Find approximate matches of benchmark passages in texts using the q-gram lemma.

A passage of `n` characters that matches with at most `e` edits shares at least
`n + 1 - q * (e + 1)` q-grams with the text, on at most `e + 1` adjacent diagonals. Shared q-grams
are therefore counted in overlapping diagonal bands, and only bands that reach this threshold are
aligned. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length".
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from crowdgauge.llm.arrays import (
    split_by_size,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_start_mask,
    unique_counts,
)

# Delimit concatenated texts with a lone surrogate, which never appears in decoded text.
_SEPARATOR = "\ud800"
_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 12


class PassageIndex(NamedTuple):
    """Benchmark passages with an inverted index of their q-grams."""

    q: int
    fold: np.ndarray
    characters: np.ndarray
    # One element per passage.
    start: np.ndarray
    length: np.ndarray
    budget: np.ndarray
    # Q-gram hash table: each slot points to its first entry; each entry is a passage and offset.
    slot_shift: int
    slot_used: np.ndarray
    slot_begin: np.ndarray
    entry_passage: np.ndarray
    entry_offset: np.ndarray

    @property
    def bin_width(self) -> int:
        """Number of diagonals per bin. A band consists of two adjacent bins."""
        return int(self.budget.max(initial=0)) + 1


class Matches(NamedTuple):
    """Passage matches, sorted by `row` and `passage`.

    `start` and `stop` are code point offsets; `start` may be off by up to `edits`.
    """

    row: np.ndarray
    passage: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters, digits and marks and maps the rest to spaces.

    The separator and code points above U+FFFF map to themselves.
    """
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:0x10000] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LNM"
            else _SPACE
        )
        for character in map(chr, range(0x10000))
    ]
    table[ord(_SEPARATOR)] = ord(_SEPARATOR)
    return table


def _normalize(text: str, fold_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold and collapse spaces, returning the code points and their offsets in `text`."""
    codes = fold_table.take(
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    )
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    source_offsets = np.flatnonzero(keep_mask)
    if len(source_offsets) and codes[source_offsets[-1]] == _SPACE:
        source_offsets = source_offsets[:-1]
    return codes[source_offsets], source_offsets


def _gram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    n_grams = max(len(characters) - q + 1, 0)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def split_passages(
    items: Iterable[str], passage_chars: int, stride: int, min_chars: int
) -> Iterator[list[str]]:
    """Normalize each item and split it into passages that start `stride` characters apart.

    The last passage is aligned to the end of the text. A normalized text shorter than `min_chars`,
    measured in UTF-8 bytes, produces no passages.
    """
    fold_table = _folding_table()
    for item in items:
        text = _normalize(item, fold_table)[0].tobytes().decode("utf-32-le")
        last_start = max(len(text) - passage_chars, 0)
        starts = (
            [*range(0, last_start, stride), last_start]
            if len(text.encode()) >= min_chars
            else []
        )
        yield [text[start : start + passage_chars] for start in starts]


def index_passages(passages: list[str], error_rate: float, q: int) -> PassageIndex:
    """Build a q-gram index over passages from `split_passages`."""
    characters = np.frombuffer("".join(passages).encode("utf-32-le"), np.uint32)
    length = np.array([len(passage) for passage in passages])
    start = counts_to_offsets(length)[:-1]
    # Cap the edits at `length // q - 1` so that every match has at least one intact q-gram.
    max_edits = np.minimum(
        (length * error_rate + 1e-9).astype(np.int64), length // q - 1
    )

    passage = counts_to_group_ids(length - q + 1)
    offset = concat_ranges(0, length - q + 1)
    slot_bits = min((8 * len(passage)).bit_length(), 23)
    slots = _gram_hashes(characters, q)[start[passage] + offset] >> (32 - slot_bits)
    order = np.argsort(slots)
    slot_counts = np.bincount(slots, minlength=1 << slot_bits)
    return PassageIndex(
        *(q, _folding_table(), characters, start, length, max_edits),
        slot_shift=32 - slot_bits,
        slot_used=slot_counts > 0,
        slot_begin=counts_to_offsets(slot_counts).astype(np.int32),
        entry_passage=passage[order].astype(np.int32),
        entry_offset=offset[order].astype(np.int32),
    )


def _find_candidate_bands(
    index: PassageIndex, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage and first diagonal of each band that meets the q-gram hit threshold."""
    slots = _gram_hashes(text, index.q) >> index.slot_shift
    position = np.flatnonzero(index.slot_used.take(slots))
    first_entry = index.slot_begin[slots[position]]
    n_hits = index.slot_begin[slots[position] + 1] - first_entry
    min_hits = index.length + 1 - index.q * (index.budget + 1)
    width = index.bin_width
    max_length = int(index.length.max(initial=0))

    bands = [np.empty(0, np.int64)]
    for batch in split_by_size(n_hits, _HITS_AT_ONCE):
        # Overlap batches by one passage length so that every match fits within a single batch.
        batch = slice(
            batch.start,
            np.searchsorted(position, position[batch.stop - 1] + max_length + width),
        )
        entry = concat_ranges(first_entry[batch], n_hits[batch])
        diagonal = (
            np.repeat(position[batch] + max_length, n_hits[batch])
            - index.entry_offset[entry]
        )
        bins, hits = unique_counts(
            index.entry_passage[entry].astype(np.int64) << 32 | diagonal // width
        )
        hits[:-1] += np.where(np.diff(bins) == 1, hits[1:], 0)
        bands.append(bins[hits >= min_hits[bins >> 32]])
    bands = np.concatenate(bands)
    return bands >> 32, (bands & 0xFFFFFFFF) * width - max_length


def _align(
    index: PassageIndex, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's minimum banded edit distance and the match's end offset in `text`.

    Each edit can shift an alignment one diagonal away from its hits, so the band is padded by one
    bin on each side.
    """
    band_offsets = np.arange(4 * index.bin_width, dtype=np.int32)[:, None]
    band_start = diagonal - index.bin_width
    length = index.length[passage]
    region = text.take(
        band_start + np.arange(len(band_offsets) + length.max())[:, None], mode="clip"
    )
    cost = np.zeros((len(band_offsets), len(passage)), np.int32)
    for row in range(length.max()):
        expected_chars = index.characters.take(index.start[passage] + row, mode="clip")
        next_cost = cost + (region[row : row + len(band_offsets)] != expected_chars)
        np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
        np.copyto(
            cost,
            np.minimum.accumulate(next_cost - band_offsets) + band_offsets,
            where=row < length,
        )
    return cost.min(axis=0), band_start + cost.argmin(axis=0) + length


def find_passages(index: PassageIndex, texts: list[str]) -> Matches:
    """Return the best match within the edit budget for each (text, passage) pair.

    The best match has the fewest edits, with ties broken by earliest position. The result for a
    text does not depend on the other texts in the batch.
    """
    padding = _SEPARATOR * (4 * index.bin_width)
    text, source_offsets = _normalize(padding.join(["", *texts, ""]), index.fold)
    text_start = counts_to_offsets(
        np.array([len(padding) + len(doc) for doc in texts])
    ) + len(padding)

    passage, diagonal = _find_candidate_bands(index, text)
    edits, stop = np.empty((2, len(passage)), np.int64)
    for batch_start in range(0, len(passage), _BAND_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
        edits[batch], stop[batch] = _align(index, text, passage[batch], diagonal[batch])
    is_match = edits <= index.budget[passage]
    passage, edits, stop = passage[is_match], edits[is_match], stop[is_match]

    length = index.length[passage]
    row = (
        np.searchsorted(text_start, source_offsets[stop - 1 - length // 2], "right") - 1
    )
    text_length = np.diff(text_start)[row] - len(padding)
    start, stop = source_offsets[stop - length], source_offsets[stop - 1] + 1
    start, stop = (
        (bound - text_start[row]).clip(0, text_length) for bound in (start, stop)
    )
    order = np.lexsort((start, stop, edits, passage, row))
    best = order[run_start_mask(row[order]) | run_start_mask(passage[order])]
    return Matches(*(field[best] for field in (row, passage, edits, start, stop)))
