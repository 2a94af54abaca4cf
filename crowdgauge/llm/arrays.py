"""Vectorized NumPy helpers shared by the task functions. Each operates on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing uses about 40 bytes of working memory per byte of text.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totalling at most `max_size`. An oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + max_size, "right")))
        yield slice(start, stop)
        start = stop


def split_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous slices of about `max_bytes` bytes, without splitting individual texts."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each `text` column holds about `max_bytes` bytes."""
    for batch in batches:
        for row_slice in split_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a flat array and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets. The inverse of `unpack`."""
    byte_offsets = pa.py_buffer((offsets * flat.itemsize).astype(np.int64))
    data = pa.py_buffer(np.ascontiguousarray(flat))
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
    return packed.cast(pa.binary())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the True runs in `word_mask`, split at `offsets`."""
    same_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=same_word[1:-1])
    same_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~same_word[:-1]),
        np.flatnonzero(word_mask & ~same_word[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def substring_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each `symbols[start:end]` in O(1) using prefix sums."""
    terms = _powers(_BASE, len(symbols))
    terms *= symbols
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(terms, out=prefix_sums[1:])
    polynomial = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]
    return mix64(polynomial * np.uint64(_BASE) + (ends - starts).astype(np.uint64))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
