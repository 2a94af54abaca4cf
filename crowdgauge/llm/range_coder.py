"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a mixture of three predictions:

- order 0: the frequency of each id in the block so far;
- order 1: the id that usually followed the previous id;
- order 2: the id that usually followed the previous two.

Mixing weights are learned online, separately for each combination of the two contexts' confidence
levels. All state is reset for each block, so blocks can be decoded independently.

A block is split into *lanes* of consecutive ids. Each lane has its own coder, all lanes share one
model, and NumPy advances them in lockstep, one id at a time. The coder and model use integer
arithmetic, so decoding is deterministic across machines. The block layout is (little-endian):

    magic "CGT1" | id count u32 | lane count u32 | alphabet bytes u32 | CRC-32 of the ids as u32 |
    alphabet, a deflated bitmap of the ids present (the model uses their ranks as symbols) |
    digit count per lane, u16 | digits of each lane, u16 | CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from crowdgauge.llm.arrays import counts_to_offsets

MAX_BLOCK_IDS = 1 << 24
MAX_ALPHABET = 1 << 19

_MAGIC = b"CGT1"
_HEADER = "<4sIIII"
_IDS_PER_LANE = 512

# Probabilities use 30 bits: up to 20 for the order-0 frequency and the rest for the mixing weight.
_TOTAL_BITS = 30
_MAX_FREQUENCY_BITS = 20

# Each lane's range stays between 2^36 and 2^52, where float64 division still floors correctly.
_DIGIT_BITS = 16
_MIN_RANGE = 1 << 36
_INITIAL_DIGITS = 2

_CONTEXT_BITS = 17
# A context entry packs an id with a 2-bit confidence level: empty, seen once, twice, or more.
# Confidence transition table, 2 bits per entry: four entries for a hit, then four for a miss.
_NEXT_CONFIDENCE = sum(
    next_level << 2 * i for i, next_level in enumerate([1, 2, 3, 3, 1, 1, 1, 2])
)
_STATES = 32
_MAX_STEPS_PER_REFRESH = 24


class CorruptBlockError(ValueError):
    """Raised when the input is truncated, corrupted or not a token block."""


def _take_clipped(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis with clipping, which is twice as fast as bounds checking."""
    return table.take(indices, axis=-1, mode="clip")


class _Model:
    """Probability model shared by all lanes.

    Each step calls `predict`, `find` (decoding only), `interval` and `learn`, in that order.
    Conditions are sign masks of 0 or -1 (`>> 31`), because conditional selection is slow in NumPy.
    """

    def __init__(self, n_lanes: int, alphabet_size: int) -> None:
        self._frequency_bits = min(
            max(alphabet_size.bit_length() + 5, 16), _MAX_FREQUENCY_BITS
        )
        self._counts = np.zeros(alphabet_size, np.int64)
        self._followers = np.zeros(alphabet_size + (1 << _CONTEXT_BITS), np.int32)
        # Per-state counts of which predictions hit: both, order 2 only, order 1 only, neither.
        self._outcomes = np.tile(np.array([0, 1, 1, 8]), (_STATES, 1))
        self._contexts = np.zeros((2, n_lanes), np.int64) + [[0], [alphabet_size]]
        self._earlier = np.zeros(n_lanes, np.uint32)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and mixing weights from the counts."""
        free_mass = (1 << self._frequency_bits) - len(self._counts)
        smoothed = 4 * self._counts + 1
        self._frequency = (1 + smoothed * free_mass // smoothed.sum()).astype(np.int32)
        self._below = counts_to_offsets(self._frequency).astype(np.int32)
        self._id_at = None
        both, order2_only, order1_only, _ = self._outcomes.T
        hits = np.stack([order1_only, order2_only + both]) * (
            (1 << _TOTAL_BITS - self._frequency_bits) - 1
        )
        weights = hits // self._outcomes.sum(axis=1)
        self._mass_table = (weights << self._frequency_bits).astype(np.int32)

    def predict(self) -> None:
        entries = _take_clipped(self._followers, self._contexts)
        self._guesses, self._confidence = entries >> 2, entries & 3
        self._state = self._confidence[0] << 3 | self._confidence[1] << 1
        self._state += self._guesses[0] == self._guesses[1]
        self._masses = _take_clipped(self._mass_table, self._state)
        order0_mass = (1 << _TOTAL_BITS) - self._masses[0] - self._masses[1]
        self._base_weight = order0_mass >> self._frequency_bits

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative probability intervals contain `targets`."""
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = ids.repeat(self._frequency)
        # Subtract the mass of the two predicted ids to map each target onto the order-0 scale.
        offsets = targets - self._base_weight * _take_clipped(
            self._below, self._guesses
        )
        order2_is_lower = (self._guesses[1] - self._guesses[0]) >> 31
        offsets[0] -= self._masses[1] & order2_is_lower
        offsets[1] -= self._masses[0] & ~order2_is_lower
        mass_below = np.minimum(offsets & ~(offsets >> 31), self._masses)
        slots = ((targets - mass_below[0] - mass_below[1]) / self._base_weight).astype(
            np.int64
        )
        return _take_clipped(self._id_at, slots).astype(np.int32)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in the mixture CDF, scaled to 2^30."""
        self._ids, self._errors = ids.astype(np.int64), self._guesses - ids
        below_mask = self._errors >> 31
        self._missed = below_mask | -self._errors >> 31
        mass_below = self._masses & below_mask
        hit_mass = self._masses & ~self._missed
        start = (
            self._base_weight * _take_clipped(self._below, self._ids)
            + mass_below[0]
            + mass_below[1]
        )
        return (
            start,
            self._base_weight * _take_clipped(self._frequency, self._ids)
            + hit_mass[0]
            + hit_mass[1],
        )

    def learn(self) -> None:
        """Update the model with the observed ids.

        A hit increases a context's confidence. A miss decreases it, or replaces the predicted id
        if the confidence is already at its minimum.
        """
        replace_mask = (self._confidence - 2) >> 31 & self._missed
        entries = (self._guesses - (self._errors & replace_mask)) << 2
        entries |= _NEXT_CONFIDENCE >> (self._confidence << 1 | self._missed & 8) & 3
        # If several lanes update the same context, the last write wins.
        self._followers[self._contexts.ravel()] = entries.ravel()
        id_hashes = self._ids.astype(np.uint32) * np.uint32(0x9E3779B1)
        slots = (self._earlier * np.uint32(0x85EBCA6B) ^ id_hashes) >> (
            32 - _CONTEXT_BITS
        )
        self._contexts[0], self._contexts[1] = self._ids, slots + len(self._counts)
        self._earlier = id_hashes

        outcome = self._state << 2 | self._missed[0] & 1 | self._missed[1] & 2
        self._recent.append((self._ids, outcome))
        self._steps += 1
        if len(self._recent) >= min(self._steps / 3, _MAX_STEPS_PER_REFRESH):
            recent_ids, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += np.bincount(recent_ids, minlength=len(self._counts))
            self._outcomes -= self._outcomes // 2
            self._outcomes += np.bincount(outcomes, minlength=4 * _STATES).reshape(
                -1, 4
            )
            self._recent = []
            self._refresh()


def _renormalization_digits(width: np.ndarray) -> np.ndarray:
    """Return the number of digits (0 to 2) needed to renormalize each range to `_MIN_RANGE`."""
    needs_first = width < _MIN_RANGE
    needs_second = width < _MIN_RANGE >> _DIGIT_BITS
    return (needs_first.view(np.int8) + needs_second.view(np.int8)).astype(np.int64)


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _encode_lanes(
    grid: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (steps, lanes) grid of ids into per-lane digit counts and concatenated digits."""
    n_steps, n_lanes = grid.shape
    model = _Model(n_lanes, alphabet_size)
    # Each digit accumulates all additions at its scale; carries are propagated at the end.
    digits = np.zeros((_INITIAL_DIGITS + 2 * n_steps, n_lanes), np.int64)
    cursor = np.arange(n_lanes) + (_INITIAL_DIGITS - 1) * n_lanes
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _INITIAL_DIGITS * _DIGIT_BITS)
    for ids in grid:
        new_digits = _renormalization_digits(width)
        cursor += new_digits * n_lanes
        low &= (new_digits - 1) >> 63
        unit = width << new_digits * _DIGIT_BITS >> _TOTAL_BITS
        model.predict()
        start, size = model.interval(ids)
        low += unit * start
        digits.ravel()[cursor] = low
        width = unit * size
        model.learn()
    digit_counts = cursor // n_lanes + 1
    for position in range(digit_counts.max() - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    lane_digits = digits[: digit_counts.max()].astype("<u2").T
    return (
        digit_counts,
        lane_digits[np.arange(digit_counts.max()) < digit_counts[:, None]],
    )


def _decode_lanes(
    digit_counts: np.ndarray, digits: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    n_lanes = len(digit_counts)
    model = _Model(n_lanes, alphabet_size)
    grid = np.empty((n_steps, n_lanes), np.int32)
    digit_pairs = digits.astype(np.uint32) << _DIGIT_BITS
    digit_pairs[:-1] |= digits[1:]
    cursor = counts_to_offsets(digit_counts)[:-1] + _INITIAL_DIGITS
    code = digit_pairs[cursor - _INITIAL_DIGITS].astype(np.int64)
    width = np.full(n_lanes, 1 << _INITIAL_DIGITS * _DIGIT_BITS)
    for step in range(n_steps):
        new_digits = _renormalization_digits(width)
        shift = new_digits * _DIGIT_BITS
        code = code << shift | _take_clipped(digit_pairs, cursor) >> (
            2 * _DIGIT_BITS - shift
        )
        cursor += new_digits
        unit = width << shift >> _TOTAL_BITS
        model.predict()
        grid[step] = ids = model.find((code / unit).astype(np.int32))
        start, size = model.interval(ids)
        code -= unit * start
        width = unit * size
        model.learn()
    return grid


def encode_block(ids: np.ndarray) -> bytes:
    """Compress between 1 and `MAX_BLOCK_IDS` ids, each below `MAX_ALPHABET`."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS or ids.min() < 0 or ids.max() >= MAX_ALPHABET:
        raise ValueError(
            f"a block takes 1 to {MAX_BLOCK_IDS} ids from 0 to {MAX_ALPHABET - 1}"
        )
    # Use an odd number of lanes to avoid cache conflicts between grid rows.
    n_lanes = len(ids) // _IDS_PER_LANE | 1
    is_present = np.bincount(ids) > 0
    ranks = _take_clipped(np.cumsum(is_present, dtype=np.int32) - 1, ids)
    grid = np.pad(ranks, (0, -len(ids) % n_lanes), "edge").reshape(n_lanes, -1).T
    digit_counts, digits = _encode_lanes(
        np.ascontiguousarray(grid), int(is_present.sum())
    )
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), n_lanes, len(alphabet), ids_checksum(ids)
    )
    body = header + alphabet + digit_counts.astype("<u2").tobytes() + digits.tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raise `CorruptBlockError` if either checksum fails."""
    body = block[:-4]
    header_size = struct.calcsize(_HEADER)
    is_intact = len(body) > header_size and block[-4:] == struct.pack(
        "<I", zlib.crc32(body)
    )
    if not is_intact or not body.startswith(_MAGIC):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, n_ids, n_lanes, alphabet_bytes, checksum = struct.unpack_from(_HEADER, body)
    bitmap = np.frombuffer(
        zlib.decompress(body[header_size : header_size + alphabet_bytes]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
    payload = np.frombuffer(body[header_size + alphabet_bytes :], "<u2")
    with np.errstate(invalid="ignore"):
        grid = _decode_lanes(
            payload[:n_lanes], payload[n_lanes:], -(-n_ids // n_lanes), len(alphabet)
        )
    ids = alphabet[grid.T.ravel()[:n_ids]]
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError(
            "the ids decoded from a token block do not match their checksum"
        )
    return ids
