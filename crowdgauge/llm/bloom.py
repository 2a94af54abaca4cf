"""A blocked Bloom filter that is built and probed with DataFrame functions only.

Each key sets one bit in each of the eight words of a single block, so a probe reads only one row.
The filter can therefore be stored as a table: broadcast when small, shuffle-joined otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

_WORD_INDICES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDICES)

# Broadcast filters of up to 16 MB.
_MOST_BROADCAST_BLOCKS = 1 << 18


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_choices, {6 * word_index}) & 63))"


class BlockedBloomFilter:
    """Bloom filter over the `key` column, with about 0.1% false positives at 16 bits per key."""

    def __init__(self, keys: DataFrame, bits_per_key: float = 16) -> None:
        self._n_blocks = max(1, math.ceil(keys.count() * bits_per_key / _BLOCK_BITS))
        words = (
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS word_{i}") for i in _WORD_INDICES
        )
        self._blocks = materialize(self._hashed(keys).groupBy("block").agg(*words))

    def _hashed(self, df: DataFrame) -> DataFrame:
        block_expr = f"pmod(xxhash64(key), {self._n_blocks}L) AS block"
        return df.selectExpr("*", block_expr, "xxhash64(1, key) AS bit_choices")

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose `key` is in the filter, plus any false positives."""
        if self._n_blocks <= _MOST_BROADCAST_BLOCKS:
            joined = self._hashed(df).join(F.broadcast(self._blocks), "block")
        else:
            joined = skew_aware_join(self._hashed(df), self._blocks, ["block"])
        all_bits_set = " AND ".join(
            f"(word_{i} & {_bit_mask_sql(i)}) != 0" for i in _WORD_INDICES
        )
        return joined.filter(all_bits_set).select(*df.columns)
