"""Remove long duplicate substrings using prefix doubling on a sparse suffix array.

Sorting one suffix per byte would shuffle hundreds of times the corpus size, so only *anchors* are
sorted. These are minimizers: positions whose 8-byte hash is the lowest in a sliding window.
Identical substrings have anchors at the same relative offsets, so no duplicate is missed.

1. Each anchor is ranked by its *phrase*, the bytes up to and slightly past the next anchor.
2. Spark sorts and reranks the pairs (rank, rank 1, 2, 4, ... anchors ahead). An anchor is done once
   its rank is unique or covers its entire *core*: the phrases contained in every `min_bytes` window
   for which it is the first anchor.
3. For anchors with equal cores, the flanking bytes on both sides are compared to get byte-exact
   boundaries for the removed spans.

Every sort is range-partitioned with the position as its last key. This avoids skew: even a passage
that appears in a third of all documents is spread over as many tasks as needed. Phrases and flanks
are compared by 64-bit hashes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import (
    sliding_uint64,
    counts_to_offsets,
    counts_to_group_ids,
    pack,
    concat_ranges,
    run_start_mask,
    mix64,
    substring_hashes,
    split_text_batches,
    unpack,
)
from crowdgauge.llm.copies import (
    distinct_texts,
    join_on_digest,
    text_digest,
    text_or_empty,
)
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

SPANS_TYPE = "array<struct<start: int, stop: int>>"

# A rank packs the partition id in its high bits and the partition-local rank in this many low bits.
_POSITION_BITS = 36

_ANCHOR_BATCH_SIZE = 10_000


class _Anchors(NamedTuple):
    """Anchors for a batch of texts, in order. Positions are relative to the start of the batch."""

    row: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    phrase_end: np.ndarray
    core_phrases: np.ndarray
    core_end: np.ndarray


def _find_anchors(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _Anchors:
    """Select the leftmost minimum-hash n-gram of every `width` consecutive n-grams as an anchor.

    A window's first anchor lies within its first `width` bytes, and selecting an anchor depends on
    `context_bytes` bytes. The window's content therefore determines all anchors up to
    `max_distance` bytes after the first.
    """
    width = min_bytes // 4
    gram_bytes = min(8, width)
    context_bytes = width + gram_bytes - 1
    max_distance = min_bytes - context_bytes - (width - 1)

    min_hashes = mix64(sliding_uint64(data) << (64 - 8 * gram_bytes)) << 32
    min_hashes |= np.arange(len(data), dtype=np.uint64)
    for level in range((width - 1).bit_length()):
        step = min(1 << level, width - (1 << level))
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    minimizers = np.full(len(data), -1, np.int64)
    minimizers[: len(min_hashes)] = min_hashes & 0xFFFFFFFF
    minimizers[(offsets[1:, None] - np.arange(1, context_bytes)).ravel()] = -1

    run_starts = np.flatnonzero(run_start_mask(minimizers))
    in_bounds = minimizers[run_starts] >= 0
    first_window = run_starts[in_bounds]
    run_stop = np.append(run_starts[1:], len(data))[in_bounds]
    position = minimizers[first_window]
    row = np.searchsorted(offsets, first_window, "right") - 1
    text_end = offsets[row + 1]
    last_anchor = (
        np.searchsorted(
            position, np.minimum(position + max_distance, text_end - 1), "right"
        )
        - 1
    )
    return _Anchors(
        row=row,
        position=position,
        first_window=first_window,
        n_windows=np.minimum(run_stop, text_end - min_bytes + 1) - first_window,
        phrase_end=np.minimum(
            np.append(position[1:], len(data)) + context_bytes, text_end
        ),
        core_phrases=last_anchor - np.arange(len(position)),
        core_end=position[last_anchor] + context_bytes,
    )


def _hash_phrases(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = unpack(batch["text"])
        anchors = _find_anchors(data, offsets, min_bytes)
        phrases = {
            "node": batch["node"].take(anchors.row),
            "anchor": concat_ranges(0, np.bincount(anchors.row)).astype(np.int32),
            "core_phrases": anchors.core_phrases.astype(np.int32),
            "rank": substring_hashes(data, anchors.position, anchors.phrase_end).view(
                np.int64
            ),
        }
        yield pa.record_batch(phrases).filter(anchors.core_phrases > 0)


def _rank_duplicate_keys(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition by `keys` and drop rows whose keys are unique.

    The first and last rows are always kept, with their keys in `border`, because they may have
    duplicates in adjacent partitions.
    """

    def with_ranks(
        rows: pa.RecordBatch, ranks: np.ndarray, is_boundary: bool
    ) -> pa.RecordBatch:
        keys_type = pa.list_(pa.int64())
        if is_boundary:
            boundary_keys = pa.array(
                [[rows[key][0].as_py() for key in keys]], keys_type
            )
        else:
            boundary_keys = pa.nulls(len(rows), keys_type)
        rows = rows.select(["node", "anchor", "core_phrases"])
        return rows.append_column("rank", pa.array(ranks)).append_column(
            "border", boundary_keys
        )

    pending = []
    pending_is_duplicate = False
    at_start = True
    ranks = np.array([TaskContext.get().partitionId() << _POSITION_BITS])
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_run_start = np.logical_or.reduce(
            [run_start_mask(rows[key].to_numpy()) for key in keys]
        )
        ranks = ranks[-1] + np.cumsum(is_run_start) - 1
        is_duplicate = ~is_run_start | np.append(~is_run_start[1:], False)
        is_duplicate[0] |= pending_is_duplicate
        if at_start and len(rows) > 1:
            yield with_ranks(rows[:1], ranks[:1], is_boundary=True)
            is_duplicate[0] = at_start = False
        yield with_ranks(rows[:-1], ranks[:-1], is_boundary=False).filter(
            is_duplicate[:-1]
        )
        pending = [rows[-1:]]
        pending_is_duplicate = is_duplicate[-1]
    for row in pending:
        yield with_ranks(row, ranks[-1:], is_boundary=True)


def _rerank(anchors: DataFrame, keys: list[str]) -> DataFrame:
    """Sort by `keys` and assign equal keys the same new `rank`, pruning unique anchors."""
    sorted_anchors = anchors.repartitionByRange(
        *keys, "node", "anchor"
    ).sortWithinPartitions(*keys)
    schema = "node long, anchor int, core_phrases int, rank long, border array<long>"
    ranked = materialize(
        sorted_anchors.mapInArrow(partial(_rank_duplicate_keys, keys), schema)
    )

    # Collect two boundary rows per partition to reconcile ranks for keys that span partitions.
    boundary_rows = sorted(
        ranked.filter("border IS NOT NULL").select("rank", "border").collect()
    )
    rank_by_key, first_ranks = {}, {}
    for rank, boundary_keys in boundary_rows:
        first_ranks.setdefault(
            rank >> _POSITION_BITS, rank_by_key.setdefault(tuple(boundary_keys), rank)
        )
    first_ranks_list = [
        first_ranks.get(i) for i in range(max(first_ranks, default=0) + 1)
    ]
    first_ranks_col = F.from_json(F.lit(json.dumps(first_ranks_list)), "array<long>")
    partition_id = F.shiftright("rank", _POSITION_BITS).cast("int")
    corrected_rank = F.when(
        F.col("rank") % (1 << _POSITION_BITS) == 0, F.get(first_ranks_col, partition_id)
    )
    return ranked.withColumn("rank", F.coalesce(corrected_rank, "rank")).drop("border")


def _find_shared_cores(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return anchors whose core may be duplicated, with a `core` id shared by identical cores."""
    schema = "node long, anchor int, core_phrases int, rank long"
    ranks = _rerank(
        texts.mapInArrow(partial(_hash_phrases, min_bytes), schema), ["rank"]
    )
    results = []
    for iteration in count():
        prefix_len = 1 << iteration
        core_expr = f"rank * 64 + {iteration} AS core"
        completed = ranks.filter(f"core_phrases <= {prefix_len}")
        results.append(completed.selectExpr("node", "anchor", core_expr))
        active = ranks.filter(f"core_phrases > {prefix_len}")
        if active.isEmpty():
            return union_all(results)
        # Clamp the last step so that a rank never covers phrases beyond the core.
        active = active.withColumn(
            "step", F.expr(f"least({prefix_len}, core_phrases - {prefix_len})")
        )
        active = active.withColumn("ahead", F.expr("anchor + step"))
        next_ranks = ranks.filter(f"core_phrases >= {prefix_len}")
        next_ranks = next_ranks.selectExpr(
            "node", "anchor AS ahead", "rank AS next_rank"
        )
        ranks = _rerank(
            active.join(next_ranks, ["node", "ahead"]), ["rank", "next_rank", "step"]
        )


def _extract_flanks(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each candidate anchor's windows, excluding the core."""
    for batch in split_text_batches(batches):
        data, offsets = unpack(batch["text"])
        anchors = _find_anchors(data, offsets, min_bytes)
        anchor_ids, cores = (
            field.to_numpy() for field in batch["cores"].flatten().flatten()
        )
        text_indices = counts_to_group_ids(batch["cores"].value_lengths().to_numpy())
        anchor_indices = np.searchsorted(anchors.row, text_indices) + anchor_ids
        with_windows = np.flatnonzero(anchors.n_windows[anchor_indices] > 0)
        # Process in chunks: highly repetitive text has an anchor at nearly every byte, so its
        # flanks can be many times larger than the text itself.
        for chunk in np.array_split(
            with_windows, 1 + len(with_windows) // _ANCHOR_BATCH_SIZE
        ):
            candidates = _Anchors(*(field[anchor_indices[chunk]] for field in anchors))
            left_len = candidates.position - candidates.first_window
            right_len = (
                candidates.first_window
                + candidates.n_windows
                - 1
                + min_bytes
                - candidates.core_end
            )
            starts = np.column_stack(
                [candidates.first_window, candidates.core_end]
            ).ravel()
            flanks = data[
                concat_ranges(starts, np.column_stack([left_len, right_len]).ravel())
            ]
            yield pa.record_batch(
                {
                    "core": cores[chunk],
                    "node": batch["node"].take(candidates.row),
                    "start": (candidates.first_window - offsets[candidates.row]).astype(
                        np.int32
                    ),
                    "n_windows": candidates.n_windows.astype(np.int32),
                    "before": left_len.astype(np.int32),
                    "flanks": pack(flanks, counts_to_offsets(left_len + right_len)),
                }
            )


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs (`first` to `last`) of duplicate windows in each batch of anchors sorted by core.

    A batch's first and last cores may continue in other batches, so their distinct windows are
    also emitted, with their hash in `window`, for comparison across batches.
    """
    for batch in batches:
        core, node, start, n_windows, left_len = (
            batch[name].to_numpy()
            for name in ("core", "node", "start", "n_windows", "before")
        )
        data, offsets = unpack(batch["flanks"])
        row = counts_to_group_ids(n_windows)
        shift = concat_ranges(0, n_windows)
        length = np.diff(offsets) - n_windows + 1
        flank_start = offsets[row] + shift
        window_hashes = substring_hashes(data, flank_start, flank_start + length[row])
        window_hashes += mix64(
            mix64(core)[row] + (left_len[row] - shift).astype(np.uint64)
        )
        position = (start[row] + shift).astype(np.int32)

        order = np.argsort(window_hashes)
        is_new_hash = run_start_mask(window_hashes[order])
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~is_new_hash | np.append(~is_new_hash[1:], False)
        is_run_start = run_start_mask(is_duplicate) | (shift == 0)
        first = np.flatnonzero(is_duplicate & is_run_start)
        last = np.flatnonzero(is_duplicate & np.append(is_run_start[1:], True))

        distinct_indices = order[is_new_hash]
        boundary_indices = distinct_indices[
            ((core == core[0]) | (core == core[-1]))[row[distinct_indices]]
        ]
        for lower, upper, hashes in (
            (first, last, pa.nulls(len(first), pa.int64())),
            (
                boundary_indices,
                boundary_indices,
                window_hashes[boundary_indices].view(np.int64),
            ),
        ):
            runs = {
                "node": node[row[lower]],
                "first": position[lower],
                "last": position[upper],
            }
            yield pa.record_batch({**runs, "window": hashes})


def _find_repeated_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the start offsets of duplicate windows per `node`, as runs from `first` to `last`."""
    cores = F.expr("collect_list(struct(anchor, core)) AS cores")
    cores_by_text = _find_shared_cores(texts, min_bytes).groupBy("node").agg(cores)
    candidates = texts.join(cores_by_text.hint("merge"), "node")
    schema = "core long, node long, start int, n_windows int, before int, flanks binary"
    flanks = materialize(
        candidates.mapInArrow(partial(_extract_flanks, min_bytes), schema)
    )
    sorted_flanks = flanks.repartitionByRange(
        "core", "node", "start"
    ).sortWithinPartitions("core")
    schema = "node long, first int, last int, window long"
    windows = materialize(sorted_flanks.mapInArrow(_compare_windows, schema))
    boundary_windows = windows.filter("window IS NOT NULL")
    duplicate_hashes = materialize(
        boundary_windows.groupBy("window").count().filter("count > 1").select("window")
    )
    cross_batch_duplicates = skew_aware_join(
        boundary_windows, duplicate_hashes, ["window"], "left_semi"
    )
    return union_all([windows.filter("window IS NULL"), cross_batch_duplicates]).drop(
        "window"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one `spans` array per `node`."""
    bounds = spans.groupBy("node").agg(
        F.expr("sort_array(collect_list(start)) AS starts"),
        F.expr("sort_array(collect_list(stop)) AS stops"),
    )
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1))"
    stops_expr = (
        "filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < get(starts, i + 1))"
    )
    return bounds.selectExpr(
        "node",
        f"CAST(arrays_zip({starts_expr}, {stops_expr}) AS {SPANS_TYPE}) AS spans",
    )


def _spans_by_text(
    docs: DataFrame, min_bytes: int, id_col: str, text_col: str
) -> DataFrame:
    with working_space(docs.sparkSession) as scratch:
        texts = distinct_texts(
            docs.filter(F.octet_length(text_col) >= min_bytes), id_col, text_col
        )
        windows = _find_repeated_windows(texts.select("node", "text"), min_bytes)
        substring_spans = windows.selectExpr(
            "node", "first AS start", f"last + {min_bytes} AS stop"
        )
        full_text_spans = texts.filter("copies > 1").selectExpr(
            "node", "0 AS start", "n_bytes AS stop"
        )
        spans = _merge_spans(union_all([substring_spans, full_text_spans]))
        return scratch.hand_out(
            texts.join(spans, "node").select("digest", "copies", "spans")
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack(texts)
    row = counts_to_group_ids(spans.value_lengths().to_numpy())
    start, stop = (
        offsets[row] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    segments = [
        data[lower:upper] for lower, upper in zip([0, *stop], [*start, len(data)])
    ]
    n_removed = np.bincount(row, stop - start, len(texts)).astype(np.int64)
    return pack(np.concatenate(segments), offsets - counts_to_offsets(n_removed))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Returns one row per input row with the id, the UTF-8 length `n_bytes`, the merged `spans` that
    were removed as (`start`, `stop`) byte offsets, and the remaining bytes in `kept`. `kept` is
    binary because a span may split a multibyte character. All occurrences are removed, including
    those that overlap or are in the same document. Matches never cross document boundaries.

    Every row is treated as a document, even if its id is null or duplicated, so duplicate rows of
    at least `min_bytes` have all their text removed. Null text is treated as empty, and long texts
    are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 5:
        raise SettingsError("min_bytes must be at least 5")
    spans_by_digest = _spans_by_text(docs, min_bytes, id_col, text_col)
    keyed_docs = docs.select(text_digest(text_col), id_col, text_or_empty(text_col))
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return join_on_digest(
        keyed_docs.toDF("digest", "id", "text"), spans_by_digest
    ).select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_remove_spans, "binary")("text", spans).alias("kept"),
    )
