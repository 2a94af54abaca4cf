"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts.
2. Compute global token frequencies. Each chunk of texts emits its counts as packed arrays and
   receives the totals for tokens that occur at least twice.
3. Sort each text's tokens by ascending frequency and index a prefix: rare tokens individually,
   frequent ones in pairs or triples (see `shingles`). Most texts have enough unique tokens that
   they need no index entry.
4. Verify texts that share a signature against their token sets. A pair is skipped only if it is
   already connected or cannot meet the threshold, so the groups are exact, while the number of
   comparisons for a large near-duplicate group is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.functions.documents import evaluate_once
from crowdgauge.llm.arrays import (
    counts_to_offsets,
    pack,
    run_start_mask,
    unique_counts,
    unpack,
)
from crowdgauge.llm.copies import (
    distinct_texts,
    join_on_digest,
    text_digest,
    with_component_ids,
)
from crowdgauge.llm.linking import link_components
from crowdgauge.llm.shingles import (
    BITMAP_WORDS,
    parity_bitmap,
    prefix_signatures,
    shingle_sets,
)
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import first_per_key, shuffle_partitions, union_all
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import empty_frame

# Bytes of text per chunk and per token-counting bucket. Both bound per-task memory.
_CHUNK_BYTES = 3 << 20
_BUCKET_BYTES = 8 << 20

# Compare all remaining pairs once there are at most this many per index entry.
_PAIRS_PER_ENTRY = 50
_PAIRS_PER_TASK = 250_000

_INDEX_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "depth": pa.list_(pa.int64()),
    }
)


def _counting_keys(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each token's bucket and low 32 bits into a key. Collisions only inflate frequencies."""
    return ((tokens >> 32) * np.uint64(buckets) >> 32 << 32) | (tokens & 0xFFFFFFFF)


def _count_tokens_per_chunk(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(chunk_ids)]
        ):
            tokens, _ = shingle_sets(batch["text"][start:end], width)
            keys, counts = unique_counts(_counting_keys(tokens, buckets))
            bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
            offsets = np.append(bucket_starts, len(keys))
            yield pa.record_batch(
                {
                    "chunk": np.full(len(bucket_starts), chunk_ids[start]),
                    "bucket": (keys[bucket_starts] >> 32).astype(np.int64),
                    "keys": pack(keys.astype(np.uint32), offsets),
                    "counts": pack(counts.astype(np.uint32), offsets),
                }
            )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    """Replace per-chunk counts with global totals and drop keys that occur only once."""
    keys, offsets = unpack(rows["keys"], np.uint32)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_start = run_start_mask(sorted_keys >> 32)
    repeated = ~is_start | np.append(~is_start[1:], False)
    indices = sorted_keys[repeated].astype(np.uint32)
    run_ids = np.cumsum(is_start[repeated]) - 1
    totals = unpack(rows["counts"], np.uint32)[0].copy()
    totals[indices] = np.minimum(np.bincount(run_ids, totals[indices]), 0xFFFFFFFF)[
        run_ids
    ]
    shared = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(shared, offsets)
    packed_cols = {
        "keys": pack(keys[shared], bounds),
        "counts": pack(totals[shared], bounds),
    }
    table = pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], **packed_cols})
    return table.filter(np.diff(bounds) > 0)


def _lookup_frequencies(queries: np.ndarray, totals: pa.Table) -> np.ndarray:
    keys, offsets = unpack(totals["keys"], np.uint32)
    if not len(keys):
        return np.ones(len(queries), np.uint32)
    keys = (
        np.repeat(totals["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        | keys
    )
    order = np.argsort(keys)
    indices = order[np.searchsorted(keys[order], queries).clip(max=len(keys) - 1)]
    return np.where(
        keys[indices] == queries, unpack(totals["counts"], np.uint32)[0][indices], 1
    )


def _index_chunk(
    texts: pa.Table, totals: pa.Table, width: int, percent: int, buckets: int
) -> pa.Table:
    """Return each text's `size`, plus index entries if it has enough `shared` tokens to match."""
    tokens, sizes = shingle_sets(texts["text"].combine_chunks(), width)
    frequencies = _lookup_frequencies(_counting_keys(tokens, buckets), totals)
    offsets = counts_to_offsets(sizes)
    n_shared = np.diff(counts_to_offsets(frequencies > 1)[offsets])
    entries = [(None,) * 4] * len(sizes)
    for row in np.flatnonzero((100 * n_shared >= percent * sizes) & (sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        shared, counts = (
            values[span][frequencies[span] > 1] for values in (tokens, frequencies)
        )
        signatures, depths = prefix_signatures(shared, counts, int(sizes[row]), percent)
        bitmap = parity_bitmap(tokens[span])
        entries[row] = shared.view(np.int64), bitmap, signatures.view(np.int64), depths
    return pa.table([texts["node"], sizes, *map(list, zip(*entries))], _INDEX_SCHEMA)


def _build_index(texts: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise SettingsError("width must be positive, and percent between 1 and 100")
    n_texts, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(n_bytes + 64L), 1)"
    ).first()
    buckets = max(math.ceil(n_bytes / _BUCKET_BYTES), shuffle_partitions(texts))
    # Texts are ordered by digest, so chunks with equal row counts have similar byte sizes.
    texts_per_chunk = max(1, n_texts * _CHUNK_BYTES // n_bytes)
    chunks = texts.selectExpr(f"node DIV {texts_per_chunk} AS chunk", "node", "text")
    schema = "chunk long, bucket long, keys binary, counts binary"
    counts = chunks.drop("node").mapInArrow(
        partial(_count_tokens_per_chunk, width, buckets), schema
    )
    totals = materialize(
        counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, schema)
    )
    array_fields = ", ".join(f"{name} array<long>" for name in _INDEX_SCHEMA.names[2:])
    return materialize(
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(
            lambda left, right: _index_chunk(left, right, width, percent, buckets),
            f"node long, size long, {array_fields}",
        )
    )


def _positional_filter_sql(percent: int) -> str:
    """Build a predicate checking that both texts have enough tokens left at the signature depth."""
    max_overlap = "least(size - depth, other.size - other.depth)"
    return f"(100 + {percent}) * {max_overlap} >= {percent} * (size + other.size)"


def _unresolved_posting_lists(entries: DataFrame, iteration: int) -> DataFrame:
    """Return the signatures whose texts are not yet in a single component.

    Each row has a pivot entry `other`, the most common label `major`, and an upper bound on the
    number of `pairs` with different labels. The first pivot is the text with the fewest rare
    tokens, as it is the most representative of the posting list; later pivots are chosen by hash.
    """
    priority = f"xxhash64({iteration}, node)" if iteration else "depth"
    by_label = entries.groupBy("signature", "label").agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"min(struct({priority} AS priority, size, node, depth, label)) AS other"
        ),
    )
    posting_lists = by_label.groupBy("signature").agg(
        F.expr("min(other) AS other"),
        F.expr("max(struct(n, label)).label AS major"),
        F.expr("double(sum(n) - max(n)) * (sum(n) + max(n)) / 2 AS pairs"),
        F.expr("sum(n) AS n"),
    )
    return materialize(posting_lists.filter("pairs > 0"))


def _remaining_candidate_pairs(
    entries: DataFrame, index: DataFrame, percent: int
) -> DataFrame:
    """Return each posting list's unconnected pairs that pass the positional and bitmap filters."""
    n_tiles = F.expr(f"least(n, ceil(pairs / {_PAIRS_PER_TASK}))")
    entries = entries.withColumn("tiles", n_tiles).drop("other", "pairs", "n")
    entries = materialize(entries.join(index.select("node", "bitmap"), "node"))
    minority_entries = entries.filter("label != major").selectExpr(
        "signature",
        "explode(sequence(0, tiles - 1)) AS tile",
        "struct(node, size, depth, label, bitmap) AS other",
    )
    hamming = " + ".join(
        f"bit_count(bitmap[{i}] ^ other.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    return (
        entries.withColumn("tile", F.expr("pmod(xxhash64(node), tiles)"))
        .join(minority_entries.hint("merge"), ["signature", "tile"])
        .filter("label = major OR label < other.label")
        .filter(_positional_filter_sql(percent))
        .filter(
            f"(100 + {percent}) * ({hamming}) <= (100 - {percent}) * (size + other.size)"
        )
    )


def _verify(candidates: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Return links (`a`, `b`, `jaccard`) for candidates whose token overlap meets the threshold."""
    endpoints = "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    pairs = materialize(
        candidates.selectExpr(*endpoints, "size + other.size AS sizes").distinct()
    )
    token_sets = index.select("node", "shared")
    joined = skew_aware_join(pairs, token_sets.toDF("a", "left"), ["a"])
    joined = skew_aware_join(joined, token_sets.toDF("b", "right"), ["b"])
    overlap = evaluate_once(F.size(F.array_intersect("left", "right")))
    matches = joined.withColumn("n", overlap).filter(
        f"100L * n >= {percent} * (sizes - n)"
    )
    return materialize(matches.selectExpr("a", "b", "n / (sizes - n) AS jaccard"))


def _explode_signatures(index: DataFrame) -> DataFrame:
    """Return one row per text and signature, with the component `label` initialized to `node`."""
    return index.selectExpr(
        "node", "size", "inline(arrays_zip(signature, depth))", "node AS label"
    )


def _label_components(index: DataFrame, percent: int) -> DataFrame:
    """Assign a connected component `label` to each linked `node`.

    Each iteration compares every posting list's pivot with its other entries, then removes the
    pivot. This connects most near duplicates. Once few unconnected pairs remain, or progress
    stalls, all remaining pairs are compared.
    """
    entries = _explode_signatures(index)
    n_entries = index.selectExpr("sum(size(signature))").first()[0]
    links = []
    labels = empty_frame(index.sparkSession, "node long, label long")
    prev_n_pairs = math.inf
    for iteration in count():
        posting_lists = _unresolved_posting_lists(entries, iteration)
        n_pairs = posting_lists.agg(F.sum("pairs")).first()[0]
        if not n_pairs:
            return labels
        within_pair_limit = iteration > 0 and n_pairs <= _PAIRS_PER_ENTRY * n_entries
        is_last = within_pair_limit or (iteration > 1 and n_pairs > prev_n_pairs / 2)
        entries = skew_aware_join(entries, posting_lists, ["signature"])
        if is_last:
            candidates = _remaining_candidate_pairs(entries, index, percent)
        else:
            entries = materialize(entries.filter("node != other.node"))
            candidates = entries.filter("label != other.label").filter(
                _positional_filter_sql(percent)
            )
        links.append(_verify(candidates, index, percent))
        if not links[-1].isEmpty():
            labels = materialize(link_components(union_all(links)))
        if is_last:
            return labels
        entries = entries.filter("n > 2").select("node", "size", "signature", "depth")
        entries = entries.join(labels, "node", "left")
        entries = materialize(entries.withColumn("label", F.coalesce("label", "node")))
        prev_n_pairs = n_pairs


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each input `row` with its `id`, shingle set `size` and `component_id`."""
    with working_space(docs.sparkSession) as scratch:
        texts = distinct_texts(docs, id_col, text_col)
        index = _build_index(texts, width, percent)
        labels = _label_components(index.filter("shared IS NOT NULL"), percent)
        nodes = texts.drop("text", "n_bytes").join(index.select("node", "size"), "node")
        groups = scratch.hand_out(with_component_ids(nodes, labels))
    rows = docs.select(
        text_digest(text_col), F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    component_id = F.expr("IF(size = 0, id, component_id)")
    return join_on_digest(rows, groups).withColumn("component_id", component_id)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (the smallest id in its component).

    Two documents are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent`. Shingles are compared by 64-bit hashes, and texts are not truncated.

    Texts that are null or have no words are never linked, even to exact duplicates. Every row is a
    document, even if its id is null or duplicated. Rows with a null id are linked as usual, but
    `component_id` is null only if the group has no other id. Other columns are ignored, and empty
    input produces an empty result.
    """
    rows = _assign_duplicate_groups(docs, width, percent, id_col, text_col)
    return rows.select("id", "size", "component_id").toDF(
        id_col, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    Ties on id are broken by a hash of the text. Documents without words are all kept, deduplicated
    by id and text.
    """
    rows = _assign_duplicate_groups(docs, width, percent, id_col, text_col).filter(
        "id <=> component_id"
    )
    tie_break = ["digest", F.xxhash64(F.col("row").cast("string"))]
    return first_per_key(rows, ["label", "id"], tie_break).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each similar pair of distinct texts once, as `id_a`, `id_b` and `jaccard` similarity.

    Each text is identified by the smallest id among its exact duplicates. Matching rules and edge
    cases are the same as in `near_duplicate_groups`. Prefer that function for large groups, since
    the number of pairs is quadratic in the group size.
    """
    with working_space(docs.sparkSession) as scratch:
        texts = distinct_texts(docs, id_col, text_col)
        index = _build_index(texts, width, percent).filter("shared IS NOT NULL")
        entries = skew_aware_join(
            _explode_signatures(index),
            _unresolved_posting_lists(_explode_signatures(index), 0),
            ["signature"],
        )
        links = _verify(
            _remaining_candidate_pairs(entries, index, percent), index, percent
        )
        for side in "ab":
            ids = texts.select("node", "first_id").toDF(side, f"id_{side}")
            links = skew_aware_join(links, ids, [side])
        pairs = links.selectExpr("array_sort(array(id_a, id_b)) AS ids", "jaccard")
        return scratch.hand_out(
            pairs.selectExpr("ids[0] AS id_a", "ids[1] AS id_b", "jaccard")
        )
