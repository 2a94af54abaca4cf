"""Find near-duplicate embeddings with a pivot-permutation index.

A vector's signature is its nearest reference points (*pivots*), ordered by distance. The vector is
added to the posting lists of the closest few. Two vectors in a list are a candidate pair if their
signatures share enough pivots, and candidates are verified by cosine similarity. See
Tellez, Chávez and Navarro, "Succinct nearest neighbor search" (2013).

Candidates must share two indexed pivots, so posting lists are keyed by pivot pair, which keeps
them short. A long list is split into tiles of bounded size. A tile emits each vector's link count
and local connected component, never the pairs themselves. Posting lists carry only signatures;
a full vector is shuffled only to the tiles in which it has a candidate.

A pivot's *core* is the set of vectors within half the threshold angle of it. By the triangle
inequality they all link to each other and to no vector in another core, so they are counted
instead of compared. Because pivots are sampled from the data, a large cluster of near-duplicates
forms a core and is processed in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import counts_to_offsets, counts_to_group_ids, pack, unpack
from crowdgauge.llm.copies import join_on_digest, with_component_ids
from crowdgauge.llm.linking import link_components, local_roots
from crowdgauge.llm.workspace import working_space
from crowdgauge.operators.frames import shuffle_partitions
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

_SCORE_BATCH_SIZE = 1 << 21

# Fraction of the threshold angle. Slightly below 0.5 so that rounding cannot create a false link.
_CORE_RADIUS = 0.49


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults give about 99% recall at a cosine similarity of just 0.93.

    Attributes:
        max_pivots: Size of the sample that pivots are chosen from. Posting lists shrink with its
            square, so increase it as the number of vectors per label grows.
        described: Number of pivots in a signature.
        indexed: Number of nearest pivots a vector is indexed under. Higher values improve recall.
        min_shared: Minimum number of pivots two signatures must share to form a candidate pair.
        block_size: Approximate number of vectors per block. A tile compares two blocks.
    """

    max_pivots: int = 4096
    described: int = 24
    indexed: int = 8
    min_shared: int = 7
    block_size: int = 512


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension without overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield int(dim), np.flatnonzero(dims == dim)


def _choose_pivots(
    vectors: DataFrame, threshold: float, sample_size: int
) -> dict[int, np.ndarray]:
    """Sample pivots per vector dimension, spaced at least three times the threshold angle apart.

    Closely spaced pivots, such as those sampled from a cluster of near-duplicates, would be ranked
    by noise and give linked vectors different signatures.
    """
    candidates = vectors.filter(
        F.pmod("digest.low", F.lit(vectors.count() + 1)) < 2 * sample_size
    )
    sample = (
        candidates.orderBy("digest")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    max_cosine = math.cos(min(3 * math.acos(threshold), math.pi))
    pivots = {}
    for dim, rows in _group_by_dimension(sample):
        unit_vectors = _normalize_vectors(sample.take(rows)).astype(np.float32)
        is_pivot = np.ones(len(rows), bool)
        for row, unit_vector in enumerate(unit_vectors):
            if is_pivot[row]:
                is_pivot[row + 1 :] &= (
                    unit_vectors[row + 1 :] @ unit_vector < max_cosine
                )
        pivots[dim] = unit_vectors[is_pivot]
    return pivots


def _assign_cores(
    unit_vectors: np.ndarray,
    pivot_vectors: np.ndarray,
    nearest: np.ndarray,
    threshold: float,
) -> pa.Array:
    """Return each vector's `nearest` pivot index if it lies in that pivot's core, otherwise null."""
    if not len(pivot_vectors):
        return pa.nulls(len(unit_vectors), pa.int64())
    centres = pivot_vectors[nearest].astype(np.float64)
    cosines = (unit_vectors * centres).sum(axis=1) / np.linalg.norm(centres, axis=1)
    min_cosine = math.cos(_CORE_RADIUS * math.acos(threshold)) + 1e-12
    return pa.array(nearest, pa.int64(), mask=cosines < min_cosine)


def _assign_pivots(
    pivots: Broadcast,
    index: PivotIndex,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's `core`, signature (`pivots`) and posting list keys (`lists`).

    Each key packs two 16-bit pivot indices.
    """
    lower, higher = np.triu_indices(index.indexed, 1)
    for batch in batches:
        for dim, rows in _group_by_dimension(batch["vector"]):
            pivot_vectors = pivots.value.get(dim, np.empty((0, dim), np.float32))
            # With too few pivots, pad the signature with dummies that rank after every real pivot.
            padding = 2 + np.arange(
                max(index.described - len(pivot_vectors), 0), dtype=np.float32
            )
            for chunk_rows in np.array_split(
                rows, 1 + len(rows) * len(pivot_vectors) // _SCORE_BATCH_SIZE
            ):
                chunk = batch.take(chunk_rows)
                unit_vectors = _normalize_vectors(chunk["vector"])
                distance = -unit_vectors.astype(np.float32) @ pivot_vectors.T
                distance = np.hstack([distance, np.tile(padding, (len(chunk_rows), 1))])
                signatures = np.argpartition(distance, index.described - 1)[
                    :, : index.described
                ]
                signatures = np.take_along_axis(
                    signatures, np.take_along_axis(distance, signatures, 1).argsort(), 1
                )
                indexed_pivots = np.sort(signatures[:, : index.indexed])
                offsets = np.arange(len(chunk_rows) + 1)
                list_keys = (
                    indexed_pivots[:, lower] << 16 | indexed_pivots[:, higher]
                ).ravel()
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "scope": chunk["scope"],
                        "copies": chunk["copies"],
                        "core": _assign_cores(
                            unit_vectors, pivot_vectors, signatures[:, 0], threshold
                        ),
                        "pivots": pack(
                            signatures.astype(np.uint16).ravel(),
                            offsets * index.described,
                        ),
                        "lists": pa.ListArray.from_arrays(
                            offsets * len(lower), list_keys
                        ),
                    }
                )


def _tile_entries(signatures: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row for each vector and each `tile` (pair of posting list blocks) containing it.

    A list has `loose` blocks of non-core vectors, followed by `tight` blocks of core vectors.
    Two `tight` blocks are never paired.
    """
    postings = signatures.select(
        "node", "scope", "core", "pivots", F.explode("lists").alias("list")
    )
    list_sizes = postings.groupBy("scope", "list").agg(
        F.expr("count(*) n"), F.expr("count(core) cored")
    )
    block_counts = list_sizes.filter("n > greatest(cored, 1)").selectExpr(
        "scope",
        "list",
        f"ceil((n - cored) / {index.block_size}) AS loose",
        f"ceil(cored / {index.block_size}) AS tight",
    )
    entries = skew_aware_join(
        postings, materialize(block_counts), ["scope", "list"]
    ).selectExpr(
        "*",
        "IF(core IS NULL, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), tight)) AS own",
        "explode(sequence(0, loose + IF(core IS NULL, tight, 0) - 1)) AS partner",
    )
    tile = "struct(scope, list, least(own, partner) AS low, greatest(own, partner) AS high) AS tile"
    return entries.selectExpr(
        tile, "int(sign(own - partner)) AS side", "node", "pivots"
    )


def _gather_tiles(entries: DataFrame) -> DataFrame:
    members = F.collect_list(F.struct(*entries.drop("tile").columns)).alias("members")
    return (
        entries.repartition(shuffle_partitions(entries), "tile")
        .groupBy("tile")
        .agg(members)
    )


def _tile_candidates(
    batch: pa.RecordBatch, index: PivotIndex
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's slice of the flattened members and its matrix of candidate pairs.

    To avoid double counting, a pair appears only in the posting list of the two lowest-numbered
    pivots that index both vectors.
    """
    members = batch["members"].flatten()
    signatures = unpack(members.field("pivots"), np.uint16)[0].reshape(
        -1, index.described
    )
    sides = members.field("side").to_numpy()
    offsets = counts_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    for (start, end), list_key in zip(
        pairwise(offsets), batch["tile"].field("list").to_pylist()
    ):
        pivots = signatures[start:end]
        side = sides[start:end]
        unique_pivots, column = np.unique(pivots, return_inverse=True)
        row = np.arange(len(pivots))[:, None]
        nearest = slice(index.indexed)
        in_signature, in_index = np.zeros(
            (2, len(pivots), len(unique_pivots)), np.float32
        )
        in_signature[row, column] = 1
        in_index[row, column[:, nearest]] = pivots[:, nearest] <= list_key & 0xFFFF
        pairs = (in_signature @ in_signature.T >= index.min_shared) & (
            in_index @ in_index.T == 2
        )
        pairs &= side[:, None] == -side
        np.fill_diagonal(pairs, False)
        yield slice(start, end), pairs


def _filter_candidate_entries(
    index: PivotIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the tile entries that belong to at least one candidate pair."""
    for batch in batches:
        has_candidate = np.concatenate(
            [pairs.any(axis=1) for _, pairs in _tile_candidates(batch, index)]
        )
        tile = batch["tile"].take(
            counts_to_group_ids(batch["members"].value_lengths().to_numpy())
        )
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        yield members.add_column(0, "tile", tile).filter(has_candidate)


def _verify(
    index: PivotIndex, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by cosine similarity.

    Yields the link count and component root of each linked member, both local to its tile.
    """
    for batch in batches:
        members = batch["members"].flatten()
        node, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        n_links = np.empty_like(node)
        root = np.empty_like(node)
        for tile, pairs in _tile_candidates(batch, index):
            unit_vectors = _normalize_vectors(members.field("vector")[tile])
            links = np.triu(pairs & (unit_vectors @ unit_vectors.T >= threshold))
            n_links[tile] = (links | links.T) @ copies[tile]
            root[tile] = node[tile][local_roots(*links.nonzero(), len(links))]
        yield pa.record_batch({"node": node, "root": root, "n": n_links}).filter(
            n_links > 0
        )


def _core_links(signatures: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs within each core, in the format of `_verify`."""
    members = signatures.filter("core IS NOT NULL").select(
        "scope", "core", "node", "copies"
    )
    agg_exprs = "min(node) AS root", "sum(copies) AS size", "count(*) AS nodes"
    cores = (
        members.groupBy("scope", "core")
        .agg(*map(F.expr, agg_exprs))
        .filter("nodes > 1")
    )
    linked = skew_aware_join(members, materialize(cores), ["scope", "core"])
    return linked.selectExpr("node", "root", "size - copies AS n")


def _links(vectors: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    pivots = _choose_pivots(vectors, threshold, index.max_pivots)
    pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    schema = "node long, scope long, copies long, core long, pivots binary, lists array<long>"
    inputs = vectors.select("node", "scope", "copies", "vector")
    compute_signatures = partial(_assign_pivots, pivots, index, threshold)
    signatures = materialize(inputs.mapInArrow(compute_signatures, schema))
    pivots.destroy()
    entries = _tile_entries(signatures, index)
    candidates = _gather_tiles(entries).mapInArrow(
        partial(_filter_candidate_entries, index), entries.schema
    )
    candidate_vectors = materialize(candidates).join(
        vectors.select("node", "copies", "vector"), "node"
    )
    verify = partial(_verify, index, threshold)
    verified = _gather_tiles(candidate_vectors).mapInArrow(
        verify, "node long, root long, n long"
    )
    return materialize(verified.unionByName(_core_links(signatures)))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least `threshold`.

    Returns one row per input row with its id, `n_links` to other rows, `component_id` (the smallest
    id in its connected component) and `kept` (whether it has that smallest id). Every row is
    indexed, and similarity is computed in double precision. There are no false positives; a few
    links may be missed (see `PivotIndex`), but never between exact duplicates.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Vectors of different dimensions never link. If `label_col` is
    None, all rows are compared. Ids may be duplicated or null; `component_id` is null only if the
    component has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise SettingsError("the cosine threshold must be above 0 and at most 1")
    if not 2 <= index.indexed <= index.described <= index.max_pivots <= 1 << 16:
        raise SettingsError(
            "an index needs 2 <= indexed <= described <= max_pivots <= 65536"
        )
    rows = embeddings.select(id_col, vector_col, label_col or F.lit(0))
    rows = rows.toDF("id", "vector", "label")
    is_valid = (
        "label IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )
    digest = (
        "struct(xxhash64(label, vector) AS high, xxhash64(1, label, vector) AS low)"
    )
    rows = rows.withColumn("digest", F.expr(f"IF({is_valid}, {digest}, NULL)"))
    agg_exprs = (
        "first(vector) AS vector",
        "first(xxhash64(label, size(vector))) AS scope",
        "count(*) AS copies",
        "min(id) AS first_id",
    )
    with working_space(embeddings.sparkSession) as scratch:
        vectors = (
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(*map(F.expr, agg_exprs))
        )
        vectors = materialize(
            vectors.withColumn("node", F.monotonically_increasing_id())
        )
        links = _links(vectors, threshold, index)
        components = link_components(links.selectExpr("node AS a", "root AS b"))
        degrees = links.groupBy("node").agg(F.sum("n").alias("n_others"))
        nodes = vectors.drop("vector", "scope").join(degrees, "node", "left")
        groups = scratch.hand_out(with_component_ids(nodes, components))
    component_id = F.coalesce("component_id", "id")
    return join_on_digest(rows.select("id", "digest"), groups).select(
        F.col("id").alias(id_col),
        F.expr("coalesce(copies - 1, 0) + coalesce(n_others, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
