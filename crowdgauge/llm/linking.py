"""Compute connected components of the near-duplicate graph in few iterations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.components import connected_components

_LINKS_PER_TASK = 500_000


def local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each zero-based node to the smallest node in its component, given links (`a`, `b`)."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _contract(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in "ab" for batch in links]
    )
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    ranks = np.empty_like(nodes)
    ranks[inverse] = np.concatenate(
        [batch[f"{side}_rank"] for side in "ab" for batch in links]
    )
    order = np.argsort(ranks)
    roots = local_roots(*np.argsort(order)[inverse].reshape(2, -1), len(nodes))
    nodes, ranks = nodes[order], ranks[order]
    return pa.record_batch({"node": nodes, "label": nodes[roots], "rank": ranks[roots]})


def _contract_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_TASK:
            yield _contract(buffer)
            buffer = []
    if buffer:
        yield _contract(buffer)


def _choose_local_representatives(links: DataFrame, seed: int) -> DataFrame:
    coalesced = links.coalesce(math.ceil(links.count() / _LINKS_PER_TASK))
    ranked = coalesced.selectExpr(
        "a", "b", *(f"xxhash64({seed}, {c}) AS {c}_rank" for c in "ab")
    )
    local_labels = ranked.mapInArrow(
        _contract_in_chunks, "node long, label long, rank long"
    )
    return local_labels.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def link_components(links: DataFrame) -> DataFrame:
    """Run `connected_components` on integer nodes, contracting local components each iteration.

    Links are split into chunks of bounded size. Each node is labeled with the lowest-ranked node
    reachable within any chunk, not just among its neighbors, which eliminates most iterations.
    """
    return connected_components(links, _choose_local_representatives)
