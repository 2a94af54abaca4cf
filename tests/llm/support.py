"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import LARGE_SCALE_CONF, table

# Use many small partitions and Arrow batches so that runs of equal keys span their boundaries.
MULTI_PARTITION_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row row_key digest node label size copies hash key keep kept spans score start "
    "component_id n_bytes line position source_key target weight host path verdict _salt _parts"
).split()


def random_words(rng: Random, count: int) -> list[str]:
    alphabet = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return table("doc_id bigint, text string", *rows)


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in frame.columns
        }
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((n for n in ids if n is not None), default=None)
