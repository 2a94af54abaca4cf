"""Link records through both identity keys, to count people rather than ids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, PROFILE_ID, SEGMENT
from crowdgauge.operators.components import connected_components
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.kpis import distinct_members
from crowdgauge.operators.skew import skew_aware_join


def link_identities(
    tables: Iterable[DataFrame], identity_keys: Sequence[str] = IDENTITY_KEYS
) -> DataFrame:
    """Assign a `person` to each primary id connected to another through shared secondary keys.

    Every row where both keys are non-empty links them. Ids not linked to another id are omitted.
    """
    key, secondary_key = identity_keys
    links = union_all(table.select(key, secondary_key) for table in tables).filter(
        (F.length(key) > 0) & (F.length(secondary_key) > 0)
    )
    # Most secondary keys belong to one id and never enter the graph. Ids that share a key are
    # connected to their minimum id, which takes one edge per id instead of one per pair.
    id_bounds = links.groupBy(secondary_key).agg(
        F.min(key).alias("b"), F.max(key).alias("last")
    )
    edges = skew_aware_join(links, id_bounds.filter("b != last"), [secondary_key])
    return connected_components(edges.select(F.col(key).alias("a"), "b")).toDF(
        key, "person"
    )


def linked_identity_counts(
    membership: DataFrame, persons: DataFrame, key: str = PROFILE_ID
) -> DataFrame:
    """Count each segment's `members`, resolved `persons` and maximum ids per person."""
    return (
        distinct_members(membership, key)
        .join(persons, key, "left")
        # Unlinked members have a null person, so they collapse into one row per segment.
        .groupBy(*SEGMENT, "person")
        .agg(F.count("*").alias("ids"))
        .groupBy(*SEGMENT)
        .agg(
            F.expr("sum(ids) AS members"),
            F.expr("sum(IF(person IS NULL, ids, 1)) AS persons"),
            F.expr("max(IF(person IS NULL, 1, ids)) AS largest_person"),
        )
    )
