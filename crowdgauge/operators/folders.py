"""Traversals of the v5 folder hierarchy, which may contain duplicate rows, orphans and cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

DEFAULT_DEPTH = 10

# Entity type prefixes for segments and realtime segments; any other type is a folder.
SEGMENT_TYPE = "segment-"
REALTIME_TYPE = "segment-re"

_LEVELS_PER_PLAN = 10
_LEVELS_PER_MERGE = 5

_COUNT_COLUMNS = ("folders", "segments", "realtime_segments", "segment_population")


def is_segment() -> Column:
    return F.col("type").startswith(SEGMENT_TYPE)


def is_realtime() -> Column:
    return F.col("type").startswith(REALTIME_TYPE)


def require_depth(max_depth: int) -> None:
    if not isinstance(max_depth, int) or max_depth < 0:
        raise SettingsError(
            f"the folder depth must be a whole number from 0, not {max_depth!r}"
        )


def _anchors() -> Column:
    """Generate two join keys per entity: its parent folder id (step 1) and its own id (step 0)."""
    return F.expr("stack(2, parent_folder_id, 1, id, 0) AS (anchor, step)")


def _find_descendant_folders(
    entities: DataFrame, roots: DataFrame, max_depth: int
) -> DataFrame:
    """Return `root`, `anchor` and `depth` for each root and its subfolders down to `max_depth`.

    Every folder has a self-edge, so each join both retains the visited folders and expands the
    frontier. The traversal is one chain of joins against the same edges, not a job per level.
    """
    edges = entities.filter(~is_segment()).select("id", _anchors()).distinct()
    visited = seeds = roots.selectExpr(
        "root", "root AS anchor", "0 AS depth"
    ).distinct()
    for level in range(max_depth):
        if level and level % _LEVELS_PER_MERGE == 0:
            visited = visited.groupBy("root", "anchor").agg(
                F.min("depth").alias("depth")
            )
        if level and level % _LEVELS_PER_PLAN == 0:
            visited = materialize(visited)
            if visited.filter(f"depth = {level}").isEmpty():
                break
        visited = (
            visited.join(edges, "anchor")
            .filter(f"step = 0 OR depth = {level}")
            .selectExpr("root", "id AS anchor", "depth + step AS depth")
        )
    # Add the roots back: a root without a matching entity has no self-edge to retain it.
    return visited.union(seeds)


def folder_descendants(
    entities: DataFrame, roots: DataFrame, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the distinct entities within `max_depth` levels of each id in `roots.root`.

    Adds `root` and the minimum `depth`. The root id has depth 0 whether or not it matches an
    entity, and segments are treated as leaves.
    """
    require_depth(max_depth)
    return (
        entities.select("*", _anchors())
        .join(_find_descendant_folders(entities, roots, max_depth - 1), "anchor")
        .filter(f"(step = 1 OR depth = 0) AND depth + step <= {max_depth}")
        .groupBy("root", *entities.columns)
        .agg(F.expr("min(depth + step) AS depth"))
    )


def _build_ancestor_jumps(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return binary lifting tables and the cycle nodes, given edges with one parent per `node`.

    The tables map a node to its ancestor 1, 2, 4, ... levels `above` and the node just `below` it.
    Once doubling neither drops a jump nor merges two targets, the targets are the cycle nodes.
    """
    jump_tables, counts = [], None
    jumps = edges.withColumn("below", F.col("node"))
    while True:
        jumps = materialize(jumps)
        prev_counts = counts
        counts = jumps.selectExpr("count(*)", "count(DISTINCT above)").first()
        if counts == prev_counts or not counts[0]:
            return jump_tables, jumps.selectExpr("above AS node")
        jump_tables.append(jumps)
        next_hop = jumps.withColumnRenamed("node", "middle")
        doubled = skew_aware_join(
            jumps.selectExpr("node", "above AS middle"), next_hop, ["middle"]
        )
        jumps = doubled.drop("middle")


def _sum_counters(df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
    return df.groupBy(*keys).agg(*sums)


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (`top`, `bottom`) pair connected through `edges` of `length` 0 or 1.

    Each iteration doubles the depth covered by appending all known paths to the longest ones.
    Keeping only the shortest path per pair guarantees termination on cycles.
    """
    paths, max_length = edges, 1
    while True:
        paths = materialize(
            paths.groupBy("top", "bottom").agg(F.min("length").alias("length"))
        )
        longest = paths.filter(f"length = {max_length}").selectExpr(
            "top AS origin", "bottom AS top"
        )
        if longest.isEmpty():
            return paths.drop("length")
        extended = longest.join(paths, "top").selectExpr(
            "origin AS top", "bottom", f"length + {max_length} AS length"
        )
        paths = paths.unionByName(extended)
        max_length *= 2


def _find_tree_roots(junctions: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return each `node` in a tree rooted at a junction, with that junction as `bottom`."""
    nodes = junctions.selectExpr("node", "node AS bottom")
    for jumps in jump_tables:
        descendants = jumps.selectExpr("above AS node", "node AS lower")
        joined = nodes.join(descendants, "node", "left")
        nodes = (
            joined.selectExpr("explode(array(node, lower)) AS node", "bottom")
            .dropna()
            .distinct()
        )
    return nodes


def _direct_counters(entities: DataFrame) -> DataFrame:
    """Attribute each entity's counts to a `node`: a folder to itself, a segment to its folder."""
    folders = entities.filter(~is_segment()).selectExpr("id AS node", "1L AS folders")
    segments = entities.filter(is_segment()).select(
        *("id", "type"),
        F.col("parent_folder_id").alias("node"),
        F.lit(1).alias("segments"),
        is_realtime().cast("int").alias("realtime_segments"),
        F.col("attributes.population").alias("segment_population"),
    )
    return union_all([folders, segments]).distinct().drop("id", "type")


def folder_rollup(entities: DataFrame) -> DataFrame:
    """Roll up the subfolders, segments and reported population under each folder id, at any depth.

    A *junction* (column `knot`) is a folder on a cycle or with multiple parents. Removing their
    parent edges leaves a forest, where counts propagate up by pointer doubling without enumerating
    ancestor-descendant pairs. Only junctions are tracked individually, to avoid double counting.
    """
    folders = entities.filter(~is_segment())
    edges = (
        folders.selectExpr("id AS node", "parent_folder_id AS above")
        .dropna()
        .distinct()
    )
    edges = materialize(
        edges.selectExpr("*", "count(*) OVER (PARTITION BY node) > 1 AS forks")
    )
    jump_tables, cycle_nodes = _build_ancestor_jumps(
        edges.filter("NOT forks").drop("forks")
    )
    junctions = materialize(
        edges.filter("forks").select("node").union(cycle_nodes).distinct()
    )
    jump_tables = [
        jumps.join(junctions.toDF("below"), "below", "left_anti")
        for jumps in jump_tables
    ]

    junction_edges = edges.join(junctions, "node").selectExpr(
        "above AS node", "node AS knot"
    )
    totals = _sum_counters(
        union_all([_direct_counters(entities), junction_edges]), "node", "knot"
    )
    for jumps in jump_tables:
        propagated = totals.join(jumps, "node", "left")
        propagated = propagated.withColumn(
            "node", F.expr("explode(array(node, above))")
        )
        totals = _sum_counters(propagated.dropna(subset="node"), "node", "knot")
    totals = materialize(totals)
    tree_totals = totals.filter("knot IS NULL").drop("knot")
    node_junctions = totals.select("node", "knot").dropna()

    junction_graph = node_junctions.join(junctions, "node").selectExpr(
        "node AS top", "knot AS bottom", "1 AS length"
    )
    closure = _transitive_closure(
        junction_graph.union(junctions.selectExpr("node", "node", "0"))
    ).toDF("knot", "bottom")
    reachable = (
        skew_aware_join(node_junctions, closure, ["knot"])
        .select("node", "bottom")
        .distinct()
    )
    reachable_totals = skew_aware_join(
        reachable, tree_totals.withColumnRenamed("node", "bottom"), ["bottom"]
    )
    # A folder that can reach its own root junction is already included in that junction's totals.
    cyclic = _find_tree_roots(junctions, jump_tables).join(
        reachable, ["node", "bottom"], "left_semi"
    )
    combined = union_all(
        [tree_totals.join(cyclic, "node", "left_anti"), reachable_totals.drop("bottom")]
    )
    return (
        _sum_counters(combined, "node")
        .join(folders.selectExpr("id AS node"), "node", "left_semi")
        .selectExpr("node AS folder_id", "folders - 1 AS folders", *_COUNT_COLUMNS[1:])
    )
