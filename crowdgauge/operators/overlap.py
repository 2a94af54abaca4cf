"""Exact overlap between the segments of a parent."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.operators.components import connected_components
from crowdgauge.operators.frames import shuffle_partitions
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize

# Segments per tile. A single row explodes into at most TILE_SIZE ** 2 pairs.
TILE_SIZE = 32

# An id with more membership rows than this is a hot key; its segments are never collected in one row.
_HUB_ROWS = 1_024
_PERSON_KEYS = ("ps_name", "person")

# Members with the same frequency are hashed into this many ranks, bounding a segment's histogram size.
_RANKS_PER_FREQUENCY = 256


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Split each person's sorted segments into tiles and return the (`lower`, `upper`) tile pairs."""
    tiles_sql = f"transform(sequence(1, size(items), {TILE_SIZE}), start -> slice(items, start, {TILE_SIZE}))"
    return (
        members.groupBy(*_PERSON_KEYS)
        .agg(F.sort_array(F.collect_set("segment_id")).alias("items"))
        .selectExpr("ps_name", f"{tiles_sql} AS tiles")
        .selectExpr("*", "posexplode_outer(tiles) AS (place, lower)")
        .selectExpr(
            "ps_name", "lower", "explode(slice(tiles, place + 1, size(tiles))) AS upper"
        )
    )


def _hot_key_tile_pairs(members: DataFrame) -> DataFrame:
    """Build tile pairs for hot keys with a join. Tiles are hash buckets, so both orders are emitted."""
    members = materialize(members.distinct())
    tile_counts = materialize(
        members.groupBy(*_PERSON_KEYS).agg(
            F.expr(f"ceil(count(*) / {TILE_SIZE}) AS parts")
        )
    )
    tiles = materialize(
        skew_aware_join(members, tile_counts, _PERSON_KEYS)
        .groupBy(
            *_PERSON_KEYS, "parts", F.expr("pmod(xxhash64(segment_id), parts) AS tile")
        )
        .agg(F.sort_array(F.collect_list("segment_id")).alias("upper"))
    )
    lower_tiles = tiles.repartition(shuffle_partitions(tiles)).selectExpr(
        *_PERSON_KEYS, "upper AS lower", "explode(sequence(0, parts - 1)) AS tile"
    )
    return lower_tiles.join(tiles.hint("merge"), [*_PERSON_KEYS, "tile"]).select(
        "ps_name", "lower", "upper"
    )


def _count_shared_members(members: DataFrame, key: str) -> DataFrame:
    """Count the `shared` members of each overlapping segment pair `a` <= `b` within a parent.

    To avoid generating pairs per person, identical segment combinations are counted first, and
    each is exploded once, weighted by its count. Long combinations are split into tiles beforehand,
    so the work for an id that appears in every segment is distributed across many tasks.
    """
    rows = members.select("ps_name", F.col(key).alias("person"), "segment_id")
    rows = rows.dropna(subset=_PERSON_KEYS)
    hot_keys = materialize(
        rows.groupBy(*_PERSON_KEYS).count().filter(F.col("count") > _HUB_ROWS)
    )
    pairs = _tile_pairs(skew_aware_join(rows, hot_keys, _PERSON_KEYS, "left_anti"))
    if not hot_keys.isEmpty():
        pairs = pairs.unionByName(
            _hot_key_tile_pairs(
                skew_aware_join(rows, hot_keys, _PERSON_KEYS, "left_semi")
            )
        )
    return (
        pairs.groupBy("ps_name", "lower", "upper")
        .agg(F.count("*").alias("people"))
        .repartition(shuffle_partitions(members))
        .selectExpr("ps_name", "people", "upper", "explode(lower) AS a")
        .selectExpr("ps_name", "people", "a", "explode(upper) AS b")
        .filter("a <= b")
        .groupBy("ps_name", "a", "b")
        .agg(F.sum("people").alias("shared"))
    )


def segment_overlap(membership: DataFrame, key: str = PROFILE_ID) -> DataFrame:
    """Compute sizes, shared member counts and Jaccard similarity of a parent's overlapping segments."""
    counts = materialize(_count_shared_members(membership, key))
    sizes = counts.filter("a = b")
    return (
        counts.filter("a < b")
        .join(sizes.selectExpr("ps_name", "a", "shared AS size_a"), ["ps_name", "a"])
        .join(sizes.selectExpr("ps_name", "b", "shared AS size_b"), ["ps_name", "b"])
        .selectExpr(
            "ps_name",
            "a AS segment_a",
            "b AS segment_b",
            "size_a",
            "size_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )


def _fingerprint_segments(members: DataFrame, key: str) -> DataFrame:
    """Return each segment's `size` and `original`, the smallest segment id with identical members.

    Member sets are compared by size and a 128-bit fingerprint.
    """
    fingerprint = F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit(1), key)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), key)).alias("low"),
    )
    segments = materialize(
        members.distinct().groupBy(*SEGMENT).agg(fingerprint.alias("content"))
    )
    canonical_ids = segments.groupBy("ps_name", "content").agg(
        F.min("segment_id").alias("original")
    )
    joined = skew_aware_join(segments, canonical_ids, ["ps_name", "content"])
    return joined.select(*SEGMENT, "content.size", "original")


def _segment_node(segment_id: str) -> Column:
    return F.struct("ps_name", F.col(segment_id).alias("segment_id"))


def _prefix_members(members: DataFrame, key: str, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering: keep the members that could be the rarest match of two similar segments.

    Members are ranked from rare to common. `left` counts the segment's members of equal or higher rank.
    """
    rank = F.count("*") * _RANKS_PER_FREQUENCY + F.pmod(
        F.xxhash64(key), _RANKS_PER_FREQUENCY
    )
    ranks = members.groupBy("ps_name", key).agg(rank.alias("rank"))
    shared_ranks = ranks.filter(F.col("rank") >= 2 * _RANKS_PER_FREQUENCY)
    ranked = materialize(skew_aware_join(members, shared_ranks, ["ps_name", key]))
    suffix_window = Window.partitionBy(*SEGMENT).orderBy(F.desc("rank"))
    histogram = ranked.groupBy(*SEGMENT, "size", "rank").count()
    prefix_ranks = histogram.withColumn(
        "left", F.sum("count").over(suffix_window)
    ).drop("count")
    prefix_ranks = prefix_ranks.filter(
        f"left * {threshold.denominator} >= size * {threshold.numerator}"
    )
    return ranked.join(prefix_ranks, [*SEGMENT, "size", "rank"]).drop("rank")


def _meets_threshold(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold` from two sets' overlap and size sum."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _candidate_pairs(members: DataFrame, key: str, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar segment pairs, where `other` is never the larger segment."""
    prefixes = materialize(_prefix_members(members, key, threshold))
    other_prefixes = prefixes.filter(
        _meets_threshold("left", "2 * size", threshold)
    ).selectExpr(
        "ps_name",
        key,
        "segment_id AS other",
        "size AS other_size",
        "left AS other_left",
    )
    return (
        skew_aware_join(prefixes, other_prefixes, ["ps_name", key], fan_out=TILE_SIZE)
        .filter("other_size < size OR other_size = size AND other < segment_id")
        .filter(
            _meets_threshold("least(left, other_left)", "size + other_size", threshold)
        )
        .selectExpr(*SEGMENT, "other", "size + other_size AS sizes")
        .distinct()
    )


def _links(
    members: DataFrame, segments: DataFrame, key: str, threshold: Fraction
) -> DataFrame:
    """Return the edges (`a`, `b`) between a parent's canonical segments that meet the threshold."""
    canonical_segments = segments.filter("segment_id = original").select(
        *SEGMENT, "size"
    )
    members = materialize(
        skew_aware_join(members, canonical_segments, SEGMENT).distinct()
    )
    pairs = materialize(_candidate_pairs(members, key, threshold))
    other_members = members.selectExpr("ps_name", "segment_id AS other", key)
    return (
        skew_aware_join(other_members, pairs, ["ps_name", "other"], fan_out=TILE_SIZE)
        .join(members, [*SEGMENT, key], "left_semi")
        .groupBy(*pairs.columns)
        .count()
        .filter(_meets_threshold("count", "sizes", threshold))
        .select(
            _segment_node("segment_id").alias("a"), _segment_node("other").alias("b")
        )
    )


def duplicate_segment_groups(
    membership: DataFrame, threshold: Fraction = Fraction(4, 5), key: str = PROFILE_ID
) -> DataFrame:
    """Group a parent's segments into connected components linked by Jaccard similarity >= `threshold`.

    Exact duplicates are collapsed into one segment first. The rest are compared only if they share
    one of their rarest members, so an id that is in every segment does not generate candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise SettingsError("the similarity threshold must be above 0 and at most 1")
    members = membership.select(*SEGMENT, key).dropna(subset=key)
    segments = materialize(_fingerprint_segments(members, key))
    labels = connected_components(_links(members, segments, key, threshold))
    labeled_segments = materialize(
        segments.withColumn("node", _segment_node("original"))
        .join(labels, "node", "left")
        .select(*SEGMENT, F.coalesce("label.segment_id", "original").alias("group"))
    )
    group_stats = labeled_segments.groupBy("ps_name", "group").agg(
        F.min("segment_id").alias("group_id"), F.count("*").alias("group_size")
    )
    groups = materialize(
        labeled_segments.join(group_stats, ["ps_name", "group"]).drop("group")
    )
    member_counts = (
        skew_aware_join(members, groups, SEGMENT)
        .groupBy("ps_name", "group_id")
        .agg(F.count_distinct(key).alias("group_members"))
    )
    return groups.join(member_counts, ["ps_name", "group_id"]).select(
        *SEGMENT, "group_id", "group_size", "group_members"
    )
