"""Flatten the parents, folders and segments of both API versions into one catalog."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import CATALOG_COLUMNS
from crowdgauge.operators.folders import (
    DEFAULT_DEPTH,
    folder_descendants,
    is_realtime,
    is_segment,
)
from crowdgauge.operators.frames import first_per_key
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.responses import (
    CATALOG_KINDS,
    to_export_tables,
    latest_responses,
    parse_elements,
    usable_responses,
)

CATALOG_KEY = ("root_folder", "folder_id", "folder_name", "segment_id", "segment_name")


def flatten_parents(v4_parents: DataFrame) -> DataFrame:
    """Map parents to the catalog schema, defaulting a null population or root folder to 0."""
    return v4_parents.selectExpr(
        "id AS ps_id",
        "name AS ps_name",
        "coalesce(population, 0) AS ps_population",
        "coalesce(root_folder_id, 0) AS root_folder",
        "0 AS v5_flag",
    )


def parents_in_v5(parents: DataFrame, v5_parents: DataFrame) -> DataFrame:
    """Return the parents that also exist in v5."""
    return parents.join(v5_parents.selectExpr("id AS ps_id"), "ps_id", "left_semi")


def rekey_v5_parents(parents: DataFrame) -> DataFrame:
    """Swap `ps_id` and `root_folder`, because v5 identifies a parent by its root folder."""
    return parents.selectExpr(
        "root_folder AS ps_id",
        "concat(ps_name, ' Root') AS ps_name",
        "ps_population",
        "ps_id AS root_folder",
        "1 AS v5_flag",
    )


def union_generations(
    v4: DataFrame, v5: DataFrame, flag_col: str = "v5_flag"
) -> DataFrame:
    """Union the rows of both API versions, setting `flag_col` to 0 for v4 and 1 for v5."""
    return v4.withColumn(flag_col, F.lit(0)).unionByName(
        v5.withColumn(flag_col, F.lit(1))
    )


def flatten_folders(v4_folders: DataFrame, v5_tree: DataFrame) -> DataFrame:
    """Union each parent's v4 folders with the folder entities under its v5 root."""
    v4 = v4_folders.selectExpr("ps_id", "id AS folder_id", "name AS folder_name")
    v5 = v5_tree.filter(~is_segment()).selectExpr(
        "root AS ps_id", "id AS folder_id", "attributes.name AS folder_name"
    )
    return union_generations(v4, v5)


def realtime_flag(realtime: Column) -> Column:
    """Convert a boolean column to 1 for true and 0 for false or null."""
    return F.when(realtime, 1).otherwise(0)


def flatten_segments_v4(v4_segments: DataFrame) -> DataFrame:
    """Map each v4 segment to a catalog segment record."""
    return v4_segments.withColumn(
        "realtime", realtime_flag(F.col("realtime"))
    ).selectExpr(
        "segment_folder_id AS folder_id",
        "id AS segment_id",
        "name AS segment_name",
        "population AS segment_population",
        "realtime",
        "rule",
    )


def flatten_segments_v5(v5_entities: DataFrame) -> DataFrame:
    """Map each v5 segment entity to a catalog segment record."""
    segments = v5_entities.filter(is_segment())
    return segments.withColumn("realtime", realtime_flag(is_realtime())).selectExpr(
        "parent_folder_id AS folder_id",
        "id AS segment_id",
        "attributes.name AS segment_name",
        "attributes.population AS segment_population",
        "realtime",
        "attributes.rule AS rule",
    )


def join_catalog(
    parents: DataFrame, folders: DataFrame, segments: DataFrame
) -> DataFrame:
    """Join parents to their folders, and folders to segment records from either API version.

    Parents and folders without a segment are dropped, as are segments without a known folder.
    """
    return parents.join(folders, ["ps_id", "v5_flag"]).join(segments, "folder_id")


def clean_catalog(df: DataFrame) -> DataFrame:
    """Drop rows without a segment, and fill a null population or realtime flag with 0."""
    return df.dropna(subset="segment_id").fillna(0, ["segment_population", "realtime"])


def dedupe_catalog(df: DataFrame) -> DataFrame:
    """Deduplicate by catalog key, preferring v4 records over v5, then the smallest values."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in CATALOG_COLUMNS if name not in CATALOG_KEY
    ]
    return first_per_key(df, CATALOG_KEY, ["v5_record", *tiebreakers]).select(
        *CATALOG_COLUMNS
    )


class CatalogParts(NamedTuple):
    """Flattened parents, folders and segment records of both API versions, before joining."""

    parents: DataFrame
    folders: DataFrame
    segments: DataFrame


def flatten_exports(exports: Sources, max_depth: int = DEFAULT_DEPTH) -> CatalogParts:
    """Flatten the five exports, traversing v5 folders up to `max_depth` levels deep."""
    v4_parents = flatten_parents(exports["v4_parents"])
    v5_parents = rekey_v5_parents(parents_in_v5(v4_parents, exports["v5_parents"]))
    roots = v5_parents.selectExpr("ps_id AS root")
    v5_tree = materialize(folder_descendants(exports["v5_entities"], roots, max_depth))
    v4_segments = flatten_segments_v4(exports["v4_segments"])
    return CatalogParts(
        union_generations(v4_parents, v5_parents),
        flatten_folders(exports["v4_folders"], v5_tree),
        union_generations(v4_segments, flatten_segments_v5(v5_tree), "v5_record"),
    )


def build_catalog(exports: Sources, max_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Build the catalog table: one row per parent, folder and segment of either API version."""
    return dedupe_catalog(
        clean_catalog(join_catalog(*flatten_exports(exports, max_depth)))
    )


def scanned_exports(responses: DataFrame) -> dict[str, DataFrame]:
    """Build the five export tables from the latest usable response to each request."""
    latest = latest_responses(usable_responses(responses, CATALOG_KINDS))
    records = parse_elements(latest.select("kind", "request_id", "items"))
    return to_export_tables(materialize(records.drop("position").distinct()))
