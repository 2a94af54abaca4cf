"""Maintain the catalog and tracked segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdgauge.operators.catalog import build_catalog, scanned_exports
from crowdgauge.operators.folders import DEFAULT_DEPTH
from crowdgauge.operators.selection import filter_segments
from crowdgauge.parallel import run_concurrently
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.responses import unusable_responses
from crowdgauge.sources.tables import Warehouse
from crowdgauge.specs import SegmentFilter


def quarantine_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the `quarantine` table with unusable catalog responses and their rejection reasons."""
    return warehouse.table("quarantine").replace(unusable_responses(responses))


def store_catalog(
    warehouse: Warehouse, exports: Sources, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Rebuild the `catalog` table from the five exports."""
    return warehouse.table("catalog").replace(build_catalog(exports, max_depth))


def scan_catalog(
    warehouse: Warehouse, responses: DataFrame, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Rebuild the `catalog` table from raw API responses, quarantining the unusable ones."""
    _, exports = run_concurrently(
        warehouse.spark,
        lambda: quarantine_responses(warehouse, responses),
        lambda: scanned_exports(responses),
    )
    return store_catalog(warehouse, exports, max_depth)


def store_selection(
    warehouse: Warehouse, catalog: DataFrame, selection: SegmentFilter
) -> DataFrame:
    """Overwrite the `selected_segments` table with the segments matching `selection`."""
    return warehouse.table("selected_segments").replace(
        filter_segments(catalog, selection)
    )
