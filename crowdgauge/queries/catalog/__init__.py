"""Queries on the catalog of parents, folders and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import catalog, catalog_reports, folders, selection
from crowdgauge.operators.rule_changes import rule_texts
from crowdgauge.plans import catalog as catalog_jobs
from crowdgauge.presets import DEFAULT_SELECTION
from crowdgauge.queries.defaults import create_temp_warehouse
from crowdgauge.sources import responses
from crowdgauge.sources.inputs import Inputs


def tracked_segments(inputs: Inputs) -> DataFrame:
    """Return the segments in the current exports that match the default selection."""
    return selection.filter_segments(catalog.build_catalog(inputs), DEFAULT_SELECTION)


def read_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid catalog API responses into one typed record per element; quarantine the rest."""
    api_responses = Inputs(spark, data_dir)["api_responses"]
    catalog_jobs.quarantine_responses(create_temp_warehouse(spark), api_responses)
    return responses.read_catalog_json(api_responses)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table from the latest valid response to each API request."""
    api_responses = Inputs(spark, data_dir)["api_responses"]
    return catalog_jobs.scan_catalog(create_temp_warehouse(spark), api_responses)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table from the exports of both API versions."""
    return catalog_jobs.store_catalog(
        create_temp_warehouse(spark), Inputs(spark, data_dir)
    )


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the segments to track, each with its resolved parent ID and rule."""
    catalog_df = catalog.build_catalog(Inputs(spark, data_dir))
    return catalog_jobs.store_selection(
        create_temp_warehouse(spark), catalog_df, DEFAULT_SELECTION
    )


def segments_in_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parent ID, segment ID and rule for tracked segments in the "RFM Segments" folder."""
    return selection.segments_in_folder(
        tracked_segments(Inputs(spark, data_dir)), "RFM Segments"
    )


def rule_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized rule text from each of the service's SQL responses."""
    return rule_texts(Inputs(spark, data_dir)["api_responses"]).drop("fetched_at")


def folder_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entities up to ten levels below each v5 parent's root folder, with their depth."""
    inputs = Inputs(spark, data_dir)
    parents = catalog.flatten_parents(inputs["v4_parents"])
    roots = catalog.parents_in_v5(parents, inputs["v5_parents"])
    roots = roots.selectExpr("ps_id", "root_folder AS root")
    return (
        folders.folder_descendants(inputs["v5_entities"].drop("attributes"), roots)
        .join(roots, "root")
        .selectExpr("ps_id", "root AS root_folder", "id AS entity_id", "type", "depth")
    )


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively roll up the folders, segments and reported population under each v5 folder."""
    return folders.folder_rollup(Inputs(spark, data_dir)["v5_entities"])


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalog counts and populations by API version, parent and folder."""
    return catalog_reports.account_summary(
        catalog.build_catalog(Inputs(spark, data_dir))
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect segment additions, removals, renames, moves and rule changes between catalog scans."""
    return catalog_reports.catalog_changes(Inputs(spark, data_dir)["api_responses"])


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty parents and folders, orphaned segments, invalid rules and v4/v5 mismatches."""
    return catalog_reports.catalog_audit(Inputs(spark, data_dir))
