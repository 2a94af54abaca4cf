"""Daily job that builds the catalog, tracked segments, membership, KPIs and a dated snapshot."""

from __future__ import annotations

import logging
from collections import ChainMap

from pyspark.sql import DataFrame

from crowdgauge.columns import CATALOG_COLUMNS, SEGMENT, SEGMENT_ATTRIBUTES
from crowdgauge.config import RunSettings
from crowdgauge.errors import SettingsError, blame, require_columns
from crowdgauge.functions.text import validate_regex
from crowdgauge.operators.kpis import validate_metrics, segment_metrics, join_kpi_tables
from crowdgauge.operators.selection import segment_dimension
from crowdgauge.plans.catalog import scan_catalog, store_catalog, store_selection
from crowdgauge.plans.history import append_snapshot
from crowdgauge.plans.membership import (
    store_imported_membership,
    store_membership,
    with_service_sql,
)
from crowdgauge.plans.metrics import split_metric_tables
from crowdgauge.plans.reporting import refresh_reporting, report_name, reporting_tables
from crowdgauge.sources.files import ScratchDir
from crowdgauge.sources.inputs import Sources, empty_frame, resolve_table
from crowdgauge.sources.responses import read_exported_responses
from crowdgauge.sources.schemas import CATALOG_EXPORT_SCHEMAS
from crowdgauge.sources.tables import Warehouse
from crowdgauge.windows import DateTimeLike, to_utc

log = logging.getLogger(__name__)


def _output_columns(settings: RunSettings) -> dict[str, list[str]]:
    kpi_cols = [name for metric in settings.metrics for name in metric.kpi_columns]
    metadata_cols = ["event_date", "time", "query_change", "date_unixtime"]
    table_metrics = settings.metrics if settings.metric_tables else ()
    return {
        **{metric.name: [*SEGMENT, *metric.kpi_columns] for metric in table_metrics},
        "catalog": list(CATALOG_COLUMNS),
        "membership": [*settings.identity_keys, *SEGMENT_ATTRIBUTES],
        "history": [*metadata_cols, *SEGMENT_ATTRIBUTES, "segment_query", *kpi_cols],
    }


def service_responses(sources: Sources, settings: RunSettings) -> DataFrame:
    """Read the raw API responses from exported files or from the input table."""
    if settings.response_files is None:
        return resolve_table(sources, "api_responses")
    with blame("response_files"):
        return read_exported_responses(
            sources["profiles"].sparkSession, settings.response_files
        )


def _validate_inputs(sources: Sources, settings: RunSettings) -> None:
    fields = settings.rule_fields
    keys = settings.identity_keys
    attributes = [*fields.texts, *fields.lists, *fields.numbers]
    require_columns(
        resolve_table(sources, "profiles"), ["ps_id", *keys, *attributes], "profiles"
    )
    for name in fields.counts.values():
        require_columns(resolve_table(sources, name), keys[:1], name)
    if settings.catalog_from == "exports":
        for name in CATALOG_EXPORT_SCHEMAS:
            require_columns(resolve_table(sources, name), ["id"], name)
    if settings.catalog_from == "responses" or settings.members_from == "sql":
        require_columns(
            service_responses(sources, settings), ["kind", "body"], "api_responses"
        )


def validate_settings(
    sources: Sources, settings: RunSettings, as_of: DateTimeLike
) -> None:
    """Raise `SettingsError` if the settings or inputs would fail the run. Reads only schemas."""
    _validate_inputs(sources, settings)
    spark = sources["profiles"].sparkSession
    if settings.database and not spark.catalog.databaseExists(settings.database):
        raise SettingsError(f"there is no database named {settings.database}")
    for pattern in settings.selection.patterns.values():
        validate_regex(spark, pattern)
    window = settings.window.at(to_utc(as_of))
    validate_metrics(sources, settings.metrics, window, settings.identity_keys)
    if settings.metric_tables:
        Warehouse.require_unreserved(metric.name for metric in settings.metrics)
    if settings.reporting:
        empty_outputs = {
            table: empty_frame(spark, ", ".join(f"{name} string" for name in columns))
            for table, columns in _output_columns(settings).items()
        }
        reporting_tables(ChainMap(empty_outputs, sources), settings.reporting)


def _run_stages(
    sources: Sources,
    settings: RunSettings,
    as_of: DateTimeLike,
    outputs: Warehouse,
    staging: Warehouse,
) -> DataFrame:
    log.info("Building the catalog from %s", settings.catalog_from)
    if settings.catalog_from == "exports":
        catalog = store_catalog(outputs, sources, settings.folder_depth)
    else:
        catalog = scan_catalog(
            outputs, service_responses(sources, settings), settings.folder_depth
        )

    log.info(
        "Finding the members of the tracked segments by their %s", settings.members_from
    )
    selected = store_selection(staging, catalog, settings.selection)
    store_members = store_membership
    if settings.members_from == "sql":
        with_sql = with_service_sql(selected, service_responses(sources, settings))
        selected = staging.table("segment_sql").replace(with_sql)
        store_members = store_imported_membership
    keys = settings.identity_keys
    membership = store_members(outputs, selected, sources, settings.rule_fields, keys)

    log.info("Computing %d metrics", len(settings.metrics))
    window = settings.window.at(as_of)
    kpis = segment_metrics(
        membership, sources, settings.metrics, window, identity_keys=keys
    )
    wide_kpis = staging.table("segment_kpis").replace(
        join_kpi_tables(segment_dimension(selected), [kpis])
    )

    log.info("Storing the snapshot in %s", outputs.history.path)
    snapshot = append_snapshot(outputs.history, wide_kpis, as_of)

    tables = {"catalog": catalog, "membership": membership}
    if settings.metric_tables:
        tables |= split_metric_tables(outputs, wide_kpis, settings.metrics)
    published = [*tables, "history"]
    if settings.reporting:
        log.info("Refreshing the reporting tables")
        tables = ChainMap(tables, {"history": outputs.history.read()}, sources)
        published += map(
            report_name, refresh_reporting(outputs, tables, settings.reporting)
        )
    if settings.database:
        outputs.register(settings.database, published)
    return snapshot


def run_snapshot(
    sources: Sources, settings: RunSettings, as_of: DateTimeLike
) -> DataFrame:
    """Run the full job for `as_of` and return the history rows stored for that date.

    Each stage fully overwrites its table, which the next stage then reads. An interrupted run can
    simply be rerun, and the history is updated only once the KPIs are complete. Staging tables are
    removed on both success and failure unless `drop_intermediate` is disabled.
    """
    validate_settings(sources, settings, as_of)
    spark = sources["profiles"].sparkSession
    outputs = Warehouse(spark, settings.output, settings.prefix)
    with ScratchDir(spark) as scratch:
        staging_dir = scratch if settings.drop_intermediate else ScratchDir(spark)
        log.info("Working in %s", staging_dir.path)
        staging = Warehouse(spark, staging_dir.path, settings.prefix)
        return _run_stages(sources, settings, as_of, outputs, staging)
