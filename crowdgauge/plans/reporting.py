"""Publish output tables for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdgauge.config import ReportingModel
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.reporting import (
    cast_for_reporting,
    describe_columns,
    join_relations,
)
from crowdgauge.sources.inputs import Sources, resolve_table
from crowdgauge.sources.tables import Warehouse


def report_name(name: str) -> str:
    """Return the name of a table's reporting copy."""
    return f"report_{name.replace('.', '_')}"


def reporting_tables(tables: Sources, model: ReportingModel) -> dict[str, DataFrame]:
    """Cast the model's tables to reporting types, adding a `joined` table if it has relations."""
    typed_dfs = {
        name: cast_for_reporting(resolve_table(tables, name), model.types)
        for name in model.tables
    }
    if model.relations:
        typed_dfs["joined"] = join_relations(
            typed_dfs, model.relations[0].table, model.relations
        )
    return typed_dfs


def refresh_reporting(
    warehouse: Warehouse, tables: Sources, model: ReportingModel = ReportingModel()
) -> dict[str, DataFrame]:
    """Fully refresh each `report_<name>` table and return the stored tables keyed by `name`."""
    typed_dfs = reporting_tables(tables, model)
    published = warehouse.replace_all(
        {report_name(name): df for name, df in typed_dfs.items()}
    )
    return {name: published[report_name(name)] for name in typed_dfs}


def publish_with_schema(
    warehouse: Warehouse, tables: Sources, model: ReportingModel
) -> DataFrame:
    """Run `refresh_reporting`, then write and return column metadata for the model's tables."""
    published = refresh_reporting(warehouse, tables, model)
    metadata = (
        describe_columns(name, tables[name], published[name]) for name in model.tables
    )
    return warehouse.table("reporting_schema").replace(union_all(metadata))
