"""Incrementally update lookback KPIs from each day's newly loaded rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.operators.behavior import filter_time_range, scan_behavior
from crowdgauge.operators.ledger import (
    sum_entries,
    kpis_from_balances,
    build_ledger_entries,
    measure_columns,
)
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.tables import Warehouse
from crowdgauge.specs import Metric
from crowdgauge.windows import Schedule


def update_kpis(
    warehouse: Warehouse,
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    run_date: date,
    schedule: Schedule = Schedule(),
    loaded_col: str = "loaded_at",
) -> DataFrame:
    """Incrementally compute, write and return one run's KPIs, matching a full recomputation.

    State is kept in a ledger table partitioned by run date. Each partition holds every profile's
    balance as of that run, plus future-dated entries for the rows first seen in that run. A run
    sums the previous balance, the entries that have since taken effect and the newly loaded rows.
    It reads only earlier partitions and overwrites its own, so runs are idempotent and may be
    skipped.

    Metrics must be counts or sums. The ledger name includes a hash of the settings, so changing
    them starts a new ledger from all rows loaded so far.
    """
    ledger_config = list(metrics), measure_columns(metrics), schedule, loaded_col
    config_hash = sha256(repr(ledger_config).encode()).hexdigest()
    ledger = warehouse.dated(f"ledger_{config_hash[:12]}", "run_date")
    run_dates = ledger.dates()
    if run_dates and run_date < run_dates[-1] and run_date not in run_dates:
        raise SettingsError(
            f"{run_date} was skipped, and the ledger has moved on to {run_dates[-1]}"
        )
    prev_date = max((day for day in run_dates if day < run_date), default=None)

    since = prev_date and schedule.instant(prev_date)
    until = schedule.instant(run_date)
    new_rows_by_source = {
        metric.source: filter_time_range(
            scan_behavior(sources, metric.source, metric.key, loaded_col),
            loaded_col,
            since,
            until,
        )
        for metric in metrics
    }
    key = metrics[0].key
    effective_date = F.col("due")
    partition_date = F.col("run_date")
    entries = build_ledger_entries(new_rows_by_source, metrics, schedule, run_date)
    entries = entries.withColumn("run_date", F.lit(run_date))
    if prev_date:
        is_prev_balance = (partition_date == prev_date) & (effective_date == prev_date)
        carryover = (
            ledger.read_like(entries)
            .filter(
                (partition_date <= prev_date)
                & effective_date.between(prev_date, run_date)
            )
            .filter(is_prev_balance | (effective_date > prev_date))
        )
        as_of = F.lit(run_date)
        entries = entries.unionByName(
            carryover.withColumns({"run_date": as_of, "due": as_of})
        )

    totals = sum_entries(entries, ["run_date", key, "due"], metrics)
    nonzero_entries = totals.filter(
        " OR ".join(f"{name} != 0" for name in measure_columns(metrics))
    )
    # Sorting lets later runs skip data pages outside their effective date range.
    sorted_entries = nonzero_entries.sortWithinPartitions("due")
    balances = ledger.replace_date(run_date, sorted_entries).filter(
        effective_date == run_date
    )
    kpis = kpis_from_balances(membership, balances, metrics)
    return warehouse.dated("running_kpis").replace_date(run_date, kpis)
