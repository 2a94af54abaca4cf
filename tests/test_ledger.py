"""Compare backfilled and incremental KPIs with a full recomputation of each run."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from crowdgauge import Metric, Schedule, SettingsError, segment_metrics
from crowdgauge.operators.behavior import filter_time_range
from crowdgauge.operators.ledger import backfill_kpis
from crowdgauge.plans.history import backfill_history
from crowdgauge.plans.incremental import update_kpis
from crowdgauge.presets import kpi_ad_clicks, kpi_spend
from crowdgauge.sources.files import materialize
from crowdgauge.windows import date_range, to_epoch
from tests.support import make_memberships_df, collect_sorted_rows, table

LONGEST_VIEW = Metric("longest_view", "pageviews", "max", "seconds_on_page")


def test_backfill_across_short_month_with_mixed_aggregates_and_identity_keys(small):
    schedule = Schedule("-1M", hour=13)
    members_df = small["memberships"]
    metrics = [kpi_ad_clicks(), LONGEST_VIEW, replace(kpi_spend(), key="alt_id")]
    start_date = date(2025, 3, 29)
    end_date = date(2025, 4, 2)
    backfilled_df = materialize(
        backfill_kpis(members_df, small, metrics, start_date, end_date, schedule)
    )
    for run_date in date_range(start_date, end_date):
        expected_df = segment_metrics(
            members_df, small, metrics, schedule.window(run_date)
        )
        actual_df = backfilled_df.filter(F.col("event_date") == run_date)
        assert collect_sorted_rows(
            actual_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)


def test_backfill_overwrites_partitions_unless_only_missing_is_set(small, warehouse):
    def backfill(start_day, end_day, **options):
        date_bounds = date(2025, 3, start_day), date(2025, 3, end_day)
        members_df = small["memberships"]
        return backfill_history(
            warehouse.history, members_df, small, [kpi_spend()], *date_bounds, **options
        )

    original_files = backfill(2, 2).inputFiles()
    resumed_rows = collect_sorted_rows(backfill(1, 3, only_missing=True))
    assert warehouse.history.read([date(2025, 3, 2)]).inputFiles() == original_files
    assert collect_sorted_rows(backfill(1, 3)) == resumed_rows
    assert warehouse.history.read([date(2025, 3, 2)]).inputFiles() != original_files


def test_incremental_runs_need_only_new_rows_and_support_gaps_and_reruns(
    small, warehouse
):
    schedule = Schedule("-2w")
    members_df = small["memberships"]
    metrics = [kpi_spend(), kpi_ad_clicks()]

    def filter_by_load_time(start_date, end_date):
        time_bounds = start_date and schedule.instant(start_date), schedule.instant(
            end_date
        )
        return {
            m.source: filter_time_range(small[m.source], "loaded_at", *time_bounds)
            for m in metrics
        }

    run_dates = [None, *(date(2025, 3, day) for day in (1, 2, 12, 30))]
    intervals = list(zip(run_dates, run_dates[1:]))
    for previous_date, run_date in [
        *intervals[:3],
        intervals[1],
        intervals[2],
        intervals[3],
    ]:
        actual_df = update_kpis(
            warehouse,
            members_df,
            filter_by_load_time(previous_date, run_date),
            metrics,
            run_date,
            schedule,
        )
        expected_df = segment_metrics(
            members_df,
            filter_by_load_time(None, run_date),
            metrics,
            schedule.window(run_date),
        )
        active_df = expected_df.dropna(
            how="all", subset=["spend_uniques", "ad_clicks_uniques"]
        )
        assert (
            collect_sorted_rows(actual_df, *expected_df.columns)
            == collect_sorted_rows(active_df)
            != []
        )
    assert warehouse.dated("running_kpis").dates() == run_dates[1:]

    with pytest.raises(SettingsError, match="skipped"):
        update_kpis(warehouse, members_df, small, metrics, date(2025, 3, 5), schedule)


def test_changed_settings_create_new_ledger(small, warehouse):
    members_df = small["memberships"]
    run_date = date(2025, 3, 2)
    schedule = Schedule("-6M")
    update_kpis(
        warehouse, members_df, small, [kpi_spend()], date(2025, 3, 1), Schedule("-2w")
    )
    actual_df = update_kpis(
        warehouse, members_df, small, [kpi_spend()], run_date, schedule
    )
    loaded_df = filter_time_range(
        small["purchases"], "loaded_at", None, schedule.instant(run_date)
    )
    expected_df = segment_metrics(
        members_df, {"purchases": loaded_df}, [kpi_spend()], schedule.window(run_date)
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df.dropna(subset="spend_uniques")
    )


def test_incremental_update_supports_only_counts_and_sums(small, warehouse):
    with pytest.raises(SettingsError, match="no count or sum"):
        update_kpis(
            warehouse, small["memberships"], small, [LONGEST_VIEW], date(2025, 3, 1)
        )


def test_large_amount_is_summed_and_expires_without_precision_loss(warehouse):
    orders = [
        ("2025-03-01", "3e40"),
        ("2025-03-02", "1e00002"),
        ("2025-03-02", "0.005"),
    ]
    purchases_df = table(
        "profile_id string, time bigint, loaded_at bigint, order_value string",
        *(("a", to_epoch(order_date), 0, amount) for order_date, amount in orders),
    )
    members_df = make_memberships_df({1: "a"})
    sources = {"purchases": purchases_df}
    for day, expected_total in ((3, 3e40), (4, 100.01)):
        run_date = date(2025, 3, day)
        kpis_df = update_kpis(
            warehouse, members_df, sources, [kpi_spend()], run_date, Schedule("-2d")
        )
        assert collect_sorted_rows(kpis_df, "spend_total") == [(expected_total,)]
