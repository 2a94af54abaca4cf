"""Test streaming jobs against their reference SQL across multiple micro-batches and restarts."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from crowdgauge import Inputs, Metric, RuleFields, SettingsError
from crowdgauge.presets import kpi_ad_clicks, kpi_pageviews, kpi_spend
from crowdgauge.sources.schemas import STREAM_SCHEMAS
from crowdgauge.streaming import sinks
from crowdgauge.streaming.email_counters import stream_email_counters
from crowdgauge.streaming.realtime_members import stream_realtime_members
from crowdgauge.streaming.rule_alerts import stream_rule_alerts
from crowdgauge.streaming.snapshots import stream_snapshots
from crowdgauge.streaming.window_kpis import Windowing, stream_segment_kpis
from crowdgauge.windows import DAY, WEEK
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_memberships_df,
    collect_sorted_rows,
    table,
)


class StreamInputDirs:
    """Input directories for file-based streaming sources, one per table."""

    def __init__(self, spark, folder):
        self._inputs = Inputs(spark, str(folder))
        self._folder = folder
        self._delivered = 0

    def deliver(self, name, arrow_table):
        self._delivered += 1
        path = Path(self._folder, f"{name}.parquet", f"{self._delivered}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, path)
        os.utime(path, (self._delivered, self._delivered))

    def stream(self, name, schema=None):
        return self._inputs.stream(name, schema, files_per_batch=1)


def make_pageview_table(day, ingestion_delay=timedelta()):
    event_time = datetime(2025, 3, day, 23, 59, 59, tzinfo=UTC)
    row = {
        "profile_id": "a",
        "time": int(event_time.timestamp()),
        "loaded_at": event_time + ingestion_delay,
    }
    return make_arrow_table(STREAM_SCHEMAS["pageviews"], [row])


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirs(spark, tmp_path / "inbox")


@pytest.fixture
def in_stages(inbox, small_dir, monkeypatch):
    """Run a job on the first third of its input, then on the rest, injecting one failure in between.

    The failure occurs after a micro-batch has written all its output, so that batch is replayed.
    """
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped")

        return original_foreach_batch(writer, process_and_fail)

    def split_into_thirds(name, column):
        arrow_table = pq.read_table(f"{small_dir}/{name}.parquet")
        chunk_ids = pc.divide(
            pc.multiply(pc.rank(arrow_table[column], tiebreaker="min"), 3),
            len(arrow_table) + 1,
        )
        return [arrow_table.filter(pc.equal(chunk_ids, index)) for index in range(3)]

    def run_in_stages(run_job, **sort_columns):
        chunks = {
            name: split_into_thirds(name, column)
            for name, column in sort_columns.items()
        }
        for name in chunks:
            inbox.deliver(name, chunks[name][0])
        run_job()
        for name in chunks:
            inbox.deliver(name, chunks[name][1])
            inbox.deliver(name, chunks[name][2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
            run_job()
        return run_job()

    return run_in_stages


def test_daily_windows(in_stages, inbox, warehouse, small, small_dir, spark):
    def run_job():
        views_df = inbox.stream("pageviews")
        metrics = [kpi_pageviews(), kpi_ad_clicks()]
        return stream_segment_kpis(
            warehouse, views_df, small["memberships"], metrics
        ).read()

    assert_matches_sql(
        in_stages(run_job, pageviews="loaded_at"), "stream_segment_kpis", small_dir
    )
    delay_expr = "unix_micros(loaded_at) - time * 1000000"
    expected_df = small["pageviews"].filter(
        f"time IS NULL OR {delay_expr} NOT BETWEEN 0 AND 259200000000"
    )
    quarantined_df = spark.read.parquet(warehouse.path("window_kpis_set_aside")).drop(
        "batch"
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(expected_df) != []


def test_sliding_windows(in_stages, inbox, warehouse, small, small_dir):
    def run_job():
        purchases_df = inbox.stream("purchases")
        windowing = Windowing(4 * WEEK, WEEK)
        members_df = small["memberships"]
        return stream_segment_kpis(
            warehouse, purchases_df, members_df, [kpi_spend()], windowing
        ).read()

    result_df = in_stages(run_job, purchases="loaded_at").drop("metric")
    assert_matches_sql(result_df, "stream_sliding_kpis", small_dir)


def test_snapshots(in_stages, inbox, warehouse, small, small_dir):
    def run_job():
        schema = small["kpi_history"].schema.toDDL()
        return stream_snapshots(warehouse, inbox.stream("kpi_history", schema))

    assert_matches_sql(
        in_stages(run_job, kpi_history="time"), "stream_snapshots", small_dir
    )


def test_email_counters_deduplicate_redelivered_events(
    in_stages, inbox, warehouse, small_dir
):
    def run_job():
        return stream_email_counters(warehouse, inbox.stream("email_activity")).read()

    in_stages(run_job, email_activity="loaded_at")
    inbox.deliver(
        "email_activity", pq.read_table(f"{small_dir}/email_activity.parquet")[:300]
    )
    assert_matches_sql(run_job(), "stream_profile_metrics", small_dir)


def test_realtime_members(in_stages, inbox, warehouse, small, small_dir):
    def run_job():
        streams = {name: inbox.stream(name) for name in ("pageviews", "purchases")}
        return stream_realtime_members(
            warehouse, small["v4_segments"], small["profiles"], streams
        )

    result_df = in_stages(run_job, pageviews="loaded_at", purchases="order_id")
    assert_matches_sql(result_df, "stream_realtime_members", small_dir)


def test_second_pageview_moves_profile_between_realtime_segments(inbox, warehouse):
    def make_segment_row(segment_id, op):
        rule = {"type": "And", "conditions": [{"field": "views", "op": op, "value": 2}]}
        return segment_id, 1, True, json.dumps(rule)

    segments_df = table(
        "id bigint, ps_id bigint, realtime boolean, rule string",
        make_segment_row(1, "<"),
        make_segment_row(2, ">="),
    )
    profiles_df = table("profile_id string, ps_id bigint", ("a", 1), ("idle", 1))
    fields = RuleFields(counts={"views": "pageviews"})
    for expected_segment_id in (1, 2, 2):
        inbox.deliver("pageviews", make_pageview_table(1))
        streams = {"pageviews": inbox.stream("pageviews")}
        members_df = stream_realtime_members(
            warehouse, segments_df, profiles_df, streams, fields
        )
        assert_rows_equal(members_df, [(expected_segment_id, "a", 1), (1, "idle", 1)])
    changes_df = warehouse.spark.read.parquet(
        f"{warehouse.path('realtime_members')}/changes"
    )
    transitions_df = changes_df.filter("batch >= 0").select(
        "batch", "segment_id", "is_member"
    )
    assert_rows_equal(transitions_df, [(1, 1, False), (1, 2, True)])


def test_rule_alerts(in_stages, inbox, warehouse, small_dir):
    def run_job():
        return (
            stream_rule_alerts(warehouse, inbox.stream("api_responses"))
            .read()
            .drop("batch")
        )

    alerts_df = in_stages(run_job, api_responses="fetched_at")
    assert_matches_sql(alerts_df, "stream_rule_alerts", small_dir)
    assert not alerts_df.isEmpty()


def test_event_at_max_delay_is_counted_and_out_of_order_events_are_not_lost(
    inbox, warehouse
):
    def run_job():
        views_df = inbox.stream("pageviews")
        members_df = make_memberships_df({1: "a"})
        windowing = Windowing(disorder=2 * WEEK)
        return stream_segment_kpis(
            warehouse, views_df, members_df, [kpi_pageviews()], windowing
        )

    inbox.deliver("pageviews", make_pageview_table(13))
    run_job()
    inbox.deliver("pageviews", make_pageview_table(10, timedelta(hours=72)))
    window_starts = [(datetime(2025, 3, 10),), (datetime(2025, 3, 13),)]
    assert collect_sorted_rows(run_job().read(), "window_start") == window_starts

    inbox.deliver("pageviews", make_pageview_table(1))
    assert set(collect_sorted_rows(run_job().read(), "window_start")) == {
        (datetime(2025, 3, 1),),
        *window_starts,
    }

    inbox.deliver("pageviews", make_pageview_table(31))
    inbox.deliver("pageviews", make_pageview_table(2))
    assert run_job().read().count() == 4
    quarantined_df = warehouse.spark.read.parquet(
        warehouse.path("window_kpis_set_aside")
    )
    assert collect_sorted_rows(quarantined_df, "time") == [
        (make_pageview_table(2)["time"][0].as_py(),)
    ]


def test_window_kpis_reflect_membership_changes_and_handle_extreme_amounts(
    inbox, warehouse, working_folders
):
    def process_purchase(members_df, profile_id, amount):
        row = {
            "profile_id": profile_id,
            "time": 0,
            "loaded_at": 0,
            "order_value": amount,
        }
        inbox.deliver("purchases", make_arrow_table(STREAM_SCHEMAS["purchases"], [row]))
        metrics = [kpi_spend(), Metric("largest", "purchases", "max", "order_value")]
        kpis = stream_segment_kpis(
            warehouse, inbox.stream("purchases"), members_df, metrics
        )
        return collect_sorted_rows(kpis.read(), "metric", "uniques", "total")

    process_purchase(make_memberships_df({1: "a"}), "b", "1e00002")
    updated_members_df = make_memberships_df({1: "ab"})
    assert process_purchase(updated_members_df, "a", "0.0049999999999996") == [
        ("largest", 2, 100.0),
        ("spend", 2, 100.0),
    ]
    folders_before = working_folders()
    assert process_purchase(updated_members_df, "a", "1e18") == [
        ("largest", 2, 1e18 + 100),
        ("spend", 2, 1e18 + 100),
    ]
    assert working_folders() == folders_before


@pytest.mark.parametrize("spans", [(DAY, WEEK, 0), (DAY, 0, 0), (DAY, DAY, -1)])
def test_invalid_windows_are_rejected(spans):
    with pytest.raises(SettingsError):
        Windowing(*spans)
