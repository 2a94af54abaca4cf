from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crowdgauge import ColumnTypes, Relation, ReportingModel, SettingsError
from crowdgauge.operators.history import slice_history
from crowdgauge.operators.reporting import cast_for_reporting, join_relations
from crowdgauge.operators.rule_changes import (
    flag_rule_change,
    flag_unseen_rule,
    rule_change_history,
)
from crowdgauge.operators.trends import population_forecast
from crowdgauge.plans.history import append_snapshot, append_snapshots
from crowdgauge.plans.reporting import refresh_reporting
from crowdgauge.windows import to_epoch
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    spark_settings,
    table,
)

RUNS_SCHEMA = (
    "event_date date, time bigint, ps_name string, segment_id bigint, segment_name string, "
    "segment_query string"
)


def make_run_row(day, segment_id, rule, segment_name="s", hour=7):
    run_time = datetime(2025, 3, day, hour)
    return run_time.date(), to_epoch(run_time), "P", segment_id, segment_name, rule


def collect_flags(df):
    rows = df.select(F.dayofmonth("event_date"), "segment_id", "query_change").collect()
    assert len(rows) == len({row[:2] for row in rows})
    return {(day, segment_id): flag for day, segment_id, flag in rows}


def test_rule_change_detectors_have_distinct_semantics():
    cases = {
        (1, 1, "x", "a"): (0, 0, 0),
        (2, 1, "x", "a"): (0, 0, 0),
        (3, 1, "y", "a"): (1, 1, 1),  # rule edited
        (2, 2, "x", "b"): (1, 0, 0),  # new segment with a copied rule
        (3, 2, "x", "b"): (0, 0, 0),
        (1, 3, "z", "c"): (0, 0, 0),
        (3, 3, "z", "c"): (1, 1, 0),  # segment reappears after a gap
        (1, 4, "u", "d"): (0, 0, 0),
        (2, 4, "v", "d2"): (1, 1, 0),  # segment renamed and rule edited
        (3, 4, "u", "d2"): (1, 1, 1),  # rule reverted
    }
    history_df = table(RUNS_SCHEMA, *(make_run_row(*case) for case in cases))
    for index, detector in enumerate(
        [flag_rule_change, flag_unseen_rule, rule_change_history]
    ):
        assert collect_flags(detector(history_df)) == {
            case[:2]: expected[index] for case, expected in cases.items()
        }


def test_rerun_overwrites_partition_and_compares_with_previous_date(warehouse):
    def write_snapshot(as_of, *segments):
        snapshot_df = table("segment_id bigint, segment_query string", *segments)
        return collect_flags(append_snapshot(warehouse.history, snapshot_df, as_of))

    assert write_snapshot("2025-03-01T07:00", (1, "x")) == {(1, 1): 0}
    assert write_snapshot("2025-03-01T08:00", (1, "y")) == {(1, 1): 0}
    assert write_snapshot("2025-03-04T07:00", (1, "y"), (2, "y")) == {
        (4, 1): 0,
        (4, 2): 1,
    }
    assert write_snapshot("2025-03-04T09:00", (2, "y")) == {(4, 2): 1}
    assert collect_flags(warehouse.history.read()) == {(1, 1): 0, (4, 2): 1}


def test_append_snapshots_is_idempotent_across_batches(warehouse):
    first_df = table(
        RUNS_SCHEMA,
        make_run_row(1, 1, "x"),
        make_run_row(2, 1, "y"),
        make_run_row(2, 2, "y"),
    )
    second_df = table(
        RUNS_SCHEMA,
        make_run_row(2, 1, "x", hour=9),
        make_run_row(5, 1, "x"),
        make_run_row(5, 2, "y"),
    )
    expected = {(1, 1): 0, (2, 1): 0, (5, 1): 0, (5, 2): 1}
    append_snapshots(warehouse.history, first_df)
    for batch_df in (
        second_df,
        first_df,
        first_df.union(second_df),
        table(RUNS_SCHEMA),
    ):
        assert collect_flags(append_snapshots(warehouse.history, batch_df)) == expected


def test_slice_history_prunes_date_partitions(warehouse):
    warehouse.history.replace_dates(
        table(RUNS_SCHEMA, *(make_run_row(day, 1, "x") for day in (1, 2, 3)))
    )
    history_df = warehouse.history.read()
    assert slice_history(history_df).count() == 3
    sliced_df = slice_history(history_df, start=date(2025, 3, 2), end=date(2025, 3, 3))
    assert collect_sorted_rows(sliced_df, "event_date") == [(date(2025, 3, 2),)]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(sliced_df)


def test_forecast_uses_only_latest_rule_and_clamps_at_zero():
    rows = [(*make_run_row(day, 1, "old"), 1000) for day in range(1, 10)]
    rows += [
        (*make_run_row(day, 1, "new"), 100 - 3 * day)
        for day in (10, 11, 12, 14, 15, 16, 20)
    ]
    rows += [(*make_run_row(day, 2, "short"), 5) for day in range(1, 7)]
    assert_rows_equal(
        population_forecast(table(f"{RUNS_SCHEMA}, segment_population bigint", *rows)),
        [
            ("P", 1, 7, 7, date(2025, 3, 27), 19.0),
            ("P", 1, 28, 7, date(2025, 4, 17), 0.0),
        ],
    )


def test_cast_for_reporting_converts_column_types(spark):
    source_df = table(
        "day string, zoned string, seconds bigint, tags array<string>, id bigint, size string",
        (
            "2025-03-01",
            "2025-03-01T02:00:00+02:00",
            to_epoch("2025-03-01"),
            ["a"],
            2**40,
            "n/a",
        ),
    )
    types = ColumnTypes(
        ["day", "zoned", "seconds", "absent"], text=["id"], float=["id", "size"]
    )
    midnight = datetime(2025, 3, 1)
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        typed_df = cast_for_reporting(source_df, types)
        assert_rows_equal(
            typed_df, [(midnight, midnight, midnight, '["a"]', str(2**40), None)]
        )
        dates_df = table("day date", (midnight.date(),))
        assert_rows_equal(
            cast_for_reporting(dates_df, ColumnTypes(bigint=["day"])),
            [(to_epoch(midnight),)],
        )


@pytest.fixture
def related():
    return {
        "facts": table("segment bigint", (1,), (2,), (None,)),
        "segments": table("id bigint, name string", (1, "one"), (None, "nobody")),
    }


def test_published_relations_are_joined(warehouse, related):
    relation = Relation("facts", "segment", "segments", "id")
    model = ReportingModel(list(related), relations=[relation])
    refresh_reporting(warehouse, related, model)
    assert warehouse.table("report_segments").read().count() == 2
    joined_df = warehouse.table("report_joined").read()
    assert_rows_equal(joined_df, [(1, 1, "one"), (2, None, None), (None, None, None)])
    assert join_relations(related, "facts", []) is related["facts"]


@pytest.mark.parametrize(
    ("relation", "message"),
    [
        (Relation("facts", "segment", "folders", "id"), "no table named folders"),
        (Relation("facts", "folder", "segments", "id"), "no column folder"),
        (Relation("facts", "segment", "segments", "key"), "no column key"),
        (Relation("segments", "id", "facts", "segment"), "no earlier relation"),
        (Relation("facts", "segment", "facts", "segment"), "twice"),
    ],
)
def test_invalid_relations_are_rejected(related, relation, message):
    with pytest.raises(SettingsError, match=message):
        join_relations(related, "facts", [relation])


def test_append_snapshot_reads_only_previous_partition(warehouse, monkeypatch):
    history, input_files = warehouse.history, []
    history.replace_dates(
        table(
            RUNS_SCHEMA, *(make_run_row(day, 1, f"rule {day}") for day in (1, 2, 3, 9))
        )
    )
    monkeypatch.setattr(
        history, "replace_date", lambda _, df: input_files.extend(df.inputFiles())
    )
    snapshot_df = table(RUNS_SCHEMA, make_run_row(5, 1, "rule 3")).drop(
        "event_date", "time"
    )
    append_snapshot(history, snapshot_df, "2025-03-05T07:00")
    assert input_files and all("event_date=2025-03-03" in path for path in input_files)
