import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
import yaml
from pyspark.sql import functions as F

from crowdgauge import (
    Metric,
    Relation,
    ReportingModel,
    RuleFields,
    RunSettings,
    SegmentFilter,
    SettingsError,
    TimeWindow,
    WindowSetting,
    load_settings,
    run_snapshot,
    segment_metrics,
)
from crowdgauge.cli import main
from crowdgauge.plans import daily
from crowdgauge.presets import DEFAULT_METRICS, kpi_spend
from crowdgauge.queries import kpis, members
from crowdgauge.queries.defaults import AS_OF, WINDOW
from crowdgauge.sources.files import exists
from crowdgauge.sources.schemas import API_RESPONSES_SCHEMA, STREAM_SCHEMAS
from crowdgauge.streaming.window_kpis import window_table
from crowdgauge.windows import DAY
from tests.support import (
    PROFILES_SCHEMA,
    assert_matches_sql,
    collect_sorted_rows,
    table,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "daily.yml"


@pytest.fixture
def settings(warehouse):
    return RunSettings(warehouse.location, metrics=[kpi_spend()])


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"selection": SegmentFilter(folders="(rfm")}, "regular expression"),
        ({"identity_keys": ["profile_id", "email"]}, "no column email"),
        ({"rule_fields": RuleFields(numbers=["height"])}, "no column height"),
        ({"database": "nowhere"}, "no database"),
        ({"metrics": [Metric("m", "missing")]}, "input missing"),
        ({"metrics": [Metric("m", "purchases", "sum", "price")]}, "price"),
        (
            {"window": WindowSetting("range", start="2025-02-01", end="2025-01-01")},
            "start before",
        ),
        ({"reporting": ReportingModel(tables=["sales"])}, "input sales"),
        (
            {"catalog_from": "responses", "response_files": "/no/such/folder"},
            "response_files",
        ),
        ({"metric_tables": True, "metrics": [Metric("history", "purchases")]}, "taken"),
        (
            {
                "reporting": ReportingModel(
                    relations=[Relation("history", "x", "catalog", "ps_id")]
                )
            },
            "no column x",
        ),
    ],
)
def test_invalid_settings_fail_before_writing_output(small, settings, fault, message):
    with pytest.raises(SettingsError, match=message):
        run_snapshot(small, replace(settings, **fault), AS_OF)
    assert not Path(settings.output).exists()


def test_interrupted_run_recovers_on_rerun(
    spark, small, settings, warehouse, monkeypatch, working_folders
):
    def raise_interrupted(*_):
        raise InterruptedError

    initial_dirs = working_folders()
    previous_rows = collect_sorted_rows(
        run_snapshot(small, settings, "2025-03-31T07:00")
    )
    assert working_folders() == initial_dirs

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "append_snapshot", raise_interrupted)
        run_snapshot(small, settings, AS_OF)
    assert warehouse.history.dates() == [date(2025, 3, 31)]

    snapshot_df = run_snapshot(small, replace(settings, drop_intermediate=False), AS_OF)
    (intermediate_dir,) = working_folders() - initial_dirs
    assert exists(spark, f"{intermediate_dir}/audience_selected_segments")
    assert collect_sorted_rows(snapshot_df, "query_change") == [(0,)] * len(
        previous_rows
    )
    assert (
        collect_sorted_rows(warehouse.history.read([date(2025, 3, 31)]))
        == previous_rows
    )
    members_df = warehouse.table("membership").read()
    assert members_df.count() == members_df.distinct().count() > 0


def test_run_from_response_files_writes_metric_and_report_tables(
    small, settings, warehouse, tmp_path
):
    rule = {"type": "And", "conditions": [{"field": "orders", "op": ">=", "value": 1}]}
    parent_id = str(small["profiles"].first().ps_id)
    # Synthetic catalog API responses.
    responses = {
        "v4_parents/1": [
            {"id": parent_id, "name": "test", "population": 9, "rootFolderId": "1"}
        ],
        f"v4_folders/{parent_id}": [{"id": "2", "name": "test"}],
        f"v4_segments/{parent_id}": [
            {
                "id": "3",
                "name": "Buyers",
                "segmentFolderId": "2",
                "population": 5,
                "rule": rule,
            }
        ],
    }
    for name, body in responses.items():
        path = tmp_path / "answers" / f"{name}.json"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(body))
    settings = replace(
        settings,
        catalog_from="responses",
        response_files=str(tmp_path / "answers"),
        metric_tables=True,
        reporting=ReportingModel(tables=["spend", "v4_folders"]),
    )
    snapshot_df = run_snapshot(small, settings, AS_OF)
    spend_df = warehouse.table("spend").read()
    assert (
        collect_sorted_rows(spend_df)
        == collect_sorted_rows(snapshot_df, *spend_df.columns)
        and spend_df.first().segment_id == 3
    )
    assert collect_sorted_rows(
        warehouse.table("report_spend").read()
    ) == collect_sorted_rows(spend_df)
    assert collect_sorted_rows(
        warehouse.table("report_v4_folders").read()
    ) == collect_sorted_rows(small["v4_folders"])


def test_run_from_raw_responses_uses_sql_membership_and_query_text(
    spark, small, small_dir
):
    snapshot_df = kpis.run_snapshot(spark, small_dir)
    sql_members_df = members.imported_sql_members(spark, small_dir)
    expected_df = segment_metrics(
        sql_members_df, small, DEFAULT_METRICS, WINDOW, segment=["segment_id"]
    )
    expected_df = snapshot_df.select("segment_id", "ps_name").join(
        expected_df, "segment_id", "left"
    )
    assert collect_sorted_rows(
        snapshot_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert not snapshot_df.filter(F.col("segment_query").startswith("WHERE")).isEmpty()


def test_sql_run_flags_predicate_changes_and_ignores_whitespace(settings, warehouse):
    segments = [
        {
            "id": segment_id,
            "name": "S",
            "segmentFolderId": "2",
            "population": 1,
            "rule": {"opaque": 1},
        }
        for segment_id in "345"
    ]
    responses = [
        ("v4_parents", "1", [{"id": "1", "name": "Test"}]),
        ("v4_folders", "1", [{"id": "2", "name": "RFM"}]),
        ("v4_segments", "1", segments),
    ]
    sources = {
        "profiles": table(
            PROFILES_SCHEMA,
            ("a", "x", 1, "gold"),
            ("a", "x", 1, "gold"),
            (None, None, 1),
        ),
        "purchases": table(
            STREAM_SCHEMAS["purchases"], (1, "a", None, WINDOW.end - DAY * 9, "5")
        ),
        "pageviews": table(STREAM_SCHEMAS["pageviews"]),
    }

    def run_with_conditions(as_of, conditions):
        for segment_id, condition in conditions.items():
            sql = (
                f'select a.* from "audience_1"."customers" a where a."tier" {condition}'
            )
            responses.append(("segment_query", segment_id, {"sql": sql}))
        rows = [
            (n, AS_OF, *request, 200, json.dumps(body))
            for n, (*request, body) in enumerate(responses)
        ]
        sql_settings = replace(settings, catalog_from="responses", members_from="sql")
        snapshot_df = run_snapshot(
            sources | {"api_responses": table(API_RESPONSES_SCHEMA, *rows)},
            sql_settings,
            as_of,
        )
        return collect_sorted_rows(
            snapshot_df, "segment_id", "spend_total", "query_change"
        )

    first_rows = run_with_conditions(
        "2025-03-31", {"3": "in ('gold')", "4": "in ('gold')"}
    )
    assert first_rows == [(3, 5.0, 0), (4, 5.0, 0), (5, None, 0)]
    second_rows = run_with_conditions(
        "2025-04-01", {"3": "in\n  ('gold')", "4": "not in ('gold')"}
    )
    assert second_rows == [(3, 5.0, 0), (4, None, 1), (5, None, 0)]
    invalid_rules_df = warehouse.table("invalid_rules").read()
    assert collect_sorted_rows(invalid_rules_df, "segment_id", "reason") == [
        (5, "no_sql")
    ]


def test_cli_runs_with_example_config(small, small_dir, warehouse, tmp_path, capsys):
    path = tmp_path / "daily.yml"
    overrides = {"data": small_dir, "output": warehouse.location, "database": "default"}
    path.write_text(
        yaml.safe_dump(yaml.safe_load(EXAMPLE_CONFIG_PATH.read_text()) | overrides)
    )
    settings_args = ["--settings", str(path)]
    backfill_args = [
        "backfill",
        *settings_args,
        "--first",
        "2025-03-30",
        "--last",
        "2025-04-01",
    ]

    assert main(["check", *settings_args, "--as-of", "2025-04-01T07:00"]) == 0
    assert main(backfill_args) == 2
    assert "run the daily job first" in capsys.readouterr().err

    assert main(["daily", *settings_args, "--as-of", "2025-04-01T07:00"]) == 0
    snapshot_df = warehouse.history.read()
    columns = snapshot_df.columns
    snapshot_rows = collect_sorted_rows(snapshot_df)
    assert (
        dict(warehouse.table("report_history").read().dtypes)["event_date"]
        == "timestamp"
    )
    assert (
        dict(small["default.audience_report_catalog"].dtypes)["segment_id"] == "string"
    )

    assert main(backfill_args) == 0
    assert small["default.audience_history"].count() == 3 * len(snapshot_rows)
    assert (
        collect_sorted_rows(warehouse.history.read([date(2025, 4, 1)]), *columns)
        == snapshot_rows
    )

    assert (
        main(
            [
                "update",
                *settings_args,
                "--date",
                "2025-04-01",
                "--metrics",
                "margin",
                "pageviews",
            ]
        )
        == 0
    )
    assert (
        not warehouse.dated("running_kpis")
        .read()
        .dropna(subset="margin_total")
        .isEmpty()
    )

    stream_args = [
        "stream",
        *settings_args,
        "--table",
        "weekly",
        "--days",
        "28",
        "--slide",
        "7",
    ]
    assert main(stream_args) == main([*stream_args, "--metrics", "sales"]) == 2
    assert main([*stream_args, "--metrics", "spend"]) == 0
    (tmp_path / "purchases.parquet").symlink_to(f"{small_dir}/purchases.parquet")
    (tmp_path / "memberships.parquet").symlink_to(warehouse.table("membership").current)
    weekly_df = window_table(warehouse, "weekly").read().drop("metric")
    assert_matches_sql(weekly_df, "stream_sliding_kpis", tmp_path)


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "rank_segments" in capsys.readouterr().out
    query_args = [
        "query",
        "rank_segments",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "ranks"),
    ]
    assert main(query_args) == 0
    assert spark.read.parquet(str(tmp_path / "ranks")).count() == 60
    assert main(query_args) == 2
    assert main(["query", "nothing", "--data", small_dir]) == 2


def test_load_settings_parses_all_window_kinds(tmp_path):
    path = Path(shutil.copy(EXAMPLE_CONFIG_PATH, tmp_path))
    assert load_settings(path).window.at(AS_OF) == WINDOW
    windows = {
        "{kind: none}": TimeWindow(),
        "{kind: range, start: 2024-01-01}": TimeWindow.between("2024-01-01"),
        "{lookback: -2w, anchor: 2024-01-15}": TimeWindow.between(
            "2024-01-01", "2024-01-15"
        ),
    }
    for window_yaml, expected in windows.items():
        path.write_text(f"output: out\nwindow: {window_yaml}")
        assert load_settings(path).window.at(AS_OF) == expected


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("prefix: a", "needs output"),
        ("- output", "mapping"),
        ("output: [", "cannot read"),
        ("{output: o, metricks: []}", "unknown setting metricks"),
        ("{output: o, metrics: [{name: m}]}", "needs source"),
        ("{output: o, metrics: [{name: 'a b', source: s}]}", "metric name"),
        ("{output: o, window: {kind: sometimes}}", "kind of window"),
        ("{output: o, window: {start: 2024-01-01}}", "range"),
        ("{output: o, selection: {generations: [4]}}", "generations"),
        ("{output: o, identity_keys: profile_id}", "list"),
        ("{output: o, drop_intermediate: 'no'}", "true or false"),
        ("{output: o, inputs: {x: {format: csv}}}", "table or a path"),
    ],
)
def test_invalid_settings_files_are_rejected(tmp_path, text, message):
    path = tmp_path / "settings.yml"
    path.write_text(text)
    with pytest.raises(SettingsError, match=message):
        load_settings(path)
