"""Test the built-in queries on small synthetic datasets against hand-computed expected rows."""

import json
from datetime import date, datetime

import pytest

from crowdgauge.plans.history import downsample_history
from crowdgauge.queries import available_queries
from crowdgauge.windows import to_epoch as at
from tests.awkward import SCHEMAS, write_tables
from tests.support import assert_rows_equal, table

QUERIES = available_queries()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given tables; all others are empty."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


def march_date(day):
    return date(2025, 3, day)


def make_rule_json(op, score):
    condition = {"field": "score", "op": op, "value": score}
    return json.dumps({"type": "And", "conditions": [condition]})


def members(segment, profile_ids, parent_name="P", folder="F", name="S"):
    return [
        (profile_id, None, parent_name, 9, 0, folder, segment, name, 9)
        for profile_id in profile_ids
    ]


def make_profile_row(profile_id, score=None, parent_id=1, record=None):
    return {
        "profile_id": profile_id,
        "alt_id": record,
        "ps_id": parent_id,
        "score": score,
    }


def view(profile_id, event_time, url=None, loaded="2025-01-01"):
    return (
        profile_id,
        event_time and at(event_time),
        url,
        1,
        datetime.fromisoformat(loaded),
    )


def make_purchase_row(
    profile_id, event_time, amount="1", order_id=0, loaded="2025-01-01"
):
    return (
        order_id,
        profile_id,
        None,
        event_time and at(event_time),
        amount,
        1,
        datetime.fromisoformat(loaded),
    )


def make_email_row(profile_id, event_time, event_type, campaign="c"):
    return profile_id, at(event_time), event_type, campaign, datetime(2025, 1, 1)


def run(day, segment=1, population=10, query="q", hour=7, name="S", **kpis):
    return {
        "event_date": march_date(day),
        "time": at(march_date(day)) + hour * 3600,
        "ps_name": "P",
        "segment_id": segment,
        "segment_name": name,
        "segment_population": population,
        "segment_query": query,
        **kpis,
    }


CATALOG = {
    "v4_parents": [(1, "Test", 100, 50)],
    "v5_parents": [(1,)],
    "v4_folders": [(7, 1, "RFM Segments"), (8, 1, "rfm segments"), (9, 1, "unused")],
    "v4_segments": [
        (20, 1, "S", 7, 60, None, "long rule"),
        (21, 1, "T", 8, 70, None, "long rule"),
    ],
    "v5_entities": [(7, "folder", 50, {"name": "RFM Segments"})],
}
AB_MEMBERSHIPS = members(1, ["a", "a", "b", None])


def test_segments_in_folder_matches_exact_name_in_both_generations(ask):
    assert_rows_equal(ask("segments_in_folder", **CATALOG), [(1, 20, "long rule")] * 2)


def test_account_summary_counts_distinct_parents_and_excludes_empty_folders(ask):
    expected = [
        ("generation", 0, None, None, 1, 2, 2, 100, 130),
        ("parent", 0, 1, None, 1, 2, 2, 100, 130),
        ("folder", 0, 1, 7, 1, 1, 1, 100, 60),
        ("folder", 0, 1, 8, 1, 1, 1, 100, 70),
        ("generation", 1, None, None, 1, 1, 1, 100, 60),
        ("parent", 1, 50, None, 1, 1, 1, 100, 60),
        ("folder", 1, 50, 7, 1, 1, 1, 100, 60),
    ]
    assert_rows_equal(ask("account_summary", **CATALOG), expected)


def test_catalog_changes_compares_first_and_last_successful_scans(ask):
    scans = [
        (
            200,
            [
                {"id": "1", "name": "old", "segmentFolderId": "7"},
                {"id": "2", "name": "gone"},
            ],
        ),
        (200, [{"id": "9", "name": "only in between"}]),
        (
            200,
            [
                {"id": "1", "name": "new", "population": 4},
                {"id": "1"},
                {"id": "3", "name": "n"},
            ],
        ),
        (500, []),
    ]
    responses = [
        (i, datetime(2025, 3, i + 1), "v4_segments", "5", status, json.dumps(body))
        for i, (status, body) in enumerate(scans)
    ]
    expected = [("5", 1, "name", "old", "new"), ("5", 1, "folder", "7", None)]
    expected += [("5", 2, "removed", "gone", None), ("5", 3, "added", None, "n")]
    assert_rows_equal(ask("catalog_changes", api_responses=responses), expected)


def test_catalog_audit_reports_each_issue_once(ask):
    valid_rule = make_rule_json(">=", 1)
    result = ask(
        "catalog_audit",
        v4_parents=[(1, "used"), (2, "bare")],
        v4_folders=[(7, 1, "used"), (8, 1, "bare")],
        v4_segments=[
            (20, 1, "S", 7, 5, False, valid_rule),
            (21, 1, "T", 99, 5, False, None),
        ],
        v5_entities=[
            (20, "segment-batch", 7, {"name": "s", "population": 5, "rule": valid_rule})
        ]
        * 2,
    )
    expected = [
        ("empty_parent", 2, "bare"),
        ("empty_folder", 8, "bare"),
        ("name_differs", 20, "S"),
    ]
    assert_rows_equal(
        result, [*expected, ("no_folder", 21, "T"), ("invalid_rule", 21, "T")]
    )


def test_behavior_rule_members_at_boundary_values(ask):
    purchases = [make_purchase_row("often", "2024-01-01")] * 14 + [
        make_purchase_row("less", "2024-01-01")
    ] * 13
    purchases += [
        make_purchase_row("lapsed", "2024-12-31 23:59:59", amount)
        for amount in ("199.9", "0.1")
    ]
    result = ask(
        "behavior_rule_members",
        profiles=[
            make_profile_row(profile_id)
            for profile_id in ("often", "less", "lapsed", "warm", "idle", None)
        ],
        purchases=[
            *purchases,
            make_purchase_row("warm", "2025-04-01 07:00"),
            make_purchase_row("idle", None),
        ],
        pageviews=[view("warm", "2025-01-01")],
        email_activity=[make_email_row("warm", "2025-01-01", "open")],
    )
    expected = [("frequent_buyers", 1, "often"), ("lapsed_big_spenders", 1, "lapsed")]
    assert_rows_equal(
        result, [*expected, ("warm_prospects", 1, "warm"), ("no_events", 1, "idle")]
    )


def test_population_check_counts_distinct_records(ask):
    profiles = [
        make_profile_row("a", 9),
        make_profile_row("a", 9),
        make_profile_row("a", 9, record="2"),
        make_profile_row(None, 9),
    ]
    rules = [(4, make_rule_json(">=", 9)), (None, make_rule_json("<", 9)), (2, "{")]
    segments = [
        (i, 1, "S", 7, reported, False, rule_json)
        for i, (reported, rule_json) in enumerate(rules)
    ]
    result = ask(
        "population_check",
        profiles=[*profiles, make_profile_row("x", 9, 2)],
        v4_segments=segments,
    )
    expected = [
        (0, 1, 4, 3, -1, -0.25),
        (1, 1, 0, 0, 0, None),
        (2, 1, 2, None, None, None),
    ]
    assert_rows_equal(result, expected)


def test_rule_change_impact_compares_against_latest_different_rule(ask):
    current_rule = make_rule_json(">=", 50)
    previous_rule = make_rule_json("<", 70)
    history = [
        run(1, query=make_rule_json("<", 1)),
        run(2, query=previous_rule),
        run(3, query=current_rule),
    ]
    result = ask(
        "rule_change_impact",
        v4_segments=[
            (1, 1, "S", 7, 5, False, current_rule),
            (2, 1, "T", 7, 5, False, current_rule),
        ],
        kpi_history=[*history, run(3, segment=2, query=current_rule)],
        profiles=[
            make_profile_row(*args) for args in zip("aabcde", (10, 90, 60, 80, 95, 20))
        ],
    )
    assert_rows_equal(result, [(1, previous_rule, at("2025-03-02 07:00"), 2, 2, 1)])


def test_audience_coverage_deduplicates_segments_across_generations(ask):
    result = ask(
        "audience_coverage",
        profiles=[make_profile_row(profile_id) for profile_id in "aabcd"],
        memberships=members(20, "abz") + members(20, "ab", "P Root") + members(21, "a"),
        v4_segments=CATALOG["v4_segments"],
    )
    assert_rows_equal(result, [(1, 0, 2, 0.5), (1, 1, 1, 0.25), (1, 2, 1, 0.25)])


def test_scan_behavior_assigns_first_matching_status(ask):
    views = [
        view(None, None),
        view("a", None),
        view("z", "2222-02-02"),
        view("A", "2020-11-01"),
    ]
    views += [view("a", "2020-11-01"), view("a", "2024-01-01")]
    result = ask("scan_behavior", pageviews=views, profiles=[make_profile_row("a")] * 2)
    start, end = at("2020-11-01"), at("2222-02-02")
    expected = [("no_key", 1, 0, None, None), ("no_time", 1, 1, None, None)]
    expected += [
        ("out_of_range", 1, 1, end, end),
        ("unknown_profile", 1, 1, start, start),
    ]
    assert_rows_equal(
        result.drop("source"), [*expected, ("ok", 2, 1, start, at("2024-01-01"))]
    )


def test_kpis_fixed_range_end_is_exclusive(ask):
    purchases = [
        make_purchase_row("a", "2025-01-01", "10"),
        make_purchase_row("b", "2025-03-31", "n/a"),
    ]
    purchases += [
        make_purchase_row("b", "2025-04-01", "-0.01"),
        make_purchase_row("a", None, "7"),
    ]
    expected = [("open", "P", 1, 2, 9.99, 5.0, 2, 3.0, 1.5)]
    expected += [("quarter", "P", 1, 2, 10.0, 10.0, 2, 2.0, 1.0)]
    assert_rows_equal(
        ask("kpis_fixed_range", memberships=AB_MEMBERSHIPS, purchases=purchases),
        expected,
    )


def test_one_month_lookback_from_march_31_clamps_to_end_of_february(ask):
    views = [view("a", "2025-02-28"), view("a", "2025-03-01"), view("b", "2023-07-31")]
    result = ask(
        "kpis_by_lookback",
        memberships=AB_MEMBERSHIPS,
        pageviews=[*views, view("b", "2025-03-31")],
    )
    expected = [("-30d", 1, 1.0, 1.0), ("-1M", 1, 2.0, 2.0), ("-20M", 2, 3.0, 1.5)]
    assert_rows_equal(result.drop("ps_name", "segment_id"), expected)


def test_kpi_rollup_counts_distinct_profiles_per_group(ask):
    result = ask(
        "kpi_rollup",
        memberships=AB_MEMBERSHIPS + members(2, "a", folder="G") + members(3, "c", "Q"),
        pageviews=[view("a", "2025-01-01")] * 2,
        purchases=[
            make_purchase_row("a", "2025-01-01", "1.005"),
            make_purchase_row("c", "2025-01-01", "n/a"),
        ],
    )
    expected = [
        ("folder", "P", "F", 2, 1, 2, 1, 1.01),
        ("folder", "P", "G", 1, 1, 2, 1, 1.01),
        ("folder", "Q", "F", 1, 0, 0, 1, None),
        ("parent", "P", None, 2, 1, 2, 1, 1.01),
        ("parent", "Q", None, 1, 0, 0, 1, None),
        ("account", None, None, 3, 1, 2, 2, 1.01),
    ]
    assert_rows_equal(result, expected)


def test_segment_lift_compares_members_with_non_members_in_same_parent(ask):
    result = ask(
        "segment_lift",
        memberships=members(20, "abz") + members(21, "ac"),
        v4_segments=CATALOG["v4_segments"],
        profiles=[make_profile_row(profile_id) for profile_id in "abcdef"],
        purchases=[
            make_purchase_row(profile_id, "2025-01-01") for profile_id in "aacz"
        ],
    )
    assert_rows_equal(result, [(20, 1, 2, 4, 1, 1, 2.0), (21, 1, 2, 4, 2, 0, None)])


def test_daily_web_activity_groups_by_event_date(ask):
    views = [view(profile_id, "2025-03-01 23:59:59") for profile_id in "aabz"]
    views += [view("a", "2025-04-01 06:59:59"), view("b", "2025-04-01 07:00")]
    expected = [
        ("P", 1, march_date(1), 2, 3.0, 1.5),
        ("P", 1, date(2025, 4, 1), 1, 1.0, 1.0),
    ]
    assert_rows_equal(
        ask("daily_web_activity", memberships=AB_MEMBERSHIPS, pageviews=views), expected
    )


def test_daily_email_activity_returns_nulls_for_missing_event_types(ask):
    events = zip("aabab", ("send", "send", "send", "open", "Open"))
    emails = [
        make_email_row(profile_id, "2025-03-01", event_type)
        for profile_id, event_type in events
    ]
    expected = [("P", 1, march_date(1), 2, 3.0, 1.5, 1, 1.0, 1.0, None, None, None)]
    assert_rows_equal(
        ask("daily_email_activity", memberships=AB_MEMBERSHIPS, email_activity=emails),
        expected,
    )


def test_rolling_active_members_uses_7_and_30_day_windows(ask):
    result = ask(
        "rolling_active_members",
        memberships=AB_MEMBERSHIPS,
        pageviews=[view("a", "2025-03-01"), view("b", "2023-07-31")],
        email_activity=[make_email_row("b", "2025-03-01", "send")],
    )
    expected = [
        (date(2023, 8, 1), 0, 1, 1),
        (march_date(1), 1, 1, 1),
        (march_date(7), 0, 1, 1),
    ]
    expected += [
        (march_date(8), 0, 0, 1),
        (march_date(30), 0, 0, 1),
        (march_date(31), 0, 0, 0),
    ]
    filtered = result.filter(result.day.isin([day for day, *_ in expected]))
    assert_rows_equal(filtered.drop("ps_name", "segment_id"), expected)


def test_pageview_loaded_at_next_run_time_counts_as_late_arriving(ask):
    loads = [
        ("a", "2025-03-02 06:59:59"),
        ("a", "2025-03-02 07:00"),
        ("b", "2025-03-09"),
    ]
    views = [
        view(profile_id, "2025-03-01", loaded=loaded_at)
        for profile_id, loaded_at in loads
    ]
    result = ask(
        "late_row_restatement",
        memberships=AB_MEMBERSHIPS,
        pageviews=[*views, view("a", "2025-01-01")],
    )
    assert_rows_equal(
        result, [("P", 1, march_date(1), 1, 1, 2, 3, datetime(2025, 3, 9))]
    )


def test_order_value_summary_uses_latest_loaded_record_per_order(ask):
    orders = [("99", 1), ("10.01", 1, "2025-02-01"), ("-4", 2), ("n/a", 3), ("50", 4)]
    purchases = [make_purchase_row("a", "2025-01-01", *order) for order in orders]
    purchases.append(make_purchase_row("a", "2020-01-01", "50", 4, "2025-02-01"))
    result = ask("order_value_summary", memberships=AB_MEMBERSHIPS, purchases=purchases)
    assert_rows_equal(result, [("P", 1, 3, 2, 1, 6.01, 3.01)])


def test_weekly_revenue_growth_handles_negative_and_zero_baselines(ask):
    purchases = [
        make_purchase_row("a", "2025-03-16 23:59:59", "-10"),
        make_purchase_row("b", "2025-03-17", "5"),
    ]
    result = ask(
        "weekly_revenue_growth", memberships=AB_MEMBERSHIPS, purchases=purchases
    )
    expected = [
        (march_date(3), 0, 0.0, 0.0, None),
        (march_date(10), 1, -10.0, -10.0, None),
    ]
    expected += [
        (march_date(17), 1, 5.0, -5.0, 1.5),
        (march_date(24), 0, 0.0, -5.0, -1.0),
    ]
    assert_rows_equal(
        result.filter("week_start >= '2025-03-01'").drop("ps_name", "segment_id"),
        expected,
    )


def test_campaign_kpis_extracts_first_utm_values_from_lowercased_url(ask):
    urls = [
        "/?UTM_Campaign=Spring&utm_medium=cpc#x",
        "/?utm_medium=CPC&utm_campaign=spring&",
    ]
    urls += ["/?utm_campaign=&utm_campaign=late", "/plain"]
    views = [view("a", "2025-01-01", url) for url in urls]
    expected = [
        ("P", 1, "spring", "cpc", 1, 2.0, 2.0),
        ("P", 1, None, None, 1, 1.0, 1.0),
    ]
    assert_rows_equal(
        ask("campaign_kpis", memberships=AB_MEMBERSHIPS, pageviews=views), expected
    )


def test_email_funnel_respects_event_order(ask):
    events_by_profile = {
        "a": "send open click",
        "b": "send click open",
        "c": "open send click",
        "d": "send",
    }
    emails = [
        make_email_row(profile_id, march_date(day), event_type)
        for profile_id, event_types in (events_by_profile | {"e": "open click"}).items()
        for day, event_type in enumerate(event_types.split(), start=1)
    ]
    result = ask("email_funnel", memberships=members(1, "abcde"), email_activity=emails)
    assert_rows_equal(result, [("P", 1, "c", 4, 2, 1, 0.5, 0.5)])


def test_ab_test_spend_is_zero_for_members_without_purchases(ask):
    memberships = members(1, "ab", name="T A") + members(2, "bc", name="T B")
    memberships += members(3, "c", name="T b")
    purchases = [
        make_purchase_row("a", "2025-01-01", "6"),
        make_purchase_row("c", "2025-01-01", "8"),
    ]
    result = ask("ab_test_spend", memberships=memberships, purchases=purchases)
    assert_rows_equal(result, [("P", 1, 2, 2, 2, 3.0, 4.0, 1.0, 5.0)])


RERUN_HISTORY = [
    run(2, spend_total=5.0),
    run(2, segment=2),
    run(2, hour=9),
    run(2, hour=9),
]


def test_latest_snapshot_returns_only_latest_run(ask):
    result = ask("latest_snapshot", kpi_history=RERUN_HISTORY)
    assert_rows_equal(
        result.select("segment_id", "time"), [(1, at("2025-03-02 09:00"))]
    )


def test_latest_kpis_keeps_dropped_segments_and_null_metrics(ask):
    result = ask("latest_kpis", kpi_history=RERUN_HISTORY).select(
        "segment_id", "spend_total", "is_current"
    )
    assert_rows_equal(result, [(1, None, True), (2, None, False)])


def test_history_gaps_distinguishes_missed_runs_from_runs_without_segment(ask):
    result = ask(
        "history_gaps", kpi_history=[run(1), run(5), run(6), run(3, segment=2)]
    )
    assert_rows_equal(result, [("P", 1, march_date(2), march_date(4), 3, 2)])


EDIT_HISTORY = [
    run(1, population=10, query="x", spend_total=9.0),
    run(4, population=11, query="x", spend_total=9.0),
    run(4, population=12, query="y", hour=9, spend_total=8.0),
    *[run(5, population=13, query="x")] * 2,
]


def test_reverting_rule_starts_new_version(ask):
    expected = [
        ("P", 1, 1, "x", None, march_date(1), march_date(4), 2, None, 10, False),
        ("P", 1, 2, "y", "x", march_date(4), march_date(4), 1, 11, 12, False),
        ("P", 1, 3, "x", "y", march_date(5), march_date(5), 1, 12, 13, True),
    ]
    assert_rows_equal(ask("rule_versions", kpi_history=EDIT_HISTORY), expected)


def test_harmful_rule_changes_flags_lower_spend_but_not_null_spend(ask):
    edited_at = at("2025-03-04 09:00")
    reverted_at = at("2025-03-05 07:00")
    expected = [
        ("P", 1, edited_at, march_date(4), "y", "x", 11, 12, 9.0, 8.0, reverted_at)
    ]
    assert_rows_equal(ask("harmful_rule_changes", kpi_history=EDIT_HISTORY), expected)


def test_population_growth_spans_gaps_and_has_null_rate_for_zero_baseline(ask):
    history = [run(8, population=0), run(9, population=10), run(18, population=15)]
    expected = [
        ("day", "P", 1, march_date(8), 0, None, None, None),
        ("day", "P", 1, march_date(9), 10, march_date(8), 10, None),
        ("day", "P", 1, march_date(18), 15, march_date(9), 5, 0.5),
        ("week", "P", 1, march_date(3), 10, None, None, None),
        ("week", "P", 1, march_date(17), 15, march_date(3), 5, 0.5),
    ]
    assert_rows_equal(ask("population_growth", kpi_history=history), expected)


def test_population_anomaly_requires_deviation_above_half_median_and_at_least_five(ask):
    populations_by_segment = {
        1: [90, *[20] * 6, 31],
        2: [*[20] * 7, 30],
        3: [*[4] * 7, 8],
    }
    history = [
        run(day, segment, population, "old" if day == 1 else "new")
        for segment, populations in populations_by_segment.items()
        for day, population in enumerate(populations, start=1)
    ]
    result = ask("population_anomalies", kpi_history=history)
    assert_rows_equal(result, [("P", 1, march_date(8), 31, 20, True)])


def test_weekly_kpi_trend_uses_latest_run_even_with_null_metrics(ask):
    history = [run(3, spend_uniques=2, spend_total=8.0, spend_average=4.0), run(9)]
    result = ask("kpi_trend", kpi_history=history).filter("metric = 'spend'")
    expected = [("day", march_date(3), 2, 8.0), ("day", march_date(9), None, None)]
    expected += [("week", march_date(3), None, None)]
    assert_rows_equal(
        result.select("grain", "period_start", "uniques", "total"), expected
    )


def test_active_share_is_not_capped(ask):
    history = [
        run(1, spend_uniques=1),
        run(2, population=4, spend_uniques=6, spend_total=9.0),
    ]
    result = ask("totals_vs_uniques", kpi_history=history)
    assert result.count() == 9
    assert_rows_equal(
        result.dropna(), [("P", 1, "spend", "S", march_date(2), 9.0, 6, 1.5)]
    )


def test_compare_segments_uses_only_dates_with_both_variants(ask):
    history = [run(1, 1, 10, name="T A", spend_total=0.0), run(2, 1, name="T A")]
    history += [
        run(1, 2, 99, name="T B"),
        run(1, 2, 15, hour=9, name="T B", spend_total=3.0),
    ]
    result = ask("compare_segments", kpi_history=history)
    assert result.count() == 5
    expected = [("segment_population", 5.0, 0.5), ("spend_total", 3.0, None)]
    assert_rows_equal(
        result.select("kpi", "difference", "lift").dropna(subset="difference"), expected
    )


def test_downsample_history_keeps_last_run_per_week_and_version_boundaries_and_is_idempotent(
    warehouse,
):
    queries_by_day = dict(zip(range(3, 12), "xxxyyyyyy"))
    rows = [run(day, query=query) for day, query in queries_by_day.items()]
    warehouse.history.replace_dates(table(SCHEMAS["kpi_history"], *rows, rows[-1]))
    unchanged_files = warehouse.history.read(
        [march_date(9), march_date(10)]
    ).inputFiles()
    downsampled = downsample_history(warehouse.history, march_date(12), full_days=2)
    assert_rows_equal(
        downsampled.select("event_date"),
        [(march_date(day),) for day in (3, 5, 6, 9, 10, 11)],
    )
    files = set(downsampled.inputFiles())
    assert (
        set(unchanged_files)
        < files
        == set(downsample_history(warehouse.history, march_date(12), 2).inputFiles())
    )
