import re
from dataclasses import replace

import pytest

from crowdgauge import (
    Inputs,
    Metric,
    SettingsError,
    TimeWindow,
    segment_members,
    segment_metrics,
)
from crowdgauge.functions.numbers import read_amount
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.kpis import validate_metrics, join_kpi_tables
from crowdgauge.operators.segment_kpis import segment_kpis
from crowdgauge.plans.metrics import store_metric_tables
from crowdgauge.presets import (
    DEFAULT_METRICS,
    kpi_email_opens,
    kpi_orders_count,
    kpi_spend,
)
from crowdgauge.queries.catalog import tracked_segments
from crowdgauge.queries.defaults import WINDOW
from crowdgauge.queries.kpis import CUSTOM_METRICS
from crowdgauge.sources.files import materialize
from crowdgauge.windows import ALL_TIME, to_epoch
from tests.support import (
    assert_rows_equal,
    make_memberships_df,
    get_physical_plan,
    collect_sorted_rows,
    spark_settings,
    table,
)

PURCHASES_SCHEMA = "profile_id string, time bigint, order_value string"


def test_read_amount_parses_only_decimal_numbers():
    valid_cases = {
        "12.50": "12.5",
        " -3 ": "-3",
        "+7": "7",
        ".5": "0.5",
        "5.": "5",
        "1250e-2": "12.5",
    }
    valid_cases |= {
        "1e18": "1e18",
        "1e00002": "100",
        "0e99": "0",
        "1e-99999999999": "0",
    }
    invalid_cases = [
        "",
        "n/a",
        "12,50",
        "€5",
        "NaN",
        "Infinity",
        "12d",
        "٣",
        "3\n",
        "1e",
        ".",
        None,
    ]
    input_df = table(
        "text string", *((text,) for text in [*valid_cases, *invalid_cases])
    )
    amounts = dict(input_df.select("text", read_amount("text")).collect())
    assert amounts == dict.fromkeys(invalid_cases) | {
        k: float(v) for k, v in valid_cases.items()
    }


def test_kpis_of_overlapping_segments():
    profiles_df = table(
        "profile_id string, tier string, score int",
        ("p1", "gold", 90),
        ("p2", "gold", 40),
        ("p3", "silver", 70),
        ("p4", None, 10),
        ("p5", "bronze", None),
    )
    purchases_df = table(
        PURCHASES_SCHEMA,
        ("p1", to_epoch("2024-01-09 23:59:59"), "1000"),
        ("p1", to_epoch("2024-01-10"), "10.00"),
        ("p1", to_epoch("2024-01-15 12:00"), "20.50"),
        ("p2", to_epoch("2024-01-19 23:59:59"), "5.00"),
        ("p2", to_epoch("2024-01-20"), "100"),
        ("p3", to_epoch("2024-01-12"), "n/a"),
        ("p4", to_epoch("2024-01-11"), "7"),
        ("p9", to_epoch("2024-01-11"), "50"),
        (None, to_epoch("2024-01-11"), "60"),
    )
    rules = {
        "gold": "tier = 'gold'",
        "high": "score >= 50",
        "bronze": "tier = 'bronze'",
        "not_gold": "tier <> 'gold'",
    }
    kpis_df = segment_metrics(
        segment_members(profiles_df, rules, ["profile_id"]),
        {"purchases": purchases_df},
        [kpi_spend(), kpi_orders_count()],
        TimeWindow.between("2024-01-10", "2024-01-20"),
        segment=["rule_name"],
        with_population=True,
    )
    assert_rows_equal(
        kpis_df,
        [
            ("gold", 2, 2, 35.5, 17.75, 2, 3.0, 1.5),
            ("high", 2, 2, 30.5, 30.5, 2, 3.0, 1.5),
            ("bronze", 1, None, None, None, None, None, None),
            ("not_gold", 2, 1, None, None, 1, 1.0, 1.0),
        ],
    )


def test_half_cent_rounds_away_from_zero():
    rows = [("a", 0, "1.005"), ("b", 0, "-1.005"), ("c", 0, "1.00"), ("d", 0, "1.01")]
    kpis_df = segment_metrics(
        make_memberships_df({1: "a", 2: "b", 3: "cd"}),
        {"purchases": table(PURCHASES_SCHEMA, *rows)},
        [kpi_spend()],
    )
    assert_rows_equal(
        kpis_df,
        [("P", 1, 1, 1.01, 1.01), ("P", 2, 1, -1.01, -1.01), ("P", 3, 2, 2.01, 1.01)],
    )


def test_aggregates_large_and_high_precision_amounts():
    amounts_by_profile = {
        "a": ["1e18", "1024"],
        "b": ["1e00002", "0e99", "1e-999999999"],
        "c": ["0.0049999999999996", "100"],
        "d": ["-5e30", "5e30", "5.005"],
    }
    rows = [
        (profile_id, 0, amount, 1)
        for profile_id, amounts in amounts_by_profile.items()
        for amount in amounts
    ]
    sources = {"purchases": table(f"{PURCHASES_SCHEMA}, quantity int", *rows)}
    members_df = make_memberships_df(dict(enumerate(amounts_by_profile)))
    kpis_df = segment_metrics(members_df, sources, [kpi_spend(), *CUSTOM_METRICS[:3]])
    total_columns = [name for name in kpis_df.columns if name.endswith("_total")]
    assert collect_sorted_rows(
        kpis_df, "segment_id", "spend_average", *total_columns
    ) == [
        (0, 1e18 + 1024, 1e18 + 1024, 1e18, 2.0, 1e18 + 1014),
        (1, 100.0, 100.0, 100.0, 3.0, 85.0),
        (2, 100.0, 100.0, 100.0, 2.0, pytest.approx(90.0, abs=0.011)),
        (3, 5.01, 5.01, 5e30, 3.0, pytest.approx(-9.995, abs=5e30 * 1e-15)),
    ]


def test_aggregates_large_doubles_and_rounds_margins_exactly():
    rows = [("a", 0, "5.005", 2e18), ("a", 0, None, 1024.0)]
    metrics = [
        Metric("all", "purchases", "sum", "price"),
        Metric("priced", "purchases", "count", "price"),
        Metric("margin", "purchases", "sum", "read_amount(order_value) - 5"),
    ]
    sources = {"purchases": table(f"{PURCHASES_SCHEMA}, price double", *rows)}
    kpis_df = segment_metrics(make_memberships_df({1: "a"}), sources, metrics)
    assert collect_sorted_rows(
        kpis_df, "all_total", "priced_total", "margin_total"
    ) == [(2e18 + 1024, 2.0, 0.01)]


def test_deduplicates_members_but_not_events():
    purchases_df = table(PURCHASES_SCHEMA, ("a", 0, "2"), ("a", 0, "2"), (None, 0, "9"))
    members_df = make_memberships_df({1: ["a", "a", None], 2: [None]})
    kpis_df = segment_metrics(members_df, {"purchases": purchases_df}, [kpi_spend()])
    assert_rows_equal(kpis_df, [("P", 1, 1, 4.0, 4.0), ("P", 2, None, None, None)])


def test_member_with_only_null_values_is_active_with_zero_count():
    emails_df = table(
        "profile_id string, time bigint, event_type string",
        ("a", None, "open"),
        ("b", 5, "open"),
    )
    kpis_df = segment_metrics(
        make_memberships_df({1: "abc"}),
        {"email_activity": emails_df},
        [kpi_email_opens()],
    )
    assert_rows_equal(kpis_df, [("P", 1, 2, 1.0, 0.5)])


@pytest.mark.parametrize(
    ("agg", "total"),
    [
        ("min", 1.0),
        ("avg", 3.0),
        ("median", 2.0),
        ("count_distinct", 3.0),
        ("var_pop", 6.0),
    ],
)
def test_metric_supports_arbitrary_aggregate_functions(agg, total):
    purchases_df = table(
        PURCHASES_SCHEMA, *(("a", 0, value) for value in ("1", "1", "3", "7", "x"))
    )
    metric = Metric("m", "purchases", agg, "order_value")
    kpis_df = segment_metrics(
        make_memberships_df({1: "a"}), {"purchases": purchases_df}, [metric]
    )
    assert_rows_equal(kpis_df, [("P", 1, 1, total, total)])


@pytest.mark.parametrize("window", [ALL_TIME, TimeWindow(0, 1)])
def test_row_level_expression_errors_evaluate_to_null(window):
    rows = [
        ("a", 0, "6", 2),
        ("a", 0, "n/a", 1),
        ("a", 0, "1", 0),
        ("a", 0, None, 2**31 - 1),
    ]
    purchases_df = materialize(table(f"{PURCHASES_SCHEMA}, quantity int", *rows))
    expected_totals = {
        "double(order_value) / quantity": 3.0,
        "double(order_value) / quantity + 1": 4.0,
        "2 * quantity": 6.0,
        "read_amount(order_value) - 2 * quantity": 3.0,
    }
    metrics = [
        Metric(f"m{n}", "purchases", "sum", expr)
        for n, expr in enumerate(expected_totals)
    ]
    kpis_df = segment_metrics(
        make_memberships_df({1: "a"}), {"purchases": purchases_df}, metrics, window
    )
    assert collect_sorted_rows(kpis_df, *(f"{m.name}_total" for m in metrics)) == [
        tuple(expected_totals.values())
    ]


def test_batched_metrics_match_individually_computed_metrics(small):
    metrics = [*DEFAULT_METRICS, replace(kpi_spend(), name="by_record", key="alt_id")]
    members_df = small["memberships"]
    first_df, *other_dfs = (
        segment_metrics(members_df, small, [metric], WINDOW) for metric in metrics
    )
    batched_df = segment_metrics(members_df.repartition(5), small, metrics, WINDOW)
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(
        join_kpi_tables(first_df, other_dfs)
    )


def test_metrics_scan_each_source_once_with_predicate_pushdown_and_column_pruning(
    small,
):
    plan = get_physical_plan(
        segment_metrics(small["memberships"], small, DEFAULT_METRICS, WINDOW)
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "profile_id:string,ps_name:string,segment_id:bigint",
        "profile_id:string,time:bigint,event_type:string",
        "profile_id:string,time:bigint,order_value:string",
        "profile_id:string,time:bigint,url:string",
    ]
    assert plan.count(f"GreaterThanOrEqual(time,{WINDOW.start})") == 3


def test_segment_kpis_does_not_shuffle_memberships(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    # Only the rules table fits under this broadcast threshold.
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 15_000}):
        plan = get_physical_plan(
            segment_kpis(Audiences(tracked_segments(inputs)), inputs)
        )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    (rule_dedup_keys,) = set(shuffle_keys) - {"profile_id", "audience_id"}
    assert "match_all" in rule_dedup_keys and "profile_id" not in rule_dedup_keys
    assert (
        shuffle_keys.count("profile_id") == 5
    ), "profiles, event counts and three metric sources"


def test_segment_kpis_supports_secondary_identity_key(small):
    audiences = Audiences(tracked_segments(small))
    metrics = [replace(kpi_spend(), key="alt_id")]
    members_df = audiences.per_segment(
        audiences.members(small["profiles"], small), ["ps_name", "segment_id"]
    )
    expected_df = segment_metrics(members_df, small, metrics).dropna(
        subset="spend_uniques"
    )
    actual_df = segment_kpis(audiences, small, metrics).dropna(subset="spend_uniques")
    assert (
        collect_sorted_rows(actual_df, *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )


@pytest.mark.parametrize(
    ("metrics", "message"),
    [
        ([], "at least one"),
        ([Metric("a", "purchases"), Metric("A", "purchases")], "repeated"),
        ([Metric("a", "nowhere")], "no table named nowhere"),
        ([Metric("a", "purchases", key="email")], "identity keys"),
        ([Metric("a", "purchases", key="alt_id")], "no column alt_id"),
        ([Metric("a", "purchases", time_col="at")], "no column at"),
        ([Metric("a", "purchases", "biggest", "order_value")], "biggest"),
        ([Metric("a", "purchases", "abs", "order_value")], "metric a"),
        ([Metric("a", "purchases", "sum", "price")], "price"),
        ([Metric("a", "purchases", "sum", "array(1)")], "not a number"),
        ([Metric("a", "purchases", where="colour = 'red'")], "colour"),
        ([Metric("a", "purchases", where="time >")], "metric a"),
    ],
)
def test_invalid_metrics_are_rejected(metrics, message):
    with pytest.raises(SettingsError, match=message):
        validate_metrics({"purchases": table(PURCHASES_SCHEMA)}, metrics)


def test_writes_one_table_per_metric_with_prefixed_columns(warehouse):
    members_df = make_memberships_df({1: "a", 2: "b"})
    metrics = [kpi_spend(), kpi_orders_count()]
    for profile_id in "ba":
        sources = {"purchases": table(PURCHASES_SCHEMA, (profile_id, 0, "5"))}
        store_metric_tables(warehouse, members_df, sources, metrics, ALL_TIME)
    spend_df = warehouse.table("spend").read()
    assert spend_df.columns[2:] == ["spend_uniques", "spend_total", "spend_average"]
    assert_rows_equal(spend_df, [("P", 1, 1, 5.0, 5.0)])
    assert_rows_equal(warehouse.table("orders_count").read(), [("P", 1, 1, 1.0, 1.0)])
    with pytest.raises(SettingsError, match="taken"):
        store_metric_tables(
            warehouse, members_df, sources, [Metric("catalog", "purchases")], ALL_TIME
        )
