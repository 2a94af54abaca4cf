import json
import operator
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from crowdgauge import RuleFields, SettingsError, segment_members
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.membership import build_membership
from crowdgauge.plans.membership import (
    member_list,
    refresh_membership,
    store_membership,
)
from crowdgauge.session import spark_settings
from tests import awkward
from tests.support import (
    MEMBERSHIPS_SCHEMA,
    PROFILES_SCHEMA,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SELECTED_SEGMENTS_SCHEMA = (
    "ps_id bigint, ps_name string, segment_id bigint, rule string, ps_population bigint, "
    "v5_flag int, folder_name string, segment_name string, segment_population bigint"
)


def make_rule_json(rule_type, *conditions):
    return json.dumps({"type": rule_type, "conditions": list(conditions)})


def evaluate_condition(condition, record):
    value = record[condition["field"]]
    if value is None:
        return False
    if condition["field"] == "interests":
        return bool(set(value) & set(condition["values"]))
    if condition["op"] in ("in", "not_in"):
        return (value in condition["values"]) == (condition["op"] == "in")
    return {">=": operator.ge, "<": operator.lt}[condition["op"]](
        value, condition["value"]
    )


@pytest.mark.parametrize("salted", [False, True])
def test_batched_rules_match_individual_evaluation(request, salted):
    if salted:
        request.getfixturevalue("at_scale")
    rng = Random(1)
    events = {
        name: rng.choices([None, *"abcd"], k=50) for name in ("purchases", "pageviews")
    }
    records = []
    for index in range(60):
        profile_id = rng.choice([None, *"abcde"])
        interests = awkward.sample_values(rng, [*awkward.INTERESTS, None])
        records.append(
            {
                "profile_id": profile_id,
                "alt_id": str(index),
                "ps_id": rng.choice([1, 1, 2]),
                "tier": rng.choice([*awkward.TIERS, None]),
                "area": rng.choice([*awkward.TIERS, None]),
                "score": rng.choice([None, 49, 50, 80]),
                "age": rng.choice([None, -3, 25]),
                "interests": rng.choice([None, interests]),
                "orders": events["purchases"].count(profile_id) if profile_id else 0,
                "views": events["pageviews"].count(profile_id) if profile_id else 0,
            }
        )
    segments, expected = [], []
    for segment_id in range(1000):
        parent_id, rule_type = rng.choice([1, 2, 3]), rng.choice(["And", "Or"])
        conditions = [awkward.condition(rng) for _ in range(rng.randint(1, 5))]
        segments.append(
            (parent_id, "P", segment_id, make_rule_json(rule_type, *conditions))
        )
        combine = all if rule_type == "And" else any
        expected += [
            (record["profile_id"], record["alt_id"], segment_id)
            for record in records
            if record["ps_id"] == parent_id
            and combine(evaluate_condition(c, record) for c in conditions)
        ]

    sources = {
        name: table("profile_id string", *zip(ids)) for name, ids in events.items()
    }
    audiences = Audiences(table(SELECTED_SEGMENTS_SCHEMA, *segments))
    members_df = audiences.members(
        table(PROFILES_SCHEMA, *records, *records[:9]), sources
    )
    assert ("_salt" in get_physical_plan(members_df)) == salted
    assert_rows_equal(audiences.per_segment(members_df, ["segment_id"]), expected)


def test_invalid_rules_are_quarantined_and_match_no_profiles(warehouse):
    valid_condition = {"field": "age", "op": ">=", "value": 0}
    valid_rule = make_rule_json("Or", valid_condition)
    # Synthetic, intentionally invalid rules.
    invalid_rules = [
        make_rule_json("Or", valid_condition, condition)
        for condition in awkward.INVALID_CONDITIONS
    ]
    invalid_rules += [
        None,
        "",
        valid_rule[:-1],
        valid_rule + "}",
        json.dumps(valid_rule),
        make_rule_json("And"),
        make_rule_json("or", valid_condition),
    ]
    segments_df = table(
        SELECTED_SEGMENTS_SCHEMA,
        *(
            (1, "P", n, rule_json)
            for n, rule_json in enumerate([valid_rule, *invalid_rules])
        ),
    )
    profiles_df = table(PROFILES_SCHEMA, {"profile_id": "a", "ps_id": 1, "age": 30})
    members_df = store_membership(warehouse, segments_df, {"profiles": profiles_df})
    assert collect_sorted_rows(members_df, "profile_id", "segment_id") == [("a", 0)]
    assert_rows_equal(
        warehouse.table("invalid_rules").read().select("rule"), zip(invalid_rules)
    )


def test_identity_keys_and_rule_fields_are_configurable(warehouse):
    fields = RuleFields(
        texts=["plan"], lists=[], numbers=[], counts={"calls": "support"}
    )
    sources = {
        "profiles": table(
            "user int, device string, ps_id bigint, plan string",
            (1, "x", 1, "pro"),
            (2, "y", 1, "pro"),
        ),
        "support": table("user int", (1,)),
    }
    is_pro = {"field": "plan", "op": "in", "values": ["pro"]}
    for op, expected in ((">=", (1, "x")), ("<", (2, "y"))):
        rule_json = make_rule_json(
            "And", is_pro, {"field": "calls", "op": op, "value": 1}
        )
        segments_df = table(SELECTED_SEGMENTS_SCHEMA, (1, "P", 5, rule_json))
        store_membership(warehouse, segments_df, sources, fields, ["user", "device"])
        assert collect_sorted_rows(
            warehouse.table("membership").read(), "user", "device"
        ) == [expected]


def test_segment_members_is_independent_of_rules_per_scan():
    profiles_df = table(
        "profile_id string, age int", *((str(n), n) for n in range(10)), ("x", None)
    )
    rules = {n: F.col("age") < n if n % 2 else f"NOT age >= {n}" for n in range(7)}
    expected = [(n, str(age)) for n in range(7) for age in range(n)]
    for batch_size in (2, 200):
        members_df = segment_members(
            profiles_df, rules, ["profile_id"], rules_per_scan=batch_size
        )
        assert_rows_equal(members_df, expected)


@pytest.mark.parametrize("predicate", ["shoe_size > 3", "age >", "age + 1"])
def test_invalid_predicate_error_includes_rule_name(predicate):
    with pytest.raises(SettingsError, match="rule odd"):
        segment_members(table(PROFILES_SCHEMA), {"fine": "age > 1", "odd": predicate})


def test_refresh_membership_upserts_and_deletes_idempotently(warehouse):
    def make_members_df(*members):
        return table(
            MEMBERSHIPS_SCHEMA,
            *(
                (profile_id, alt_id, "P", 1, 0, "F", segment_id, "S", 1)
                for profile_id, alt_id, segment_id in members
            ),
        )

    def refresh(df, day):
        return refresh_membership(warehouse, df, date(2025, 4, day))

    def read_changes(day):
        change_log = warehouse.dated("membership_changes", "run_date")
        return change_log.read([date(2025, 4, day)]).drop("run_date")

    def get_segment_files(segment_id):
        segment_df = membership_table.read().filter(F.col("segment_id") == segment_id)
        return set(collect_sorted_rows(segment_df.select(F.input_file_name())))

    membership_table = member_list(warehouse)
    initial_rows = [
        ("a", "1", 1),
        ("a", "1", 1),
        ("b", "2", 1),
        ("c", "3", 2),
        (None, "4", 3),
    ]
    refresh(make_members_df(*initial_rows, ("e", "6", 4)), 1)
    current_df = make_members_df(
        ("a", "1", 1), ("b", "9", 1), ("d", "5", 1), ("e", "6", 4)
    )
    unchanged_files = get_segment_files(4)

    expected_changes = [("P", 1, "d", "joined"), ("P", 2, "c", "departed")]
    assert_rows_equal(
        refresh(current_df, 2),
        [("P", 1, 2, 1, 0), ("P", 2, 0, 0, 1), ("P", 4, 1, 0, 0)],
    )
    assert (
        collect_sorted_rows(membership_table.read()) == collect_sorted_rows(current_df)
        and get_segment_files(4) == unchanged_files
    )
    assert_rows_equal(read_changes(2), expected_changes)

    files_before_rerun = membership_table.read().inputFiles()
    assert_rows_equal(refresh(current_df, 2), [("P", 1, 3, 0, 0), ("P", 4, 1, 0, 0)])
    assert membership_table.read().inputFiles() == files_before_rerun
    assert_rows_equal(read_changes(2), expected_changes)

    renamed_df = current_df.withColumn("segment_name", F.lit("T"))
    refresh(renamed_df, 3)
    assert (
        collect_sorted_rows(membership_table.read()) == collect_sorted_rows(renamed_df)
        and read_changes(3).isEmpty()
    )


def test_large_catalog_join_uses_codegen_without_extra_materialization(
    spark, small, at_scale
):
    array_conditions = (
        {"field": "interests", "op": "in", "values": [name]}
        for name in ("pets", "garden")
    )
    audiences = Audiences(
        table(
            SELECTED_SEGMENTS_SCHEMA,
            (1, "P", 1, make_rule_json("And", *array_conditions)),
        )
    )
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        members_df = build_membership(audiences, small)
        plan_nodes = get_physical_plan(members_df).split("\n\n")
    predicate_nodes = [node for node in plan_nodes if "arrays_overlap" in node]
    assert predicate_nodes and all("codegen id" in node for node in predicate_nodes)
    assert set(small["profiles"].inputFiles()) <= set(members_df.inputFiles())
