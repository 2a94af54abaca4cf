"""Compare batched evaluation of imported SQL with running each statement separately in DuckDB."""

import re

from crowdgauge import Inputs
from crowdgauge.operators import sql_scans
from crowdgauge.operators.imported_sql import imported_sql_members
from crowdgauge.queries import members
from tests.support import (
    assert_rows_equal,
    open_database,
    get_physical_plan,
    run_reference_sql,
    table,
)

FROM_CUSTOMERS = 'from "audience_1"."customers" a'
SELECT_CUSTOMERS = f"select a.* {FROM_CUSTOMERS}"
ORDER_COUNT_SUBQUERY = '(select count(*) from "audience_1"."purchases" b where b.profile_id = a.profile_id)'

FLAT_QUERIES = [
    SELECT_CUSTOMERS,
    f"""{SELECT_CUSTOMERS} Where ( a."tier" not in ('gold', 'it''s', '') and a."score" >= 49.5 )""",
    f"""{SELECT_CUSTOMERS}\nwhere a."tier" in ('gold ') or a."area" in ('a."age" < 9', 'é😀', '# and #')""",
    f"""{SELECT_CUSTOMERS} where ( arrays_overlap(a."interests", array['pets']) or {ORDER_COUNT_SUBQUERY} < 1 )""",
    f"""{SELECT_CUSTOMERS} where a.profile_id in (select a.profile_id {FROM_CUSTOMERS} where a."age" < -1)""",
    'select a.alt_id, a."tier" from "audience_1"."customers" a where a."bucket" >= 50',
]
NESTED_QUERIES = [
    f"""{SELECT_CUSTOMERS} where a."age" >= 25 and a."score" < 50 or a."tier" in ('gold')""",
    f"""{SELECT_CUSTOMERS} where not (a."age" >= 25 and (a."score" < 50 or {ORDER_COUNT_SUBQUERY} >= 9))""",
    f"""{SELECT_CUSTOMERS} where a."tier" like 'g%' or a."area" = 'it''s {{"?"}} \\'""",
    f"""{SELECT_CUSTOMERS} where not arrays_overlap(a."interests", array['x']) and a."age" = 24 and false""",
    f"""{SELECT_CUSTOMERS} where a.profile_id in (select b.profile_id from "audience_1"."pageviews" b)""",
    f'{SELECT_CUSTOMERS} where a.alt_id in (select a.alt_id {FROM_CUSTOMERS} where a."age" < 0) or (a."age" > 9)',
    f"""{SELECT_CUSTOMERS} where exists (select 1 from "audience_1"."email_activity" e
        where e.profile_id = a.profile_id and e.event_type = 'open') -- opened an email""",
    f'{SELECT_CUSTOMERS} where a."age" > 30 order by 1',
    f'{SELECT_CUSTOMERS} join "audience_1"."purchases" b on b.alt_id = a.alt_id where b.quantity > 1',
]


def run_statements_individually(data_dir, statements):
    expected = []
    with open_database(data_dir) as conn:
        conn.execute("CREATE MACRO arrays_overlap(a, b) AS list_has_any(a, b)")
        for segment_id, sql in statements:
            parent_id = int(re.search(r"audience_(\d+)", sql)[1])
            sql = sql.replace(f'"audience_{parent_id}".', "")
            for name, source in {
                "customers": "profiles",
                "prospects": "prospects",
            }.items():
                sql = sql.replace(
                    f'"{name}"', f"(FROM {source} WHERE ps_id = {parent_id})"
                )
            sql = "SELECT DISTINCT a.profile_id, a.alt_id " + sql[sql.index("from") :]
            expected += [
                (segment_id, parent_id, *keys) for keys in conn.sql(sql).fetchall()
            ]
    return expected


def run(inputs, statements):
    return imported_sql_members(
        table("segment_id bigint, sql string", *statements), inputs
    )


def test_latest_statement_per_segment_matches_duckdb(spark, small_dir):
    statements = run_reference_sql("latest_statements", small_dir)
    assert_rows_equal(
        members.imported_sql_members(spark, small_dir),
        run_statements_individually(small_dir, statements),
    )


def test_flat_statements_are_not_planned_individually(
    spark, awkward_dir, at_scale, monkeypatch
):
    monkeypatch.delattr(sql_scans, "_plan")
    statements = list(enumerate(FLAT_QUERIES))
    members_df, rejected_df = run(Inputs(spark, awkward_dir), statements)
    assert_rows_equal(members_df, run_statements_individually(awkward_dir, statements))
    assert rejected_df.isEmpty()


def test_nested_statements_fall_back_to_spark_sql(spark, awkward_dir):
    statements = list(enumerate(NESTED_QUERIES))
    members_df, rejected_df = run(Inputs(spark, awkward_dir), statements)
    assert_rows_equal(members_df, run_statements_individually(awkward_dir, statements))
    assert rejected_df.isEmpty()


def test_invalid_statements_are_rejected_with_reason(spark, awkward_dir):
    # Synthetic, intentionally invalid statements.
    expected_reasons = {
        'select a.* from "audience_1"."leads" a': "unknown_table",
        "select 1": "unknown_parent",
        f'{SELECT_CUSTOMERS} where a."shoe_size" >= 40': "not_runnable",
        f"{SELECT_CUSTOMERS} where (": "not_runnable",
        f"{SELECT_CUSTOMERS} where": "not_runnable",
        f'{SELECT_CUSTOMERS} except {SELECT_CUSTOMERS} where a."age" < 9': "not_runnable",
        'drop table "audience_1"."customers"': "not_runnable",
        None: "no_sql",
    }
    members_df, rejected_df = run(
        Inputs(spark, awkward_dir), enumerate(expected_reasons)
    )
    assert members_df.isEmpty()
    assert_rows_equal(rejected_df.select("sql", "reason"), expected_reasons.items())


def test_two_hundred_statements_share_one_scan(spark, awkward_dir, monkeypatch):
    templates = [
        'a."age" > {}',
        'a."score" = {}',
        'not (a."age" <= {} and (a."score" > 9 or false))',
    ]
    statements = [
        (n, f"{SELECT_CUSTOMERS} where {templates[n % 3].format(n // 3)}")
        for n in range(200)
    ]
    plans = []
    original_materialize = sql_scans.materialize
    monkeypatch.setattr(
        sql_scans,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    members_df, _ = run(Inputs(spark, awkward_dir), statements)
    assert_rows_equal(members_df, run_statements_individually(awkward_dir, statements))
    assert [plan.count("ReadSchema") for plan in plans] == [1]


def test_runtime_error_rejects_only_failing_statement(spark, awkward_dir):
    valid_statements = list(enumerate(NESTED_QUERIES[:1] * 2))
    failing_statement = (9, f'{SELECT_CUSTOMERS} where cast(a."tier" as integer) > 3')
    members_df, rejected_df = run(
        Inputs(spark, awkward_dir), [*valid_statements, failing_statement]
    )
    assert_rows_equal(
        members_df, run_statements_individually(awkward_dir, valid_statements)
    )
    assert_rows_equal(rejected_df, [(*failing_statement, "failed_on_data")])
