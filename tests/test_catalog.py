import json
from datetime import UTC, datetime

import pytest

from crowdgauge import Inputs, SegmentFilter, SettingsError
from crowdgauge.operators.catalog import build_catalog
from crowdgauge.operators.folders import folder_descendants, folder_rollup
from crowdgauge.operators.rule_changes import rule_texts
from crowdgauge.operators.selection import filter_segments
from crowdgauge.plans.catalog import scan_catalog
from crowdgauge.presets import DEFAULT_SELECTION
from crowdgauge.sources.responses import (
    read_catalog_json,
    read_exported_responses,
    unusable_responses,
)
from crowdgauge.sources.schemas import API_RESPONSES_SCHEMA, CATALOG_EXPORT_SCHEMAS
from tests.support import assert_rows_equal, collect_sorted_rows, table

RULE = "a long enough rule"
EXPORTS = {
    "v4_parents": [
        (1, "ML_Retail", 1000, 10),
        (2, "Test_Web", None, 20),
        (3, "Empty", 5, 30),
    ],
    "v5_parents": [(1,)],
    "v4_folders": [(11, 1, "RFM"), (21, 2, "Next Best"), (22, 2, "Unused")],
    "v4_segments": [
        (100, 1, "Top Tier", 11, 40, False, RULE),
        (200, 2, "Dormant", 21, None, True, RULE),
        (201, 2, "No Rule", 21, 7, False, None),
    ],
    "v5_entities": [
        (11, "folder", 10, ("RFM", None, None)),
        (12, "folder", 11, ("NBA", None, None)),
        (100, "segment-batch", 11, ("Top Tier", 41, RULE)),
        (101, "segment-realtime", 12, ("Live", 9, RULE)),
    ],
}


@pytest.fixture(scope="module")
def exports():
    return {
        name: table(CATALOG_EXPORT_SCHEMAS[name], *rows)
        for name, rows in EXPORTS.items()
    }


@pytest.fixture(scope="module")
def catalog(exports):
    return build_catalog(exports)


def make_api_responses_df(kind, *bodies, status=200):
    fetched_at = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (response_id, fetched_at, kind, "1", status, body)
        for response_id, body in enumerate(bodies)
    ]
    return table(API_RESPONSES_SCHEMA, *rows)


def test_catalog_includes_v4_and_v5_with_v4_taking_precedence(catalog):
    assert_rows_equal(
        catalog,
        [
            (1, "ML_Retail", 1000, 10, 0, 11, "RFM", 100, "Top Tier", 40, 0, RULE),
            (2, "Test_Web", 0, 20, 0, 21, "Next Best", 200, "Dormant", 0, 1, RULE),
            (2, "Test_Web", 0, 20, 0, 21, "Next Best", 201, "No Rule", 7, 0, None),
            (10, "ML_Retail Root", 1000, 1, 1, 11, "RFM", 100, "Top Tier", 40, 0, RULE),
            (10, "ML_Retail Root", 1000, 1, 1, 12, "NBA", 101, "Live", 9, 1, RULE),
        ],
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (DEFAULT_SELECTION, [(1, 0, 100), (1, 1, 100), (1, 1, 101)]),
        (
            SegmentFilter(parents="", folders=" "),
            [(1, 0, 100), (1, 1, 100), (1, 1, 101)],
        ),
        (SegmentFilter(generations=[0]), [(1, 0, 100)]),
        (SegmentFilter(segments="^live$"), [(1, 1, 101)]),
        (SegmentFilter(min_rule_length=len(RULE) + 1), []),
    ],
)
def test_filter_segments_restores_original_parent_id(catalog, selection, expected):
    selected_df = filter_segments(catalog, selection)
    assert (
        collect_sorted_rows(selected_df, "ps_id", "v5_flag", "segment_id") == expected
    )


def test_folder_depth_limits_v5_rows(exports):
    assert collect_sorted_rows(
        build_catalog(exports, 2).filter("v5_flag = 1"), "segment_id"
    ) == [(100,)]
    with pytest.raises(SettingsError, match="depth"):
        build_catalog(exports, -1)


def test_v4_exports_are_required_and_v5_exports_are_optional(spark, exports, tmp_path):
    with pytest.raises(SettingsError, match="input v4_parents"):
        build_catalog(Inputs(spark, str(tmp_path)))
    for name in ("v4_parents", "v4_folders", "v4_segments"):
        exports[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    assert (
        collect_sorted_rows(build_catalog(Inputs(spark, str(tmp_path))), "v5_flag")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("max_depth", [0, 1, 10, 13, 500])
def test_cyclic_folders_are_visited_once_up_to_max_depth(max_depth):
    cycle_df = table(
        CATALOG_EXPORT_SCHEMAS["v5_entities"],
        *((n, "folder", (n - 1) % 16) for n in range(16)),
    )
    descendants_df = folder_descendants(cycle_df, table("root bigint", (0,)), max_depth)
    assert_rows_equal(
        descendants_df.select("id", "depth"),
        [(n, n) for n in range(min(max_depth + 1, 16))],
    )


def test_rollup_aggregates_deep_hierarchy_and_treats_segments_as_leaves():
    entities_df = table(
        CATALOG_EXPORT_SCHEMAS["v5_entities"],
        *((n, "folder", n - 1) for n in range(40)),
        (100, "segment-realtime", 39, ("s", 7, None)),
        (50, "folder", 100),
    )
    expected = [(n, 39 - n, 1, 1, 7) for n in range(40)]
    assert_rows_equal(folder_rollup(entities_df), [*expected, (50, 0, 0, 0, 0)])


def test_invalid_responses_include_rejection_reason():
    # These response bodies are synthetic; the invalid ones are intentional.
    reason_by_body = {
        "[]": None,
        ' [{"id": "1"}]\n': None,
        "": "empty_body",
        '[{"id": "1"}': "malformed_json",
        '[{"id": "1"}] and more': "malformed_json",
        "[], []": "malformed_json",
        "[{'id': '1'}]": "malformed_json",
        '[{"population": NaN}]': "malformed_json",
        '{"errors": []}': "wrong_shape",
    }
    rejected_df = unusable_responses(
        make_api_responses_df("v4_parents", *reason_by_body)
    )
    assert dict(collect_sorted_rows(rejected_df, "body", "reason")) == {
        b: r for b, r in reason_by_body.items() if r
    }
    failed_df = unusable_responses(
        make_api_responses_df("v4_parents", "[]", status=None)
    )
    assert collect_sorted_rows(failed_df, "reason") == [("failed_request",)]


def test_json_parsing_preserves_element_position_and_rule_text():
    rule = {"z": "é😀 \\uD83D", "a": [1, 2.5, None]}
    items = [
        {"id": "9223372036854775808", "population": "many", "name": "n"},
        7,
        {"id": "007"},
    ]
    body = json.dumps([*items, {"id": 5, "rule": rule}], indent=2)
    records_df = read_catalog_json(make_api_responses_df("v4_segments", body))
    assert collect_sorted_rows(
        records_df, "position", "id", "name", "population", "rule"
    ) == [
        (0, None, "n", None, None),
        (2, 7, None, None, None),
        (
            3,
            None,
            None,
            None,
            json.dumps(rule, ensure_ascii=False, separators=(",", ":")),
        ),
    ]


def test_rule_text_ignores_select_list_and_whitespace():
    statements = [
        'select a.* from "customers" a where x',
        ' select a.id\nfrom "customers"\u00a0 a\r\n\twhere\u2003x ',
        'select a.* from "customers" a Where \'nowhere\' in (from "customers" a where y)',
        'select a.* from "customers" a ',
    ]
    texts_df = rule_texts(
        make_api_responses_df(
            "segment_query", *(json.dumps({"sql": s}) for s in statements)
        )
    )
    assert collect_sorted_rows(texts_df, "response_id", "segment_query") == [
        (0, "WHERE x"),
        (1, "WHERE x"),
        (2, "Where 'noWHERE' in (from \""),
        (3, None),
    ]


def test_builds_catalog_from_exported_json_files(spark, warehouse, tmp_path):
    files = {
        "v4_parents/1": '[\n{"id": "7", "name": "Shop", "population": 3, "rootFolderId": "70"}\n]',
        "v4_folders/7": '[{"id": "71", "name": "F"}]',
        "v4_segments/7": '[{"id": "72", "name": "S", "segmentFolderId": "71", "rule": {"a": 1}}]',
        "v4_segments/8": "Try again later",
    }
    for name, body in files.items():
        path = tmp_path / "export" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    catalog = scan_catalog(
        warehouse, read_exported_responses(spark, str(tmp_path / "export"))
    )
    assert_rows_equal(
        catalog, [(7, "Shop", 3, 70, 0, 71, "F", 72, "S", 0, 0, '{"a":1}')]
    )
    quarantine_df = warehouse.table("quarantine").read()
    assert collect_sorted_rows(quarantine_df, "request_id", "reason") == [
        ("8", "malformed_json")
    ]
