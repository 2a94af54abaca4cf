"""Test JSON record extraction and rule literal preservation using synthetic API responses."""

import json

from crowdgauge.sources.responses import read_catalog_json, unusable_responses
from crowdgauge.sources.schemas import API_RESPONSES_SCHEMA
from tests.support import assert_rows_equal, table


def make_api_responses_df(*responses):
    rows = (
        (n, None, endpoint, "1", 200, body)
        for n, (endpoint, body) in enumerate(responses)
    )
    return table(API_RESPONSES_SCHEMA, *rows)


def test_non_object_array_elements_are_ignored():
    body = json.dumps(
        ['{"id":"7"}', "{oops", {"id": "8", "name": "|1|"}, 1.5, None, [{"id": "9"}]]
    )
    records_df = read_catalog_json(make_api_responses_df(("v4_folders", body)))
    assert_rows_equal(records_df.select("position", "id", "name"), [(2, 8, "|1|")])


def test_numeric_literals_in_rules_are_preserved_verbatim():
    rule = r'{"z":[1.50,1e2,12345678.5,-0,0.123456789012345678901],"a":["1.50|","\\","\"","","é😀"]}'
    spaced_rule = rule.replace(",", " , ").replace(":", ": ")
    fields = f'{{"population": 3, "rule": {spaced_rule}}}'
    v4_body = f"[{fields}]"
    v5_body = f'{{"data": [{{"attributes": {fields}}}]}}'
    records_df = read_catalog_json(
        make_api_responses_df(("v4_segments", v4_body), ("v5_entities", v5_body))
    )
    assert_rows_equal(records_df.select("population", "rule"), [(3, rule)] * 2)


def test_malformed_numbers_and_keys_make_response_unusable():
    bodies = [
        "[01]",
        "[1.]",
        "[.5]",
        "[1e]",
        "[{1: 2}]",
        "[{12 : 2}]",
        "[1 2]",
        '["a 1]',
    ]
    assert (
        unusable_responses(
            make_api_responses_df(*(("v4_folders", body) for body in bodies))
        ).count()
        == 8
    )
