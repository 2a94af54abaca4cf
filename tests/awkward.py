"""Small synthetic input tables designed to maximize key collisions and ordering ties.

Values are drawn from short lists of edge cases, so boundary values, nulls, duplicates, cycles and
malformed text occur together far more often than in real data.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from crowdgauge.presets import DEFAULT_METRICS
from crowdgauge.sources.schemas import BATCH_SCHEMAS, STREAM_SCHEMAS, run_schema
from crowdgauge.windows import DAY, WEEK, to_epoch
from tests.support import MEMBERSHIPS_SCHEMA, PROFILES_SCHEMA, make_arrow_table

SCHEMAS = {
    **BATCH_SCHEMAS,
    **STREAM_SCHEMAS,
    "profiles": PROFILES_SCHEMA,
    "memberships": MEMBERSHIPS_SCHEMA,
    "kpi_history": run_schema([metric.name for metric in DEFAULT_METRICS]),
    "customer": "c_custkey bigint, c_acctbal double, c_mktsegment string",
    "events": "ts timestamp_ntz, user_id bigint, event_type string",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

# All IDs, names, amounts, URLs and invalid rules below are synthetic test data.
PROFILE_IDS = [None, "", " p1", "P1", "c1", *(f"p{n}" for n in range(24))]
RECORD_IDS = [None, "", "p1", *(f"c{n}" for n in range(400))]
PARENT_IDS = [1, 2, 3, 4, 5, 2**40]
FOLDER_IDS = list(range(0, 24))
SEGMENT_IDS = [*range(100, 140), 2**41]
PARENT_NAMES = [
    "ML_One",
    "ML_One",
    "ML_One Root",
    "TEST É",
    "ml_😀",
    "ml_\uffff",
    "mlx",
    None,
]
FOLDER_NAMES = [
    "RFM Segments",
    "RFM Segments",
    "RFM Segments ",
    "NBA Offers",
    "misc",
    None,
]
SEGMENT_NAMES = [
    "Buyers A",
    "Buyers B",
    "buyers a",
    " A",
    " B",
    "A",
    "x A\n",
    "Readers",
    "",
]
TIERS = ["gold", "Gold", "gold ", "", "bronze", "platinum", "é😀"]
INTERESTS = ["garden", "Garden", "pets", "é😀"]
AMOUNTS = [
    *(
        "1.005",
        "-1.005",
        "0.005",
        "0.01",
        "2.675",
        "199.995",
        "200",
        "-0",
        "+7",
        ".5",
        "5.",
    ),
    *(
        " 12.50 ",
        "1250e-2",
        "1E2",
        "\t3",
        "3\n",
        "n/a",
        "",
        "12,50",
        "NaN",
        "12d",
        "٣",
        None,
    ),
]
URLS = [
    *(
        "/p/1?utm_campaign=b&utm_medium=social",
        "/P/1?UTM_Campaign=A#x",
        "/p/?x=cpc&y=search",
    ),
    *(
        "/?utm_campaign=&utm_campaign=c",
        "/?xutm_campaign=d",
        "/#f?utm_campaign=É \n&utm_medium=",
    ),
    *("/p/2", "", None),
]
TIMESTAMPS = [
    *(
        "2020-11-01",
        "2023-07-03",
        "2023-07-18",
        "2023-07-29",
        "2023-07-31",
        "2023-08-01",
    ),
    *(
        "2023-08-07",
        "2024-02-29T12:00",
        "2024-10-01",
        "2025-01-01",
        "2025-02-28",
        "2025-03-17",
    ),
    *(
        "2025-03-18T07:00",
        "2025-03-29T07:00",
        "2025-03-31",
        "2025-04-01",
        "2025-04-01T07:00",
    ),
]
INVALID_CONDITIONS = [
    {"field": "shoe_size", "op": ">=", "value": 1},
    {"field": "score", "op": ">=", "value": "50"},
    {"field": "score", "op": ">=", "value": True},
    {"field": "score", "op": ">", "value": 50},
    {"field": "tier", "op": "in", "values": ["gold", 1]},
    {"field": "tier", "op": "in", "values": ["gold", None]},
    {"field": "tier", "op": "in", "values": "gold"},
    {"field": "interests", "op": "not_in", "values": ["pets"]},
    {"Field": "age", "op": "<", "value": 99},
    None,
    5,
]


def sample_values(rng: Random, values: list, max_count: int = 3) -> list:
    return rng.choices(values, k=rng.randint(0, max_count))


def condition(rng: Random) -> dict:
    field = rng.choice(
        ["tier", "tier", "area", "interests", "interests", "score", "age"]
    )
    field = rng.choice([field, field, field, "orders", "views"])
    if field == "interests":
        return {"field": field, "op": "in", "values": sample_values(rng, INTERESTS)}
    if field in ("tier", "area"):
        op = rng.choice(["in", "not_in"])
        return {
            "field": field,
            "op": op,
            "values": sample_values(rng, TIERS, 6),
            "value": "ignored",
        }
    threshold = rng.choice([-1, 0, 1, 9, 14, 25, 49.5, 50, 80])
    return {"field": field, "op": rng.choice([">=", "<"]), "value": threshold}


def generate_rule_dict(rng: Random) -> dict:
    conditions = [
        condition(rng) for _ in range(rng.choice([0, 1, 1, 2, 2, 2, 3, 3, 4]))
    ]
    if rng.random() < 0.15:
        conditions.append(rng.choice(INVALID_CONDITIONS))
    rule_type = rng.choice(["And", "Or"] * 8 + ["and", None])
    return {"type": rule_type, "conditions": conditions, "also": 1}


def _generate_rule_json(rng: Random) -> str | None:
    text = json.dumps(generate_rule_dict(rng), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 25 + [text[:-1], text + "x", f"[{text}]", "12345678", None]
    )


def _generate_events(rng: Random, count: int, **column_values: list) -> list[dict]:
    rows = []
    for _ in range(count):
        event_time = to_epoch(rng.choice(TIMESTAMPS)) + rng.choice(
            [0, 0, -1, 1, -WEEK, -WEEK - 1]
        )
        load_delay = timedelta(
            seconds=rng.choice(
                [0, 7 * 3600, DAY, 31 * 3600, 3 * DAY, -2 * DAY, 609 * DAY]
            ),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        row = {name: rng.choice(values) for name, values in column_values.items()}
        row["profile_id"] = rng.choice(PROFILE_IDS[: rng.choice([8, 20, 26])])
        row["loaded_at"] = datetime.fromtimestamp(event_time, UTC) + load_delay
        row["time"] = rng.choice(
            [event_time] * 25 + [None, 0, -5, event_time * 1000, 2**63 - 1, -(2**63)]
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_entities(rng: Random, rules: list[str | None]) -> list[tuple]:
    rows = []
    for folder_id in FOLDER_IDS:
        for entity_type in rng.choice(
            [["folder"]] * 3 + [["Segment-x"], ["folder", "journey"]]
        ):
            parent_id = (
                folder_id - 1
                if entity_type != "journey"
                else rng.choice([None, 100, *FOLDER_IDS])
            )
            rows.append(
                (
                    folder_id,
                    entity_type,
                    parent_id,
                    (rng.choice(FOLDER_NAMES), None, None),
                )
            )
    for segment_id in [1, *rng.sample(SEGMENT_IDS, 25), 150, 151]:
        for entity_type in rng.sample(
            ["segment-batch", "segment-realtime"], rng.choice([1, 1, 2])
        ):
            population = rng.choice([None, 0, 3, 2**33])
            attributes = (
                rng.choice([*SEGMENT_NAMES, None]),
                population,
                rng.choice(rules),
            )
            attributes = rng.choice([attributes] * 9 + [None])
            rows.append(
                (
                    segment_id,
                    entity_type,
                    rng.choice([None, 100, *FOLDER_IDS]),
                    attributes,
                )
            )
    return rows + rng.sample(rows, 10)


def _body(rng: Random, endpoint: str, rules: list[dict | None]) -> str | None:
    def generate_id_string(values: list) -> str | None:
        return rng.choice([str(rng.choice(values))] * 12 + ["x1", "-1", "9" * 20, None])

    def generate_item() -> dict | int:
        attributes = {
            "name": rng.choice(FOLDER_NAMES),
            "population": rng.choice([None, 5, 2**33]),
            "rule": rng.choice(rules),
        }
        if endpoint == "v5_entities":
            entity_id = rng.choice([*FOLDER_IDS[:6], *SEGMENT_IDS[:6]])
            entity_rng = Random(entity_id)
            fields = {
                "id": str(entity_id),
                "type": "folder" if entity_id in FOLDER_IDS else "segment-realtime",
                "attributes": {
                    "name": entity_rng.choice(FOLDER_NAMES),
                    "rule": entity_rng.choice(rules),
                },
                "relationships": {
                    "parentFolder": {
                        "data": {"id": str(entity_rng.choice(FOLDER_IDS[:4]))}
                    }
                },
            }
            return rng.choice([fields] * 9 + [{"id": "7"}, 7])
        ids = {"v4_folders": FOLDER_IDS[:6], "v4_segments": SEGMENT_IDS[:6]}.get(
            endpoint, [1, 2]
        )
        fields = {
            "id": generate_id_string(ids),
            "type": "parent",
            "rootFolderId": generate_id_string(FOLDER_IDS[:3]),
            "segmentFolderId": generate_id_string(FOLDER_IDS[:6]),
            "realtime": rng.choice([True, False, None]),
            **attributes,
        }
        return {
            name: value for name, value in fields.items() if rng.random() < 0.9
        } or 7

    if endpoint == "segment_query":
        sep = rng.choice([" ", "\n\t", "\u00a0", " \u2028"])
        tokens = ["select a.* from", rng.choice(['"customers"'] * 5 + ['"x"']), "a"]
        tokens += sample_values(
            rng, ["where", "Where", "'nowhere'", '"customers" a'], 2
        )
        payload = {"sql": rng.choice([sep + sep.join(tokens) + sep] * 9 + [5, None])}
    else:
        items = [generate_item() for _ in range(rng.choice([0, 3, 6, 6]))]
        payload = rng.choice(
            [items if endpoint[1] == "4" else {"data": items}] * 9 + [{"data": 1}]
        )
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    # Deliberately corrupt some response bodies.
    return rng.choice(
        [text] * 20 + [text[:-1], text + "]", text + ",1", "", "<html>", None]
    )


def _generate_api_responses(rng: Random) -> list[tuple]:
    rules = [None, *(generate_rule_dict(rng) for _ in range(4))]
    rows = []
    for response_id in rng.sample(range(1000), 160):
        endpoint = rng.choice(
            [*BATCH_SCHEMAS, "v4_segments", "segment_query", "segment_query"]
        )
        fetched_at = datetime(2025, 3, 24, tzinfo=UTC) + timedelta(
            minutes=rng.choice([0, 1, 600])
        )
        status = rng.choice([200] * 9 + [503, None])
        request = rng.choice("123")
        rows.append(
            (
                response_id,
                fetched_at,
                endpoint,
                request,
                status,
                _body(rng, endpoint, rules),
            )
        )
    return rows


def _generate_history(rng: Random, rules: list[str]) -> list[tuple]:
    days = sorted(rng.sample([date(2025, 2, 24) + timedelta(n) for n in range(39)], 24))
    runs = [
        (day, to_epoch(day) + hour * 3600)
        for day in days
        for hour in {7, rng.choice([7, 9])}
    ]
    rows = []
    for parent in ("ML_One", "ML_One Root", "ml_😀", "ml_\uffff"):
        for segment_id in SEGMENT_IDS[:5]:
            rule_versions = rng.sample(rules[:6], 3)
            rule = rule_versions[0]
            for day, run_time in sorted(runs):
                rule = rng.choice([rule] * 15 + rule_versions)
                kpis = []
                for _ in DEFAULT_METRICS:
                    metric_values = [
                        rng.choice([None, 0.0, 1.5, -2.0, 9.0, math.nan]) for _ in "ta"
                    ]
                    kpis += [rng.choice([None, 1, 7]), *metric_values]
                folder = rng.choice(FOLDER_NAMES[:-1])
                name = rng.choice(SEGMENT_NAMES)
                population = rng.choice([0, 4, 5, 10, 10, 15, 16, 2**20])
                row = (
                    day,
                    run_time,
                    parent,
                    9,
                    0,
                    folder,
                    segment_id,
                    name,
                    population,
                    rule,
                    *kpis,
                )
                rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
    return rows


def _generate_memberships(rng: Random) -> list[tuple]:
    rows = [(None, None, "ML_One", 9, 0, "misc", 999, "Buyers B", 1)]
    for parent in ("ML_One", "ML_One Root", ""):
        for segment_id in rng.sample(SEGMENT_IDS, 12):
            start = rng.choice([0, 1, 2, 3, 12])
            for profile_id in PROFILE_IDS[
                start : start + rng.choice([1, 2, 5, 9, 10, 10, 17])
            ]:
                folder = rng.choice(FOLDER_NAMES[:-1])
                name = rng.choice(SEGMENT_NAMES)
                row = (
                    profile_id,
                    rng.choice(RECORD_IDS[:30]),
                    parent,
                    9,
                    0,
                    folder,
                    segment_id,
                    name,
                    1,
                )
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_timestamp() -> datetime | None:
        boundary = rng.choice([datetime(2000, 1, 1), datetime(2024, 1, 16)])
        return rng.choice([boundary, boundary - timedelta(microseconds=1), None])

    balances = [None, 0.0, 1999.0, 2000.0, 7500.0]
    market_segments = ["BUILDING", "MACHINERY", None]
    prices = [None, math.nan, math.inf, 0.01, 2.5, -7.25]
    customer_ids = [None, 0, 0, 0, 1, 2, 3, 99]
    event_types = ["view", "View"]
    return {
        "customer": [
            (key, rng.choice(balances), rng.choice(market_segments))
            for key in range(12)
        ],
        "events": [
            (sample_timestamp(), rng.choice(customer_ids), rng.choice(event_types))
            for _ in range(60)
        ],
        "orders": [
            (rng.choice(customer_ids), rng.choice(prices), sample_timestamp())
            for _ in range(60)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    rules = [_generate_rule_json(rng) for _ in range(40)]
    return {
        "profiles": [
            (
                *(
                    choice(PROFILE_IDS),
                    choice(RECORD_IDS[:150]),
                    choice(PARENT_IDS[:5] + [1, 1]),
                ),
                *(choice([*TIERS, None]), choice([*TIERS, None])),
                *(
                    choice([None, 49, 50, 80]),
                    choice([None, -3, 24, 25, 54, 55]),
                    choice([None, 0, 50]),
                ),
                choice(
                    [
                        None,
                        sample_values(rng, [*INTERESTS, None]),
                        sample_values(rng, INTERESTS),
                    ]
                ),
            )
            for _ in range(70)
        ],
        "pageviews": _generate_events(
            rng, 400, url=URLS, seconds_on_page=[None, 0, 1, 2, 2**31 - 1]
        ),
        "purchases": _generate_events(
            rng,
            250,
            order_id=list(range(150)),
            alt_id=[None] * 300 + RECORD_IDS[:30],
            order_value=AMOUNTS,
            quantity=[None, -1, 0, 1, 3, 2**31 - 1],
        ),
        "email_activity": _generate_events(
            rng,
            400,
            event_type=[
                "send",
                "send",
                "open",
                "open",
                "click",
                "Open",
                "open ",
                "bounce",
                None,
            ],
            campaign=["a", "A", "", None],
        ),
        "v4_parents": [
            (
                parent_id,
                choice(PARENT_NAMES),
                choice([None, 9, 2**35]),
                choice([None, 1, 1, 2, 12, 77]),
            )
            for parent_id in PARENT_IDS
        ],
        "v5_parents": [(parent_id,) for parent_id in [*rng.sample(PARENT_IDS, 4), 77]],
        "v4_folders": [
            (folder_id, choice(PARENT_IDS), choice(FOLDER_NAMES))
            for folder_id in FOLDER_IDS[1:]
        ],
        "v4_segments": [
            (
                *(
                    segment_id,
                    choice(PARENT_IDS[:5]),
                    choice([*SEGMENT_NAMES, None]),
                    choice([None, *FOLDER_IDS]),
                ),
                *(choice([None, 0, 3, 3, 3, 2**33]), choice([True, False, None])),
                choice(rules[:6] if segment_id in SEGMENT_IDS[:5] else rules),
            )
            for segment_id in SEGMENT_IDS
        ],
        "v5_entities": _generate_entities(rng, rules),
        "api_responses": _generate_api_responses(rng),
        "memberships": _generate_memberships(rng),
        "kpi_history": _generate_history(rng, [rule or "" for rule in rules]),
        **_generate_retail_tables(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per input table. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
