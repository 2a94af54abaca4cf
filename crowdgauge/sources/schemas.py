"""Explicit schemas for inputs with a fixed structure."""

CATALOG_EXPORT_SCHEMAS = {
    "v4_parents": "id bigint, name string, population bigint, root_folder_id bigint",
    "v5_parents": "id bigint",
    "v4_folders": "id bigint, ps_id bigint, name string",
    "v4_segments": (
        "id bigint, ps_id bigint, name string, segment_folder_id bigint, population bigint, "
        "realtime boolean, rule string"
    ),
    "v5_entities": (
        "id bigint, type string, parent_folder_id bigint, "
        "attributes struct<name: string, population: bigint, rule: string>"
    ),
}

# Accounts that never migrated to v5 do not have these exports.
OPTIONAL_INPUTS = ("v5_parents", "v5_entities")

API_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, kind string, request_id string, status int, "
    "body string"
)

BATCH_SCHEMAS = {**CATALOG_EXPORT_SCHEMAS, "api_responses": API_RESPONSES_SCHEMA}

# Batch reads infer the event tables' schemas from the source so that missing columns are detected.
STREAM_SCHEMAS = {
    "api_responses": API_RESPONSES_SCHEMA,
    "pageviews": (
        "profile_id string, time bigint, url string, seconds_on_page int, loaded_at timestamp"
    ),
    "purchases": (
        "order_id bigint, profile_id string, alt_id string, time bigint, order_value string, "
        "quantity int, loaded_at timestamp"
    ),
    "email_activity": (
        "profile_id string, time bigint, event_type string, campaign string, loaded_at timestamp"
    ),
}


def run_schema(metric_names: list[str]) -> str:
    """Return the DDL schema of a run's KPI rows, before rule changes are flagged."""
    kpi_fields = ", ".join(
        f"{name}_uniques bigint, {name}_total double, {name}_average double"
        for name in metric_names
    )
    return (
        "event_date date, time bigint, ps_name string, ps_population bigint, v5_flag int, "
        "folder_name string, segment_id bigint, segment_name string, segment_population bigint, "
        f"segment_query string, {kpi_fields}"
    )
