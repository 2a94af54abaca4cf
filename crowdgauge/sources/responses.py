"""Parse raw JSON responses from the catalog API into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdgauge.functions.documents import (
    compact_json,
    json_string,
    evaluate_once,
    parse_json_strict,
    protect_scalars,
    read_id,
    restore_scalars,
    unescape_supplementary,
)

SQL_KIND = "segment_query"

# The element schema for each response kind. Ids are variants because only JSON strings are valid
# ids; a rule is declared as a string to get its JSON text.
ELEMENT_SCHEMAS = {
    "v4_parents": "id variant, name string, population bigint, rootFolderId variant",
    "v5_parents": "id variant, type string",
    "v4_folders": "id variant, name string",
    "v4_segments": (
        "id variant, name string, segmentFolderId variant, population bigint, realtime boolean, "
        "rule string"
    ),
    "v5_entities": (
        "id variant, type string, "
        "attributes struct<name: string, population: bigint, rule: string>, "
        "relationships struct<parentFolder: struct<data: struct<id: variant>>>"
    ),
}
CATALOG_KINDS = tuple(ELEMENT_SCHEMAS)

# Maps each output column to its field path in every response kind that provides it.
_RECORD_FIELDS = {
    "id": [f"{kind}.id" for kind in CATALOG_KINDS],
    "type": ["v5_parents.type", "v5_entities.type"],
    "name": [
        "v4_parents.name",
        "v4_folders.name",
        "v4_segments.name",
        "v5_entities.attributes.name",
    ],
    "folder_id": [
        "v4_parents.rootFolderId",
        "v4_segments.segmentFolderId",
        "v5_entities.relationships.parentFolder.data.id",
    ],
    "population": [
        "v4_parents.population",
        "v4_segments.population",
        "v5_entities.attributes.population",
    ],
    "realtime": ["v4_segments.realtime"],
    "rule": ["v4_segments.rule", "v5_entities.attributes.rule"],
}


def read_exported_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/<kind>/<request id>.json` files into the response table schema."""
    raw_df = spark.read.text(f"{folder}/*/*.json", wholetext=True)
    path = F.col("_metadata.file_path")
    return raw_df.select(
        F.xxhash64(path).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("kind"),
        F.regexp_extract(path, r"([^/]+)\.json$", 1).alias("request_id"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )


def parse_responses(responses_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse and validate responses of the given kinds.

    Adds `items` (the text of each array element after `protect_scalars`) or `sql`, and `reason`,
    which is null for a valid response and holds the rejection reason otherwise.
    """
    kind, body = F.col("kind"), F.col("body")
    protected_body = protect_scalars(body)
    v4_items = parse_json_strict(protected_body, "array<string>", '["end"]')
    v5_items = parse_json_strict(
        protected_body, "struct<`|data`: array<string>>", '{"|data": ["end"]}'
    )["|data"]
    statement = parse_json_strict(body, "struct<sql: variant>", '{"sql": "end"}')["sql"]
    content = F.struct(
        F.when(kind.startswith("v4_"), v4_items)
        .when(kind.startswith("v5_"), v5_items)
        .alias("items"),
        F.when(kind == SQL_KIND, statement).alias("sql"),
    )
    reason = (
        F.when(~F.col("status").eqNullSafe(200), "failed_request")
        .when(F.expr("items IS NOT NULL OR sql IS NOT NULL"), None)
        .when(F.expr("coalesce(trim(body), '') = ''"), "empty_body")
        .when(compact_json(body).isNull(), "malformed_json")
        .otherwise("wrong_shape")
    )
    return (
        responses_df.filter(kind.isin(*kinds))
        .withColumn("content", evaluate_once(content))
        .select(
            *responses_df.columns,
            "content.items",
            json_string(F.col("content.sql")).alias("sql"),
        )
        .withColumn("reason", reason)
    )


def usable_responses(responses_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return successful responses whose entire body is JSON with the expected outer structure."""
    parsed_df = parse_responses(responses_df, kinds)
    return parsed_df.filter(F.col("reason").isNull()).drop("status", "body", "reason")


def unusable_responses(
    responses_df: DataFrame, kinds: Sequence[str] = CATALOG_KINDS
) -> DataFrame:
    """Return invalid responses with their original columns and a rejection `reason`."""
    parsed_df = parse_responses(responses_df, kinds)
    return parsed_df.filter(F.col("reason").isNotNull()).drop("items", "sql")


def latest_responses(valid_df: DataFrame) -> DataFrame:
    """Return the latest response for each request."""
    recency_window = Window.partitionBy("kind", "request_id").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    ranked_df = valid_df.withColumn("age", F.row_number().over(recency_window))
    return ranked_df.filter("age = 1").drop("age")


def _parse_if_kind(kind: str) -> Column:
    element = F.from_json(restore_scalars(F.col("item")), ELEMENT_SCHEMAS[kind])
    return F.when(F.col("kind") == kind, element).alias(kind)


def _raw_rule_text() -> Column:
    """Extract an element's rule text from the protected item to preserve its numeric literals."""
    v4_rule, v5_rule = (
        F.get_json_object("item", f"${path}.|rule") for path in ("", ".|attributes")
    )
    raw_rule = restore_scalars(
        F.when(F.col("kind") == "v4_segments", v4_rule).otherwise(v5_rule)
    )
    is_object = F.col("rule").startswith("{") & raw_rule.startswith("{")
    return unescape_supplementary(F.when(is_object, raw_rule).otherwise(F.col("rule")))


def parse_elements(valid_df: DataFrame) -> DataFrame:
    """Explode each response into one typed record per JSON object, with its array `position`.

    All five response kinds share one schema; columns that do not apply to a kind are null.
    """
    passthrough_cols = [
        name for name in valid_df.columns if name not in ("items", "sql")
    ]
    fields = [F.coalesce(*paths).alias(name) for name, paths in _RECORD_FIELDS.items()]
    return (
        valid_df.select(
            *passthrough_cols, F.posexplode("items").alias("position", "item")
        )
        .filter(F.col("item").startswith("{"))
        .withColumn(
            "element", evaluate_once(F.struct(*map(_parse_if_kind, CATALOG_KINDS)))
        )
        .select(*passthrough_cols, "position", "item", "element.*")
        .select(*passthrough_cols, "position", "item", *fields)
        .withColumns(
            {
                "id": read_id(json_string(F.col("id"))),
                "folder_id": read_id(json_string(F.col("folder_id"))),
                "rule": _raw_rule_text(),
            }
        )
        .drop("item")
    )


def read_catalog_json(responses_df: DataFrame) -> DataFrame:
    """Parse the elements of all valid catalog responses, without deduplicating responses."""
    valid_df = usable_responses(responses_df, CATALOG_KINDS).select(
        "response_id", "kind", "items"
    )
    return parse_elements(valid_df).select(
        "response_id", "position", "kind", *_RECORD_FIELDS
    )


def to_export_tables(records_df: DataFrame) -> dict[str, DataFrame]:
    """Split records with a non-null id into the five catalog export tables."""
    requested_parent_id = read_id(F.col("request_id")).alias("ps_id")
    folder_id = F.col("folder_id")
    columns_by_kind = {
        "v4_parents": ["name", "population", folder_id.alias("root_folder_id")],
        "v5_parents": [],
        "v4_folders": [requested_parent_id, "name"],
        "v4_segments": [
            requested_parent_id,
            "name",
            folder_id.alias("segment_folder_id"),
            "population",
            "realtime",
            "rule",
        ],
        "v5_entities": [
            "type",
            folder_id.alias("parent_folder_id"),
            F.struct("name", "population", "rule").alias("attributes"),
        ],
    }
    valid_df = records_df.filter(
        "id IS NOT NULL AND (kind != 'v5_entities' OR type IS NOT NULL)"
    )
    return {
        kind: valid_df.filter(F.col("kind") == kind).select("id", *columns)
        for kind, columns in columns_by_kind.items()
    }
