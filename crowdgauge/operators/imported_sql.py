"""Compute segment membership from the SQL generated by the rule service.

Running each statement separately would scan the profiles once per segment. Nearly all statements
are a flat list of a few condition types, so those are parsed with regexes and evaluated together,
like catalog rules. All other statements fall back to Spark SQL, in `sql_scans`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS
from crowdgauge.errors import SettingsError
from crowdgauge.functions.documents import evaluate_once, read_id
from crowdgauge.functions.rules import has_valid_forms_sql
from crowdgauge.operators.audiences import Audiences, RuleReader
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.operators.sql_scans import (
    PARENT_TABLES,
    TABLE_PATTERN,
    STRING_LITERAL_PATTERN,
    run_statements,
)
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources, resolve_table
from crowdgauge.sources.responses import SQL_KIND, latest_responses, usable_responses
from crowdgauge.specs import RuleFields

# The service uses the alias `a` for the table a statement selects its records from.
_SELECT_FROM_PATTERN = r"(?>select\s[^()']*?\sfrom\s+)"
_FILTER_QUERY_PATTERN = (
    rf"(?is)\A\s*{_SELECT_FROM_PATTERN}({TABLE_PATTERN})\s+a\b(?:\s+where\b(.+))?\s*\z"
)
_KEY_SUBQUERY_PATTERN = rf"(?is)\A\s*a\.(\w+)\s+in\s*\(select\s+a\.\1\s+from\s+({TABLE_PATTERN})\s+a\s+where\b(.+)\)\s*\z"

_STRING_LIST_PATTERN = (
    rf"\s*{STRING_LITERAL_PATTERN}(?:\s*,\s*{STRING_LITERAL_PATTERN})*+\s*"
)
_NUMERIC_BOUND_PATTERN = r"\s*(?:>=|<)\s*-?[0-9]+(?:\.[0-9]+)?"


class ImportedMembers(NamedTuple):
    """`segment_id`, `ps_id` and identity keys of the members; and the statements left unrun."""

    members: DataFrame
    rejected: DataFrame


def latest_statements(responses: DataFrame) -> DataFrame:
    """Return `segment_id` and `sql` from the latest usable response for each segment."""
    latest = latest_responses(usable_responses(responses, [SQL_KIND]))
    return latest.select(
        read_id(F.col("request_id")).alias("segment_id"), "sql"
    ).dropna()


def _condition_pattern(key: str) -> str:
    event_count = rf"\(select\s+count\(\*\)\s+from\s+{TABLE_PATTERN}\s+b\s+where\s+b\.{key}\s*=\s*a\.{key}\)"
    return (
        rf'(?i)a\."\w+"{_NUMERIC_BOUND_PATTERN}|{event_count}{_NUMERIC_BOUND_PATTERN}|a\."\w+"\s+(?:not\s+)?in\s*\({_STRING_LIST_PATTERN}\)'
        rf'|arrays_overlap\(a\."\w+",\s*array\[{_STRING_LIST_PATTERN}\]\)'
    )


def _parse_condition(condition_sql: Column, fields: RuleFields) -> Column:
    """Parse a match of `_condition_pattern` into the condition struct used by catalog rules."""
    stripped_sql = F.regexp_replace(condition_sql, STRING_LITERAL_PATTERN, "")
    field = F.regexp_extract(stripped_sql, r'a\."(\w+)"', 1)
    field = F.when(~field.isin(*fields.counts), field)
    for name, table in fields.counts.items():
        field = F.when(
            F.regexp_extract(stripped_sql, TABLE_PATTERN, 2) == table, name
        ).otherwise(field)
    op = (
        F.when(stripped_sql.contains(">="), ">=")
        .when(stripped_sql.contains("<"), "<")
        .when(stripped_sql.rlike(r"(?i)\snot\s"), "not_in")
        .otherwise("in")
    )
    values = F.transform(
        F.regexp_extract_all(condition_sql, F.lit(STRING_LITERAL_PATTERN), 0),
        lambda literal: F.regexp_replace(literal, r"\A'|'\z|'(')", "$1"),
    )
    value = F.regexp_extract(stripped_sql, r"-?[0-9.]+\z", 0).try_cast("double")
    return F.struct(
        field.alias("field"),
        op.alias("op"),
        values.alias("values"),
        value.alias("value"),
    )


def _flat_condition_reader(key: str) -> RuleReader:
    """Build a parser for all-`and` or all-`or` conditions; an empty rule matches every record."""
    pattern = _condition_pattern(key)

    def is_joined_by(operator: str) -> Column:
        chain = rf"\s*#(?:\s+{operator}\s+#)*+\s*"
        masked_rule = F.regexp_replace(F.translate("rule", "#", "_"), pattern, "#")
        return masked_rule.rlike(rf"(?i)\A(?:{chain}|\s*\({chain}\)\s*)?\z")

    def parse_rules(rules: DataFrame, fields: RuleFields) -> DataFrame:
        match_all = F.when(is_joined_by("and"), True).when(is_joined_by("or"), False)
        conditions = F.transform(
            F.regexp_extract_all("rule", F.lit(pattern), 0),
            lambda condition_sql: _parse_condition(condition_sql, fields),
        )
        parsed = F.struct(match_all.alias("match_all"), conditions.alias("conditions"))
        is_valid_sql = f"parsed.match_all IS NOT NULL AND {has_valid_forms_sql(fields)}"
        return rules.withColumn("parsed", evaluate_once(parsed)).withColumn(
            "parsed", F.expr(f"CASE WHEN {is_valid_sql} THEN parsed END")
        )

    return parse_rules


def _classify_statements(
    statements: DataFrame, identity_keys: Sequence[str]
) -> DataFrame:
    """Add `ps_id` and, for statements that cannot be run, a rejection `reason`.

    A statement that filters a parent table also gets `table`, its WHERE clause as `condition`, and
    that clause split into `rule` and `shared_key`. A statement with a shared key is a semi-join: it
    selects every record with the same value of that identity key as a record matching the rule.
    """
    parent_ids = (
        F.regexp_extract("sql", pattern, 1)
        for pattern in (rf"{TABLE_PATTERN}\s+a\b", TABLE_PATTERN)
    )
    ps_id = F.coalesce(*map(read_id, parent_ids))
    source, table, where = (
        F.regexp_extract("sql", _FILTER_QUERY_PATTERN, group) for group in (1, 3, 4)
    )
    key, inner_source, inner_where = (
        F.regexp_extract("rule", _KEY_SUBQUERY_PATTERN, group) for group in (1, 2, 5)
    )
    has_shared_key = key.isin(*identity_keys) & (inner_source == source)
    return statements.withColumns(
        {
            "ps_id": ps_id,
            "reason": F.when(F.isnull("sql"), "no_sql").when(
                ps_id.isNull(), "unknown_parent"
            ),
            "table": table,
            "rule": F.when(ps_id.isNotNull() & table.isin(*PARENT_TABLES), where),
        }
    ).withColumns(
        {
            "condition": F.expr("IF(rule = '', 'true', rule)"),
            "shared_key": F.when(has_shared_key, key),
            "rule": F.when(has_shared_key, inner_where).otherwise(F.col("rule")),
        }
    )


def _evaluate_flat_rules(
    audiences: Audiences,
    records: DataFrame,
    sources: Sources,
    identity_keys: Sequence[str],
) -> list[DataFrame]:
    members = materialize(audiences.members(records, sources, identity_keys))
    matched = audiences.per_segment(members, ["segment_id", "ps_id", "shared_key"])
    member_dfs = [matched.filter("shared_key IS NULL")]
    for (key,) in audiences.segments.select("shared_key").dropna().distinct().collect():
        key_values = matched.filter(F.col("shared_key") == key).select(
            "segment_id", "ps_id", key
        )
        candidates = records.select("ps_id", *identity_keys).dropna(subset=key)
        member_dfs.append(
            skew_aware_join(
                candidates, key_values.distinct(), ["ps_id", key]
            ).distinct()
        )
    return member_dfs


def imported_sql_members(
    statements: DataFrame,
    sources: Sources,
    fields: RuleFields = RuleFields(),
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> ImportedMembers:
    """The distinct identity keys that each segment's `sql` selects, whatever its select list.

    `statements` has one row per `segment_id` and must come from a trusted service. They may read
    any table of `sources`. One that names another table, that Spark cannot resolve or that fails
    on some row is rejected with a reason, and does not affect the others.
    """
    classified, member_dfs = _classify_statements(statements, identity_keys), []
    remaining = classified
    for table, source_name in PARENT_TABLES.items():
        try:
            records = resolve_table(sources, source_name)
        except SettingsError:
            continue
        table_statements = classified.filter(F.col("table") == table)
        audiences = Audiences(
            table_statements, fields, _flat_condition_reader(identity_keys[0])
        )
        member_dfs += _evaluate_flat_rules(audiences, records, sources, identity_keys)
        remaining = union_all(
            [remaining.filter(~F.col("table").eqNullSafe(table)), audiences.invalid()]
        )
    remaining = materialize(remaining)
    members, rejected = run_statements(
        remaining.filter("reason IS NULL"), sources, identity_keys
    )
    reasons = remaining.select("segment_id", "reason").dropna().unionByName(rejected)
    return ImportedMembers(
        union_all(
            df.select("segment_id", "ps_id", *identity_keys)
            for df in [*member_dfs, members]
        ),
        remaining.select("segment_id", "sql").join(reasons, "segment_id"),
    )
