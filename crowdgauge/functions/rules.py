"""Parse and evaluate segment rules stored as column values.

A rule is a JSON object such as::

    {"type": "And", "conditions": [{"field": "tier", "op": "in", "values": ["gold"]},
                                   {"field": "orders", "op": ">=", "value": 3}]}

Conditions with the same field and operator are merged, so every rule fits a fixed set of operand
columns. A single predicate then evaluates all rules, and the query plan does not grow with the
catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.documents import compact_json, evaluate_once
from crowdgauge.specs import RuleFields

_JSON_RULE_SQL = """
    named_struct(
        'match_all',
        CASE try_variant_get(_document, '$.type', 'string')
            WHEN 'And' THEN true WHEN 'Or' THEN false END,
        'conditions',
        transform(try_variant_get(_document, '$.conditions', 'array<variant>'), c -> named_struct(
            'field', try_variant_get(c, '$.field', 'string'),
            'op', try_variant_get(c, '$.op', 'string'),
            'values',
            CASE WHEN forall(try_variant_get(c, '$.values', 'array<variant>'),
                             v -> schema_of_variant(v) <=> 'STRING')
                THEN try_variant_get(c, '$.values', 'array<string>') END,
            'value',
            CASE WHEN schema_of_variant(try_variant_get(c, '$.value'))
                    RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
                THEN try_variant_get(c, '$.value', 'double') END)))
"""

_INTERSECTION = (
    "reduce({given}, {given}[0], (common, next) -> array_intersect(common, next))"
)
_UNION = "flatten({given})"

# Maps (field kind, operator) to three SQL templates: merge operands under AND, merge operands
# under OR, and compare a profile field with the merged operand.
_OPERATOR_TEMPLATES = {
    ("number", ">="): (
        "array_max({given})",
        "array_min({given})",
        "{field} >= {operand}",
    ),
    ("number", "<"): (
        "array_min({given})",
        "array_max({given})",
        "{field} < {operand}",
    ),
    ("text", "in"): (_INTERSECTION, _UNION, "array_contains({operand}, {field})"),
    ("text", "not_in"): (
        _UNION,
        _INTERSECTION,
        "NOT array_contains({operand}, {field})",
    ),
    ("list", "in"): (
        "{given}",
        f"array({_UNION})",
        "forall({operand}, wanted -> arrays_overlap(wanted, {field}))",
    ),
}
_OPERATOR_NAMES = {">=": "from", "<": "below", "in": "in", "not_in": "not_in"}

# Unroll up to this many conditions per list field, because a SQL lambda disables codegen.
_MAX_UNROLLED_CONDITIONS = 16


class ConditionForm(NamedTuple):
    """A supported combination of field, field kind and operator for a rule condition.

    Conditions on list fields are not merged. If known, `most` is their maximum count per rule.
    """

    field: str
    kind: str
    op: str
    most: int | None = None

    @property
    def column(self) -> str:
        """Name of this form's operand column, which is null for rules that do not use it."""
        return f"_{self.field}_{_OPERATOR_NAMES[self.op]}"

    @property
    def _given(self) -> str:
        return "c.value" if self.kind == "number" else "c.values"

    @property
    def fits_sql(self) -> str:
        """SQL predicate that checks whether condition `c` matches this form."""
        return f"(c.field <=> '{self.field}' AND c.op <=> '{self.op}' AND isnotnull({self._given}))"

    @property
    def operand_sql(self) -> str:
        operands = f"transform(filter(parsed.conditions, c -> {self.fits_sql}), c -> {self._given})"
        and_sql, or_sql, _ = _OPERATOR_TEMPLATES[self.kind, self.op]
        merged = f"IF(parsed.match_all, {and_sql}, {or_sql})".format(given=operands)
        return f"CASE WHEN size({operands}) > 0 THEN {merged} END AS {self.column}"

    @property
    def most_sql(self) -> str:
        """SQL aggregate that computes `most` across rules; null if no rule uses this form."""
        count = f"size({self.column})" if self.kind == "list" else "1"
        return f"max({count}) FILTER (WHERE {self.column} IS NOT NULL)"

    @property
    def test_sql(self) -> str:
        if self.kind == "list" and self.most and self.most <= _MAX_UNROLLED_CONDITIONS:
            # Clamp the index so that a rule with fewer conditions repeats its last one.
            indices = [
                f"least({i}, size({self.column}) - 1)" for i in range(1, self.most)
            ]
            operands = (f"get({self.column}, {index})" for index in ["0", *indices])
            return f"({' AND '.join(f'arrays_overlap({arr}, `{self.field}`)' for arr in operands)})"
        template = _OPERATOR_TEMPLATES[self.kind, self.op][2]
        return template.format(field=f"`{self.field}`", operand=self.column)


def condition_forms(fields: RuleFields) -> list[ConditionForm]:
    """Return all valid condition forms, cheapest to evaluate first."""
    by_kind = {
        "number": (*fields.numbers, *fields.counts),
        "text": fields.texts,
        "list": fields.lists,
    }
    return [
        ConditionForm(field, kind, op)
        for kind, op in _OPERATOR_TEMPLATES
        for field in by_kind[kind]
    ]


def has_valid_forms_sql(fields: RuleFields) -> str:
    """Build a SQL predicate that checks every condition in the `parsed` column has a valid form."""
    is_valid_form = " OR ".join(form.fits_sql for form in condition_forms(fields))
    return f"forall(parsed.conditions, c -> {is_valid_form})"


def read_json_rules(rules: DataFrame, fields: RuleFields) -> DataFrame:
    """Parse `rule` into a `parsed` struct of `match_all` and `conditions`, or null if invalid."""
    is_valid = (
        "parsed.match_all IS NOT NULL AND size(parsed.conditions) > 0 AND "
        + has_valid_forms_sql(fields)
    )
    return (
        rules.withColumn(
            "_document", evaluate_once(F.try_parse_json(compact_json(F.col("rule"))))
        )
        .withColumn("parsed", evaluate_once(F.expr(_JSON_RULE_SQL)))
        .withColumn("parsed", F.expr(f"CASE WHEN {is_valid} THEN parsed END"))
        .drop("_document")
    )


def matches_rule(forms: Sequence[ConditionForm]) -> Column:
    """Check whether a profile matches the rule operands in the same row. Never returns null.

    Comparisons with a null attribute evaluate to unknown, so no condition matches, even `not_in`.
    """
    all_match = " AND ".join(
        f"({form.column} IS NULL OR {form.test_sql})" for form in forms
    )
    any_match = " OR ".join(form.test_sql for form in forms)
    return F.expr(
        f"coalesce(IF(match_all, {all_match or 'true'}, {any_match or 'false'}), false)"
    )
