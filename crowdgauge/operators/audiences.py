"""Evaluate any number of catalog rules in one join with the profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS
from crowdgauge.errors import require_columns
from crowdgauge.functions.rules import condition_forms, read_json_rules, matches_rule
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import (
    skew_aware_join,
    find_hot_keys,
    is_broadcastable,
    salted_join,
    repartition_for_fan_out,
)
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import RuleFields

RuleReader = Callable[[DataFrame, RuleFields], DataFrame]

# Estimated rule count for a large parent; only used to tune its number of salt buckets.
_RULES_PER_PARENT = 20


def event_counts(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Count rows per non-null key in each named table. Supports batch and streaming input."""
    events = union_all(
        table.select(key, F.lit(True).alias(name)) for name, table in tables.items()
    )
    counts = (F.count(name).alias(name) for name in tables)
    return events.filter(F.col(key).isNotNull()).groupBy(key).agg(*counts)


class Audiences:
    """Valid segment rules, deduplicated and compiled for evaluation against profiles.

    Segments with the same parent and rule, such as the v4 and v5 listing of one segment, are one
    *audience* and are evaluated once. Rules are never collected: they are parsed by Spark and
    joined to the profiles of their parent, using a broadcast join if they are small enough and
    otherwise salting the large parents.

    Attributes:
        segments: The input rows with an added `audience_id`: a hash of the parent and rule,
            or null if the rule is invalid.
    """

    def __init__(
        self,
        segments: DataFrame,
        fields: RuleFields = RuleFields(),
        read_rules: RuleReader = read_json_rules,
    ) -> None:
        """Compile the rules. `segments` requires `ps_id` and `rule`; other columns pass through."""
        forms = condition_forms(fields)
        compiled = materialize(
            read_rules(segments, fields).selectExpr(
                *segments.columns,
                "IF(parsed IS NULL, NULL, unhex(md5(concat(ps_id, ' ', rule)))) AS audience_id",
                "parsed.match_all",
                *(form.operand_sql for form in forms),
            )
        )
        max_counts = compiled.selectExpr(*(form.most_sql for form in forms)).first()
        self._forms = [
            form._replace(most=count) for form, count in zip(forms, max_counts) if count
        ]
        used_fields = dict.fromkeys(form.field for form in self._forms)
        self._counted = {
            name: fields.counts[name] for name in used_fields if name in fields.counts
        }
        self._attributes = [name for name in used_fields if name not in fields.counts]
        self._rules = (
            compiled.filter("audience_id IS NOT NULL")
            .select(
                "audience_id",
                "ps_id",
                "match_all",
                *(form.column for form in self._forms),
            )
            .distinct()
        )
        self.segments = compiled.select(*segments.columns, "audience_id")

    def invalid(self) -> DataFrame:
        """Return the segments whose rule cannot be evaluated. These have no members."""
        return self.segments.filter("audience_id IS NULL").drop("audience_id")

    def verdicts(
        self,
        profiles: DataFrame,
        counts: DataFrame | None,
        id_cols: Sequence[str],
        changes_only: bool = False,
    ) -> DataFrame:
        """Evaluate `is_member` for each profile record and each audience of its parent.

        `counts` is the output of `event_counts` keyed by `id_cols[0]`; if None, all counts are 0.
        `changes_only` limits evaluation to profiles in `counts` and audiences that use counts.
        """
        required_cols = dict.fromkeys(["ps_id", *id_cols, *self._attributes])
        require_columns(profiles, required_cols, "the profile table")
        profiles = profiles.select(*required_cols)
        rules = self._rules
        count_cols = list(self._counted)

        if counts is None:
            records = profiles.withColumns({name: F.lit(0) for name in count_cols})
        else:
            how = "inner" if changes_only else "left"
            records = skew_aware_join(profiles, counts, id_cols[:1], how).fillna(
                0, count_cols
            )
        if changes_only:
            operands = [form.column for form in self._forms if form.field in count_cols]
            rules = rules.filter(
                " OR ".join(f"{name} IS NOT NULL" for name in operands) or "false"
            )

        if is_broadcastable(rules):
            records = repartition_for_fan_out(
                records, id_cols, profiles, _RULES_PER_PARENT
            )
            joined = records.join(F.broadcast(rules), "ps_id")
        else:
            hot_parents = find_hot_keys(profiles, ["ps_id"], _RULES_PER_PARENT)
            joined = salted_join(records, rules, ["ps_id"], hot_parents)
        return joined.select(
            "audience_id", *id_cols, matches_rule(self._forms).alias("is_member")
        )

    def members(
        self,
        profiles: DataFrame,
        sources: Sources,
        id_cols: Sequence[str] = IDENTITY_KEYS,
    ) -> DataFrame:
        """Return the distinct `id_cols` per audience, reading only tables used by count rules."""
        tables = {name: sources[table] for name, table in self._counted.items()}
        counts = event_counts(tables, id_cols[0]) if tables else None
        evaluated = self.verdicts(profiles, counts, id_cols)
        return evaluated.filter("is_member").drop("is_member").distinct()

    def per_segment(
        self, df: DataFrame, columns: Sequence[str], profiles: DataFrame | None = None
    ) -> DataFrame:
        """Fan out each audience row to all of its segments, adding the given segment columns.

        Detecting hot audiences in `df` recomputes it. If it has a `ps_id`, pass its source
        `profiles` to detect skew there instead: only a large parent can have large audiences.
        """
        valid_segments = self.segments.filter("audience_id IS NOT NULL")
        if profiles is None:
            segment_lookup = valid_segments.select("audience_id", *columns)
            return skew_aware_join(df, segment_lookup, ["audience_id"]).drop(
                "audience_id"
            )
        join_keys = ["ps_id", "audience_id"]
        segment_lookup = valid_segments.select(*dict.fromkeys([*join_keys, *columns]))
        hot_parents = (
            {}
            if is_broadcastable(segment_lookup)
            else find_hot_keys(profiles, ["ps_id"])
        )
        joined = salted_join(
            df, segment_lookup, join_keys, hot_parents, hot_on=["ps_id"]
        )
        return joined.select(*df.drop(*join_keys).columns, *columns)
