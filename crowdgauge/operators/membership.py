"""Build and compare segment membership tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, PROFILE_ID, SEGMENT, SEGMENT_ATTRIBUTES
from crowdgauge.errors import SettingsError, blame
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.behavior import profile_metrics
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric
from crowdgauge.windows import ALL_TIME, TimeWindow

# More predicates than this in one projection make Spark's generated code too large.
RULES_PER_SCAN = 200

NamedRules = Mapping[str | int, Column | str]


def tag_members(
    members: DataFrame, audiences: Audiences, profiles: DataFrame
) -> DataFrame:
    """Expand each audience's members to all of its segments and add the segment attributes.

    Names are joined last, so that earlier shuffles carry only ids.
    """
    return audiences.per_segment(members, SEGMENT_ATTRIBUTES, profiles)


def build_membership(
    audiences: Audiences, sources: Sources, identity_keys: Sequence[str] = IDENTITY_KEYS
) -> DataFrame:
    """The member list: one row per selected segment and distinct pair of identity keys."""
    members = audiences.members(sources["profiles"], sources, [*identity_keys, "ps_id"])
    return tag_members(members, audiences, sources["profiles"])


def segment_members(
    profiles: DataFrame,
    rules: NamedRules,
    id_cols: Sequence[str] = IDENTITY_KEYS,
    label: str = "rule_name",
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Return the distinct `id_cols` matching each caller-supplied rule, with its name in `label`.

    A rule is a Spark SQL predicate or a `Column` over `profiles`. It is executed as written, so it
    must come from a trusted source.
    """
    if not rules:
        raise SettingsError("at least one rule is needed")
    label_exprs = []
    for name, rule in rules.items():
        with blame(f"rule {name}"):
            predicate = F.expr(rule) if isinstance(rule, str) else rule
            profiles.filter(predicate)
        label_exprs.append(F.when(predicate, F.lit(name)))
    scans = (
        profiles.select(F.explode(F.array(*batch)).alias(label), *id_cols)
        for batch in batched(label_exprs, rules_per_scan)
    )
    return union_all(scans).filter(F.col(label).isNotNull()).distinct()


def behavior_segment_members(
    profiles: DataFrame,
    sources: Sources,
    features: Sequence[Metric],
    rules: NamedRules,
    window: TimeWindow = ALL_TIME,
    id_cols: Sequence[str] = IDENTITY_KEYS,
    label: str = "rule_name",
) -> DataFrame:
    """Like `segment_members`, but rules may also reference `features` (per-profile metrics).

    For a profile without matching events, counts are 0 and all other features are null.
    """
    key = features[0].key
    feature_values = profile_metrics(sources, features, window).select(
        key, *(f.name for f in features)
    )
    count_cols = [feature.name for feature in features if feature.is_count]
    enriched = skew_aware_join(profiles, feature_values, [key], "left").fillna(
        0, count_cols
    )
    return segment_members(enriched, rules, id_cols, label)


def compare_membership(
    old: DataFrame, new: DataFrame, key: str = PROFILE_ID
) -> DataFrame:
    """Diff two membership tables, returning the segment, key, `change` and `members` count.

    Members who `joined` or `departed` get one row each. Those `unchanged`, or `updated` in another
    column, are only counted. Rows are compared by hash to keep names out of the shuffle.
    """
    row_hash = F.xxhash64(*new.columns)
    hashed = union_all(
        df.select(*SEGMENT, key, row_hash.alias(side))
        for side, df in (("old", old), ("new", new))
    )
    change_sql = """
        CASE WHEN count(old) = 0 THEN 'joined'
             WHEN count(new) = 0 THEN 'departed'
             WHEN count(old) != count(new) OR bit_xor(old) != bit_xor(new) THEN 'updated'
             ELSE 'unchanged' END
    """
    turnover_key = F.when(F.col("change").isin("joined", "departed"), F.col(key))
    return (
        hashed.groupBy(*SEGMENT, key)
        .agg(F.expr(change_sql).alias("change"))
        .groupBy(*SEGMENT, turnover_key.alias(key), "change")
        .agg(F.count(key).alias("members"))
    )


def membership_turnover(changes: DataFrame) -> DataFrame:
    """Count the members who stayed in, joined and left each segment, from `compare_membership`."""
    return (
        changes.filter("members > 0")
        .groupBy(*SEGMENT)
        .agg(
            F.expr("sum(IF(change IN ('unchanged', 'updated'), members, 0)) AS stayed"),
            F.expr("count_if(change = 'joined') AS joined"),
            F.expr("count_if(change = 'departed') AS departed"),
        )
    )
