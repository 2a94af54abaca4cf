"""Detect segment rule changes and report the previous rules.

The three detectors use different comparisons:

* `flag_rule_change` compares with the segment's rule on the previous date. New segments are flagged.
* `flag_unseen_rule` compares with all rules in the previous run. Copied rules are not flagged.
* `rule_change_history` compares with the last rule under the same name. New names are not flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.functions.text import extract_rule_text
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.history import latest_snapshot
from crowdgauge.operators.skew import skew_aware_join, with_previous_value
from crowdgauge.sources.files import materialize
from crowdgauge.sources.responses import SQL_KIND, usable_responses

SEGMENT_RULE = ("segment_id", "segment_query")

_SEGMENT_TIME_WINDOW = f"OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY time)"


def previous_rules(history: DataFrame) -> DataFrame:
    """Return the distinct segment ids and rules of the most recent run."""
    return latest_snapshot(history.select("time", *SEGMENT_RULE))


def _flag_unmatched_rules(
    df: DataFrame, known_rules: DataFrame, time_col: str
) -> DataFrame:
    """Add `query_change`: 1 if `_previous` is set and `known_rules` has no match at that `time_col`."""
    lookup = known_rules.distinct().withColumnRenamed(time_col, "_previous")
    output_cols = [name for name in df.columns if name != "_previous"]
    return df.join(
        lookup.withColumn("_seen", F.lit(True)), lookup.columns, "left"
    ).selectExpr(
        *output_cols, "int(_previous IS NOT NULL AND _seen IS NULL) AS query_change"
    )


def flag_rule_change(
    snapshots: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Add the `query_change` and `date_unixtime` columns required by the history table.

    The flag is 0 if the nearest earlier date, in `snapshots` or in `earlier`, has the same segment
    id with the same rule under any parent name, or if there is no earlier date.
    """
    dfs = [snapshots] if earlier is None else [snapshots, earlier]
    known_rules = union_all(df.select("event_date", *SEGMENT_RULE) for df in dfs)
    # One row per calendar day, regardless of the number of segments.
    dates = (
        known_rules.select("event_date")
        .distinct()
        .selectExpr(
            "event_date", "lag(event_date) OVER (ORDER BY event_date) AS _previous"
        )
    )
    joined = snapshots.join(F.broadcast(dates), "event_date").select(
        *snapshots.columns, "_previous"
    )
    flagged = _flag_unmatched_rules(joined, known_rules, "event_date")
    return flagged.withColumn("date_unixtime", F.col("time").cast("double"))


def flag_against_last_run(snapshot: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Flag one snapshot like `flag_rule_change`, comparing with the latest run in `earlier`, if any."""
    if earlier is None:
        flagged = snapshot.withColumn("query_change", F.lit(0))
    else:
        last_run_rules = previous_rules(earlier).selectExpr(
            *SEGMENT_RULE, "true AS _seen"
        )
        flagged = snapshot.join(last_run_rules, list(SEGMENT_RULE), "left").selectExpr(
            *snapshot.columns, "int(_seen IS NULL) AS query_change"
        )
    return flagged.withColumn("date_unixtime", F.col("time").cast("double"))


def flag_unseen_rule(history: DataFrame) -> DataFrame:
    """Flag rules that no segment had in the previous run. The first run is never flagged."""
    run_times = history.selectExpr("time", "0 AS series").distinct()
    runs = materialize(
        with_previous_value(run_times, "time", "_previous", "series", ["time"]).drop(
            "series"
        )
    )
    rules = history.select("time", *SEGMENT, "event_date", "segment_query")
    joined = skew_aware_join(rules, runs, ["time"], distinct=True)
    return _flag_unmatched_rules(
        joined, history.select("time", "segment_query"), "time"
    )


def rule_change_history(history: DataFrame, key: str = "segment_name") -> DataFrame:
    """Return each rule with the previous one for the same `key` (`last_query`) and a change flag."""
    rules = history.select(
        "time", *SEGMENT, "event_date", "segment_name", "segment_query"
    )
    order_cols = ["event_date", "time", *SEGMENT]
    lagged = with_previous_value(rules, "segment_query", "last_query", key, order_cols)
    return lagged.selectExpr(
        "*", "IF(last_query != segment_query, 1, 0) AS query_change"
    )


def rule_versions(history: DataFrame) -> DataFrame:
    """Collapse a segment's consecutive runs with the same rule into one row, with the prior state."""
    lagged = (
        history.select(
            *SEGMENT, "time", "event_date", "segment_query", "segment_population"
        )
        .distinct()
        .selectExpr(
            "*",
            f"lag(segment_query) {_SEGMENT_TIME_WINDOW} AS previous_query",
            f"lag(segment_population) {_SEGMENT_TIME_WINDOW} AS population_before",
            f"lead(time) {_SEGMENT_TIME_WINDOW} IS NULL AS is_last",
        )
    )
    version_sql = f"int(count_if(previous_query IS DISTINCT FROM segment_query) {_SEGMENT_TIME_WINDOW})"
    return (
        lagged.selectExpr("*", f"{version_sql} AS version")
        .groupBy(*SEGMENT, "version", "segment_query")
        .agg(
            F.expr("min_by(previous_query, time) AS previous_query"),
            F.expr("min_by(event_date, time) AS first_date"),
            F.expr("max_by(event_date, time) AS last_date"),
            F.expr("count(*) AS runs"),
            F.expr("min_by(population_before, time) AS population_before"),
            F.expr("min_by(segment_population, time) AS population_after"),
            F.expr("bool_or(is_last) AS is_latest"),
        )
    )


def harmful_rule_changes(history: DataFrame) -> DataFrame:
    """Return edits where population or spend fell, with the rule to `revert_to` and any revert time."""
    version_starts = (
        history.select(
            *SEGMENT,
            "time",
            "event_date",
            "segment_query",
            "segment_population",
            "spend_total",
        )
        .distinct()
        .selectExpr(
            *SEGMENT,
            "time",
            "event_date",
            "segment_query AS new_query",
            f"lag(segment_query) {_SEGMENT_TIME_WINDOW} AS revert_to",
            f"lag(segment_population) {_SEGMENT_TIME_WINDOW} AS population_before",
            "segment_population AS population_after",
            f"lag(spend_total) {_SEGMENT_TIME_WINDOW} AS spend_before",
            "spend_total AS spend_after",
        )
        .filter("revert_to IS DISTINCT FROM new_query")
    )
    # An edit counts as reverted at the first later version that restores the previous rule text.
    rule_window = Window.partitionBy(*SEGMENT, "new_query").orderBy("time")
    return (
        version_starts.withColumn("returns_at", F.lead("time").over(rule_window))
        .selectExpr(
            "* EXCEPT (returns_at)",
            f"lag(returns_at) {_SEGMENT_TIME_WINDOW} AS reverted_time",
        )
        .filter(
            "population_after < population_before"
            " OR (spend_after < spend_before AND NOT isnan(spend_before))"
        )
    )


def rule_texts(responses: DataFrame) -> DataFrame:
    """Extract a comparable `segment_query` from each usable SQL response, batch or streaming."""
    return usable_responses(responses, [SQL_KIND]).select(
        "response_id",
        "request_id",
        "fetched_at",
        extract_rule_text(F.col("sql")).alias("segment_query"),
    )


def rule_alerts(observed_rules: DataFrame) -> DataFrame:
    """Return the non-null `rule_texts` that differ from the previous one for the same request."""
    order_cols = ["fetched_at", "response_id"]
    lagged = with_previous_value(
        observed_rules, "segment_query", "old_query", "request_id", order_cols
    )
    return lagged.filter("old_query != segment_query").selectExpr(
        "response_id",
        "request_id",
        "fetched_at",
        "old_query",
        "segment_query AS new_query",
    )
