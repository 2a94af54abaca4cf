"""Read behaviour tables and aggregate them to one row of metrics per profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from crowdgauge.columns import PROFILE_ID
from crowdgauge.errors import SettingsError, blame, require_columns
from crowdgauge.functions.dates import TIME_TYPES, epoch_seconds, window_sql
from crowdgauge.functions.numbers import Amount, null_on_error, register_read_amount
from crowdgauge.functions.text import quote_identifier
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.running import median_per_key
from crowdgauge.operators.skew import find_hot_keys
from crowdgauge.sources.inputs import Sources, resolve_table
from crowdgauge.specs import Metric, require_distinct_names
from crowdgauge.windows import ALL_TIME, DateTimeLike, TimeWindow

# Aggregates that can be applied separately to the two components of an `Amount`.
_LINEAR_AGGREGATES = ("sum", "avg", "mean")


def scan_behavior(
    sources: Sources, name: str, key: str = PROFILE_ID, time_col: str = "time"
) -> DataFrame:
    """Load the behaviour table `name` and validate that its key and time columns exist."""
    events = resolve_table(sources, name)
    require_columns(events, [key, time_col], f"source {name}")
    return events


def event_seconds(events: DataFrame, time_col: str = "time") -> Column:
    """Convert the time column of `events` to epoch seconds based on its data type."""
    return epoch_seconds(F.col(time_col), events.schema[time_col].dataType)


def filter_behavior(events: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Filter events by `predicate`, or return them unchanged if it is None."""
    return events if predicate is None else events.filter(predicate)


def filter_window(
    events: DataFrame, window: TimeWindow, time_col: str = "time"
) -> DataFrame:
    """Filter events to `window` with a predicate that can be pushed down to the scan."""
    return events.filter(window_sql(events.schema[time_col], window))


def filter_time_range(
    events: DataFrame,
    time_col: str,
    start: DateTimeLike | None,
    end: DateTimeLike | None,
) -> DataFrame:
    """Filter events from `start` (inclusive) to `end` (exclusive)."""
    return filter_window(events, TimeWindow.between(start, end), time_col)


def filter_lookback(
    events: DataFrame, time_col: str, period: str, anchor: DateTimeLike
) -> DataFrame:
    """Filter events to a lookback period, such as `-30d`, ending at `anchor`."""
    return filter_window(events, TimeWindow.lookback(period, anchor), time_col)


def _metric_predicate_sql(events: DataFrame, metric: Metric, window: TimeWindow) -> str:
    in_window = window_sql(events.schema[metric.time_col], metric.window or window)
    return f"({in_window} AND ({metric.where}))" if metric.where else f"({in_window})"


def _evaluate_metric_value(events: DataFrame, expression: str) -> Column:
    """Evaluate a metric expression as a string, bigint or other number; failing rows yield null."""
    data_type = events.selectExpr(expression).schema[0].dataType
    value = F.expr(null_on_error(expression, data_type))
    if isinstance(data_type, IntegralType | BooleanType):
        return value.cast("bigint")
    if isinstance(data_type, TIME_TYPES):
        return epoch_seconds(value, data_type)
    if isinstance(data_type, NumericType | StringType):
        return value
    raise SettingsError(
        f"{expression} is {data_type.simpleString()}, which is not a number"
    )


def _prepare_metric_inputs(
    events: DataFrame,
    metrics: Sequence[Metric],
    window: TimeWindow,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Select the rows matching any metric, with each metric's active flag and input value.

    Inputs that call `read_amount` are computed as doubles, and as decimals in `<metric>__decimal`.
    """
    predicates = [_metric_predicate_sql(events, metric, window) for metric in metrics]
    if any("read_amount(" in f"{metric.value} {metric.where}" for metric in metrics):
        register_read_amount(events.sparkSession)
    columns = []
    for metric, predicate in zip(metrics, predicates, strict=True):
        # The key null check prevents constant folding of the condition. Without an enclosing
        # condition, Spark would evaluate common subexpressions outside of `null_on_error`.
        is_active = F.expr(
            f"{quote_identifier(metric.key)} IS NOT NULL AND {predicate}"
        )
        inputs = {metric.name: metric.value}
        if "read_amount(" in metric.value:
            decimal_expr = metric.value.replace("read_amount(", "exact_amount(")
            inputs[f"{metric.name}__decimal"] = decimal_expr
        columns.append(is_active.alias(metric.active_column))
        for name, expression in inputs.items():
            columns.append(
                F.when(is_active, _evaluate_metric_value(events, expression)).alias(
                    name
                )
            )
    return filter_behavior(events, " OR ".join(dict.fromkeys(predicates))).select(
        *keep_cols, *columns
    )


def _input_amount(name: str, dtypes: dict[str, str]) -> Amount:
    """Build the `Amount` for metric `name` from the output dtypes of `_prepare_metric_inputs`."""
    value = quote_identifier(name)
    decimal_col = f"{name}__decimal"
    if dtypes[name] == "bigint":
        return Amount(value)
    if dtypes[name] == "string":
        return Amount.of_text(value)
    if decimal_col in dtypes:
        within_tolerance = (
            f"abs({decimal_col} - {value}) <= 1e-6 * (1 + abs({decimal_col}))"
        )
        value = f"IF({within_tolerance}, double({decimal_col}), {value})"
    return Amount.of_number(value)


def _input_amount_sql(name: str, dtypes: dict[str, str]) -> str:
    """Return the result of `_input_amount` as a single SQL expression."""
    amount = _input_amount(name, dtypes)
    return (
        f"double({amount.exact}) + coalesce({amount.rest}, 0D)"
        if amount.rest
        else amount.exact
    )


def _with_sorted_medians(
    inputs: DataFrame, metrics: Sequence[Metric], group_cols: Sequence[str]
) -> DataFrame:
    """Append precomputed `<metric>__median` rows if any group is too large for one task."""
    names = [metric.name for metric in metrics if metric.agg == "median"]
    if not names or inputs.isStreaming or not find_hot_keys(inputs, group_cols):
        return inputs
    values = {
        name: F.expr(_input_amount_sql(name, dict(inputs.dtypes))) for name in names
    }
    medians = (
        median_per_key(inputs, group_cols, values[n], f"{n}__median") for n in names
    )
    return union_all([inputs, *medians])


def _build_aggregations(metric: Metric, dtypes: dict[str, str]) -> list[Column]:
    """Build a metric's per-profile aggregate, plus its `amount` and active flag if not a count."""
    value = _input_amount_sql(metric.name, dtypes)
    amount = _input_amount(metric.name, dtypes)
    if metric.agg == "count" and metric.value == "1":
        return [F.sum(value).alias(metric.name)]
    is_active = F.count_if(metric.active_column) > 0
    agg_prefix = (
        "count(DISTINCT " if metric.agg == "count_distinct" else f"{metric.agg}("
    )
    median_col = f"{metric.name}__median"
    agg_sql = f"max({median_col})" if median_col in dtypes else f"{agg_prefix}{value})"
    if metric.is_count:
        return [F.when(is_active, F.expr(agg_sql)).alias(metric.name)]
    if metric.agg in _LINEAR_AGGREGATES and amount.rest:
        result = amount.apply(f"{metric.agg}({{}})")
    elif metric.agg in ("sum", "min", "max") and not amount.rest:
        result = Amount(agg_sql)
    else:
        result = Amount.of_number(
            f"IF(count_if({metric.active_column}) > 0, {agg_sql}, NULL)"
        )
    metric_value = result.as_double() if result.rest else F.expr(result.exact)
    active_flag = is_active.alias(metric.active_column)
    return [metric_value.alias(metric.name), *result.columns(metric.name), active_flag]


def aggregate_source_metrics(
    events: DataFrame,
    metrics: Sequence[Metric],
    window: TimeWindow = ALL_TIME,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all metrics of one batch or streaming table in a single pass.

    Returns one row per non-null key and `by` columns. Each metric has its value (null for a profile
    without a matching event) and the columns its `amount` and `active_sql` require. Partial
    aggregation reduces even a hot profile to one row per task before the shuffle. Medians cannot
    be reduced this way, so a hot profile triggers a second pass with a distributed sort.
    """
    keys = {metric.key for metric in metrics}
    if len(keys) != 1:
        raise SettingsError("metrics that are aggregated together must share one key")
    group_cols = [*keys, *by]
    with blame(f"metric {', '.join(metric.name for metric in metrics)}"):
        keyed_events = events.filter(F.col(group_cols[0]).isNotNull())
        inputs = _prepare_metric_inputs(keyed_events, metrics, window, group_cols)
        inputs = _with_sorted_medians(inputs, metrics, group_cols)
        dtypes = dict(inputs.dtypes)
        aggregates = [
            column
            for metric in metrics
            for column in _build_aggregations(metric, dtypes)
        ]
        return inputs.groupBy(*group_cols).agg(*aggregates)


def group_metrics_by_source(
    sources: Sources, metrics: Sequence[Metric]
) -> list[tuple[DataFrame, list[Metric]]]:
    """Group metrics by source, key and time column, and pair each group with its table."""
    require_distinct_names(metrics)
    groups: dict[tuple[str, str, str], list[Metric]] = {}
    for metric in metrics:
        groups.setdefault((metric.source, metric.key, metric.time_col), []).append(
            metric
        )
    return [
        (scan_behavior(sources, *scan_args), group)
        for scan_args, group in groups.items()
    ]


def merge_sources(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge per-table aggregates into one wide row per key found in any of them."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(dfs)
    metric_cols = [
        quote_identifier(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in metric_cols)
    )


def profile_metrics(
    sources: Sources, metrics: Sequence[Metric], window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Run `aggregate_source_metrics` once per table and merge the results on their shared key."""
    if len({metric.key for metric in metrics}) > 1:
        raise SettingsError("metrics that are aggregated together must share one key")
    aggregates = [
        aggregate_source_metrics(events, group, window)
        for events, group in group_metrics_by_source(sources, metrics)
    ]
    return merge_sources(aggregates, [metrics[0].key])


def source_health(
    sources: Sources,
    metrics: Sequence[Metric],
    profiles: DataFrame,
    valid_window: TimeWindow,
) -> DataFrame:
    """Count each metric source's rows by data quality status, showing which are usable for KPIs.

    Each row gets the first status that applies: `no_key`, `no_time`, `out_of_range` (outside
    `valid_window`), `unknown_profile` or `ok`.
    """
    reports = []
    for events, (metric, *_) in group_metrics_by_source(sources, metrics):
        event_time = event_seconds(events, metric.time_col)
        invalid_reason = (
            F.when(F.col(metric.key).isNull(), "no_key")
            .when(event_time.isNull(), "no_time")
            .when(
                ~F.expr(window_sql(events.schema[metric.time_col], valid_window)),
                "out_of_range",
            )
        )
        per_key = events.groupBy(metric.key, invalid_reason.alias("fault")).agg(
            F.count("*").alias("row_count"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
        known_keys = (
            profiles.select(metric.key).distinct().withColumn("known", F.lit("ok"))
        )
        status = F.coalesce("fault", "known", F.lit("unknown_profile"))
        reports.append(
            per_key.join(known_keys, metric.key, "left")
            .groupBy(F.lit(metric.source).alias("source"), status.alias("status"))
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count(metric.key).alias("profile_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
    return union_all(reports)
