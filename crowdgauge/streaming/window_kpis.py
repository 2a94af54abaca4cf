"""Compute segment KPIs over tumbling or sliding event-time windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.operators.behavior import event_seconds, aggregate_source_metrics
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.kpis import ROWS_PER_SERIES, unpivot_metrics
from crowdgauge.operators.ledger import sum_entries, kpis_from_measures, signed_measures
from crowdgauge.operators.skew import find_hot_keys, salted_join
from crowdgauge.parallel import run_concurrently
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import empty_frame
from crowdgauge.sources.tables import Table, Warehouse
from crowdgauge.specs import Metric
from crowdgauge.streaming.runner import foreach_batch_writer, run_available_now
from crowdgauge.streaming.sinks import BatchLog, UpsertTable
from crowdgauge.windows import DAY

RESULTS_SCHEMA = (
    "window_start timestamp, ps_name string, segment_id bigint, metric string, uniques bigint, "
    "total double, average double"
)

_FIRST_MONDAY = 4 * DAY
_MIN_EPOCH_SECONDS = -(2**63)
_SUM_KEYS = ["start", *SEGMENT, "edition"]


@dataclass(frozen=True)
class Windowing:
    """Windows of `length` seconds starting every `slide` seconds, aligned to a Monday 00:00 UTC.

    An event is *on time* if its ingestion lag is between 0 and `delay` seconds. Files may arrive
    out of load order by up to `disorder` seconds.
    """

    length: int = DAY
    slide: int = DAY
    delay: int = 3 * DAY
    disorder: int = 30 * DAY

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or min(self.delay, self.disorder) < 0:
            raise SettingsError(
                "windows need 0 < slide <= length, and no negative allowance"
            )

    def counts(
        self, events: DataFrame, time_col: str, latest_start: int | None
    ) -> Column:
        """Return a predicate for on-time events whose windows are still open given `latest_start`.

        Only these events open windows, so clock skew cannot advance the watermark prematurely.
        """
        event_time = event_seconds(events, time_col)
        lag = F.try_subtract(
            F.unix_micros("loaded_at"), F.try_multiply(event_time, F.lit(10**6))
        )
        is_open = event_time >= self.oldest_open(latest_start) + self.length
        return F.coalesce(lag.between(0, self.delay * 10**6) & is_open, F.lit(False))

    def oldest_open(self, latest_start: int | None) -> int:
        """Return the watermark. Windows that start before it are final."""
        if latest_start is None:
            return _MIN_EPOCH_SECONDS
        return latest_start - self.delay - self.disorder - self.length

    def assign(self, events: DataFrame, time_col: str) -> DataFrame:
        """Return one row per event and containing window, with its `start` in epoch seconds."""
        event_time = F.timestamp_seconds(event_seconds(events, time_col))
        durations = (
            f"{n} seconds"
            for n in (self.length, self.slide, _FIRST_MONDAY % self.slide)
        )
        windowed = events.withColumn("window", F.window(event_time, *durations))
        return windowed.withColumn("start", F.unix_seconds("window.start"))


def window_table(warehouse: Warehouse, name: str) -> UpsertTable:
    """Return the results table that `stream_segment_kpis` maintains under `name`."""
    keys = ["window_start", *SEGMENT, "metric"]
    return UpsertTable(warehouse.spark, warehouse.path(name), RESULTS_SCHEMA, keys)


def _merge_aggregates(metric: Metric) -> list[Column]:
    """Build the expressions that merge a profile's partial aggregates across batches."""
    if metric.agg == "count":
        return [F.sum(metric.amount.exact).alias(metric.name)]
    if metric.agg not in ("sum", "min", "max"):
        raise SettingsError(
            f"metric {metric.name}: a stream keeps only count, sum, min and max"
        )
    value_sql = f"double({metric.amount.exact}) + coalesce({metric.amount.rest}, 0D)"
    template = (
        "sum({})" if metric.agg == "sum" else f"{metric.agg}_by({{}}, {value_sql})"
    )
    is_active = F.bool_or(metric.active_column).alias(metric.active_column)
    return [*metric.amount.apply(template).columns(metric.name), is_active]


def _resolve_membership_version(members: DataFrame, table: Table) -> int:
    """Return the membership version, incrementing it in `table` if the membership has changed."""
    digest = members.selectExpr(
        "xxhash64(sum(CAST(xxhash64(*) AS decimal(20, 0))))"
    ).first()[0]
    last_digest, version = table.read().first() if table.exists() else (None, 0)
    if digest != last_digest:
        version += 1
        table.replace(
            table.spark.sql(f"SELECT {digest}L AS digest, {version} AS number")
        )
    return version


class _WindowState:
    """Persisted state for open windows: per-profile values and their per-segment sums.

    Sums are tagged with the membership version (`edition`) they were computed from. After a
    membership change, a window is fully recomputed the next time a batch updates it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        membership: DataFrame,
        metrics: Sequence[Metric],
        empty_values: DataFrame,
    ) -> None:
        def make_table(suffix: str, template: DataFrame, *keys: str) -> UpsertTable:
            path = warehouse.path(f"{name}_{suffix}")
            return UpsertTable(warehouse.spark, path, template.schema.toDDL(), keys)

        self._metrics, self._key = metrics, metrics[0].key
        members = membership.dropna(subset=self._key).select(*SEGMENT, self._key)
        self._members = members.distinct()
        self._hot = find_hot_keys(members, [self._key], ROWS_PER_SERIES)
        self._edition = F.lit(
            _resolve_membership_version(members, warehouse.table(f"{name}_members"))
        )
        values = self._merge([empty_values])
        self._values = make_table("values", values, "start", self._key)
        self._sums = make_table("sums", self._per_segment(values, values), *_SUM_KEYS)

    def latest_start(self, batch_id: int) -> int | None:
        """Return the latest window start recorded before `batch_id`."""
        return self._sums.read(before=batch_id).agg(F.max("start")).first()[0]

    def advance(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the state and return the updated sums per window and segment."""
        if self._values.is_new(before=batch_id):
            new = self._values.upsert(self._merge([updates]), batch_id)
            return self._sums.upsert(self._per_segment(new, new.limit(0)), batch_id)
        updates = materialize(updates)
        join_keys = ["start", self._key]
        in_range = F.col("start").between(
            *updates.selectExpr("min(start)", "max(start)").first()
        )
        values = self._values.read(before=batch_id).filter(in_range)
        old = materialize(values.join(updates, join_keys, "left_semi"))
        new = self._values.upsert(self._merge([old, updates]), batch_id)

        sums = self._sums.read(before=batch_id).filter(
            in_range & (F.col("edition") == self._edition)
        )
        # Collects only one value per open window to the driver.
        has_sums = F.col("start").isin(sums.agg(F.collect_set("start")).first()[0])
        backfill = values.filter(~has_sums).join(updates, join_keys, "left_anti")
        deltas = materialize(
            self._per_segment(union_all([new, backfill]), old.filter(has_sums))
        )
        sums = union_all([sums.join(deltas, _SUM_KEYS, "left_semi"), deltas])
        return self._sums.upsert(sum_entries(sums, _SUM_KEYS, self._metrics), batch_id)

    def forget(self, watermark: int) -> None:
        for table in (self._values, self._sums):
            table.compact(keep=F.col("start") >= watermark)

    def _merge(self, partials: Sequence[DataFrame]) -> DataFrame:
        agg_exprs = (
            column for metric in self._metrics for column in _merge_aggregates(metric)
        )
        return union_all(partials).groupBy("start", self._key).agg(*agg_exprs)

    def _per_segment(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        signed = [
            added.withColumn("sign", F.lit(1)),
            removed.withColumn("sign", F.lit(-1)),
        ]
        entries = union_all(signed).selectExpr(
            "start", self._key, *signed_measures(self._metrics)
        )
        joined = salted_join(self._members, entries, [self._key], self._hot)
        return sum_entries(
            joined.withColumn("edition", self._edition), _SUM_KEYS, self._metrics
        )


def stream_segment_kpis(
    warehouse: Warehouse,
    events: DataFrame,
    membership: DataFrame,
    metrics: Sequence[Metric],
    windowing: Windowing = Windowing(),
    name: str = "window_kpis",
) -> UpsertTable:
    """Upsert exact KPIs per `window_start`, segment and active metric into the table `name`.

    Each batch is read once. It retracts the old values of updated profiles from the segment sums
    and adds the new ones, so the table also includes open windows. Every row is either aggregated
    or quarantined in `<name>_set_aside` within the same batch. The watermark is tracked manually
    for this reason: Spark's built-in watermark would silently drop late rows.

    Only count, sum, min and max metrics are supported.
    """
    warehouse.require_unreserved([name])
    spark = warehouse.spark
    time_col = metrics[0].time_col
    event_schema = events.schema.toDDL()

    def aggregate_per_profile(df: DataFrame) -> DataFrame:
        return aggregate_source_metrics(
            windowing.assign(df, time_col), metrics, by=["start"]
        )

    empty_values = aggregate_per_profile(empty_frame(spark, event_schema))
    state = _WindowState(warehouse, name, membership, metrics, empty_values)
    results = window_table(warehouse, name)
    quarantine = BatchLog(spark, warehouse.path(f"{name}_set_aside"), event_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        latest_start = state.latest_start(batch_id)
        is_accepted = windowing.counts(batch_df, time_col, latest_start)
        sums, _ = run_concurrently(
            spark,
            lambda: state.advance(
                aggregate_per_profile(batch_df.filter(is_accepted)), batch_id
            ),
            lambda: quarantine.write(batch_df.filter(~is_accepted), batch_id),
        )
        kpis = sums.select(
            F.timestamp_seconds("start").alias("window_start"),
            *SEGMENT,
            *(kpi for metric in metrics for kpi in kpis_from_measures(metric)),
        ).select(
            "window_start", *SEGMENT, unpivot_metrics(metric.name for metric in metrics)
        )
        results.upsert(kpis.dropna(subset="uniques"), batch_id)
        results.compact()
        state.forget(windowing.oldest_open(latest_start))

    run_available_now(warehouse, {name: foreach_batch_writer(events, process_batch)})
    return results
