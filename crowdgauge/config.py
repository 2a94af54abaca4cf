"""Settings for the daily job and a loader for YAML or JSON settings files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, field, fields, replace
from pathlib import Path
from typing import Any

import yaml

from crowdgauge.columns import IDENTITY_KEYS
from crowdgauge.errors import SettingsError
from crowdgauge.operators.folders import DEFAULT_DEPTH, require_depth
from crowdgauge.presets import DEFAULT_METRICS, DEFAULT_SELECTION
from crowdgauge.sources.inputs import Location
from crowdgauge.specs import (
    ColumnTypes,
    Metric,
    Relation,
    RuleFields,
    SegmentFilter,
    require_distinct_names,
    require_identifier,
)
from crowdgauge.windows import (
    ALL_TIME,
    Lookback,
    DateTimeLike,
    Schedule,
    TimeWindow,
    to_epoch,
)

# Maps a field annotation to the expected config value type and its label in error messages.
_CONFIG_FIELD_TYPES = {
    "Sequence": (list, "a list"),
    "Mapping": (dict, "a mapping"),
    "bool": (bool, "true or false"),
    "int": (int, "a whole number"),
}


def _require_choice(value: str, choices: Sequence[str], setting: str) -> None:
    if value not in choices:
        raise SettingsError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class WindowSetting:
    """Event-time window configuration for a run.

    `kind` is `lookback` (relative to `anchor`, which defaults to the run time), `range` (`start`
    inclusive to `end` exclusive) or `none` (all events).
    """

    kind: str = "lookback"
    lookback: str = "-20M"
    anchor: DateTimeLike | None = None
    align: bool = False
    start: DateTimeLike | None = None
    end: DateTimeLike | None = None

    def __post_init__(self) -> None:
        _require_choice(self.kind, ("lookback", "range", "none"), "the kind of window")
        Lookback.parse(self.lookback)
        if (self.kind == "range") != bool(self.start or self.end):
            raise SettingsError(
                "a window has a start or an end exactly when its kind is range"
            )

    def at(self, as_of: DateTimeLike) -> TimeWindow:
        """Resolve the time window for a run at `as_of`."""
        if self.kind == "lookback":
            return TimeWindow.lookback(self.lookback, self.anchor or as_of, self.align)
        return (
            TimeWindow.between(self.start, self.end)
            if self.kind == "range"
            else ALL_TIME
        )

    def schedule(self, hour: int) -> Schedule:
        """Return a schedule that runs daily at `hour` with this lookback."""
        if self.kind != "lookback" or self.anchor or self.align:
            raise SettingsError(
                "this job needs a plain lookback from the time of each run"
            )
        return Schedule(self.lookback, hour)


@dataclass(frozen=True)
class ReportingModel:
    """The output or input tables to publish, with their column types and relationships."""

    tables: Sequence[str] = ("history", "catalog")
    types: ColumnTypes = ColumnTypes()
    relations: Sequence[Relation] = ()


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a daily run, excluding the run timestamp.

    Attributes:
        output: Directory for the output tables.
        prefix: Prefix for output table names.
        database: If set, an existing database in which to create a view for each output table.
        data: Directory of the input tables, each stored as `<name>.parquet`.
        inputs: Location or format overrides for individual inputs.
        catalog_from: `exports` (five tables) or `responses` (raw API responses).
        response_files: If set, API responses are read from `<kind>/<request id>.json` in this
            directory instead of from the `api_responses` input.
        members_from: `rules` (from the catalog) or `sql` (service-generated SQL for each rule).
        folder_depth: Maximum depth of v5 folders to traverse.
        identity_keys: The two profile id columns; behaviour rules aggregate by the first.
        selection: Filter for the segments to track.
        rule_fields: Fields that segment rules may reference.
        window: Time window used to filter events.
        metrics: Metrics to compute.
        metric_tables: Whether to also write each metric's KPIs to a table named after it.
        reporting: If set, the reporting tables are refreshed at the end of the run.
        drop_intermediate: Whether to drop the selected segments and wide KPI rows after the run.
    """

    output: str
    prefix: str = "audience"
    database: str | None = None
    data: str | None = None
    inputs: Mapping[str, Location] = field(default_factory=dict)
    catalog_from: str = "exports"
    response_files: str | None = None
    members_from: str = "rules"
    folder_depth: int = DEFAULT_DEPTH
    identity_keys: Sequence[str] = IDENTITY_KEYS
    selection: SegmentFilter = DEFAULT_SELECTION
    rule_fields: RuleFields = field(default_factory=RuleFields)
    window: WindowSetting = WindowSetting()
    metrics: Sequence[Metric] = DEFAULT_METRICS
    metric_tables: bool = False
    reporting: ReportingModel | None = None
    drop_intermediate: bool = True

    def __post_init__(self) -> None:
        require_identifier(self.prefix, "table prefix")
        _require_choice(self.catalog_from, ("exports", "responses"), "catalog_from")
        _require_choice(self.members_from, ("rules", "sql"), "members_from")
        require_depth(self.folder_depth)
        if len(self.identity_keys) != 2 or len(set(self.identity_keys)) != 2:
            raise SettingsError("identity_keys must name two different columns")
        for key in self.identity_keys:
            require_identifier(key, "identity key")
        require_distinct_names(self.metrics)

    def only_metrics(self, names: Sequence[str]) -> RunSettings:
        """Return a copy of these settings with only the named metrics."""
        by_name = {metric.name: metric for metric in self.metrics}
        unknown = [name for name in names if name not in by_name]
        if unknown:
            raise SettingsError(
                f"no metric {', '.join(unknown)}; there are {', '.join(by_name)}"
            )
        return replace(self, metrics=[by_name[name] for name in names])


def _build_dataclass(cls: type, values: Any, **converters: Any) -> Any:
    """Validate a mapping and build a settings dataclass, applying per-field `converters`."""
    if not isinstance(values, Mapping):
        raise SettingsError(f"{cls.__name__} must be a mapping, not {values!r}")
    schema = {field_def.name: field_def for field_def in fields(cls)}
    unknown = [str(name) for name in values if name not in schema]
    if unknown:
        raise SettingsError(
            f"unknown setting {', '.join(unknown)}; known are {', '.join(schema)}"
        )
    kwargs = {name: value for name, value in values.items() if value is not None}
    for name, field_def in schema.items():
        if name not in kwargs:
            if field_def.default is MISSING and field_def.default_factory is MISSING:
                raise SettingsError(f"{cls.__name__} needs {name}")
            continue
        expected_type, label = _CONFIG_FIELD_TYPES.get(
            field_def.type.partition("[")[0], (object, "")
        )
        if not isinstance(kwargs[name], expected_type):
            raise SettingsError(f"{name} must be {label}")
        if name in converters:
            kwargs[name] = converters[name](kwargs[name])
    return cls(**kwargs)


def _reporting_model(values: Any) -> ReportingModel:
    return _build_dataclass(
        ReportingModel,
        values,
        types=lambda types: _build_dataclass(ColumnTypes, types),
        relations=lambda relations: [
            _build_dataclass(Relation, spec) for spec in relations
        ],
    )


def _parse_metric(values: Any) -> Metric:
    return _build_dataclass(
        Metric,
        values,
        value=str,
        window=lambda bounds: _build_dataclass(
            TimeWindow, bounds, start=to_epoch, end=to_epoch
        ),
    )


def load_settings(path: str | Path) -> RunSettings:
    """Load a settings file whose keys are `RunSettings` fields. Unknown keys raise an error."""
    try:
        values = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    return _build_dataclass(
        RunSettings,
        values,
        inputs=lambda inputs: {
            name: _build_dataclass(Location, spec) for name, spec in inputs.items()
        },
        selection=lambda selection: _build_dataclass(SegmentFilter, selection),
        rule_fields=lambda rule_fields: _build_dataclass(RuleFields, rule_fields),
        window=lambda window: _build_dataclass(WindowSetting, window),
        metrics=lambda metrics: [_parse_metric(metric) for metric in metrics],
        reporting=_reporting_model,
    )
