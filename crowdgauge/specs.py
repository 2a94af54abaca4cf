"""Declarative specifications for metrics, segment selection and reporting output."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from crowdgauge.columns import KPI_PARTS, PROFILE_ID
from crowdgauge.errors import SettingsError
from crowdgauge.functions.numbers import Amount
from crowdgauge.windows import TimeWindow


def require_identifier(name: str, label: str) -> None:
    """Validate that `name` is safe to use in column and directory names."""
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise SettingsError(
            f"{label} {name!r} must be a letter followed by letters, digits or _"
        )


@dataclass(frozen=True)
class Metric:
    """A per-profile aggregate: `agg(value)` over the rows of `source` that match `where`.

    Attributes:
        name: Prefix of the three KPI columns.
        source: Name of the behaviour table.
        agg: Any single-argument Spark aggregate, or `count_distinct`. Its input is always numeric,
            so hash strings with `xxhash64` to count distinct values.
        value: Spark SQL expression; null for rows where evaluation fails. Strings are parsed as
            amounts. Use `read_amount(text)` to do the same inside a larger expression.
        where: Spark SQL predicate. A profile with at least one matching row is *active*.
        key: Identity key used to join the source to segment members.
        time_col: Event time column, holding epoch seconds, timestamps or dates.
        window: Overrides the run's time window for this metric.
    """

    name: str
    source: str
    agg: str = "count"
    value: str = "1"
    where: str | None = None
    key: str = PROFILE_ID
    time_col: str = "time"
    window: TimeWindow | None = None

    def __post_init__(self) -> None:
        require_identifier(self.name, "metric name")
        require_identifier(self.agg, f"metric {self.name}: aggregate")

    @property
    def kpi_columns(self) -> list[str]:
        return [f"{self.name}_{suffix}" for suffix in KPI_PARTS]

    @property
    def is_count(self) -> bool:
        return self.agg in ("count", "count_distinct")

    @property
    def amount(self) -> Amount:
        """The columns that store a profile's value losslessly. Counts need only one column."""
        return Amount(f"`{self.name}`") if self.is_count else Amount.named(self.name)

    @property
    def active_column(self) -> str:
        """The flag column distinguishing inactive profiles from active ones with a null value."""
        return f"{self.name}__active"

    @property
    def active_sql(self) -> str:
        """SQL predicate for active profiles. Counts need no flag, as null implies inactive."""
        return f"`{self.name}` IS NOT NULL" if self.is_count else self.active_column

    @property
    def additive(self) -> bool:
        """Whether the metric can be summed across disjoint time ranges."""
        return self.agg in ("count", "sum")


def require_distinct_names(metrics: Sequence[Metric]) -> None:
    """Reject an empty metric list or duplicate names, ignoring case as Spark does."""
    if not metrics:
        raise SettingsError("at least one metric is needed")
    name_counts = Counter(metric.name.lower() for metric in metrics)
    duplicates = [name for name, count in name_counts.items() if count > 1]
    if duplicates:
        raise SettingsError(f"repeated metric names: {', '.join(duplicates)}")


@dataclass(frozen=True)
class SegmentFilter:
    """Criteria for selecting the catalog rows to track.

    The three patterns are unanchored regular expressions applied to the lowercased name; a blank
    pattern matches every name. `generations` lists the `v5_flag` values to keep. Rules shorter than
    `min_rule_length` are treated as empty.
    """

    generations: Sequence[int] = (0, 1)
    parents: str | None = None
    folders: str | None = None
    segments: str | None = None
    min_rule_length: int = 9

    def __post_init__(self) -> None:
        if not self.generations or not set(self.generations) <= {0, 1}:
            raise SettingsError("generations must list 0 (v4), 1 (v5) or both")

    @property
    def patterns(self) -> dict[str, str | None]:
        """The pattern for each name column."""
        return {
            "ps_name": self.parents,
            "folder_name": self.folders,
            "segment_name": self.segments,
        }


@dataclass(frozen=True)
class RuleFields:
    """The fields allowed in catalog rules. A rule that references any other field is invalid.

    `texts`, `lists` and `numbers` are profile columns. `counts` maps a field to the behaviour
    table whose rows it counts per profile, over all time.
    """

    texts: Sequence[str] = ("tier", "area")
    lists: Sequence[str] = ("interests",)
    numbers: Sequence[str] = ("score", "age", "bucket")
    counts: Mapping[str, str] = field(
        default_factory=lambda: {"orders": "purchases", "views": "pageviews"}
    )

    def __post_init__(self) -> None:
        for name in (*self.texts, *self.lists, *self.numbers, *self.counts):
            require_identifier(name, "rule field")


@dataclass(frozen=True)
class ColumnTypes:
    """Column type overrides for reporting. The first list containing a column takes precedence."""

    date: Sequence[str] = ("event_date",)
    text: Sequence[str] = ()
    float: Sequence[str] = ()
    bigint: Sequence[str] = ()

    def spark_type(self, column: str) -> str | None:
        overrides = (
            (self.date, "timestamp"),
            (self.text, "string"),
            (self.float, "double"),
            (self.bigint, "bigint"),
        )
        return next(
            (data_type for names, data_type in overrides if column in names), None
        )


@dataclass(frozen=True)
class Relation:
    """A foreign key from `table.key` to `to_table.to_key`."""

    table: str
    key: str
    to_table: str
    to_key: str
