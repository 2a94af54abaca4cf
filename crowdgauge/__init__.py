"""Audience KPIs on Spark: marketing segment membership, behaviour metrics and trends."""

from crowdgauge.config import ReportingModel, RunSettings, WindowSetting, load_settings
from crowdgauge.errors import SettingsError
from crowdgauge.operators.kpis import segment_metrics
from crowdgauge.operators.membership import behavior_segment_members, segment_members
from crowdgauge.plans.daily import run_snapshot
from crowdgauge.session import build_session
from crowdgauge.sources.inputs import Inputs, Location
from crowdgauge.sources.tables import Warehouse
from crowdgauge.specs import ColumnTypes, Metric, Relation, RuleFields, SegmentFilter
from crowdgauge.windows import Schedule, TimeWindow

__all__ = [
    "ColumnTypes",
    "Inputs",
    "Location",
    "Metric",
    "Relation",
    "ReportingModel",
    "RuleFields",
    "RunSettings",
    "Schedule",
    "SegmentFilter",
    "SettingsError",
    "TimeWindow",
    "Warehouse",
    "WindowSetting",
    "behavior_segment_members",
    "build_session",
    "load_settings",
    "run_snapshot",
    "segment_members",
    "segment_metrics",
]
