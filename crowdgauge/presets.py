"""Default metrics and segment selection for a run."""

from __future__ import annotations

from crowdgauge.specs import Metric, SegmentFilter


def _tagged_views(name: str, tag: str, source: str, url_col: str) -> Metric:
    return Metric(name, source, where=f"contains(lower({url_col}), '{tag}')")


def kpi_pageviews(source: str = "pageviews") -> Metric:
    """Return a metric that counts all page views."""
    return Metric("pageviews", source)


def kpi_ad_clicks(source: str = "pageviews", url_col: str = "url") -> Metric:
    """Return a metric that counts page views with any UTM tag in the URL."""
    return _tagged_views("ad_clicks", "utm_", source, url_col)


def kpi_social_clicks(source: str = "pageviews", url_col: str = "url") -> Metric:
    """Return a metric that counts page views from social media."""
    return _tagged_views("social_clicks", "=social", source, url_col)


def kpi_search_clicks(source: str = "pageviews", url_col: str = "url") -> Metric:
    """Return a metric that counts page views from search."""
    return _tagged_views("search_clicks", "=search", source, url_col)


def kpi_cpc_clicks(source: str = "pageviews", url_col: str = "url") -> Metric:
    """Return a metric that counts page views from cost-per-click (CPC) ads."""
    return _tagged_views("cpc_clicks", "=cpc", source, url_col)


def kpi_spend(source: str = "purchases", value_col: str = "order_value") -> Metric:
    """Return a metric that sums spend, net of refunds."""
    return Metric("spend", source, "sum", value_col)


def kpi_orders_count(source: str = "purchases") -> Metric:
    """Return a metric that counts purchases, including those with an unparseable value."""
    return Metric("orders_count", source)


def kpi_items_purchased(
    source: str = "purchases", quantity_col: str = "quantity"
) -> Metric:
    """Return a metric that sums items purchased, net of returns."""
    return Metric("items_purchased", source, "sum", quantity_col)


def kpi_email_sends(source: str = "email_activity") -> Metric:
    """Return a metric that counts email sends."""
    return Metric("email_sends", source, where="event_type = 'send'")


def kpi_email_opens(source: str = "email_activity") -> Metric:
    """Return a metric that counts email opens with a non-null timestamp."""
    return Metric("email_opens", source, value="time", where="event_type = 'open'")


def kpi_email_clicks(source: str = "email_activity") -> Metric:
    """Return a metric that counts email clicks, with or without a preceding open."""
    return Metric("email_clicks", source, where="event_type = 'click'")


DEFAULT_METRICS = (
    kpi_pageviews(),
    kpi_ad_clicks(),
    kpi_social_clicks(),
    kpi_search_clicks(),
    kpi_cpc_clicks(),
    kpi_spend(),
    kpi_orders_count(),
    kpi_email_sends(),
    kpi_email_opens(),
)

DEFAULT_SELECTION = SegmentFilter(parents="ml_|test", folders="rfm|nba|next|test")
