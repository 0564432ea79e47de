"""Structured Streaming versions of the loads and the live KPIs."""

from salesmetrics.streaming.streams import (
    appended_entries,
    feed_stream,
    form_entry_stream,
    read_result,
    run_to_end,
    sales_stream,
    start_feed_load,
    start_form_entry_append,
    start_live_kpis,
    start_live_region_summary,
    start_monthly_entries,
)

__all__ = [
    "appended_entries",
    "feed_stream",
    "form_entry_stream",
    "read_result",
    "run_to_end",
    "sales_stream",
    "start_feed_load",
    "start_form_entry_append",
    "start_live_kpis",
    "start_live_region_summary",
    "start_monthly_entries",
]
