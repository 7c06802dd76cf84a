"""Every runnable query by name, each a function of (spark, base_dir, **params)."""

from __future__ import annotations

import importlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> "module:function" below apptally.plans.
_QUERIES = {
    "key_by_dimension": "installs:key_by_dimension",
    "key_by_constant": "installs:key_by_constant",
    "event_dedup": "installs:event_dedup",
    "installs_by_country": "installs:installs_by_country",
    "installs_by_device": "installs:installs_by_device",
    "total_installs": "installs:total_installs",
    "stacked_window_counts": "installs:stacked_window_counts",
    "sliding_window_totals": "installs:sliding_window_totals",
    "count_reconciliation": "installs:count_reconciliation",
    "installs_by_continent": "installs:installs_by_continent",
    "top_countries": "installs:top_countries",
    "top_devices": "installs:top_devices",
    "top_countries_per_app": "installs:top_countries_per_app",
    "top_devices_per_app": "installs:top_devices_per_app",
    "stats_documents": "installs:stats_documents",
    "device_share": "installs:device_share",
    "unmatched_country_codes": "installs:unmatched_country_codes",
    "approx_top_countries": "installs:approx_top_countries",
    "approx_top_devices": "installs:approx_top_devices",
    "message_payload": "messages:message_payload",
    "message_dedup": "messages:message_dedup",
    "parse_events": "messages:parse_events",
    "strict_event_schema": "messages:strict_event_schema",
    "drop_malformed": "messages:drop_malformed",
    "message_quarantine": "messages:message_quarantine",
    "parse_outcome_report": "messages:parse_outcome_report",
    "ingestion_time": "messages:ingestion_time",
    "late_messages": "messages:late_messages",
    "partition_offset_ranges": "messages:partition_offset_ranges",
    "store_backfill": "messages:store_backfill",
    "store_upsert": "stores:store_upsert",
    "store_snapshot": "stores:store_snapshot",
    "filter_app": "stores:filter_app",
    "app_dashboard_state": "stores:app_dashboard_state",
    "replayed_write_batches": "stores:replayed_write_batches",
    "change_feed": "stores:change_feed",
    "store_growth": "stores:store_growth",
    "change_entries": "stores:change_entries",
    "rebuild_from_changes": "stores:rebuild_from_changes",
    "feed_after_snapshot": "stores:feed_after_snapshot",
    "feed_union": "stores:feed_union",
    "feed_export": "stores:feed_export",
    "dashboard_subscription": "stores:dashboard_subscription",
    "geo_points": "stores:geo_points",
    "device_points": "stores:device_points",
    "install_counter": "stores:install_counter",
    "geo_enrich": "stores:geo_enrich",
    "device_pie_series": "stores:device_pie_series",
    "app_panel_data": "stores:app_panel_data",
    "feed_import": "stores:feed_import",
    "feed_route": "stores:feed_route",
    "envelope_validation": "stores:envelope_validation",
    "latest_panel_state": "stores:latest_panel_state",
    "late_window_counts": "stores:late_window_counts",
    "stats_last_write": "stores:stats_last_write",
    "gap_sessions": "stores:gap_sessions",
    "store_reset": "lifecycle:store_reset",
    "map_coverage": "installs:map_coverage",
    "geo_cut_loss": "installs:geo_cut_loss",
    "stale_store_rows": "stores:stale_store_rows",
    "window_rollup": "stores:window_rollup",
    "panel_series": "stores:panel_series",
    "store_ensure": "lifecycle:store_ensure",
    "country_repair": "installs:country_repair",
    "install_floods": "installs:install_floods",
    "app_report": "installs:app_report",
    "install_cube": "installs:install_cube",
    "retry_inflation": "messages:retry_inflation",
}


def names() -> list[str]:
    return sorted(_QUERIES)


def get(name: str) -> Callable[..., DataFrame]:
    module, func = _QUERIES[name].split(":")
    return getattr(importlib.import_module(f"apptally.plans.{module}"), func)


def run(spark: SparkSession, name: str, base_dir: str, **params) -> DataFrame:
    return get(name)(spark, base_dir, **params)


def result_sql(name: str) -> str | None:
    """DuckDB SQL stating the query's result with default parameters, if there is one."""
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None
