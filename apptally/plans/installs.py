"""Queries over landed install events: keyed events, windowed counts, rankings, documents.

Each function takes a session and the folder holding the tables, plus the
query's parameters with their defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS
from apptally.operators import counts, dimensions, documents, events, heavy_hitters, inflation, monitoring, ranking, reports
from apptally.operators.dimensions import country_lookup
from apptally.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "install_events")


def key_by_dimension(spark: SparkSession, base_dir: str, dim: str = "country") -> DataFrame:
    """Each counted event as (event_id, ts, appId, key) with key its country or device type."""
    return events.key_by_dimension(_events(spark, base_dir), dim)


def key_by_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted event as (event_id, ts, appId, 'installs')."""
    return events.key_by_constant(_events(spark, base_dir))


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed event id once, all columns, null app ids included."""
    return events.event_dedup(_events(spark, base_dir))


def installs_by_country(spark: SparkSession, base_dir: str,
                        size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per window, app and country, uncut."""
    return counts.installs_by_country(_events(spark, base_dir), size)


def installs_by_device(spark: SparkSession, base_dir: str,
                       size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per window, app and device type, uncut."""
    return counts.installs_by_device(_events(spark, base_dir), size)


def total_installs(spark: SparkSession, base_dir: str,
                   size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per window and app."""
    return counts.total_installs(_events(spark, base_dir), size)


def stacked_window_counts(spark: SparkSession, base_dir: str,
                          size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """geo, devices and total counts per window from one aggregation."""
    return counts.stacked_window_counts(_events(spark, base_dir), size)


def sliding_window_totals(spark: SparkSession, base_dir: str, size: float = 4.0,
                          slide: float = 2.0) -> DataFrame:
    """Installs per app in 4-second windows starting every 2 seconds."""
    return counts.sliding_window_totals(_events(spark, base_dir), size, slide)


def count_reconciliation(spark: SparkSession, base_dir: str,
                         size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per window and app: total and breakdown sums, with events missing each field."""
    return counts.count_reconciliation(_events(spark, base_dir), size)


def installs_by_continent(spark: SparkSession, base_dir: str,
                          size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per window, app and continent of the event's country code."""
    return counts.installs_by_continent(_events(spark, base_dir),
                                        read_table(spark, base_dir, "countries"), size)


def top_countries(spark: SparkSession, base_dir: str, size: float = DEFAULT_WINDOW_SECONDS,
                  k: int = ranking.GEO_TOP_K) -> DataFrame:
    """Per window, the k largest (app, country) counts across all apps."""
    return ranking.global_top(counts.installs_by_country(_events(spark, base_dir), size),
                              "country", k)


def top_devices(spark: SparkSession, base_dir: str, size: float = DEFAULT_WINDOW_SECONDS,
                k: int = ranking.DEVICE_TOP_K) -> DataFrame:
    """Per window, the k largest (app, device type) counts across all apps."""
    return ranking.global_top(counts.installs_by_device(_events(spark, base_dir), size),
                              "deviceType", k)


def top_countries_per_app(spark: SparkSession, base_dir: str,
                          size: float = DEFAULT_WINDOW_SECONDS,
                          k: int = ranking.GEO_TOP_K) -> DataFrame:
    """Per window and app, that app's own k largest country counts."""
    return ranking.per_app_top(counts.installs_by_country(_events(spark, base_dir), size),
                               "country", k)


def top_devices_per_app(spark: SparkSession, base_dir: str,
                        size: float = DEFAULT_WINDOW_SECONDS,
                        k: int = ranking.DEVICE_TOP_K) -> DataFrame:
    """Per window and app, that app's own top k device types."""
    return ranking.per_app_top(counts.installs_by_device(_events(spark, base_dir), size),
                               "deviceType", k)


def stats_documents(spark: SparkSession, base_dir: str,
                    size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per window, store and app, the document the ranked job stores."""
    return documents.stats_documents(_events(spark, base_dir), size)


def device_share(spark: SparkSession, base_dir: str,
                 size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each retained device's share of its app's device document per window."""
    return documents.device_share(documents.stats_documents(_events(spark, base_dir), size))


def unmatched_country_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country values of events that no country code matches exactly, with event and app counts."""
    ev = events.counted_events(_events(spark, base_dir), "country").where(F.col("country").isNotNull())
    codes = country_lookup(read_table(spark, base_dir, "countries")).select(
        F.col("code").alias("country"))
    per_app = (ev.join(codes, "country", "left_anti")
               .groupBy("country", "appId").agg(F.count(F.lit(1)).alias("events")))
    return per_app.groupBy("country").agg(F.sum("events").alias("events"),
                                          F.count(F.lit(1)).alias("apps"))


def approx_top_countries(spark: SparkSession, base_dir: str,
                         size: float = DEFAULT_WINDOW_SECONDS,
                         k: int = ranking.GEO_TOP_K) -> DataFrame:
    """Per window, an approximate global top k of (app, country) counts, error <= 0.001 N."""
    return heavy_hitters.approx_top_pairs(_events(spark, base_dir), "country", k, size)


def approx_top_devices(spark: SparkSession, base_dir: str,
                       size: float = DEFAULT_WINDOW_SECONDS,
                       k: int = ranking.DEVICE_TOP_K) -> DataFrame:
    """Per window, an approximate global top k of (app, device) counts, error <= 0.001 N."""
    return heavy_hitters.approx_top_pairs(_events(spark, base_dir), "deviceType", k, size)


def map_coverage(spark: SparkSession, base_dir: str,
                 size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per window, installs with a country the map can draw and those it drops."""
    return monitoring.map_coverage(_events(spark, base_dir),
                                   read_table(spark, base_dir, "countries"), size)


def geo_cut_loss(spark: SparkSession, base_dir: str, size: float = DEFAULT_WINDOW_SECONDS,
                 k: int = ranking.GEO_TOP_K) -> DataFrame:
    """Per window and app, country counts the global top-k cut keeps and drops."""
    return monitoring.geo_cut_loss(_events(spark, base_dir), size, k)


def country_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the country code the map knows, despite case, spaces or a name in its place."""
    return dimensions.country_repair(_events(spark, base_dir), read_table(spark, base_dir, "countries"))


def install_floods(spark: SparkSession, base_dir: str, span: float = 60.0, limit: int = 5) -> DataFrame:
    """Addresses that install the same app many times within a minute, a sign of faked installs."""
    return inflation.install_floods(_events(spark, base_dir), span, limit)


def app_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app's installs, rank, share, leading country and device, addresses and busiest minute."""
    return reports.app_report(_events(spark, base_dir))


def install_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs and addresses by app, country and device type, with all subtotals."""
    return reports.install_cube(_events(spark, base_dir))
