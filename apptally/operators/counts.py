"""Windowed install counts per app: by country, by device type and in total.

All counts are hash aggregations with a partial count before the shuffle, so
a hot app or window is pre-aggregated on every map task and never lands whole
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS, flatten_window, window_of
from apptally.operators.dimensions import country_lookup
from apptally.operators.events import TOTAL_KEY, counted_events

# Measures of the stacked count and the store each one feeds.
MEASURE_STORES = {"geo": "geo_stats", "devices": "device_stats", "total": "total_stats"}


def _count(keyed: DataFrame, keys: list[str], size: float, slide: float | None,
           ts: str = "ts") -> DataFrame:
    grouped = keyed.groupBy(window_of(ts, size, slide).alias("window"), *keys)
    return flatten_window(grouped.agg(F.count(F.lit(1)).alias("n")))


def installs_by(events: DataFrame, dim: str, size: float = DEFAULT_WINDOW_SECONDS,
                counted: bool = False) -> DataFrame:
    """Events per window, app and non-null ``dim`` value; values compare exactly."""
    ev = events if counted else counted_events(events, dim)
    return _count(ev.where(F.col(dim).isNotNull()), ["appId", dim], size, None)


def installs_by_country(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return installs_by(events, "country", size)


def installs_by_device(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return installs_by(events, "deviceType", size)


def total_installs(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS,
                   slide: float | None = None) -> DataFrame:
    """Events per window and app, whatever their country or device."""
    return _count(counted_events(events), ["appId"], size, slide)


def sliding_window_totals(events: DataFrame, size: float = 4.0, slide: float = 2.0) -> DataFrame:
    """Events per app in overlapping windows of ``size`` starting every ``slide``."""
    return total_installs(events, size, slide)


def stack_measures(events: DataFrame) -> DataFrame:
    """One row per event and measure: (ts, appId, measure, key).

    geo keys by country, devices by device type, total by the constant
    'installs'; a null country or device leaves that measure only.
    """
    pairs = F.array(
        F.struct(F.lit("geo").alias("measure"), F.col("country").alias("key")),
        F.struct(F.lit("devices").alias("measure"), F.col("deviceType").alias("key")),
        F.struct(F.lit("total").alias("measure"), F.lit(TOTAL_KEY).alias("key")),
    )
    return (events.select("ts", "appId", F.inline(pairs))
            .where(F.col("key").isNotNull()))


def stacked_window_counts(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS,
                          counted: bool = False) -> DataFrame:
    """All three measures in one aggregation: one scan, one shuffle."""
    ev = events if counted else counted_events(events, "country", "deviceType")
    out = _count(stack_measures(ev), ["measure", "appId", "key"], size, None)
    return out.select("window_start", "window_end", "measure", "appId", "key", "n")


def count_reconciliation(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per window and app: total, and country / device counts with their missing parts.

    by_country + no_country = total and by_device + no_device = total hold in
    every row; one aggregation computes all five numbers.
    """
    ev = counted_events(events, "country", "deviceType")
    out = ev.groupBy(window_of("ts", size).alias("window"), "appId").agg(
        F.count(F.lit(1)).alias("total"),
        F.count("country").alias("by_country"),
        F.count_if(F.col("country").isNull()).alias("no_country"),
        F.count("deviceType").alias("by_device"),
        F.count_if(F.col("deviceType").isNull()).alias("no_device"),
    )
    return out.select(F.col("window.start").alias("window_start"), "appId", "total",
                      "by_country", "no_country", "by_device", "no_device")


def installs_by_continent(events: DataFrame, countries: DataFrame,
                          size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Events per window, app and continent of the exactly matching country code.

    Counts are taken per country first, so the lookup joins aggregated rows,
    not events; Spark broadcasts the country table while it is small.
    A null or unknown country forms the null-continent group.
    """
    ev = counted_events(events, "country")
    per_country = ev.groupBy(window_of("ts", size).alias("window"), "appId", "country").agg(
        F.count(F.lit(1)).alias("n"))
    dim = country_lookup(countries).select(F.col("code").alias("country"), "continent")
    joined = per_country.join(dim, "country", "left")
    out = joined.groupBy("window", "appId", "continent").agg(F.sum("n").alias("n"))
    return flatten_window(out).select("window_start", "window_end", "appId", "continent", "n")
