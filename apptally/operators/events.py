"""Install events: de-duplication and keying for windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("country", "deviceType")
TOTAL_KEY = "installs"


def event_dedup(events: DataFrame) -> DataFrame:
    """Keep each event id once; copies of one id are identical rows.

    Whole rows are compared by a hash aggregation with a partial step before
    the shuffle, so neither copies nor a hot app gather in one task.
    """
    return events.distinct()


def counted_events(events: DataFrame, *columns: str) -> DataFrame:
    """The events every count uses: each id once, app id present; with ``columns`` beside ts and appId.

    The filter and the columns reach the Parquet scan; copies of an id agree on
    every column, so both may come before de-duplicating.
    """
    return event_dedup(events.where(F.col("appId").isNotNull()).select("event_id", "ts", "appId", *columns))


def key_by_dimension(events: DataFrame, dim: str = "country") -> DataFrame:
    """One row per counted event whose ``dim`` is set: event_id, ts, appId, key."""
    if dim not in DIMENSIONS:
        raise ValueError(f"dim must be one of {DIMENSIONS}")
    return (counted_events(events, dim)
            .where(F.col(dim).isNotNull())
            .select("event_id", "ts", "appId", F.col(dim).alias("key")))


def key_by_constant(events: DataFrame, key: str = TOTAL_KEY) -> DataFrame:
    """One row per counted event keyed by a constant, so totals share the breakdowns' shape."""
    return counted_events(events).select("event_id", "ts", "appId", F.lit(key).alias("key"))
