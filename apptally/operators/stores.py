"""Keyed stats stores as a log of document writes.

A write replaces an app's whole document in its store; the stored row of a
(store, app) is its write with the largest batch id. Applying a batch twice
or splitting the log into consecutive runs gives the same stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORES = ("geo_stats", "device_stats", "total_stats")
# Store name -> the panel type its documents are pushed under.
STORE_TYPES = {"geo_stats": "geo", "device_stats": "devices", "total_stats": "total"}
WRITE_ID = ["batch_id", "store", "appId"]


def store_type(store: str | Column = "store") -> Column:
    """Panel type of a store, null for any other store name."""
    c = F.col(store) if isinstance(store, str) else store
    m = F.create_map(*[F.lit(x) for kv in STORE_TYPES.items() for x in kv])
    return F.try_element_at(m, c)


def distinct_writes(writes: DataFrame) -> DataFrame:
    """Each (batch_id, store, appId) write once; repeated deliveries are identical."""
    return writes.dropDuplicates(WRITE_ID)


def store_upsert(writes: DataFrame) -> DataFrame:
    """The stored row of every (store, appId): its latest write, whatever its stats.

    ``max_by`` is a partial aggregate, so an app written in every batch is
    reduced on each map task before the shuffle; no de-duplication shuffle is
    needed because copies of a write are identical.
    """
    latest = writes.groupBy("store", "appId").agg(
        F.max_by(F.struct("batch_id", "stats", "window_end"), "batch_id").alias("w"))
    return latest.select("store", "appId", "w.batch_id", "w.stats", "w.window_end")


def store_snapshot(writes: DataFrame, store: str = "geo_stats",
                   as_of: int | None = None) -> DataFrame:
    """One store as of a write batch: its apps' latest writes with batch_id <= as_of."""
    w = writes.where(F.col("store") == store)
    if as_of is not None:
        w = w.where(F.col("batch_id") <= F.lit(as_of))
    return store_upsert(w).select("appId", "batch_id", "stats", "window_end")


def filter_app(current: DataFrame, app: str | Column) -> DataFrame:
    """Rows of the current stores whose appId equals ``app`` exactly."""
    a = F.lit(app) if isinstance(app, str) else app
    return current.where(F.col("appId") == a).select("store", "appId", "stats", "window_end")


def app_dashboard_state(current: DataFrame) -> DataFrame:
    """One row per app with its geo, device and total documents side by side.

    mixed is true when the present documents come from different windows.
    """
    def pick(store: str) -> Column:
        return F.any_value(F.when(F.col("store") == store, F.struct("stats", "window_end")),
                           ignoreNulls=True)

    d = current.where(F.col("store").isin(*STORES)).groupBy("appId").agg(
        pick("geo_stats").alias("g"), pick("device_stats").alias("d"),
        pick("total_stats").alias("t"))
    ends = F.array_compact(F.array("g.window_end", "d.window_end", "t.window_end"))
    return d.select(
        "appId",
        F.col("g.stats").alias("geo"), F.col("d.stats").alias("devices"),
        F.try_element_at(F.col("t.stats"), F.lit("installs")).alias("installs"),
        F.col("g.window_end").alias("geo_end"), F.col("d.window_end").alias("devices_end"),
        F.col("t.window_end").alias("total_end"),
        (F.size(F.array_distinct(ends)) > 1).alias("mixed"))


def replayed_write_batches(writes: DataFrame) -> DataFrame:
    """Per batch: input rows, distinct documents, and the copy count when uniform."""
    per_doc = writes.groupBy(*WRITE_ID).agg(F.count(F.lit(1)).alias("c"))
    b = per_doc.groupBy("batch_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("documents"),
        F.min("c").alias("lo"), F.max("c").alias("hi"))
    return b.select("batch_id", "rows", "documents",
                    F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("copies"))
