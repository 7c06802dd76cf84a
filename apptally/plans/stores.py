"""Queries over the log of store writes, the pushed envelopes and the dashboard data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.operators import documents, feed, monitoring, series, sessions, stores
from apptally.session import scratch_path
from apptally.sources.stores import KeyedStores
from apptally.sources.tables import read_table


def _writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stats_writes")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return stores.store_upsert(_writes(spark, base_dir))


def _busiest_app(writes: DataFrame) -> Column:
    """Scalar subquery: the app with the most distinct writes (ties: smallest id)."""
    per_app = stores.distinct_writes(writes).groupBy("appId").agg(F.count(F.lit(1)).alias("w"))
    top = per_app.agg(F.min_by("appId", F.struct(-F.col("w"), F.col("appId"))).alias("a"))
    return top.scalar()


def _app(spark, base_dir, app):
    return F.lit(app) if app is not None else _busiest_app(_writes(spark, base_dir))


def store_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every store's current row per app after applying the write log.

    The rows are merged into the keyed stores below ``store_root`` (default: a
    new folder below the checkpoint root): each app in the log gets its latest
    document, other apps keep theirs. Applying the same log again changes
    nothing, and consecutive parts of a log give what the whole log gives.
    Returns the log's latest rows with the batch id of each app's latest write.
    """
    root = store_root or scratch_path(spark, "store_upsert")
    out = scratch_path(spark, "latest_writes")
    latest = stores.store_upsert(_writes(spark, base_dir))
    latest.write.parquet(out)
    written = spark.read.schema(latest.schema).parquet(out)
    ks = KeyedStores(spark, root, compact_every=1)   # each store is written as a new complete snapshot
    for r in written.groupBy("store").agg(F.max("batch_id").alias("newest")).collect():
        ks.upsert(r.store, written.where(F.col("store") == r.store), r.newest, "write log")
    return written


def store_snapshot(spark: SparkSession, base_dir: str, store: str = "geo_stats",
                   as_of: int | None = None) -> DataFrame:
    """One store as a new subscriber sees it as of a write batch (default: all batches)."""
    return stores.store_snapshot(_writes(spark, base_dir), store, as_of)


def filter_app(spark: SparkSession, base_dir: str, app: str | None = None) -> DataFrame:
    """One app's current documents (default app: the most written)."""
    return stores.filter_app(_current(spark, base_dir), _app(spark, base_dir, app))


def app_dashboard_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app: geo, device and total documents and whether they span windows."""
    return stores.app_dashboard_state(_current(spark, base_dir))


def replayed_write_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per write batch: rows, documents and copies, to spot re-delivered batches."""
    return stores.replayed_write_batches(_writes(spark, base_dir))


def store_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per write batch and store: documents written and changed, apps stored after it."""
    return monitoring.store_growth(_writes(spark, base_dir))


def change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's first value and every later change."""
    return feed.change_feed(_writes(spark, base_dir))


def change_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change, the keys that appeared, vanished or changed count."""
    return feed.change_entries(feed.change_feed(_writes(spark, base_dir)))


def rebuild_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rebuilt from the change feed alone."""
    return feed.rebuild_from_changes(feed.change_feed(_writes(spark, base_dir)))


def feed_after_snapshot(spark: SparkSession, base_dir: str,
                        as_of: int | None = None) -> DataFrame:
    """Changes after a snapshot batch (default: the median write batch)."""
    writes = _writes(spark, base_dir)
    changes = feed.change_feed(writes)
    if as_of is not None:
        bound = F.lit(as_of)
    else:
        bound = writes.select("batch_id").distinct().agg(F.median("batch_id")).scalar()
    return changes.where(F.col("batch_id") > bound)


def feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three stores' current documents as one tagged feed."""
    return feed.feed_union(_current(spark, base_dir))


def feed_export(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every change as the JSON envelope subscribers receive.

    The envelopes are also written to a Parquet table and their bodies to a
    text sink (one JSON message per line) below ``out_path``; the returned
    rows are read back from the table.
    """
    out = out_path or scratch_path(spark, "feed_export")
    envelopes = feed.feed_export(feed.change_feed(_writes(spark, base_dir)))
    envelopes.write.mode("overwrite").parquet(f"{out}/envelopes")
    written = spark.read.parquet(f"{out}/envelopes")
    feed.write_envelopes(written, f"{out}/text")
    return written


def dashboard_subscription(spark: SparkSession, base_dir: str, app: str | None = None,
                           as_of: int | None = None) -> DataFrame:
    """The envelopes one app's dashboard receives (default app: the most written).

    With ``as_of`` the subscriber connects after that write batch: it first
    gets the three stores' documents as of then, then the later changes.
    """
    writes = _writes(spark, base_dir)
    current = None
    if as_of is not None:
        then = stores.store_upsert(writes.where(F.col("batch_id") <= F.lit(as_of)))
        current = (then.select(stores.store_type("store").alias("type"), "appId", "batch_id",
                               "stats").where(F.col("type").isNotNull()))
    return feed.dashboard_subscription(feed.change_feed(writes), _app(spark, base_dir, app),
                                       current, as_of)


def geo_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map points (code, z) of every app's current geo document."""
    return series.geo_points(_current(spark, base_dir))


def device_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie points (name, y) of every app's current device document."""
    return series.device_points(_current(spark, base_dir))


def install_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app's current install count."""
    return series.install_counter(_current(spark, base_dir))


def geo_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map points with country name and continent."""
    return series.geo_enrich(series.geo_points(_current(spark, base_dir)),
                             read_table(spark, base_dir, "countries"))


def device_pie_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device pie slices with shares of the stored counts."""
    return series.device_pie_series(_current(spark, base_dir))


def app_panel_data(spark: SparkSession, base_dir: str, app: str | None = None) -> DataFrame:
    """All panel data of one app's dashboard (default app: the most written)."""
    return series.app_panel_data(_current(spark, base_dir),
                                 read_table(spark, base_dir, "countries"),
                                 _app(spark, base_dir, app))


def panel_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data of every app's dashboard: map bubbles, pie slices and install counter."""
    return series.panel_series(_current(spark, base_dir), read_table(spark, base_dir, "countries"))


def _envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stats_envelopes")


def feed_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pushed envelopes read back into typed rows."""
    return feed.feed_import(_envelopes(spark, base_dir))


def feed_route(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Imported envelopes of the three panel types, written as one output per type
    (``type=geo``, ``type=total``, ``type=devices`` below ``out_path``) and read back."""
    out = out_path or scratch_path(spark, "feed_route")
    feed.write_routes(feed.feed_route(feed.feed_import(_envelopes(spark, base_dir))), out)
    return feed.read_routes(spark, out)


def envelope_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable envelopes with the reason."""
    return feed.envelope_validation(_envelopes(spark, base_dir))


def latest_panel_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each app's panels after all pushed envelopes."""
    return feed.latest_panel_state(feed.feed_route(feed.feed_import(_envelopes(spark, base_dir))))


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "window_counts")


def late_window_counts(spark: SparkSession, base_dir: str, allowance: float = 5.0) -> DataFrame:
    """Count tuples that reached the sink long after their window closed."""
    return sessions.late_window_counts(_counts(spark, base_dir), allowance)


def stats_last_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and app, each key's last count (overwrite, never add)."""
    return documents.stats_last_write(_counts(spark, base_dir))


def gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count tuples grouped into bursts ended by more than 1 s of silence."""
    return sessions.gap_sessions(_counts(spark, base_dir))


def stale_store_rows(spark: SparkSession, base_dir: str, behind: int = 5,
                     size: float = 2.0) -> DataFrame:
    """Stored documents more than ``behind`` windows older than their store's newest."""
    return monitoring.stale_store_rows(_current(spark, base_dir), behind, size)


def window_rollup(spark: SparkSession, base_dir: str, size: float = 60.0) -> DataFrame:
    """The sink's 2-second counts rolled up into windows of ``size`` seconds (default 1 min)."""
    return monitoring.window_rollup(_counts(spark, base_dir), size)
