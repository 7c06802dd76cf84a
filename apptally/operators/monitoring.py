"""Health views of the dashboard data: stale store rows, map coverage, cut losses,
store growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS, flatten_window, window_of
from apptally.operators.counts import installs_by
from apptally.operators.dimensions import country_lookup
from apptally.operators.events import counted_events
from apptally.operators.ranking import GEO_TOP_K, global_top
from apptally.functions.maps import same_stats
from apptally.operators.ordered import previous_row, running_sum
from apptally.operators.stores import STORES, distinct_writes
from apptally.session import checkpoint_root

BATCH_BUCKET = 1 << 16   # write batches per range when walking a store's history


def stale_store_rows(current: DataFrame, behind: int = 5,
                     size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Store rows more than ``behind`` windows older than their store's newest row.

    An app absent from later windows keeps its old document, which a dashboard
    shows as current; these rows are the ones to flag. The newest window_end
    per store is one row per store (three at most), so it is broadcast.
    """
    rows = current.where(F.col("store").isin(*STORES))
    newest = rows.groupBy("store").agg(F.max("window_end").alias("newest_end"))
    gap_ms = F.unix_millis("newest_end") - F.unix_millis("window_end")
    window_ms = int(round(float(size) * 1000))
    behind_windows = F.floor(gap_ms / F.lit(window_ms)).cast("bigint")
    return (rows.join(F.broadcast(newest), "store")
            .select("store", "appId", "window_end", "newest_end",
                    behind_windows.alias("windows_behind"))
            .where(F.col("windows_behind") > behind))


def map_coverage(events: DataFrame, countries: DataFrame,
                 size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per window: events with a country, how many the map can draw, and the share."""
    ev = counted_events(events, "country").where(F.col("country").isNotNull())
    per = ev.groupBy(window_of("ts", size).alias("window"), "country").agg(
        F.count(F.lit(1)).alias("n"))
    codes = country_lookup(countries).select(F.col("code").alias("country"),
                                             F.lit(True).alias("known"))
    joined = per.join(codes, "country", "left")
    out = joined.groupBy("window").agg(
        F.sum("n").alias("with_country"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("mapped"))
    out = flatten_window(out).withColumn("unmapped", F.col("with_country") - F.col("mapped"))
    return out.withColumn("mapped_share", F.col("mapped") / F.col("with_country"))


def geo_cut_loss(events: DataFrame, size: float = DEFAULT_WINDOW_SECONDS,
                 k: int = GEO_TOP_K) -> DataFrame:
    """Per window and app: installs counted by country, kept by the global top-k cut, dropped.

    The geo store keeps the k largest counts across all apps, so a busy app
    can push the others off the map; this shows how much each app loses.
    """
    counts = installs_by(events, "country", size)
    kept = global_top(counts, "country", k).groupBy("window_start", "appId").agg(
        F.sum("n").alias("kept"))
    total = counts.groupBy("window_start", "appId").agg(F.sum("n").alias("counted"))
    out = total.join(kept, ["window_start", "appId"], "left").fillna(0, ["kept"])
    return out.select("window_start", "appId", "counted", "kept",
                      (F.col("counted") - F.col("kept")).alias("dropped"),
                      (F.col("kept") / F.col("counted")).alias("kept_share"))


def window_rollup(window_counts: DataFrame, size: float = 60.0) -> DataFrame:
    """Count tuples rolled up into coarser windows of ``size`` seconds.

    A (measure, window, app, key) tuple can arrive more than once with
    different counts; its last arrival (emitted_at, then seq) is the one
    that counts. The kept counts are summed per coarse window, measure, app
    and key; both steps are partial aggregations.
    """
    t = window_counts.distinct().where(F.col("key").isNotNull())
    last = t.groupBy("measure", "window_start", "appId", "key").agg(
        F.max_by("n", F.struct("emitted_at", "seq")).alias("n"))
    out = last.groupBy(window_of("window_start", size).alias("window"), "measure", "appId",
                       "key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("windows"))
    return flatten_window(out)


def store_growth(writes: DataFrame, batch_bucket: int = BATCH_BUCKET) -> DataFrame:
    """Per write batch and store: documents written and changed, apps stored after it.

    A written document is changed when it is its app's first in the store or
    its stats differ, as sets of entries, from the app's previous write.
    new_apps counts first writes; apps_stored is the number of apps the store
    holds once the batch is applied (a store never drops an app). Both the
    per-app history and the per-store running total are walked in ranges of
    batch ids, so neither a busy app nor a long-lived store is sorted whole
    in one task. The per-batch counts are checkpointed (a job runs on call).
    """
    bucket = F.floor(F.col("batch_id") / F.lit(batch_bucket))
    p = previous_row(distinct_writes(writes), ["store", "appId"], ["batch_id"], bucket,
                     ["batch_id", "stats"])
    first = F.col("prev_batch_id").isNull()
    changed = first | ~same_stats("stats", "prev_stats")
    per = p.groupBy("batch_id", "store").agg(
        F.count(F.lit(1)).alias("documents_written"),
        F.count_if(changed).alias("documents_changed"),
        F.count_if(first).alias("new_apps"))
    # One row per batch and store: saved below the shared checkpoint folder so
    # the running total reads it instead of walking the app histories again.
    checkpoint_root(writes.sparkSession)
    per = per.checkpoint(eager=True)
    grown = running_sum(per, ["store"], ["batch_id"], bucket, "new_apps", "apps_stored")
    return grown.select("batch_id", "store", "documents_written", "documents_changed",
                        "new_apps", "apps_stored")
