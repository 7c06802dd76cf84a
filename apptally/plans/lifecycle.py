"""Start-up modes of the live jobs, run against stores built from the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.operators.stores import STORES, store_upsert
from apptally.session import scratch_path
from apptally.sources.stores import KeyedStores
from apptally.sources.tables import read_table


def load_stores(spark: SparkSession, base_dir: str, root: str, stores=STORES) -> KeyedStores:
    """Keyed stores at ``root`` holding what the write log builds, for ``stores`` only."""
    ks = KeyedStores(spark, root)
    current = store_upsert(read_table(spark, base_dir, "stats_writes")).persist()
    try:
        for s in stores:
            ks.ensure([s])
            ks.upsert(s, current.where(F.col("store") == s), 1)
    finally:
        current.unpersist()
    return ks


def store_reset(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The ranked job's start-up: discard all stored rows; three empty stores remain.

    Returns each store's row count after the reset. The job's next checkpoint
    is keyed by the new store generation, so the reset also starts a fresh one.
    """
    ks = load_stores(spark, base_dir, root or scratch_path(spark, "store_reset"))
    ks.reset(STORES)
    return ks.row_counts(STORES)


def store_ensure(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The uncut job's start-up: create missing stores, keep existing rows.

    The stores start as the write log builds them without device_stats;
    returns each store's row count after ensuring all three exist.
    """
    ks = load_stores(spark, base_dir, root or scratch_path(spark, "store_ensure"),
                     ("geo_stats", "total_stats"))
    ks.ensure(STORES)
    return ks.row_counts(STORES)
