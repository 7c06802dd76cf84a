"""Queries over raw broker records of the installs topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS
from apptally.operators import inflation
from apptally.operators import messages as m
from apptally.operators.counts import stacked_window_counts
from apptally.operators.documents import fold_documents, latest_documents, surviving_counts
from apptally.session import scratch_path
from apptally.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "install_messages")


def message_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's value as UTF-8 text, key dropped."""
    return m.message_payload(_messages(spark, base_dir))


def message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker record once, replays removed, retries kept."""
    return m.message_dedup(_messages(spark, base_dir))


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record as a typed event with a parse flag; never fails on bad input."""
    return m.parse_events(_messages(spark, base_dir))


def strict_event_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """As parse_events, but objects with unknown or missing field names are rejected."""
    return m.parse_events(_messages(spark, base_dir), strict=True)


def drop_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that parsed into an event with an app id."""
    return m.drop_malformed(_messages(spark, base_dir))


def message_quarantine(spark: SparkSession, base_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Unusable records with the reason they were set aside, written as the
    quarantine table at ``out_path`` (default: below the checkpoint root) and read back."""
    out = out_path or scratch_path(spark, "message_quarantine")
    m.message_quarantine(_messages(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_outcome_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per partition and parse outcome."""
    return m.parse_outcome_report(_messages(spark, base_dir))


def ingestion_time(spark: SparkSession, base_dir: str,
                   size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per app in windows of record arrival time."""
    return m.ingestion_time(_messages(spark, base_dir), size)


def late_messages(spark: SparkSession, base_dir: str, allowance: float = 10.0) -> DataFrame:
    """Records older than their partition's clock by more than the allowance."""
    return m.late_messages(_messages(spark, base_dir), allowance)


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition, offsets read, replays and never-seen offsets."""
    return m.partition_offset_ranges(_messages(spark, base_dir))


def store_backfill(spark: SparkSession, base_dir: str, size: float = DEFAULT_WINDOW_SECONDS,
                   ranked: bool = True) -> DataFrame:
    """Rebuild the stores from archived broker records in one batch job.

    Every record once, malformed ones dropped, windows by record time; with
    ``ranked`` the geo and device documents keep the global top 100 and top 5
    per window (the ranked live job), otherwise all country counts and totals
    (the uncut job, no device store). Equals the live job's final stores when
    no record is late.
    """
    events = m.drop_malformed(_messages(spark, base_dir))
    counts = stacked_window_counts(events, size, counted=True)
    if ranked:
        docs = fold_documents(surviving_counts(counts))
    else:
        docs = fold_documents(counts.where(F.col("measure").isin("geo", "total")))
    return latest_documents(docs)


def retry_inflation(spark: SparkSession, base_dir: str, gap: float = 1.0) -> DataFrame:
    """Per app, how many of its counted installs are producer retries."""
    return inflation.retry_inflation(_messages(spark, base_dir), gap)
