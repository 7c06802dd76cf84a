"""Bursts of count tuples separated by silence, as the store sink flushes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.maps import document_of
from apptally.operators.ordered import prefix_max_before, previous_row

GAP_MS = 1000            # a burst ends after more than this much silence
TIME_BUCKET_MS = 60_000  # tuples per time range when walking one app's tuples


def late_window_counts(window_counts: DataFrame, allowance: float = 5.0) -> DataFrame:
    """Tuples that reached the sink more than ``allowance`` seconds after their window closed."""
    t = window_counts.distinct()
    delay_us = F.unix_micros("emitted_at") - F.unix_micros("window_end")
    return (t.where(delay_us > F.lit(int(round(allowance * 1_000_000))))
            .select("seq", "measure", "appId", "window_end", "emitted_at",
                    F.floor(delay_us / 1000).cast("bigint").alias("delay_ms")))


def gap_sessions(window_counts: DataFrame, gap_ms: int = GAP_MS,
                 time_bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """One document per measure, app and burst; a repeated key overwrites within a burst.

    Tuples are ordered by (emitted_at, seq) per measure and app. A burst
    starts at the first tuple and at each tuple emitted more than ``gap_ms``
    after the previous one. The previous tuple and the running burst start
    are found per time range, so a busy app is never sorted whole in one task.
    """
    keys = ["measure", "appId"]
    t = (window_counts.distinct().where(F.col("key").isNotNull())
         .select("measure", "appId", "key", "n", "seq", "emitted_at"))
    bucket = F.floor(F.unix_millis("emitted_at") / F.lit(time_bucket_ms))
    p = previous_row(t, keys, ["emitted_at", "seq"], bucket, ["emitted_at"])
    gap_us = F.unix_micros("emitted_at") - F.unix_micros("prev_emitted_at")
    starts = p.withColumn("_start", F.when(
        F.col("prev_emitted_at").isNull() | (gap_us > F.lit(gap_ms * 1000)), F.col("emitted_at")))
    s = prefix_max_before(starts, keys, ["emitted_at", "seq"], bucket, "_start", "_open")
    s = s.withColumn("burst_start", F.greatest("_start", "_open"))
    per_key = s.groupBy(*keys, "burst_start", "key").agg(
        F.max_by("n", F.struct("emitted_at", "seq")).alias("n"),
        F.count(F.lit(1)).alias("c"), F.max("emitted_at").alias("last_at"))
    return per_key.groupBy(*keys, "burst_start").agg(
        F.max("last_at").alias("burst_end"), F.sum("c").alias("tuples"),
        document_of("key", "n").alias("stats"))
