"""Approximate top-k of windowed pair counts with a deterministic error bound.

A task keeps at most m counters per window (a Misra-Gries summary). When there
are more, the smallest go, and the largest count among them, t, is taken off the
others. A counter then misses at most the sum of all t, which is added
to every estimate: it is never below the true count, and above it by no more than
that sum. Each t is taken off m + 1 counters or more, so the sum is at most
N / (m + 1), in one task as in all together.

A task holds a bounded number of counters, however many distinct pairs it reads:
beyond ``HELD`` it sends its summaries on and starts anew. The final cut per
window is a group limit.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS, window_of
from apptally.operators.events import counted_events

# Ship the summary function by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD = 200_000           # counters that a task holds
ERROR_FRACTION = 0.001   # estimates exceed true counts by at most this share of N

# Window starts cross into pandas as epoch microseconds, whatever the session time zone.
_SUMMARY = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("appId", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("dec", T.LongType()),
])


def _shrink(counts: pd.DataFrame, m: int) -> tuple[pd.DataFrame, pd.Series]:
    """At most ``m`` counters per window, and what was taken off each window's counters."""
    c = counts.sort_values(["window_start", "cnt"], ascending=[True, False], kind="stable")
    place = c.groupby("window_start", sort=False).cumcount()
    off = c.loc[place == m].set_index("window_start")["cnt"]
    c["cnt"] -= c["window_start"].map(off).fillna(0).astype("int64")
    return c.loc[place < m].assign(cnt=lambda x: x["cnt"].clip(lower=0)), off


def _summarize(m: int, held: int):
    keys = ["window_start", "appId", "key"]

    def rows(counts: pd.DataFrame, off: pd.Series) -> pd.DataFrame:
        taken = pd.DataFrame({"window_start": off.index, "appId": None, "key": None, "cnt": 0, "dec": off.to_numpy()})
        return pd.concat([counts.assign(dec=0), taken], ignore_index=True)[_SUMMARY.fieldNames()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, off = pd.DataFrame({k: [] for k in [*keys, "cnt"]}), pd.Series(dtype="int64")
        for b in batches:
            if not len(b):
                continue
            new = b.groupby(keys, sort=False).size().rename("cnt").reset_index()
            counts = pd.concat([counts, new]).groupby(keys, sort=False)["cnt"].sum().reset_index() if len(counts) else new
            if len(counts) > held:
                counts, more = _shrink(counts, m)
                off = off.add(more, fill_value=0).astype("int64")
                if len(counts) > held // 2:       # many windows: nothing more to take off
                    yield rows(counts, off)
                    counts, off = counts.iloc[:0], off.iloc[:0]
        if len(counts):
            counts, more = _shrink(counts, m)
            off = off.add(more, fill_value=0).astype("int64")
        if len(counts) or len(off):
            yield rows(counts, off)

    return run


def approx_top_pairs(events: DataFrame, dim: str, k: int,
                     size: float = DEFAULT_WINDOW_SECONDS,
                     error: float = ERROR_FRACTION) -> DataFrame:
    """Per window, at most k (appId, dim) pairs with estimates n_est, c <= n_est <= c + error * N."""
    m = max(k, math.ceil(1.0 / error))
    rows = (counted_events(events, dim).where(F.col(dim).isNotNull())
            .select(F.unix_micros(window_of("ts", size).start).alias("window_start"), "appId",
                    F.col(dim).alias("key")))
    summaries = rows.mapInPandas(_summarize(m, HELD), _SUMMARY)
    merged = summaries.where(F.col("appId").isNotNull()).groupBy(
        "window_start", "appId", "key").agg(F.sum("cnt").alias("cnt"))
    cuts = summaries.where(F.col("appId").isNull()).groupBy("window_start").agg(
        F.sum("dec").alias("local_dec"))
    w = Window.partitionBy("window_start").orderBy(F.desc("cnt"), "appId", "key")
    kept = merged.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).join(cuts, "window_start", "left")
    n_est = F.col("cnt") + F.coalesce(F.col("local_dec"), F.lit(0))
    size_s = float(size)
    size_us = int(round(size_s * 1_000_000))
    return kept.select(
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros(F.col("window_start") + F.lit(size_us)).alias("window_end"),
        F.col("r").cast("int").alias("rank"), "appId", F.col("key").alias(dim),
        n_est.cast("bigint").alias("n_est"))
