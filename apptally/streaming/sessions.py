"""Bursts of count tuples on a stream, flushed once their silence gap has passed.

Tuples are grouped per (measure, appId). The state of a group holds only its
pending bursts, each as {key: (n, emitted_at, seq)} plus its bounds and tuple
count, so it is bounded by the number of distinct keys times the bursts still
open within the lateness allowance, not by the length of a burst. Tuples may
arrive out of order within the allowance; a late tuple can bridge two pending
bursts, which then merge. A burst is emitted once the watermark passes its
last tuple plus the gap, when no tuple can join it any more.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from apptally.operators.sessions import GAP_MS
from apptally.streaming.common import interval, with_trigger

# Ship the state function and its helpers by value, so Python workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times cross into pandas as epoch microseconds, independent of the session time zone.
BURST_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("appId", T.StringType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("end_us", T.LongType()),
    T.StructField("tuples", T.LongType()),
    T.StructField("stats", T.MapType(T.StringType(), T.LongType())),
])
STATE_SCHEMA = T.StructType([T.StructField("pending", T.StringType())])


def _merge_bursts(items: list[dict], gap_us: int) -> list[dict]:
    """Merge bursts (and single tuples) whose silence is at most ``gap_us``."""
    items.sort(key=lambda b: (b["start"], b["end"]))
    out: list[dict] = []
    for b in items:
        if out and b["start"] - out[-1]["end"] <= gap_us:
            cur = out[-1]
            cur["end"] = max(cur["end"], b["end"])
            cur["count"] += b["count"]
            for k, v in b["keys"].items():
                old = cur["keys"].get(k)
                if old is None or (v[1], v[2]) > (old[1], old[2]):
                    cur["keys"][k] = v
        else:
            out.append(b)
    return out


def _emit(measure: str, app: str, bursts: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({
        "measure": [measure] * len(bursts),
        "appId": [app] * len(bursts),
        "start_us": [b["start"] for b in bursts],
        "end_us": [b["end"] for b in bursts],
        "tuples": [b["count"] for b in bursts],
        "stats": [{k: v[0] for k, v in sorted(b["keys"].items())} for b in bursts],
    })


def burst_flusher(gap_ms: int = GAP_MS):
    """The per-group state function of the burst stream."""
    gap_us = gap_ms * 1000

    def flush(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        measure, app = key
        pending = json.loads(state.get[0]) if state.exists else []
        if not state.hasTimedOut:
            for pdf in pdfs:
                for a, s, k, n in zip(pdf["at_us"], pdf["seq"], pdf["key"], pdf["n"]):
                    pending.append({"start": int(a), "end": int(a), "count": 1,
                                    "keys": {k: [int(n), int(a), int(s)]}})
        pending = _merge_bursts(pending, gap_us)
        wm_us = state.getCurrentWatermarkMs() * 1000
        done = [b for b in pending if b["end"] + gap_us < wm_us]
        rest = [b for b in pending if b["end"] + gap_us >= wm_us]
        if rest:
            state.update((json.dumps(rest),))
            state.setTimeoutTimestamp(min(b["end"] for b in rest) // 1000 + gap_ms + 1)
        else:
            state.remove()
        if done:
            yield _emit(measure, app, done)

    return flush


def start_gap_sessions_stream(window_counts: DataFrame, out_path: str, checkpoint: str,
                              allowance: float = 10.0, gap_ms: int = GAP_MS,
                              available_now: bool = False,
                              every: float | None = None) -> StreamingQuery:
    """Group count tuples into bursts on a stream and append each burst once.

    Copies of a tuple (same seq) are dropped with watermark-bounded state;
    tuples with a null key advance the clock but join no burst.
    """
    t = (window_counts.withWatermark("emitted_at", interval(allowance))
         .dropDuplicates(["seq", "emitted_at"])
         .where(F.col("key").isNotNull())
         .select("measure", "appId", "key", "n", "seq", "emitted_at",
                 F.unix_micros("emitted_at").alias("at_us")))
    raw = t.groupBy("measure", "appId").applyInPandasWithState(
        burst_flusher(gap_ms), BURST_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    bursts = raw.select("measure", "appId", F.timestamp_micros("start_us").alias("burst_start"),
                        F.timestamp_micros("end_us").alias("burst_end"), "tuples", "stats")
    w = (bursts.writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()
