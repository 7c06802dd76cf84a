"""Installs that inflate the live counts: floods from one address and producer retries.

Both look for other events close in time. Comparing all pairs, or sliding a
window frame over every event, takes quadratic time for a busy address or a very
common payload. Here events are cut into time slices, and the ends of each
event's range stand as marks among the events of a slice; running values at the
marks give the answer in one sorted pass. A slice is small however many events a
key has, so no key is handled whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptally.operators.messages import RECORD_ID, classify

SPANS_PER_SLICE = 10   # longer slices repeat fewer events, shorter ones split a busy pair further


def _micros(seconds: float) -> int:
    us = int(round(seconds * 1_000_000))
    if us <= 0:
        raise ValueError("a time range must be positive")
    return us


def install_floods(events: DataFrame, span: float = 60.0, limit: int = 5) -> DataFrame:
    """Pairs of app and address with ``limit`` or more installs within ``span`` seconds.

    ``peak`` is a pair's largest number of installs from one install's time up to
    but not including ``span`` later, ``peak_start`` the earliest such time, and
    ``installs`` all its installs. Copies of an event count once; events without
    app or address don't count.
    """
    us, width = _micros(span), SPANS_PER_SLICE * _micros(span)
    pair = ["appId", "ip"]
    e = (events.where(F.col("appId").isNotNull() & F.col("ip").isNotNull())
         .select("event_id", *pair, F.unix_micros("ts").alias("at")).distinct()
         .groupBy(*pair, "at").agg(F.count(F.lit(1)).alias("n")))
    slice_no = F.floor(F.col("at") / width)
    none = F.lit(None).cast("bigint")

    def row(slice_, at, of, n, is_event):
        return F.struct(slice_.cast("bigint").alias("slice"), at.alias("at"), of.alias("of"),
                        n.cast("bigint").alias("n"), F.lit(is_event).alias("is_event"))

    # the events of a slice, where their ranges end, and the events just after the slice
    rows = F.array(row(slice_no, F.col("at"), F.col("at"), F.col("n"), 1),
                   row(slice_no, F.col("at") + us, F.col("at"), F.lit(0), 0),
                   F.when(F.col("at") - slice_no * width < us,
                          row(slice_no - 1, F.col("at"), none, F.col("n"), 1)))
    d = e.select(*pair, F.explode(F.array_compact(rows)).alias("r")).select(*pair, "r.*")
    so_far = F.sum("n").over(Window.partitionBy(*pair, "slice").orderBy("at", "is_event")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("so_far", so_far).where(F.col("of").isNotNull())
    before = F.max(F.when(F.col("is_event") == 1, F.col("so_far") - F.col("n")))
    ranges = d.groupBy(*pair, "slice", "of").agg(
        (F.max(F.when(F.col("is_event") == 0, F.col("so_far"))) - before).alias("within"), F.sum("n").alias("n"))
    best = ranges.groupBy(*pair).agg(F.max(F.struct("within", (-F.col("of")).alias("less"))).alias("b"),
                                     F.sum("n").alias("installs"))
    return best.where(F.col("b.within") >= limit).select(
        *pair, F.col("b.within").alias("peak"), F.timestamp_micros(-F.col("b.less")).alias("peak_start"), "installs")


def retry_inflation(messages: DataFrame, gap: float = 1.0) -> DataFrame:
    """Per app, its usable records and how many of them are producer retries.

    A record is a retry when its partition holds the same payload at a smaller
    offset, stamped at most ``gap`` seconds before or after it. Replayed copies
    of a record are one record.
    """
    us = _micros(gap)
    e = (classify(messages).where(F.col("reason").isNull())
         .select(*RECORD_ID, "appId", F.unix_micros("ts").alias("ts"), F.unhex(F.md5("payload")).alias("content"))
         .distinct())
    slice_no = F.floor(F.col("ts") / us)

    def row(slice_, at, held, side):
        return F.struct(slice_.cast("bigint").alias("slice"), at.alias("at"), held.cast("bigint").alias("held"),
                        F.lit(side).alias("side"))

    # A slice is as long as the gap: a record's range covers its own slice, the end
    # of the one before and the start of the one after, where it leaves a mark each.
    rows = F.array(row(slice_no, F.col("ts"), F.col("offset"), 0),
                   row(slice_no - 1, F.col("ts") - us, F.lit(None), -1),
                   row(slice_no + 1, F.col("ts") + us, F.lit(None), 1))
    d = e.select(*RECORD_ID, "appId", "content", F.inline(rows))
    slice_ = Window.partitionBy("topic", "partition", "content", "slice")
    up_to = F.min("held").over(slice_.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    from_on = F.min("held").over(slice_.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    first = (F.when(F.col("side") == 0, F.min("held").over(slice_))
             .when(F.col("side") == 1, up_to).otherwise(from_on))
    per_record = d.withColumn("first", first).groupBy(*RECORD_ID, "appId").agg(F.min("first").alias("first"))
    return per_record.groupBy("appId").agg(F.count(F.lit(1)).alias("installs"),
                                           F.count_if(F.col("first") < F.col("offset")).alias("retries"))
