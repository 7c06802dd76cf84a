"""Running values along an order within a key, without sorting a whole key in one task.

A window function partitioned by a key sends every row of that key to one
task, so a hot key (a busy app, a broker partition) would be sorted whole on
one executor. These helpers cut the order into ranges (buckets): rows are
sorted only within (key, bucket), and what earlier buckets contribute comes
from a per-bucket summary that is tiny next to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key strictly before
    this row in ``order`` (null for the first row).

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example ``floor(offset / width)``); rows sort only within (key, bucket).
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(inside))
    summary = d.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, b, F.max("_bmax").over(before).alias("_carried"))
    joined = d.join(carried, [*keys, b], "left")
    return joined.withColumn(out, F.greatest("_in", "_carried")).drop(b, "_in", "_carried")


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value of the previous row of the
    same key in ``order`` (null for the first row).

    ``order`` must be unique within a key and ``bucket`` non-decreasing along
    it. The first row of a bucket takes the last row of the nearest earlier
    non-empty bucket, found through a per-bucket summary.
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order)
    for v in values:
        d = d.withColumn(f"{prefix}{v}", F.lag(v).over(inside))
    d = d.withColumn("_first", F.row_number().over(inside) == 1)
    order_struct = F.struct(*order)
    summary = d.groupBy(*keys, b).agg(
        F.max_by(F.struct(*values), order_struct).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(b)
    carried = summary.select(*keys, b, F.lag("_last").over(before).alias("_carried"))
    joined = d.join(carried, [*keys, b], "left")
    for v in values:
        joined = joined.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_first"), F.col("_carried")[v]).otherwise(F.col(f"{prefix}{v}")))
    return joined.drop(b, "_first", "_carried")


def running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key up to and
    including this row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key; rows sort
    only within (key, bucket) and earlier buckets contribute through a
    per-bucket total.
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum(value).over(inside))
    summary = d.groupBy(*keys, b).agg(F.sum(value).alias("_btotal"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, b, F.sum("_btotal").over(before).alias("_carried"))
    joined = d.join(carried, [*keys, b], "left")
    return joined.withColumn(out, F.col("_in") + F.coalesce("_carried", F.lit(0))).drop(
        b, "_in", "_carried")
