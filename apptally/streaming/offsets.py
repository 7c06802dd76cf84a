"""Which broker records a job has taken already, however late they come and whoever delivers them again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.sources.stores import KeyedStores

OFFSETS_PER_RANGE = 1 << 16
_RANGE = ["topic", "partition", "range"]
_SPANS = "array<struct<low:bigint,high:bigint>>"
LANDED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("range", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])))])


class LandedOffsets:
    """The offsets taken so far, as spans per topic, partition and range of offsets.

    They lie in a keyed store of which a micro-batch reads only its own ranges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = KeyedStores(spark, root, LANDED_SCHEMA, tuple(_RANGE))

    @staticmethod
    def _spans(records: DataFrame) -> DataFrame:
        """The offsets in ``records`` as one row per range and span."""
        island = F.col("offset") - F.row_number().over(Window.partitionBy(*_RANGE).orderBy("offset"))
        spans = records.select(*_RANGE, "offset").distinct().withColumn("island", island).groupBy(*_RANGE, "island").agg(
            F.struct(F.min("offset").alias("low"), F.max("offset").alias("high")).alias("span"))
        return spans.select(*_RANGE, "span")

    @staticmethod
    def _with(added: DataFrame, known: DataFrame) -> DataFrame:
        """``known`` with the spans in ``added``; touching and overlapping spans become one."""
        spans = added.unionByName(known.select(*_RANGE, F.explode("spans").alias("span")))
        joined = F.aggregate(
            F.array_sort(F.collect_list("span")), F.array().cast(_SPANS),
            lambda done, s: F.when((F.size(done) > 0) & (s["low"] <= F.try_element_at(done, F.lit(-1))["high"] + 1), F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["low"].alias("low"),
                                 F.greatest(F.try_element_at(done, F.lit(-1))["high"], s["high"]).alias("high"))))
            ).otherwise(F.concat(done, F.array(s))))
        return spans.groupBy(*_RANGE).agg(joined.alias("spans"))

    def take(self, records: DataFrame, batch: int, job: str, write: Callable[[DataFrame], None]) -> None:
        """Hand those of ``records``, which has each once, that were not taken before to ``write``, then note their offsets.

        ``write`` must give the same result when it is called again for the same
        batch, which happens after a failure in between.
        """
        if self.store.applied("landed", batch, job):
            return
        r = records.withColumn("range", F.floor(F.col("offset") / OFFSETS_PER_RANGE)).persist()
        added = self._spans(r).persist()
        known = self.store.current("landed", added.select(*_RANGE).distinct()).persist()
        try:
            known.count()   # first of all: a join whose two sides both wait for the records would compute them twice
            before = F.exists("spans", lambda s: F.col("offset").between(s["low"], s["high"]))
            write(r.join(known, _RANGE, "left").where(~F.coalesce(before, F.lit(False))))
            self.store.upsert("landed", self._with(added, known), batch, job)
        finally:
            for kept in (known, added, r):
                kept.unpersist()
