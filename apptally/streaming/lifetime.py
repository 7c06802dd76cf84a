"""The lifetime job: every app's installs since the first record, in total, by country and by device.

Windowed counts need a watermark and drop what comes after it. Here nothing is
too late: a micro-batch's records that were never counted before are added to
stored counts, and the offsets counted are kept as spans. A batch delivered again,
a consumer replay or a job started over on a new checkpoint adds nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apptally.functions.maps import document_of
from apptally.operators.counts import stack_measures
from apptally.operators.messages import RECORD_ID, classify
from apptally.sources.stores import KeyedStores
from apptally.streaming.common import job_id, with_trigger
from apptally.streaming.offsets import LandedOffsets

_KEY = ("type", "appId", "key")
COUNT_SCHEMA = T.StructType([*[T.StructField(k, T.StringType()) for k in _KEY], T.StructField("n", T.LongType())])


def _counts(spark: SparkSession, root: str) -> KeyedStores:
    return KeyedStores(spark, f"{root.rstrip('/')}/counts", COUNT_SCHEMA, _KEY, adds=True)


class LifetimeWriter:
    """foreachBatch handler adding a micro-batch's new events to the stored counts below ``root``."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint
        self.counts = _counts(spark, root)
        self.counts.ensure(["lifetime"])
        self.landed = LandedOffsets(spark, f"{root.rstrip('/')}/offsets")

    @cached_property
    def job(self) -> str:
        return job_id(self.spark, self.checkpoint)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add one count per usable event and measure; a batch added before is left out."""
        added = stack_measures(events.where(F.col("reason").isNull())).groupBy(F.col("measure").alias("type"), "appId", "key").agg(
            F.count(F.lit(1)).alias("n"))
        self.counts.upsert("lifetime", added, batch_id, self.job)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        self.landed.take(records.distinct(), batch_id, self.job, lambda new: self.add(new, batch_id))


def start_lifetime_install_stream(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str,
                                  available_now: bool = False, every: float | None = None) -> StreamingQuery:
    """Start (or resume) counting a stream of broker records into the stores below ``root``."""
    # unusable records go along: without them the spans of counted offsets would fall to pieces
    records = classify(messages).select(*RECORD_ID, "ts", "appId", "country", "deviceType", "reason")
    w = (records.writeStream.outputMode("append").foreachBatch(LifetimeWriter(spark, root, checkpoint))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()


def lifetime_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(type, appId, stats)``: the counts so far as one document per measure and app."""
    return _counts(spark, root).current("lifetime").groupBy("type", "appId").agg(document_of("key", "n").alias("stats"))
