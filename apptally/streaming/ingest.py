"""Land raw broker records as a typed events table plus a quarantine table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apptally.functions.payload import EVENT_FIELDS
from apptally.operators.messages import RECORD_ID, classify
from apptally.streaming.common import job_id, with_trigger
from apptally.streaming.offsets import LandedOffsets

_KEY_FIELDS = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
               T.StructField("ts", T.TimestampType())]
EVENTS_SCHEMA = T.StructType(_KEY_FIELDS + [T.StructField(f, T.StringType()) for f in EVENT_FIELDS])
QUARANTINE_SCHEMA = T.StructType(_KEY_FIELDS + [T.StructField("reason", T.StringType()), T.StructField("payload", T.StringType())])


class IngestWriter:
    """foreachBatch handler writing a micro-batch's events and quarantined records.

    A record lands once, however late it comes and whichever job delivers it.
    Both tables are partitioned by job and micro-batch and written in
    dynamic-overwrite mode, so a batch that failed half-way rewrites its own part.
    """

    def __init__(self, spark: SparkSession, events_path: str, quarantine_path: str, checkpoint: str):
        self.spark = spark
        self.events_path = events_path
        self.quarantine_path = quarantine_path
        self.checkpoint = checkpoint
        self.landed = LandedOffsets(spark, f"{events_path.rstrip('/')}_offsets")

    @staticmethod
    def _write(df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("job", "batch").parquet(path))

    @cached_property
    def job(self) -> str:
        return job_id(self.spark, self.checkpoint)

    def land(self, new: DataFrame, batch_id: int) -> None:
        new = new.withColumns({"job": F.lit(self.job), "batch": F.lit(batch_id)})
        self._write(new.where(F.col("reason").isNull()).select(
            "partition", "offset", "ts", *EVENT_FIELDS, "job", "batch"), self.events_path)
        self._write(new.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "ts", "reason", "payload", "job", "batch"), self.quarantine_path)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        # parsed after the copies are gone, so that the shuffle moves no fields beside the payloads they come from
        payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
        records = classify(messages.distinct()).select(*RECORD_ID, "ts", *EVENT_FIELDS, "reason", payload)
        self.landed.take(records, batch_id, self.job, lambda new: self.land(new, batch_id))


def start_install_ingest(messages: DataFrame, events_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = False,
                         every: float | None = None) -> StreamingQuery:
    """Start landing records; the source position lives in ``checkpoint``, and the
    offsets landed so far beside the events table."""
    w = (messages.select(*RECORD_ID, "timestamp", "value").writeStream.outputMode("append")
         .foreachBatch(IngestWriter(messages.sparkSession, events_path, quarantine_path, checkpoint))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The landed events."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(events_path).select(*EVENTS_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The unusable records with their reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*QUARANTINE_SCHEMA.fieldNames())
