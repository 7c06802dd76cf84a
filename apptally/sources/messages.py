"""The live message source: the installs topic of a Kafka cluster, or a folder of files.

Both give broker records with the columns key, value, topic, partition,
offset, timestamp and timestampType, which every ingest and live job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptally.sources.tables import SCHEMAS, read_stream

TOPIC = "installs"
RECORD_COLUMNS = SCHEMAS["install_messages"].fieldNames()


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                   starting_offsets: str = "latest",
                   max_offsets_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the newest offsets (no replay of old records).

    ``max_offsets_per_trigger`` caps each micro-batch, the fixed-rate form of
    backpressure; offsets are tracked in the query checkpoint, so a restarted
    query resumes where it stopped. Needs the spark-sql-kafka package.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def file_messages(spark: SparkSession, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files in ``folder``, streamed as they arrive."""
    return read_stream(spark, folder, "install_messages", max_files_per_trigger)


def land_messages(messages: DataFrame, out_path: str, checkpoint: str,
                  available_now: bool = False, every: float | None = None):
    """Append the subscribed records, as received, to a Parquet table (exactly once)."""
    from apptally.streaming.common import with_trigger

    w = (messages.writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()
