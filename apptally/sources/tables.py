"""Static tables: one Parquet dataset per name below a base folder.

Schemas are fixed, never inferred, so a streaming reader over the same files
gets the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATS_MAP = T.MapType(T.StringType(), T.LongType())

SCHEMAS: dict[str, T.StructType] = {
    # Raw broker records of the installs topic.
    "install_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]),
    # Typed install events landed by an upstream reader.
    "install_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("appId", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("deviceType", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    # (app, key, count) tuples as a windowed count hands them to the store sink.
    "window_counts": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("measure", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("appId", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]),
    # Documents written to the keyed stats stores, one write batch at a time.
    "stats_writes": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("appId", T.StringType()),
        T.StructField("stats", STATS_MAP),
        T.StructField("window_end", T.TimestampType()),
    ]),
    # JSON envelopes pushed to dashboard subscribers.
    "stats_envelopes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("socket", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    # Country dimension for the map.
    "countries": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` with table ``name``'s schema.

    ``max_files_per_trigger`` bounds each micro-batch, the file-source form of
    backpressure.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
