"""Windowed counts and rankings emitted once per closed window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptally.functions.windows import DEFAULT_WINDOW_SECONDS, window_of
from apptally.operators.counts import installs_by, stacked_window_counts
from apptally.operators.ranking import GEO_TOP_K, global_top
from apptally.sources.tables import SCHEMAS
from apptally.streaming.common import clocked_events, job_id, parsed_records, with_trigger
from apptally.streaming.live import DEFAULT_ALLOWANCE


def start_stream_windows(events: DataFrame, out_path: str, checkpoint: str,
                         allowance: float = DEFAULT_ALLOWANCE,
                         size: float = DEFAULT_WINDOW_SECONDS, available_now: bool = False,
                         every: float | None = None) -> StreamingQuery:
    """Stacked geo / devices / total counts per window, appended once the window closes.

    The file sink is exactly-once; rows behind the watermark are dropped and
    reported in the query progress (``numRowsDroppedByWatermark``).
    """
    counts = stacked_window_counts(clocked_events(events, allowance), size, counted=True)
    w = (counts.writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()


class RankedWindowWriter:
    """foreachBatch handler ranking each closed window and appending it once.

    A batch writes the folder ``job=<id>/batch=<number>`` in dynamic-overwrite
    mode, so a re-delivered batch replaces its own output and nothing else.
    """

    def __init__(self, out_path: str, checkpoint: str, dim: str, k: int):
        self.out_path = out_path
        self.checkpoint = checkpoint
        self.dim = dim
        self.k = k

    def rows(self, counts: DataFrame) -> DataFrame:
        return global_top(counts, self.dim, self.k)

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        rows = self.rows(counts).withColumns(
            {"job": F.lit(job_id(counts.sparkSession, self.checkpoint)), "batch": F.lit(batch_id)})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("job", "batch").parquet(self.out_path))


def read_ranked_windows(spark: SparkSession, out_path: str, dim: str = "country") -> DataFrame:
    """The ranked windows without the columns that tell batches apart; none if no window has closed."""
    schema = f"window_start timestamp, window_end timestamp, rank int, appId string, {dim} string, n bigint"
    return spark.read.schema(schema).parquet(out_path).drop("job", "batch")


def start_stream_top_countries(events: DataFrame, out_path: str, checkpoint: str,
                               allowance: float = DEFAULT_ALLOWANCE,
                               size: float = DEFAULT_WINDOW_SECONDS, k: int = GEO_TOP_K,
                               available_now: bool = False,
                               every: float | None = None) -> StreamingQuery:
    """The global top-k country counts of each window, ranked once from its complete counts.

    Append mode hands a window to the sink only after the watermark passes its
    end, with all its rows together, so no window is ranked from partial counts.
    """
    counts = installs_by(clocked_events(events, allowance), "country", size, counted=True)
    w = (counts.writeStream.outputMode("append")
         .foreachBatch(RankedWindowWriter(out_path, checkpoint, "country", k))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()


class MapHistoryWriter(RankedWindowWriter):
    """foreachBatch handler appending what the map showed in each closed window, with the country table as it stands then."""

    def __init__(self, out_path: str, checkpoint: str, countries: str, k: int):
        super().__init__(out_path, checkpoint, "country", k)
        self.countries = countries

    def rows(self, counts: DataFrame) -> DataFrame:
        table = counts.sparkSession.read.schema(SCHEMAS["countries"]).parquet(self.countries)
        names = table.where(F.col("code").isNotNull()).groupBy("code").agg(F.min(F.struct("name", "continent")).alias("c"))
        shown = super().rows(counts).withColumnRenamed("country", "code").withColumnRenamed("n", "z")
        return shown.join(names, "code", "left").select("window_start", "window_end", "appId", "code", "z", "c.name", "c.continent")


def start_map_history_stream(messages: DataFrame, countries: str, out_path: str, checkpoint: str,
                             allowance: float = DEFAULT_ALLOWANCE, size: float = DEFAULT_WINDOW_SECONDS,
                             k: int = GEO_TOP_K, available_now: bool = False,
                             every: float | None = None) -> StreamingQuery:
    """Append every window's map points, cut as the geo store is, with country names and continents.

    ``countries`` is the path of the country table. It is read anew for every
    micro-batch, so a changed table applies to the windows that close after it.
    """
    counts = installs_by(parsed_records(messages, allowance, events_only=True), "country", size, counted=True)
    w = (counts.writeStream.outputMode("append").foreachBatch(MapHistoryWriter(out_path, checkpoint, countries, k))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()


def read_map_history(spark: SparkSession, out_path: str) -> DataFrame:
    """The map points of all closed windows."""
    return spark.read.schema("window_start timestamp, window_end timestamp, appId string, code string, z bigint, "
                             "name string, continent string").parquet(out_path).drop("job", "batch")


def start_minute_trend_stream(messages: DataFrame, out_path: str, checkpoint: str,
                              allowance: float = DEFAULT_ALLOWANCE, size: float = DEFAULT_WINDOW_SECONDS,
                              available_now: bool = False, every: float | None = None) -> StreamingQuery:
    """Append each closed minute's installs per app and its busiest window: ``(minute_start, appId, installs, peak, peak_start)``.

    Two windowed counts in one stream: the second takes the closed windows of the
    first. Of equally busy windows the earliest is the peak.
    """
    events = parsed_records(messages, allowance, events_only=True)
    counts = events.groupBy(window_of("ts", size).alias("window"), "appId").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.struct("n", (-F.unix_micros("window.start")).alias("less")))
    minutes = counts.groupBy(F.window(F.window_time("window"), "1 minute").alias("minute"), "appId").agg(
        F.sum("n").alias("installs"), busiest.alias("b"))
    w = (minutes.select(F.col("minute.start").alias("minute_start"), "appId", "installs", F.col("b.n").alias("peak"),
                        F.timestamp_micros(-F.col("b.less")).alias("peak_start"))
         .writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(w, available_now, every).start()
