"""A table of a live job's micro-batches: what came in, and what its watermark discarded as late.

Spark keeps only a query's latest progress reports in memory. This log stores
every report as it arrives, so the counts cover the whole life of the job.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

REPORT_SCHEMA = ("batch_id bigint, started_at timestamp, watermark timestamp, input_rows bigint, dropped_late bigint, "
                 "state_rows bigint, duration_ms bigint")


class ProgressLog(StreamingQueryListener):
    """Writes the progress of all queries of a session that run under ``name`` below ``path``.

    Attach it before the query starts: ``spark.streams.addListener(log)``.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self._runs: set[uuid.UUID] = set()
        self._ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._runs.add(event.runId)
            self._ended.clear()

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name != self.name:
            return
        report = {"batch_id": p.batchId, "started_at": p.timestamp, "watermark": p.eventTime.get("watermark"), "input_rows": p.numInputRows,
                  "dropped_late": sum(s.numRowsDroppedByWatermark for s in p.stateOperators),
                  "state_rows": sum(s.numRowsTotal for s in p.stateOperators), "duration_ms": p.durationMs.get("triggerExecution")}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{p.runId}-{p.batchId}-{uuid.uuid4().hex[:8]}.json")
        out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        out.write(bytearray(json.dumps(report).encode()))
        out.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._runs:
            self._ended.set()

    def finish(self, query: StreamingQuery, timeout: float = 60.0) -> None:
        """Wait until the query has ended and its last report is stored."""
        query.awaitTermination()
        if not self._ended.wait(timeout):
            raise TimeoutError("the last progress report has not arrived")


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored progress report."""
    return spark.read.schema(REPORT_SCHEMA).json(path)


def late_records(progress: DataFrame) -> DataFrame:
    """The micro-batches that discarded late records, with the watermark that did it."""
    return progress.where("dropped_late > 0").select("batch_id", "started_at", "watermark", "input_rows", "dropped_late")
