"""Broker records of the installs topic: decoding, parsing, quarantine and audits.

A record is identified by (topic, partition, offset). Consumer replays repeat
a record whole; producer retries repeat a payload under a new offset and are
separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.payload import (EVENT_FIELDS, exact_field_set, field_text, is_blank,
                                        is_json_non_object, parse_payload, parsed_ok,
                                        payload_text, written_values)
from apptally.functions.windows import DEFAULT_WINDOW_SECONDS, flatten_window, window_of
from apptally.operators.ordered import prefix_max_before

RECORD_ID = ["topic", "partition", "offset"]
OFFSET_BUCKET = 1_000_000   # offsets per range when scanning a partition in order


def message_payload(messages: DataFrame) -> DataFrame:
    """Every input row with its value decoded as text; the unused key is dropped."""
    return messages.select("partition", "offset", "timestamp",
                           payload_text("value").alias("payload"))


def message_dedup(messages: DataFrame) -> DataFrame:
    """Each broker record once; equal payloads at other offsets stay."""
    return messages.distinct()


def classify(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each row: partition, offset, ts, ok, the five fields, reason and payload.

    reason is null for a usable event, else the first that applies:
    null_value, empty, not_object, invalid_json, no_app. With ``strict`` an
    object whose names are not exactly the five fields is not ok either.
    """
    text = payload_text("value")
    d = messages.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                        text.alias("payload"))
    # The parse is the output of a one-row generator. A filter on a plain
    # column would be pushed below it with the parse inlined into every
    # branch of ``reason``, parsing each payload several times; a filter
    # cannot move below a generator, so each payload is parsed once.
    d = d.select("*", F.inline(F.array(F.struct(parse_payload("payload").alias("_p"), written_values("payload").alias("_w")))))
    ok = parsed_ok("payload", "_p")
    if strict:
        ok = ok & exact_field_set("payload")
    d = d.withColumn("ok", ok)
    fields = [F.when(F.col("ok"), field_text(F.col("_p"), F.col("_w"), f)).alias(f) for f in EVENT_FIELDS]
    reason = (F.when(F.col("payload").isNull(), F.lit("null_value"))
              .when(is_blank("payload"), F.lit("empty"))
              .when(~F.col("ok") & is_json_non_object("payload"), F.lit("not_object"))
              .when(~F.col("ok"), F.lit("invalid_json"))
              .when(F.col("_p")["appId"].isNull(), F.lit("no_app")))
    return d.select("topic", "partition", "offset", "ts", "ok", *fields,
                    reason.alias("reason"), "payload")


# Copies of a record are identical, so parsing and filtering before removing
# replays is exact, and the replay shuffle then carries parsed fields (or only
# the few rows a filter keeps) instead of raw payloads.

def parse_events(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct record as a typed event with ``ok``; bad payloads give null fields."""
    return (classify(messages, strict)
            .select("topic", "partition", "offset", "ts", "ok", *EVENT_FIELDS)
            .distinct()
            .select("partition", "offset", "ts", "ok", *EVENT_FIELDS))


def drop_malformed(messages: DataFrame) -> DataFrame:
    """Records whose payload parsed into an event with an app id (empty app ids kept)."""
    return (classify(messages).where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "ts", *EVENT_FIELDS)
            .distinct()
            .select("partition", "offset", "ts", *EVENT_FIELDS))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Every distinct unusable record with its reason and payload text."""
    return (classify(messages).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "ts", "reason", "payload")
            .distinct()
            .select("partition", "offset", "ts", "reason", "payload"))


def parse_outcome_report(messages: DataFrame) -> DataFrame:
    """Distinct records per partition and outcome ('event' or the quarantine reason)."""
    outcome = F.coalesce(F.col("reason"), F.lit("event"))
    c = (classify(messages).select("topic", "partition", "offset", outcome.alias("outcome"))
         .distinct())
    return c.groupBy("partition", "outcome").agg(F.count(F.lit(1)).alias("n"))


def ingestion_time(messages: DataFrame, size: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Installs per arrival-time window and app; retries count again, replays once."""
    ev = drop_malformed(messages)
    out = ev.groupBy(window_of("ts", size).alias("window"), "appId").agg(
        F.count(F.lit(1)).alias("n"))
    return flatten_window(out)


def late_messages(messages: DataFrame, allowance: float = 10.0,
                  offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records stamped more than ``allowance`` seconds before the largest timestamp
    their partition had already reached (by offset order).

    seen is a running max per broker partition; it is computed over offset
    ranges so one partition is never sorted whole in one task.
    """
    d = messages.select("topic", "partition", "offset", "timestamp").distinct()
    d = prefix_max_before(d, ["topic", "partition"], ["offset"],
                          F.floor(F.col("offset") / F.lit(offset_bucket)), "timestamp", "seen")
    allowance_ms = int(round(allowance * 1000))
    lag = F.unix_millis("seen") - F.unix_millis("timestamp")
    return (d.where(F.col("seen").isNotNull() & (lag > F.lit(allowance_ms)))
            .select("partition", "offset", "timestamp", "seen", lag.alias("lag_ms")))


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct records, input rows, replays and gaps."""
    per_record = messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    p = per_record.groupBy("partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"))
    return p.select("partition", "min_offset", "max_offset", "records", "rows",
                    (F.col("rows") - F.col("records")).alias("replays"),
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"))
