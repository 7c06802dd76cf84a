"""Streaming jobs on small landed inputs: stream equals batch, restarts, replays."""

import json
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from apptally.operators import counts, sessions
from apptally.sources.tables import SCHEMAS, read_stream
from apptally.streaming import ingest, windows
from apptally.streaming import sessions as stream_sessions
from tests.helpers import at, events_df
from tests.test_golden import GAP_ROWS, GOLDEN, _tuples


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _finish(q):
    q.awaitTermination()
    assert q.exception() is None, q.exception()


def _closing_event(spark, ms, ident):
    # an end-of-input record: far-later time, no app, counts nowhere
    return spark.createDataFrame([(ident, at(ms), None, None, None, None, None)],
                                 SCHEMAS["install_events"])


def test_stream_windows_equal_batch(spark, tmp):
    ev = events_df(spark, GOLDEN)
    land = f"{tmp}/land"
    _land(ev.where("event_id <= 4"), land)
    _land(ev.where("event_id > 4"), land)
    _land(ev.where("event_id > 8"), land)          # a replay of landed events
    _land(_closing_event(spark, 60_000, 999), land)
    q = windows.start_stream_windows(read_stream(spark, land, "install_events", 1),
                                     f"{tmp}/out", f"{tmp}/ck", allowance=5, available_now=True)
    _finish(q)
    got = sorted(map(tuple, spark.read.parquet(f"{tmp}/out").collect()))
    want = sorted(map(tuple, counts.stacked_window_counts(ev).collect()))
    assert got == want


def _messages(spark, rows, offset0=0):
    out = []
    for i, (ms, app, ctry, dev) in enumerate(rows):
        body = json.dumps({"appId": app, "ip": "192.0.2.1", "deviceType": dev,
                           "country": ctry, "city": "c"})
        out.append((app.encode(), body.encode(), "installs", 0, offset0 + i, at(ms), 0))
    return spark.createDataFrame(out, SCHEMAS["install_messages"])


def _closing_message(spark, ms, offset):
    return spark.createDataFrame([(None, None, "installs", 0, offset, at(ms), 0)],
                                 SCHEMAS["install_messages"])


def test_gap_stream_equals_batch(spark, tmp):
    t = _tuples(spark, GAP_ROWS)
    land = f"{tmp}/land"
    _land(t.where("seq <= 2"), land)
    _land(t.where("seq > 2"), land)
    _land(t.where("seq = 4"), land)                # a tuple delivered again
    closing = spark.createDataFrame([(99, at(60_000), "geo", at(0), at(0), "a", None, 0)],
                                    SCHEMAS["window_counts"])
    _land(closing, land)
    _finish(stream_sessions.start_gap_sessions_stream(
        read_stream(spark, land, "window_counts", 1), f"{tmp}/out", f"{tmp}/ck", 5,
        available_now=True))
    got = sorted((r.appId, r.burst_start, r.burst_end, r.tuples, str(sorted(r.stats.items())))
                 for r in spark.read.parquet(f"{tmp}/out").collect())
    want = sorted((r.appId, r.burst_start, r.burst_end, r.tuples, str(sorted(r.stats.items())))
                  for r in sessions.gap_sessions(t).collect())
    assert got == want


def test_ingest_lands_each_record_once(spark, tmp):
    msgs = _messages(spark, GOLDEN)
    bad = spark.createDataFrame([(None, b"not json", "installs", 0, 50, at(100), 0)],
                                SCHEMAS["install_messages"])
    land = f"{tmp}/land"

    def start():
        return ingest.start_install_ingest(read_stream(spark, land, "install_messages", 1),
                                           f"{tmp}/events", f"{tmp}/quarantine", f"{tmp}/ck",
                                           available_now=True)

    _land(msgs.where("offset < 6"), land)
    _finish(start())
    _land(msgs.where("offset >= 3").unionByName(bad), land)     # overlaps the first file
    _finish(start())
    ev = ingest.read_events(spark, f"{tmp}/events")
    assert ev.count() == len(GOLDEN) and ev.select("offset").distinct().count() == len(GOLDEN)
    q = ingest.read_quarantine(spark, f"{tmp}/quarantine").collect()
    assert [(r.offset, r.reason) for r in q] == [(50, "invalid_json")]


def test_ingest_takes_odd_records_as_they_are(spark, tmp, monkeypatch):
    # made-up records: without topic, offset or value, copied whole, and one offset with two contents
    event = lambda app: b'{"appId": "%s", "country": "US"}' % app
    odd = spark.createDataFrame([(None, v, t, 0, o, at(0), 0) for v, t, o in [
        (event(b"a"), "installs", 1), (event(b"a"), "installs", 1), (event(b"b"), "installs", 1), (event(b"c"), "installs", None),
        (event(b"d"), None, 2), (None, "installs", 3), (b"\xff", "installs", 4), (b"\xfe", "installs", 4), (b"", "installs", None)]],
        SCHEMAS["install_messages"])
    plans = []

    class Planned(ingest.IngestWriter):
        def land(self, new, batch_id):
            plans.append(new._jdf.queryExecution().executedPlan().toString())
            super().land(new, batch_id)

    monkeypatch.setattr(ingest, "IngestWriter", Planned)
    for _ in range(2):   # the second time only those without topic or offset are new
        _land(odd, f"{tmp}/land")
        _finish(ingest.start_install_ingest(read_stream(spark, f"{tmp}/land", "install_messages", 1), f"{tmp}/events",
                                            f"{tmp}/quarantine", f"{tmp}/ck", available_now=True))
    events = ingest.read_events(spark, f"{tmp}/events").collect()
    assert Counter((r.offset, r.appId) for r in events) == {(1, "a"): 1, (1, "b"): 1, (None, "c"): 2, (2, "d"): 2}
    bad = ingest.read_quarantine(spark, f"{tmp}/quarantine").select("offset", "reason", F.hex("payload").alias("payload")).collect()
    assert Counter((r.offset, r.reason, r.payload) for r in bad) == {
        (3, "null_value", None): 1, (4, "invalid_json", "FF"): 1, (4, "invalid_json", "FE"): 1, (None, "empty", ""): 2}
    # copies are found before parsing: no shuffle carries the fields beside the payloads
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", "".join(plans))
    assert any("value#" in k for k in keys) and not any("appId#" in k for k in keys)


def test_gap_stream_with_out_of_order_arrival(spark, tmp):
    # tuples arrive shuffled within a 3 s allowance; a late tuple can bridge two bursts
    ms = [0, 900, 2500, 1700, 4000, 3200, 9000, 5100, 9800, 12000, 11000, 15000]
    rows = [(m, "a" if i % 3 else "b", f"K{i % 4}", i + 1) for i, m in enumerate(ms)]
    t = _tuples(spark, rows)
    land = f"{tmp}/land"
    for lo, hi in [(1, 3), (4, 6), (7, 9), (10, 12)]:
        _land(t.where(f"seq between {lo} and {hi}"), land)
    closing = spark.createDataFrame([(99, at(60_000), "geo", at(0), at(0), "a", None, 0)],
                                    SCHEMAS["window_counts"])
    _land(closing, land)
    _finish(stream_sessions.start_gap_sessions_stream(
        read_stream(spark, land, "window_counts", 1), f"{tmp}/out", f"{tmp}/ck", 3,
        available_now=True))

    def norm(df):
        return sorted((r.appId, r.burst_start, r.burst_end, r.tuples, str(sorted(r.stats.items())))
                      for r in df.collect())

    assert norm(spark.read.parquet(f"{tmp}/out")) == norm(sessions.gap_sessions(t))


def test_stream_top_k_independent_of_batch_boundaries(spark, tmp):
    import random

    from apptally.operators import ranking

    rng = random.Random(3)
    # made-up events: 600 installs over 60 s, arriving up to 3 s out of order
    rows = [(rng.randint(0, 60_000), rng.choice("abcde"), rng.choice(["US", "DE", "IL", "FR"]),
             "phone") for _ in range(600)]
    ev = events_df(spark, rows)
    arrival = sorted(range(1, 601), key=lambda i: rows[i - 1][0] + rng.randint(0, 3000))
    cuts = sorted(rng.sample(range(1, 600), 6))
    land = f"{tmp}/land"
    for lo, hi in zip([0] + cuts, cuts + [600]):
        ids = arrival[lo:hi]
        _land(ev.where(F.col("event_id").isin(ids)), land)
    _land(_closing_event(spark, 200_000, 9999), land)
    _finish(windows.start_stream_top_countries(read_stream(spark, land, "install_events", 1),
                                               f"{tmp}/out", f"{tmp}/ck", allowance=5, k=3,
                                               available_now=True))
    got = sorted(map(tuple, windows.read_ranked_windows(spark, f"{tmp}/out").collect()))
    want = sorted(map(tuple, ranking.global_top(counts.installs_by_country(ev), "country", 3).collect()))
    assert got == want
