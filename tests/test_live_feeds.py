"""The live job's change table, lifetime counts, minute trends and map history on small landed inputs."""

import json
import random
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from apptally.__main__ import main
from apptally.operators import counts
from apptally.operators.messages import drop_malformed
from apptally.sources.tables import SCHEMAS, read_stream
from apptally.streaming import lifetime, windows
from tests.helpers import at
from tests.test_streaming import _closing_message, _finish, _land, _messages


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _installs(seed, n=300, seconds=150):
    """Made-up installs in order of time."""
    rng = random.Random(seed)
    ms = sorted(rng.randrange(0, seconds * 1000) for _ in range(n))
    return [(t, rng.choice("aab"), rng.choice(["US", "DE", None]), rng.choice(["phone", "tablet"])) for t in ms]


def _rows(df):
    return sorted((r.type, r.appId, r.window_end, r.initial, str(sorted(r.stats.items()))) for r in df.collect())


def _made(folder):
    import os
    os.makedirs(folder)
    return folder


def test_one_command_runs_the_job_and_a_subscriber(spark, tmp):
    _land(_messages(spark, [(100, "a", "US", "phone"), (200, "b", "DE", "phone")]), f"{tmp}/land")
    _land(_closing_message(spark, 60_000, 100), f"{tmp}/land")
    main(["live", "ranked", "--folder", f"{tmp}/land", "--stores", f"{tmp}/stores", "--checkpoint", f"{tmp}/ck", "--changes", f"{tmp}/changes",
          "--follow", "a", "--feed", f"{tmp}/feed", "--once"])
    bodies = [json.loads(r.value) for r in spark.read.text(f"{tmp}/feed").collect()]
    assert sorted((b["type"], str(b["data"])) for b in bodies) == [
        ("devices", "{'appId': 'a', 'stats': {'phone': 1}}"), ("geo", "{'appId': 'a', 'stats': {'US': 1}}"), ("total", "{'appId': 'a', 'stats': {'installs': 1}}")]
    with pytest.raises(ValueError, match="earlier stores"):
        main(["live", "ranked", "--folder", f"{tmp}/land", "--stores", f"{tmp}/stores", "--checkpoint", f"{tmp}/ck", "--changes", f"{tmp}/changes", "--once", "--reset"])


class FailsAfterCounting(lifetime.LifetimeWriter):
    def add(self, events, batch_id):
        super().add(events, batch_id)
        raise RuntimeError("failure injected by the test")


def test_lifetime_counts_every_record_once(spark, tmp, monkeypatch):
    rows = _installs(2, 120) + [(5, "", "", "phone"), (6, "c", None, None)]
    msgs = _messages(spark, rows)
    bad = spark.createDataFrame([(None, b"not json", "installs", 0, 500, at(0), 0)], SCHEMAS["install_messages"])
    late = msgs.where("offset < 10")          # arrives last, and again on a new checkpoint

    def run(land, ck):
        return lifetime.start_lifetime_install_stream(spark, read_stream(spark, land, "install_messages", 1), f"{tmp}/counts", ck, available_now=True)

    _land(msgs.where("offset between 10 and 59").unionByName(bad), f"{tmp}/land")
    with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
        m.setattr(lifetime, "LifetimeWriter", FailsAfterCounting)
        run(f"{tmp}/land", f"{tmp}/ck").awaitTermination()
    _land(msgs.where("offset >= 40"), f"{tmp}/land")
    _land(late, f"{tmp}/land")
    _finish(run(f"{tmp}/land", f"{tmp}/ck"))
    _land(late.unionByName(late).unionByName(bad), f"{tmp}/again")
    _finish(run(f"{tmp}/again", f"{tmp}/ck2"))
    want = Counter()
    for _, app, country, device in rows:
        want.update({("total", app, "installs"): 1, ("geo", app, country): 1, ("devices", app, device): 1})
    got = {(r.type, r.appId, k): n for r in lifetime.lifetime_documents(spark, f"{tmp}/counts").collect() for k, n in r.stats.items()}
    assert got == {k: n for k, n in want.items() if k[2] is not None}


def test_minute_trend_equals_batch_over_restarts(spark, tmp):
    rows = _installs(3)
    msgs = _messages(spark, rows)
    for lo in range(0, 300, 100):
        _land(msgs.where(F.col("offset").between(lo, lo + 99)), f"{tmp}/land")
        if lo == 200:
            _land(_closing_message(spark, 900_000, 1000), f"{tmp}/land")
        _finish(windows.start_minute_trend_stream(read_stream(spark, f"{tmp}/land", "install_messages", 1), f"{tmp}/out", f"{tmp}/ck", 5, available_now=True))
    per = Counter((app, ms // 2000) for ms, app, *_ in rows)
    want = {}
    for app, minute in {(a, w // 30) for a, w in per}:
        inside = {w: n for (a, w), n in per.items() if a == app and w // 30 == minute}
        peak = max(inside.values())
        want[at(minute * 60_000), app] = (sum(inside.values()), peak, at(2000 * min(w for w, n in inside.items() if n == peak)))
    got = spark.read.parquet(f"{tmp}/out").collect()
    assert {(r.minute_start, r.appId): (r.installs, r.peak, r.peak_start) for r in got} == want and len(got) == len(want)


def test_map_history_takes_up_a_changed_country_table(spark, tmp):
    names = lambda name: spark.createDataFrame([("US", name, "America"), ("US", "Zzz", "X"), (None, "Sea", "X")], SCHEMAS["countries"])

    def run(part, name):
        _land(part, f"{tmp}/land")
        names(name).write.mode("overwrite").parquet(f"{tmp}/countries")
        _finish(windows.start_map_history_stream(read_stream(spark, f"{tmp}/land", "install_messages", 1), f"{tmp}/countries", f"{tmp}/out", f"{tmp}/ck",
                                                 5, k=2, available_now=True))

    run(_messages(spark, [(0, "a", "US", "phone"), (1, "a", "US", "phone"), (2, "a", "us", "phone"), (3, "b", "DE", "phone"), (20_000, "b", "US", "phone")]), "Old")
    run(_closing_message(spark, 90_000, 100), "New")
    got = sorted((r.window_start, r.appId, r.code, r.z, r.name) for r in windows.read_map_history(spark, f"{tmp}/out").collect())
    assert got == [(at(0), "a", "US", 2, "Old"), (at(0), "a", "us", 1, None), (at(20_000), "b", "US", 1, "New")]
