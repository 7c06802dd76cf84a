"""Hand-checked small inputs: windows, cuts, replacement, changes, shares, bursts."""

from apptally.operators import counts, ranking, sessions, stores
from apptally.sources.tables import SCHEMAS
from tests.helpers import at, events_df

# A short made-up stream: ms after the epoch of the test, app, country, device.
GOLDEN = [
    (0, "a", "US", "phone"), (500, "a", "US", "phone"), (1000, "a", "US", "tablet"),
    (1200, "a", "DE", "phone"), (1500, "a", "DE", "tablet"), (1999, "b", "FR", "watch"),
    (2000, "a", "IL", "phone"), (3000, "b", "FR", "watch"), (3500, "b", "FR", "watch"),
    (6000, "a", "IL", "phone"),
]


def _by_window(rows, dim):
    out = {}
    for r in rows:
        out.setdefault(r.window_start, {}).setdefault(r.appId, {})[r[dim]] = r.n
    return out


def test_country_counts_and_boundary(spark):
    got = _by_window(counts.installs_by_country(events_df(spark, GOLDEN)).collect(), "country")
    assert got == {
        at(0): {"a": {"DE": 2, "US": 3}, "b": {"FR": 1}},
        at(2000): {"a": {"IL": 1}, "b": {"FR": 2}},
        at(6000): {"a": {"IL": 1}},
    }


def test_device_counts_and_totals(spark):
    ev = events_df(spark, GOLDEN)
    dev = _by_window(counts.installs_by_device(ev).collect(), "deviceType")
    assert dev[at(0)] == {"a": {"phone": 3, "tablet": 2}, "b": {"watch": 1}}
    tot = {(r.window_start, r.appId): r.n for r in counts.total_installs(ev).collect()}
    assert tot == {(at(0), "a"): 5, (at(0), "b"): 1, (at(2000), "a"): 1, (at(2000), "b"): 2,
                   (at(6000), "a"): 1}


def test_sliding_totals(spark):
    rows = counts.sliding_window_totals(events_df(spark, GOLDEN), 4.0, 2.0).where("appId = 'a'")
    got = {r.window_start: r.n for r in rows.collect()}
    assert got == {at(-2000): 5, at(0): 6, at(2000): 1, at(4000): 1, at(6000): 1}


def test_global_cut_spans_apps(spark):
    c = counts.installs_by_country(events_df(spark, GOLDEN))
    top = ranking.global_top(c, "country", 2).collect()
    by = {}
    for r in top:
        by.setdefault(r.window_start, []).append((r.rank, r.appId, r.country, r.n))
    assert sorted(by[at(0)]) == [(1, "a", "US", 3), (2, "a", "DE", 2)]
    assert sorted(by[at(2000)]) == [(1, "b", "FR", 2), (2, "a", "IL", 1)]


def test_ties_break_by_app_then_key(spark):
    rows = [(0, "b", "US", "x"), (1, "a", "US", "x"), (2, "a", "DE", "x"), (3, "c", "AA", "x")]
    top = ranking.global_top(counts.installs_by_country(events_df(spark, rows)), "country", 2)
    assert [(r.appId, r.country) for r in top.orderBy("rank").collect()] == [("a", "DE"), ("a", "US")]


def test_null_dimensions_count_in_totals_only(spark):
    rows = [(0, "a", None, "phone"), (10, "a", "US", None), (20, None, "US", "phone")]
    ev = events_df(spark, rows)
    assert counts.installs_by_country(ev).count() == 1
    assert counts.installs_by_device(ev).count() == 1
    assert [r.n for r in counts.total_installs(ev).collect()] == [2]
    rec = counts.count_reconciliation(ev).collect()[0]
    assert (rec.total, rec.by_country, rec.no_country, rec.by_device, rec.no_device) == (2, 1, 1, 1, 1)


def _tuples(spark, rows):
    data = [(i + 1, at(ms), "geo", at(0), at(2000), app, key, n)
            for i, (ms, app, key, n) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["window_counts"])


GAP_ROWS = [(0, "a", "US", 3), (10, "b", "FR", 1), (20, "a", "DE", 2), (1020, "a", "US", 1),
            (2021, "a", "IL", 4)]


def test_gap_sessions_split_after_more_than_a_second(spark):
    got = sorted((r.appId, r.burst_start, r.tuples, dict(r.stats))
                 for r in sessions.gap_sessions(_tuples(spark, GAP_ROWS)).collect())
    assert got == [("a", at(0), 3, {"DE": 2, "US": 1}), ("a", at(2021), 1, {"IL": 4}),
                   ("b", at(10), 1, {"FR": 1})]


def test_gap_sessions_bucket_edges(spark):
    # a tiny time range forces every previous-tuple lookup across range edges
    t = _tuples(spark, GAP_ROWS)
    a = sorted(map(tuple, sessions.gap_sessions(t).collect()))
    b = sorted(map(tuple, sessions.gap_sessions(t, time_bucket_ms=7).collect()))
    assert a == b


def test_pie_shares(spark):
    current = spark.createDataFrame(
        [("device_stats", "com.example.notes", {"Pixel 8": 120, "iPad": 300, "iPhone": 180}, None)],
        "store string, appId string, stats map<string,bigint>, window_end timestamp")
    from apptally.operators.series import device_pie_series
    got = {r.name: round(r.share, 2) for r in device_pie_series(current).collect()}
    assert got == {"Pixel 8": 20.0, "iPad": 50.0, "iPhone": 30.0}


def test_flat_window_fills_the_approximate_ranking(spark):
    from apptally.operators.heavy_hitters import approx_top_pairs

    rows = [(1, f"app{i}", "US", "phone") for i in range(2500)]
    got = approx_top_pairs(events_df(spark, rows), "country", 100).collect()
    assert len(got) == 100 and all(1 <= r.n_est <= 1 + 0.001 * len(rows) for r in got)
