"""Laws that hold whatever the data: sums, cut sizes, idempotence, round trips."""


import pytest
from pyspark.sql import functions as F
from apptally.operators import counts, heavy_hitters, ordered, stores
from apptally.plans import installs, messages
from apptally.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir


def test_breakdowns_sum_to_totals(spark, odd):
    ev = read_table(spark, odd, "install_events")
    rec = counts.count_reconciliation(ev)
    assert rec.where("by_country + no_country <> total OR by_device + no_device <> total").count() == 0
    n_country = counts.installs_by_country(ev).agg(F.sum("n")).first()[0]
    assert n_country == rec.agg(F.sum("by_country")).first()[0]


def test_sliding_counts_each_event_twice(spark, odd):
    ev = read_table(spark, odd, "install_events")
    total = counts.total_installs(ev).agg(F.sum("n")).first()[0]
    assert counts.sliding_window_totals(ev).agg(F.sum("n")).first()[0] == 2 * total


def test_continents_sum_to_totals(spark, odd):
    a = installs.installs_by_continent(spark, odd).groupBy("window_start", "appId").agg(
        F.sum("n").alias("n"))
    b = installs.total_installs(spark, odd).select("window_start", "appId", "n")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_top_k_never_exceeds_k(spark, odd):
    top = installs.top_devices(spark, odd, k=5)
    assert top.groupBy("window_start").count().where("count > 5").count() == 0


def test_outcomes_cover_all_records(spark, odd):
    rep = messages.parse_outcome_report(spark, odd).agg(F.sum("n")).first()[0]
    assert rep == messages.message_dedup(spark, odd).count()


def test_upsert_idempotent_and_split_invariant(spark, odd):
    w = read_table(spark, odd, "stats_writes")
    once = stores.store_upsert(w)
    twice = stores.store_upsert(w.unionByName(w))
    mid = w.agg(F.median("batch_id")).first()[0]
    first = stores.store_upsert(w.where(F.col("batch_id") <= mid))
    rest = w.where(F.col("batch_id") > mid)
    split = stores.store_upsert(first.unionByName(rest.select(*first.columns)))

    def key(df):
        return sorted((r.store, r.appId, r.batch_id, str(sorted((r.stats or {}).items())) if r.stats is not None else None)
                      for r in df.collect())

    assert key(once) == key(twice) == key(split)


def test_previous_row_matches_plain_lag(spark):
    rows = [(k, o, o * 10) for k in ("x", "y") for o in [5, 1, 9, 3, 7, 2, 8]]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = ordered.previous_row(df, ["k"], ["o"], F.floor(F.col("o") / 3), ["v"])
    exp = {("x", 1): None, ("x", 2): 10, ("x", 3): 20, ("x", 5): 30, ("x", 7): 50, ("x", 8): 70, ("x", 9): 80}
    res = {(r.k, r.o): r.prev_v for r in got.where("k = 'x'").collect()}
    assert res == exp


def test_prefix_max_matches_brute_force(spark):
    vals = [3, 9, 1, 4, 12, 2, 7, 11, 5]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(vals)], "k string, o long, v long")
    got = {r.o: r.m for r in ordered.prefix_max_before(df, ["k"], ["o"], F.floor(F.col("o") / 2), "v", "m").collect()}
    exp = {i: (max(vals[:i]) if i else None) for i in range(len(vals))}
    assert got == exp


def test_approx_top_bounds(spark, odd):
    ev = read_table(spark, odd, "install_events")
    err, k = 0.05, 3
    approx = heavy_hitters.approx_top_pairs(ev.repartition(6), "country", k, 3600.0, err).collect()
    exact = counts.installs_by(ev, "country", 3600.0).collect()
    n = sum(r.n for r in exact)
    true = {(r.appId, r.country): r.n for r in exact}
    ck = sorted(true.values(), reverse=True)[k - 1]
    got = {(r.appId, r.country): r.n_est for r in approx}
    assert len(got) <= k
    for p, est in got.items():
        assert true[p] <= est <= true[p] + err * n
    for p, c in true.items():
        if c > ck + 2 * err * n:
            assert p in got
        if c < ck - 2 * err * n:
            assert p not in got


@pytest.mark.parametrize("name", ["installs_by_country", "gap_sessions", "approx_top_devices"])
def test_results_independent_of_session_time_zone(spark, odd, name):
    from apptally.plans import catalog

    def run():
        df = catalog.run(spark, name, odd)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c)
                for c, t in df.dtypes]
        return sorted(map(str, df.select(*cols).collect()))

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_shuffle_partition_sizing(spark, odd):
    from apptally.session import input_size, suggest_shuffle_partitions

    assert suggest_shuffle_partitions(100 * 1024 ** 4) == 409_600
    assert suggest_shuffle_partitions(1, cores=8) == 8
    assert input_size(spark, [f"{odd}/install_events.parquet"]) > 0


def test_keyed_devices_match_device_counts(spark, odd):
    keyed = installs.key_by_dimension(spark, odd, dim="deviceType")
    per_device = installs.installs_by_device(spark, odd)
    assert keyed.count() == per_device.agg(F.sum("n")).first()[0]
    assert keyed.select("event_id").distinct().count() == keyed.count()
