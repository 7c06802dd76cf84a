"""Store growth per write batch against a plain walk over a small, hand-built write log."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from apptally.operators import monitoring

SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("appId", T.StringType()),
    T.StructField("stats", T.MapType(T.StringType(), T.LongType())),
    T.StructField("window_end", T.TimestampType()),
])

END = dt.datetime(2024, 1, 1)

# (batch, store, app, stats); odd rows on purpose: a replayed write, an unchanged
# rewrite in another key order, empty and null documents, a store other than the three.
LOG = [
    (1, "geo_stats", "a", {"US": 2, "DE": 1}),
    (1, "geo_stats", "a", {"US": 2, "DE": 1}),
    (1, "geo_stats", "b", {"FR": 1}),
    (2, "geo_stats", "a", {"DE": 1, "US": 2}),
    (2, "geo_stats", "c", {}),
    (3, "geo_stats", "c", None),
    (3, "geo_stats", "b", {"FR": 2}),
    (5, "geo_stats", "c", None),
    (9, "geo_stats", "d", {"IT": 1}),
    (2, "total_stats", "a", {"installs": 3}),
    (4, "total_stats", "a", {"installs": 3}),
    (4, "total_stats", "b", {"installs": 1}),
    (4, "other", "z", {"k": 1}),
]


def _plain(log):
    seen, out = {}, {}
    for b, store, app, stats in sorted(set((b, s, a, None if st is None else tuple(sorted(st.items())))
                                           for b, s, a, st in log)):
        key = (store, app)
        first = key not in seen
        changed = first or seen[key] != stats
        seen[key] = stats
        w, c, n = out.get((b, store), (0, 0, 0))
        out[(b, store)] = (w + 1, c + int(changed), n + int(first))
    apps, rows = {}, {}
    for (b, store), (w, c, n) in sorted(out.items()):
        apps[store] = apps.get(store, 0) + n
        rows[(b, store)] = (w, c, n, apps[store])
    return rows


@pytest.mark.parametrize("width", [1, 2, 1 << 16])
def test_store_growth_matches_plain_walk(spark, width):
    df = spark.createDataFrame([(b, s, a, st, END) for b, s, a, st in LOG], SCHEMA)
    got = {(r.batch_id, r.store): (r.documents_written, r.documents_changed, r.new_apps,
                                   r.apps_stored)
           for r in monitoring.store_growth(df, batch_bucket=width).collect()}
    assert got == _plain(LOG)
    assert got[(2, "geo_stats")] == (2, 1, 1, 3)
    assert got[(5, "geo_stats")] == (1, 0, 0, 3)
