"""Approximate rankings: bounded memory and error, whatever the number of pairs."""

import random
from collections import Counter

import pandas as pd
import pytest

from apptally.operators import heavy_hitters
from tests.helpers import EPOCH, events_df


def _batches(n, pairs, seed=4):
    """Made-up batches: two frequent pairs among ever new ones."""
    rng = random.Random(seed)
    for start in range(0, n, 1000):
        keys = [("US" if rng.random() < 0.1 else "DE" if rng.random() < 0.05 else f"k{(start + i) % pairs}") for i in range(1000)]
        yield pd.DataFrame({"window_start": 0, "appId": "a", "key": keys})


def test_summary_stays_small_and_close():
    true, sizes = Counter(), []
    for b in _batches(60_000, 50_000):
        true.update(b["key"])
    for held in (500, 3000):
        parts = list(heavy_hitters._summarize(100, held)(_batches(60_000, 50_000)))
        out = pd.concat(parts)
        sizes.append(len(out))
        off = int(out["dec"].sum())
        assert off <= 60_000 / 101
        est = out[out["key"].notna()].groupby("key")["cnt"].sum() + off
        assert all(true[k] <= est[k] <= true[k] + off for k in est.index) and {"US", "DE"} <= set(est.index)
    assert max(sizes) <= 102


@pytest.mark.parametrize("held", [20, 1000])
def test_many_windows_are_sent_on_early(spark, monkeypatch, held):
    monkeypatch.setattr(heavy_hitters, "HELD", held)
    rng = random.Random(1)
    rows = [(rng.randrange(0, 200_000), rng.choice("abc"), rng.choice(["US", "DE", "IL", "FR"]), "phone") for _ in range(900)]
    true = Counter((ms // 2000, app, country) for ms, app, country, _ in rows)
    got = heavy_hitters.approx_top_pairs(events_df(spark, rows), "country", 100).collect()
    assert {(int((r.window_start - EPOCH).total_seconds()) // 2, r.appId, r.country): r.n_est for r in got} == true
