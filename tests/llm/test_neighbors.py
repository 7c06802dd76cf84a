import math

import numpy as np

from apptally.llm import neighbors

SCHEMA = "vec_id long, embedding array<float>, rank string, score int"


def exact(rows, every, k):
    rows = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    out = {}
    for q in rows:
        if q % every == 0:
            near = sorted((math.sqrt(float(((rows[q] - v) ** 2).sum())), i) for i, v in rows.items() if i != q)
            out[q] = near[:k]
    return out


def clusters(n, d, seed):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(30, d))
    return [(i, (centers[i % 30] + 0.3 * rng.normal(size=d)).tolist()) for i in range(n)]


def run(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    got = {}
    for r in neighbors.nearest(df, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    return got


def recall(got, expected):
    hits = sum(len({i for _, i in got.get(q, [])} & {i for _, i in near}) for q, near in expected.items())
    return hits / sum(map(len, expected.values()))


def test_recall_over_several_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL", 500)
    rows = clusters(4000, 24, 1)
    expected = exact(rows, 50, 10)
    got = run(spark, rows, every=50)
    assert set(got) == set(expected) and all(len(x) == 10 for x in got.values())
    assert recall(got, expected) >= 0.95


def test_ties_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(60)] + [(i, [float(i), 0.0, 1.0]) for i in range(100, 120)]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 1.0]), (203, [float("nan"), 1.0, 1.0]),
           (204, [float("inf"), 1.0, 1.0]), (205, [1.0]), (None, [1.0, 2.0, 3.0]), (206, [])]
    got, expected = run(spark, rows + odd + rows[:5], every=10), exact(rows, 10, 10)
    assert set(got) == set(expected)
    for q, near in expected.items():
        assert [i for _, i in got[q]] == [i for _, i in near]
        assert np.allclose([s for s, _ in got[q]], [s for s, _ in near])


def test_few_and_no_rows(spark):
    assert run(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0])]) == {0: [(math.sqrt(2), 1)]}
    assert run(spark, []) == {}


def test_chi_square_quantile():
    draws = (np.random.default_rng(0).normal(size=(200_000, neighbors.PROJECTED)) ** 2).sum(axis=1)
    assert abs((draws < neighbors.stop_ratio(0.9)).mean() - 0.9) < 0.005


def test_the_test_stops_the_search_early():
    """20,000 vectors in loose clusters, as the embeddings are: most are never verified."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 64))[np.arange(20_000) % 40] + 0.7 * rng.normal(size=(20_000, 64))
    weights = np.random.default_rng(neighbors.SEED).normal(size=(64, neighbors.PROJECTED))
    ids, queries = np.arange(20_000), vectors[::200]
    found, verified = neighbors.search(ids, vectors, weights, queries, np.full(100, np.inf), 11, neighbors.stop_ratio())
    hits = 0
    for query, (near, _) in zip(queries, found):
        hits += len(set(near) & set(np.argsort(((vectors - query) ** 2).sum(axis=1), kind="stable")[:11]))
    assert hits / 1100 >= 0.9 and verified / 100 < 0.5 * 20_000
