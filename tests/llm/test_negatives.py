import math

import numpy as np
import pytest

from apptally.llm import negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score int"


def exact(rows, every=100, k=5):
    """Anchor, positive and rank of every hard negative, by comparing all rows."""
    seen = {}
    for i, v, label in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], list(r[1]))):
        seen.setdefault(i, ([math.floor(256 * float(np.float32(x))) for x in v], label))
    ids = np.array(list(seen))
    vectors, labels = np.array([v for v, _ in seen.values()], np.int64), np.array([x for _, x in seen.values()])
    out = {}
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        alike = [p for p in order if labels[p] == labels[a] and p != a][:k]
        for p in alike:
            fits = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]][:k]
            out |= {(ids[a], ids[p], r + 1): (ids[n], scores[p], scores[n]) for r, n in enumerate(fits)}
    return out


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = negatives.hard_negatives(df, **options).collect()
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in found}
    assert len(got) == len(found)
    return got


def clusters(n, d, seed):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, d))
    return [(i, (centers[i % 12] + 0.5 * rng.normal(size=d)).tolist(), int(i % 12 + (i % 7 == 0)) % 4) for i in range(n)]


@pytest.mark.parametrize("portion, block", [(20_000, 5_000), (150, 20)])
def test_equals_brute_force(spark, monkeypatch, portion, block):
    """In one tree, and over several centers, portions and blocks of anchors."""
    monkeypatch.setattr(negatives, "PORTION", portion)
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "MAX_CENTERS", 5)
    rows = clusters(2000, 16, 1)
    assert mined(spark, rows, every=50) == exact(rows, 50) != {}


def test_ties_copies_and_odd_rows(spark):
    rows = [(i, [1.0, 2.0, 3.0], i % 2) for i in range(60)] + [(i, [float(i % 5), -1.0, 1.0], i % 3) for i in range(100, 160)]
    odd = [(200, None, 1), (210, [1.0, None, 1.0], 1), (220, [float("nan"), 1.0, 1.0], 0), (230, [float("inf"), 1.0, 1.0], 0),
           (240, [1.0, 2.0, 3.0], None), (None, [1.0, 2.0, 3.0], 0)]
    zero = [(250, [0.0, 0.0, 0.0], 0), (260, [0.0, 0.0, 0.0], 1)]
    assert mined(spark, rows + odd + zero + rows[:5], every=10) == exact(rows + odd + zero, 10)
    assert mined(spark, rows + [(300, [], 0), (310, [1.0], 1)], every=10) == exact(rows, 10)


def test_few_and_no_rows(spark):
    assert mined(spark, []) == mined(spark, odd := [(0, None, 1)]) == mined(spark, odd + [(100, [1.0, 1.0], 1)]) == {}
    assert mined(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.0], 0)]) == {(0, 1, 1): (2, 65536, 58880)}


def test_the_tree_leaves_most_rows_out():
    """On clustered rows the bounds must spare the search most comparisons."""
    rows = clusters(20_000, 24, 3)
    points = np.floor(256 * np.array([v for _, v, _ in rows]))
    ids, labels = np.arange(len(rows)), np.array([x for *_, x in rows])
    most = float((points ** 2).sum(axis=1).max())
    tree = negatives.CoverTree(negatives.augment(points, most))
    asked = np.arange(0, 20_000, 400)
    open_end = np.full(len(asked), np.inf)
    found, seen = negatives.descend(tree, ids, points, labels, points[asked], labels[asked], True, -open_end, open_end, 6, most)
    assert len(found[0]) == 6 * len(asked)
    assert seen / len(asked) < 0.5 * len(rows) / 4
    for node, below in enumerate(tree.below):
        if tree.leaf[node]:
            assert (np.sqrt(((tree.points[below] - tree.center[node]) ** 2).sum(axis=1)) <= tree.radius[node]).all()


def test_query_reads_the_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = {tuple(r)[:4] for r in queries.mined_negatives(spark, sf001).collect()}
    assert got == {(*key, value[0]) for key, value in exact(rows).items()}
