"""Nearest neighbours through stable random projections and kd-trees.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights, so a
squared projected distance over the squared true one follows a chi-square
distribution. A kd-tree over the projections hands out candidates in the order of
their projected distance, and each is verified on the original vectors. A query
stops once the chi-square test says that a vector nearer than the k-th found
would most likely have come up already. A top tree of the same kind, laid out from
a sample, splits the vectors into cells of bounded size; a query searches its own
cell first and then only the cells that the test does not rule out.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from apptally.llm.tables import cut

PROJECTED = 32           # even, which gives the chi-square test a closed form
CONFIDENCE = 0.95
CELL = 20_000            # vectors a cell should hold
SAMPLE_PER_CELL = 50
MAX_CELLS = 1_000        # bounds the sample
LEAF = 64
STEP = 8                 # projected neighbours verified between two tests
SEED = 17


def chi_square(x: float, degrees: int = PROJECTED) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))


def stop_ratio(confidence: float = CONFIDENCE) -> float:
    """Squared projected over squared true distance at which the test holds."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square(mid) < confidence else (low, mid)
    return high


def kd_leaves(points: np.ndarray, count: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """About ``count`` leaves of a kd-tree: members, and the lower and upper corners of their cells.

    Cells fill the whole space, so they also place points that were not there.
    """
    d = points.shape[1]
    stack = [(np.arange(len(points)), count, np.full(d, -np.inf), np.full(d, np.inf))]
    leaves, lows, highs = [], [], []
    while stack:
        at, n, low, high = stack.pop()
        own = points[at]
        axis = int(np.argmax(np.ptp(own, axis=0))) if n > 1 and len(at) > 1 else 0
        middle = np.median(own[:, axis]) if len(at) else 0
        left = own[:, axis] < middle
        if n < 2 or left.all() or not left.any():
            leaves.append(at), lows.append(low), highs.append(high)
            continue
        for side, part, edge in ((left, n // 2, high), (~left, n - n // 2, low)):
            corner = edge.copy()
            corner[axis] = middle
            stack.append((at[side], part, low, corner) if edge is high else (at[side], part, corner, high))
    return leaves, np.array(lows), np.array(highs)


def _gap(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each cell."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


def search(ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray, queries: np.ndarray, limits: np.ndarray,
           k: int, ratio: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """``(ids, distances)`` of each query's k nearest, and how many vectors were verified for all queries.

    ``limits`` are distances known to hold k others already. Leaves open in the
    order of their distance, twice as many each time, until none is left that
    could hold a nearer projected neighbour than those verified next.
    """
    shadow = vectors @ weights
    leaves, _, _ = kd_leaves(shadow, max(1, len(ids) // LEAF))
    low = np.array([shadow[x].min(axis=0) for x in leaves])
    high = np.array([shadow[x].max(axis=0) for x in leaves])
    out, verified = [], 0
    for query, worst in zip(queries, limits):
        at_query = query @ weights
        gaps = _gap(at_query, low, high)
        order = np.argsort(gaps, kind="stable")
        gaps, opened = gaps[order], 0
        waiting, away = np.zeros(0, np.int64), np.zeros(0)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        while True:
            reach = ratio * worst ** 2
            due = away[:STEP]
            nearer = int(np.searchsorted(gaps, min(reach, due[-1] if len(due) == STEP else np.inf), side="right"))
            if nearer > opened:
                until = min(nearer, 2 * opened + 4)
                more = np.concatenate([leaves[x] for x in order[opened:until]])
                waiting = np.concatenate([waiting, more])
                away = np.concatenate([away, ((shadow[more] - at_query) ** 2).sum(axis=1)])
                nearest_first = np.argsort(away, kind="stable")
                waiting, away, opened = waiting[nearest_first], away[nearest_first], until
                continue
            n = int(np.searchsorted(due, reach, side="right"))
            if not n:
                break
            at, waiting, away = waiting[:n], waiting[n:], away[n:]
            found = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
            near = found <= worst
            all_ids, all_ = np.concatenate([best_ids, ids[at[near]]]), np.concatenate([best, found[near]])
            nearest_first = np.lexsort((all_ids, all_))[:k]
            best_ids, best = all_ids[nearest_first], all_[nearest_first]
            verified += n
            if len(best) == k:
                worst = min(worst, best[-1])
        out.append((best_ids, best))
    return out, verified


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the k nearest rows by Euclidean distance of each row with ``id % every = 0``.

    Ties go to the smaller id. Rows whose id or vector is null, whose vector is
    zero, holds null or non-finite values, or has another length than most, take
    no part. Rows that repeat an id count as one, with the vector that sorts first.
    Other columns are ignored.
    """
    v, i = F.col("v"), F.col("i")
    sound = vectors.select(F.col(id_col).cast("long").alias("i"), F.col(vector_col).cast("array<double>").alias("v")).where(
        i.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    lengths = sound.groupBy(F.size(v).alias("d")).count().orderBy(F.desc("count"), "d").first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], result)
    d, n = lengths
    sound = cut(sound.where(F.size(v) == d).groupBy("i").agg(F.min("v").alias("v")))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    same = Window.partitionBy("v").orderBy("i")
    points = sound.withColumn("r", F.row_number().over(same)).where(F.col("r") <= k + 1).drop("r")
    asked = sound.where(i % every == 0)
    queries = asked.groupBy("v").agg(F.min("i").alias("q"))

    ratio = stop_ratio()
    weights = np.random.default_rng(SEED).normal(size=(d, PROJECTED))
    cells = min(MAX_CELLS, -(-n // CELL))
    sample = points.sample(min(1.0, 1.2 * cells * SAMPLE_PER_CELL / n), SEED).limit(cells * SAMPLE_PER_CELL).toPandas() if cells > 1 else None
    _, low, high = kd_leaves(_matrix(sample["v"]) @ weights if sample is not None and len(sample) else np.zeros((1, PROJECTED)), cells)

    def home(batches):
        for part in batches:
            part["cell"] = [int(np.argmin(_gap(p, low, high))) for p in _matrix(part["v"]) @ weights] if len(part) else []
            yield part

    def further(batches):
        """The cells besides its own that a query's test does not rule out."""
        for part in batches:
            rows = [(q, vec, limit, int(c)) for q, vec, limit, own in zip(part["q"], part["v"], part["limit"], part["cell"])
                    for c in np.flatnonzero(_gap(np.asarray(vec) @ weights, low, high) <= ratio * limit ** 2) if c != own]
            yield pd.DataFrame(rows, columns=["q", "v", "limit", "cell"])

    def visit(own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(guests):
            return pd.DataFrame({"q": [], "i": [], "score": []})
        found, _ = search(own["i"].to_numpy(), _matrix(own["v"]), weights, _matrix(guests["v"]), guests["limit"].to_numpy(), k + 1, ratio)
        return pd.DataFrame({"q": np.repeat(guests["q"].to_numpy(), [len(x) for x, _ in found]),
                             "i": np.concatenate([x for x, _ in found]), "score": np.concatenate([s for _, s in found])})

    placed = points.mapInPandas(home, "i long, v array<double>, cell int")
    located = queries.select("q", "v").mapInPandas(home, "q long, v array<double>, cell int")
    if len(low) > 1:
        placed, located = cut(placed), cut(located)
    look = lambda guests: placed.groupBy("cell").cogroup(guests.groupBy("cell")).applyInPandas(visit, "q long, i long, score double")
    found = look(located.withColumn("limit", F.lit(float("inf"))))
    if len(low) > 1:
        found = cut(found)
        limits = found.groupBy("q").agg(F.when(F.count("*") > k, F.max("score")).otherwise(float("inf")).alias("limit"))
        there = located.join(limits, "q", "left").select("q", "v", F.coalesce("limit", F.lit(float("inf"))).alias("limit"), "cell")
        found = found.union(look(there.mapInPandas(further, "q long, v array<double>, limit double, cell int")))
    nearest_first = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("score", "i"))
    found = found.withColumn("r", nearest_first("q")).where(F.col("r") <= k + 1).drop("r")
    names = asked.join(queries, "v").select(F.col("i").alias("query_id"), "q")
    return names.join(found, "q").where("query_id != i").withColumn("rank", nearest_first("query_id")) \
        .where(F.col("rank") <= k).select("query_id", "rank", F.col("i").alias(id_col), "score")
