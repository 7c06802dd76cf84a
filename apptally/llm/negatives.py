"""Hard negatives: rows of another label that score nearly as high as an anchor's positives, found through cover trees.

Scores are inner products. One more component, the square root of the largest
squared norm less the row's own, gives all candidates the same norm, so that a
higher score is the same as a smaller distance. A cover tree over these points
has centers on each level that cover what lies below them within a radius; from
an anchor's score with a center, the triangle inequality bounds its scores with
all rows that the center covers. The search leaves out centers whose bounds miss
the wanted window of scores, takes the most promising of the rest first, and
compares the rows of the last level exactly.

The centers of the first level, laid out from a bounded sample, deal the rows to
the cluster; a task holds the tree of one portion of one center's rows and meets
one block of anchors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from apptally.llm.tables import cut

PORTION = 20_000       # rows of a center that one tree holds
BLOCK = 5_000          # searches that one task answers
SAMPLE_PER_CENTER = 50
MAX_CENTERS = 1_000    # bounds the sample; centers with more rows have more portions
LEAF = 64
SEED = 23
_FAR = float("inf")


def augment(points: np.ndarray, most: float) -> np.ndarray:
    """``points`` with a component that brings each squared norm to ``most``."""
    rest = np.maximum(most - (points ** 2).sum(axis=1), 0)
    return np.column_stack([points, np.sqrt(rest)])


def spread(points: np.ndarray, count: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Centers, each the point farthest from those before, until ``count`` of them or all points within ``radius``; and each point's center."""
    near, home, centers = np.full(len(points), _FAR), np.zeros(len(points), np.int64), []
    nxt = 0
    while len(centers) < count:
        d = np.sqrt(((points - points[nxt]) ** 2).sum(axis=1))
        closer = d < near
        home[closer], near[closer] = len(centers), d[closer]
        centers.append(nxt)
        nxt = int(np.argmax(near))
        if near[nxt] <= radius:
            break
    return np.array(centers), home


class CoverTree:
    """Centers over centers over the rows of a portion; each level covers within half the radius of the one above, where that takes fewer centers than leaves."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.center, self.radius = [points[0]], [float(np.sqrt(((points - points[0]) ** 2).sum(axis=1)).max())]
        self.below: list[np.ndarray | range] = [np.arange(len(points))]
        self.leaf = [True]
        grow = [0]
        while grow:
            node = grow.pop()
            at = self.below[node]
            if len(at) <= LEAF or not self.radius[node]:
                continue
            centers, home = spread(points[at], max(2, min(len(at) // LEAF, LEAF)), self.radius[node] / 2)
            start = len(self.center)
            for k, c in enumerate(centers):
                own = at[home == k]
                self.center.append(points[at[c]])
                self.radius.append(float(np.sqrt(((points[own] - points[at[c]]) ** 2).sum(axis=1)).max()))
                self.below.append(own)
                self.leaf.append(True)
            self.below[node], self.leaf[node] = range(start, len(self.center)), False
            grow += self.below[node]
        self.center, self.radius = np.array(self.center), np.array(self.radius)


def score_bounds(queries: np.ndarray, centers: np.ndarray, radii: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each query with anything of squared norm ``most`` within the radius of each center."""
    own = (queries ** 2).sum(axis=1)[:, None]
    d = np.sqrt(np.maximum(own + (centers ** 2).sum(axis=1) - 2 * queries @ centers[:, :-1].T, 0))
    slack = 1e-6 * (own + most) + 1e-6
    return (own + most - (d + radii) ** 2) / 2 - slack, (own + most - np.maximum(d - radii, 0) ** 2) / 2 + slack


def reached(tree: CoverTree, queries: np.ndarray, low: np.ndarray, high: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, leaf, highest score there)`` for all leaves that the bounds of every level leave within a query's window, best first."""
    everyone = np.arange(len(queries))
    found, waiting = [], [(0, everyone)]
    if tree.leaf[0]:
        found, waiting = [(everyone, np.zeros_like(everyone), high)], []
    while waiting:
        node, who = waiting.pop()
        inner = tree.below[node]
        least, top = score_bounds(queries[who], tree.center[inner.start:inner.stop], tree.radius[inner.start:inner.stop], most)
        fits = (top >= low[who, None]) & (least <= high[who, None])
        for k, child in enumerate(inner):
            some = np.flatnonzero(fits[:, k])
            if not len(some):
                continue
            if tree.leaf[child]:
                found.append((who[some], np.full(len(some), child), np.minimum(top[some, k], high[who[some]])))
            else:
                waiting.append((child, who[some]))
    if not found:
        return everyone[:0], everyone[:0], high[:0]
    who, leaf, top = map(np.concatenate, zip(*found))
    order = np.lexsort((-top, who))
    return who[order], leaf[order], top[order]


def _first(keys: np.ndarray) -> np.ndarray:
    """The place of each element among its equals, in a sorted array."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def descend(tree: CoverTree, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, queries: np.ndarray, asked: np.ndarray, same: bool,
            low: np.ndarray, high: np.ndarray, k: int, most: float) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], int]:
    """``(query, score, id)`` of each query's ``k`` best rows within ``[low, high]`` that have its label, or another one; and how many such rows were compared.

    All queries go down the tree together. Each opens its most promising leaves
    first, twice as many every turn, and none that can't beat the ``k`` it has.
    """
    who, leaf, top = reached(tree, queries.astype(float), low, high, most)
    turn = np.log2(_first(who) + 1).astype(int)
    least, seen, exact = low.astype(float), 0, queries.astype(rows.dtype)
    best = (np.zeros(0, np.int64), np.zeros(0, rows.dtype), np.zeros(0, np.int64))
    for now in range(turn.max(initial=-1) + 1):
        due = np.flatnonzero((turn == now) & (top >= least[who]))
        due = due[np.argsort(leaf[due], kind="stable")]
        found = [best]
        for some in np.split(due, np.flatnonzero(np.diff(leaf[due])) + 1) if len(due) else ():
            at, to = tree.below[leaf[some[0]]], who[some]
            wanted = (labels[at] == asked[to, None]) == same
            scores = exact[to] @ rows[at].T
            q, r = np.nonzero(wanted & (scores >= least[to, None]) & (scores <= high[to, None]))
            found.append((to[q], scores[q, r], ids[at[r]]))
            seen += int(wanted.sum())
        q, score, i = map(np.concatenate, zip(*found))
        order = np.lexsort((i, -score, q))
        place = _first(q[order])
        best = tuple(x[order[place < k]] for x in (q, score, i))
        last = order[place == k - 1]
        least[q[last]] = np.maximum(least[q[last]], score[last])
    return best, seen


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


class Candidates:
    """Rows ``(i, v, label)`` dealt out by the centers of the first level."""

    def __init__(self, points: DataFrame):
        facts = points.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)), F.max(F.size("v"))).first()
        self.n, self.most, width = facts[0], facts[1] or 0.0, facts[2] or 1
        # sums of products below 2^53 are exact as doubles
        self.number = np.float64 if 4 * self.most < 2 ** 53 else np.int64
        wanted = min(MAX_CENTERS, -(-self.n // PORTION)) or 1
        sample = points.select("v").sample(min(1.0, 1.2 * wanted * SAMPLE_PER_CENTER / max(self.n, 1)), SEED).limit(
            wanted * SAMPLE_PER_CENTER).toPandas() if wanted > 1 else ()
        known = augment(_matrix(sample["v"]).astype(float), self.most) if len(sample) else np.zeros((1, width + 1))
        self.centers = centers = known[spread(known, wanted)[0]]
        most = self.most

        def home(batches):
            for part in batches:
                if len(part):
                    at = augment(_matrix(part["v"]).astype(float), most)
                    d = np.stack([((at - c) ** 2).sum(axis=1) for c in centers])
                    part["center"], part["away"] = d.argmin(axis=0), np.sqrt(d.min(axis=0))
                    yield part

        placed = cut(points.mapInPandas(home, "i long, v array<long>, label long, center int, away double"))
        self.sizes = placed.groupBy("center").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).toPandas()
        portions = {int(c): -(-int(n) // PORTION) for c, n in zip(self.sizes["center"], self.sizes["rows"])}
        self.portions = F.element_at(F.create_map(*[F.lit(x) for cn in portions.items() for x in cn]), F.col("center")) if portions else F.lit(1)
        self.rows = placed.withColumn("portion", F.pmod(F.xxhash64("i"), self.portions).cast("int")).drop("away")

    def search(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """``(q, high, i, score)``: for rows ``(q, v, label, low, high)`` the ``k`` best rows of the label, or of others, within the window.

        The center with the best prospects answers first. Others are then only
        asked where their bounds reach what it found.
        """
        centers, radii, most, number = self.centers[self.sizes["center"]], self.sizes["radius"].to_numpy(), self.most, self.number
        numbers = self.sizes["center"].to_numpy()
        fields = "q long, v array<long>, label long, low double, high double"

        def reach(first: bool):
            def run(batches):
                for part in batches:
                    if not len(part):
                        continue
                    low, high = (part[c].to_numpy()[:, None] for c in ("low", "high"))
                    least, top = score_bounds(_matrix(part["v"]).astype(float), centers, radii, most)
                    fits = (top >= low) & (least <= high)
                    best = np.where(fits, np.minimum(top, high), -_FAR).argmax(axis=1)
                    chosen = fits & ((np.arange(len(numbers)) == best[:, None]) == first)
                    part["center"] = [numbers[c].tolist() for c in chosen]
                    yield part
            return run

        def visit(own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
            if not len(own) or not len(guests):
                return pd.DataFrame({"q": [], "high": [], "i": [], "score": []})
            rows = _matrix(own["v"]).astype(number)
            low, high = guests["low"].to_numpy(), guests["high"].to_numpy()
            (asker, score, i), _ = descend(CoverTree(augment(rows.astype(float), most)), own["i"].to_numpy(), rows, own["label"].to_numpy(),
                                           _matrix(guests["v"]), guests["label"].to_numpy(), same, low, high, k, most)
            return pd.DataFrame({"q": guests["q"].to_numpy()[asker], "high": high[asker], "i": i, "score": score.astype(np.int64)})

        blocks = -(-asked.count() // BLOCK) or 1
        key = ["center", "portion", "block"]
        rows = self.rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def ask(guests: DataFrame, first: bool) -> DataFrame:
            sent = guests.mapInPandas(reach(first), fields + ", center array<int>").withColumn("center", F.explode("center")).withColumn(
                "portion", F.explode(F.sequence(F.lit(0), self.portions - 1))).withColumn("block", F.pmod(F.xxhash64("q", "high"), F.lit(blocks)).cast("int"))
            return rows.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(visit, "q long, high double, i long, score long")

        found = ask(asked, True)
        if len(numbers) > 1:
            found = cut(found)
            reached = best_first(found, ["q", "high"], k).groupBy("q", "high").agg(F.count("*").alias("n"), F.min("score").alias("least"))
            rest = asked.join(reached, ["q", "high"], "left").withColumn("low", F.when(F.col("n") == k, F.greatest("low", "least")).otherwise(F.col("low")))
            found = found.union(ask(rest.select("q", "v", "label", "low", "high"), False))
        return best_first(found, ["q", "high"], k)


def best_first(found: DataFrame, keys: list[str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per key by score, then id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "i")
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, share: int = 80, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for anchors with ``id % every = 0``.

    An anchor's positives are its best other rows of the same label. For each,
    the negatives are the best rows of other labels that score at most as high
    and at least ``share`` percent of it. Scores are inner products of the
    vectors as ``whole_numbers``; of equal scores the smaller id comes first.
    Rows take no part whose id, label or vector is null, whose vector is empty,
    holds null or non-finite values, or has another length than most. Rows that
    repeat an id count as one, the one that sorts first. Other columns are ignored.
    """
    v, i = F.col("v"), F.col("i")
    sound = vectors.select(F.col(id_col).cast("long").alias("i"), F.col(vector_col).alias("v"), F.col(label_col).cast("long").alias("label")).where(
        i.isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _FAR)))
    length = sound.groupBy(F.size(v).alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not length:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = cut(sound.where(F.size(v) == length[0]).groupBy("i").agg(F.min(F.struct("v", "label")).alias("r")).select(
        "i", whole_numbers("r.v").alias("v"), "r.label"))
    # Of equal rows only the smallest ids can come up, and equal anchors are searched for once.
    same = Window.partitionBy("v", "label").orderBy("i")
    points = Candidates(rows.withColumn("r", F.row_number().over(same)).where(F.col("r") <= max(positives + 1, negatives)).drop("r"))
    anchors = rows.where(i % every == 0)
    asked = cut(anchors.groupBy("v", "label").agg(F.min("i").alias("q")))
    window = lambda low, high: [low.cast("double").alias("low"), high.cast("double").alias("high")]
    alike = cut(points.search(asked.select("q", "v", "label", *window(F.lit(-_FAR), F.lit(_FAR))), True, positives + 1))
    names = anchors.join(asked, ["v", "label"]).select(F.col("i").alias("anchor_id"), "q")
    chosen = best_first(names.join(alike.select("q", "i", "score"), "q").where("anchor_id != i"), ["anchor_id"], positives)

    top = F.col("score")
    windows = asked.join(alike.select("q", "score").distinct(), "q").select("q", "v", "label", *window(F.ceil(top * share / 100), top)).where("low <= high")
    near = points.search(cut(windows), False, negatives)
    return chosen.select("anchor_id", F.col("i").alias("positive_id"), F.col("score").alias("positive_score"), "q").join(
        near.select("q", F.col("high").cast("long").alias("positive_score"), "rank", F.col("i").alias("negative_id"), F.col("score").alias("negative_score")),
        ["q", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
