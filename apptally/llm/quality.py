"""Document quality from the text and from where it was published.

A logistic classifier on the shape of a text gives the evidence of one document.
Documents of one site tend to be alike, so the mean evidence of its host and of
the path below it shifts the odds. Small sites say little: a path's mean is
drawn towards its host's and a host's towards the whole corpus, by as much as
the spread between sites, estimated from all of them, warrants.
"""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.rules import Text, repeated_words
from apptally.llm.tables import cut, each, unused, utf8
from apptally.llm.toxicity import held_out, labelled_texts, portions

NO_SPREAD = 1e9              # prior strength, in documents, where sites differ by chance only
LIKELY_GOOD = 0.5

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(0x80, 0x100))


def shape(raw: bytes | None) -> list[float]:
    """Shares between 0 and 1 that describe a text whatever its language."""
    text = Text(raw)
    n, size, lines = len(text.words), len(text.raw), len(text.lines)
    if not n:
        return [0.0] * 11
    return [
        min(1, text.count(b"#*$%&<>") / n),
        min(1, text.count(b"!") / n),
        min(1, text.count(b"|") / n),
        min(1, text.count(b".,;:?") / n),
        text.count(_CAPITALS) / max(1, text.count(_LETTERS)),
        text.count(_LETTERS) / size,
        sum(map(operator.eq, text.words, text.words[1:])) / n,
        repeated_words(text.words) / n,
        1 - len(set(text.lines)) / max(1, lines),
        min(1, lines / n),
        min(1, n / 50),
    ]


def _expand(features: np.ndarray) -> np.ndarray:
    """Each share, and its root, which tells a little from none."""
    return np.concatenate([np.ones((len(features), 1)), features, np.sqrt(features)], axis=1)


def train(texts: DataFrame) -> np.ndarray:
    """Weights of the logistic classifier by Newton's method with a ridge penalty.

    Each step sums the slopes and curvatures of all labelled texts, given by their shapes.
    """
    rows = cut(texts)
    size = 1 + 2 * len(shape(None))
    ridge = np.full(size, 0.3)
    ridge[0] = 1e-3
    weights = np.zeros(size)

    def sums(batches):
        for features, good in portions(batches, float):
            x = _expand(np.array(features))
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_pydict({"at": np.arange(size * (size + 1)), "value": np.concatenate(
                [x.T @ (good - p), ((x.T * (p * (1 - p) + 1e-6)) @ x).ravel()])})

    for _ in range(25):
        total = np.zeros(size * (size + 1))
        for at, value in rows.mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
            total[at] = value
        step = np.linalg.solve(total[size:].reshape(size, size) + np.diag(ridge), total[:size] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _classifier(weights: np.ndarray):
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([shape(t) for t in each(texts)] or np.zeros((0, 11)))
        return pa.array(1 / (1 + np.exp(-np.clip(_expand(x) @ weights, -12, 12))))
    return score


def _odds(p: str | Column) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.log(p / (1 - p))


def site_quality(scored: DataFrame, levels: list[str], score_col: str) -> DataFrame:
    """Posterior mean quality per site, with columns ``levels``, ``n``, ``good``, ``corpus`` and ``site``.

    ``levels`` run from the host down. At each level the beta prior of a site is
    its parent's mean with a strength of as many documents as make the observed
    spread between sites likely (method of moments).
    """
    leaf = cut(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(score_col).alias("good")))
    total = leaf.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = total["good"] / total["n"] if total["n"] else 0.5
    sites = leaf.withColumns({"corpus": F.lit(float(mean)), "site": F.lit(float(mean))})
    for k in range(1, len(levels) + 1):
        keys = levels[:k]
        level = sites.groupBy(*keys).agg(F.sum("n").alias("_n"), F.sum("good").alias("_good"), F.min("site").alias("_parent"))
        n, parent = F.col("_n"), F.col("_parent")
        seen = level.agg(F.sum(n).alias("n"), F.sum(n * parent * (1 - parent)).alias("noise"),
                         F.sum(parent * (1 - parent)).alias("chance"), F.sum(n * F.pow(F.col("_good") / n - parent, 2)).alias("spread")).first()
        # what the sites differ by beyond chance, per document
        between = max(seen["spread"] - seen["chance"], 0) / seen["n"] if seen["n"] else 0
        strength = min(max(seen["noise"] / seen["n"] / between - 1, 1.0), NO_SPREAD) if between else NO_SPREAD
        own = level.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keys)), "_n", "_good")
        same = reduce(operator.and_, (F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(keys)))
        sites = sites.join(own, same).withColumn("site", (F.col("_good") + strength * F.col("site")) / (F.col("_n") + strength)) \
            .select(*levels, "n", "good", "corpus", "site")
    return sites


def with_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"), id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality", into: str = "quality",
                 longest: int | None = None) -> DataFrame:
    """``docs`` with the probability ``into`` (replaced if present) that each document is good.

    ``levels`` name the site columns from broad to narrow; null is a site of its
    own. A fifth of the labelled ids is held out of training, and with ``longest`` so
    are texts of over so many bytes; all are judged. Null and empty
    texts are judged as texts without words. Repeated rows each get the same score.
    Other columns stay, whatever their names.
    """
    texts = labelled_texts(docs, labels.where(~held_out(id_col)), label_col, id_col, text_col, longest,
                           lambda text: np.array(shape(text)))
    score, levels = _classifier(train(texts)), list(levels)
    evidence = docs.select(*levels, score(utf8(text_col)).alias("_evidence"))
    sites = cut(site_quality(evidence, levels, "_evidence"))
    own, shift, site = unused(docs, "_own"), unused(docs, "_shift"), [unused(docs, f"_site{i}") for i in range(len(levels))]
    shifts = sites.select(*(F.col(c).alias(s) for c, s in zip(levels, site)), (_odds("site") - _odds("corpus")).alias(shift))
    same = reduce(operator.and_, (F.col(c).eqNullSafe(F.col(s)) for c, s in zip(levels, site)))
    joined = docs.withColumn(own, score(utf8(text_col))).join(shifts, same, "left")
    odds = _odds(own) + F.coalesce(shift, F.lit(0.0))
    return joined.withColumn(into, 1 / (1 + F.exp(-odds))).drop(own, shift, *site)
