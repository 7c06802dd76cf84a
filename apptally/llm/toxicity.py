"""Toxic texts: a convolutional classifier over hashed words, trained on every labelled text.

Words are lower-cased and hashed; those seen in enough training texts have an
embedding, all others share one that is zero. Filters of several widths slide
over the whole text, each filter's strongest response is kept, and a logistic
layer turns these into a logit. Training goes in rounds: each task learns from its
own share of the texts, and the mean of what all tasks learned starts the next
round. The logit at which a text counts as toxic is
calibrated per language on rows kept out of training, and drawn towards the border
of all languages where a language has few of them. The language is read from the
text's own function words, so only the text decides a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.tables import cut, each, in_small_batches, utf8

TEXTS_PER_TASK = 5_000            # that a task learns from in one go
MOST_TASKS = 256                  # whose models are averaged; beyond that, tasks learn from more texts
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
SEEN_IN = 3                       # training texts a word must occur in to be embedded,
RAREST = 1 / 50_000               # and the least share of them, which bounds the model
PRIOR_TEXTS = 100                 # texts of the usual mix that a word is taken to have occurred in before
CALIBRATION_TEXTS = 60            # toxic texts that give a language's own border half the say
LOGIT_STEPS = 100                 # per unit, to which logits are rounded when they are counted
ROUNDS = 10
BATCH = 64
RATE = 1.0
BLOCK = 100_000                   # parameters that are averaged together

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and is that was with this",
    "de": "der die und den das nicht mit ist",
    "fr": "le les des et une est dans pour",
    "es": "el los las que por con una para",
}

_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_STEP = 1 << 15
_PAD = max(WIDTHS) - 1


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word of the whole text, without case and punctuation."""
    words = (text or b"").lower().translate(_PUNCTUATION).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


class Lookup:
    """Rows of known word hashes; 0 for all other words."""

    def __init__(self, known: np.ndarray):
        self.known = np.concatenate([np.zeros(1, np.uint32), np.unique(known)])

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known[1:], hashes) + 1
        at[at == len(self.known)] = 0
        at[self.known[at] != hashes] = 0
        return at


_LANGUAGE = {crc32(w.encode()): k for k, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
_LANGUAGE_WORDS = Lookup(np.array(list(_LANGUAGE), np.uint32))
_LANGUAGE_OF = np.array([len(FUNCTION_WORDS)] + [_LANGUAGE[int(h)] for h in _LANGUAGE_WORDS.known[1:]])


def language(hashes: np.ndarray) -> int:
    """Number of the language with most function words; one past the last if there are none."""
    counts = np.bincount(_LANGUAGE_OF[_LANGUAGE_WORDS.rows(hashes)], minlength=len(FUNCTION_WORDS) + 1)[:-1]
    return int(counts.argmax()) if counts.any() else len(FUNCTION_WORDS)


_WIDER = [FILTERS * sum(w <= k for w in WIDTHS) for k in range(max(WIDTHS))]   # the first filter that reaches an offset


def _tables(embedding: np.ndarray, filters: np.ndarray) -> list[np.ndarray]:
    """What each word adds to each filter, per offset; narrower filters don't reach the later ones."""
    return [embedding @ f[:, first:] for f, first in zip(filters, _WIDER)]


def _pooled(tables: list[np.ndarray], bias: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in a text, at least 0, and where it is."""
    best, where = np.zeros(len(bias), np.float32), np.full(len(bias), -1)
    padded = np.concatenate([rows, np.zeros(_PAD, rows.dtype)])
    for s in range(0, len(rows), _STEP):
        n = min(_STEP, len(rows) - s)
        response = tables[0].take(padded[s:s + n], axis=0) + bias
        for k in range(1, len(tables)):
            response[:, _WIDER[k]:] += tables[k].take(padded[s + k:s + k + n], axis=0)
        at = response.argmax(axis=0)
        top = response[at, np.arange(len(at))]
        better = top > best
        best[better], where[better] = top[better], at[better] + s
    return best, where


@dataclass
class Model:
    lookup: Lookup
    tables: list[np.ndarray]       # per offset in a filter: each word's share of the response of the filters that reach it
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    cuts: np.ndarray               # the toxic logit per language

    def logit(self, hashes: np.ndarray) -> float:
        best, _ = _pooled(self.tables, self.bias, self.lookup.rows(hashes))
        return float(best @ self.weights + self.intercept)

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; 0.5 is the calibrated border between clean and toxic."""
        hashes = word_hashes(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(hashes) - self.cuts[language(hashes)], -30, 30))))


_OUT = FILTERS * len(WIDTHS)
_SHAPES = ((max(WIDTHS), DIMENSIONS, _OUT), (_OUT,), (_OUT,), (1,), (-1, DIMENSIONS))
# filters are zero beyond their width
_USED = np.arange(max(WIDTHS))[:, None, None] < np.repeat(WIDTHS, FILTERS)


def _layers(flat: np.ndarray) -> list[np.ndarray]:
    """Filters, bias, weights, intercept and embedding as views of one array."""
    ends = np.cumsum([np.prod(s) for s in _SHAPES[:-1]])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends), _SHAPES)]


def _first_layers(clean: np.ndarray, toxic: np.ndarray, share: float, base: float) -> np.ndarray:
    """An embedding starts from its word's log-odds between toxic and clean texts, drawn towards none where the word is rare."""
    rng = np.random.default_rng(0)
    odds = np.log((toxic + PRIOR_TEXTS * share) / (clean + PRIOR_TEXTS * (1 - share)) * (1 - share) / share)
    embedding = rng.normal(0, 0.02, (len(odds) + 1, DIMENSIONS))
    embedding[1:, 0] = odds
    embedding[0] = 0
    filters = rng.normal(0, 0.05, _SHAPES[0])
    filters[:, 0] += 1 / np.repeat(WIDTHS, FILTERS)
    parts = filters * _USED, np.full(_OUT, -0.5), np.full(_OUT, 1 / _OUT), [base], embedding
    return np.concatenate([np.ravel(p) for p in parts]).astype(np.float32)


def _learn(flat: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, rate: float, rng: np.random.Generator) -> None:
    """One pass of gradient steps over ``texts`` (rows of the embedding), changing ``flat``."""
    filters, bias, weights, intercept, embedding = _layers(flat)
    for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
        words, at = np.unique(np.concatenate([[0], *(texts[i] for i in batch)]), return_inverse=True)
        tables = _tables(embedding[words], filters)
        best, found = np.zeros((len(batch), _OUT), np.float32), np.zeros((max(WIDTHS), len(batch), _OUT), np.int64)
        for b, rows in enumerate(np.split(at[1:], np.cumsum([len(texts[i]) for i in batch])[:-1])):
            best[b], where = _pooled(tables, bias, rows)
            padded = np.concatenate([rows, np.zeros(_PAD + 1, rows.dtype)])   # a filter without response, at -1, meets no word
            for k in range(max(WIDTHS)):
                found[k, b] = padded[np.where(where < 0, len(rows), where + k)]
        off = (1 / (1 + np.exp(-(best @ weights + intercept[0]))) - toxic[batch]) / len(batch)
        back = (off[:, None] * weights * (best > 0)).astype(np.float32)
        slopes = [np.einsum("bfd,bf->df", embedding[words[f]], back) for f in found]
        on = back != 0
        for k, f in enumerate(found):
            np.subtract.at(embedding, words[f[on]], rate * (filters[k].T * back[:, :, None])[on])
        embedding[0] = 0
        filters -= rate * np.array(slopes) * _USED
        bias -= rate * back.sum(axis=0)
        weights -= rate * (off @ best)
        intercept -= rate * off.sum()


def _border(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest errors, from the numbers of texts at each logit."""
    x, at = np.unique(logits, return_inverse=True)
    clean, toxic = np.bincount(at, clean), np.bincount(at, toxic)
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    k = int(gaps.argmax())
    return float((edges[k] + edges[k + 1]) / 2)


def _cuts(langs: np.ndarray, logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The toxic logit per language."""
    cuts = np.full(len(FUNCTION_WORDS) + 1, _border(logits, clean, toxic))
    for lang in range(len(cuts)):
        own = langs == lang
        least = min(clean[own].sum(), toxic[own].sum())
        if least:
            cuts[lang] += least / (least + CALIBRATION_TEXTS) * (_border(logits[own], clean[own], toxic[own]) - cuts[lang])
    return cuts


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, longest: int | None = None,
                   describe: Callable[[bytes | None], np.ndarray] = word_hashes) -> DataFrame:
    """``(id, label, features)`` of every text labelled 0 or 1, dealt to the tasks that learn from them.

    With ``longest`` only texts of up to so many bytes count. Texts are described
    where they are read: their features meet the labels, and whole texts never move.
    """
    @arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([describe(t).tobytes() for t in each(column)], pa.binary())

    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    if longest is not None:
        texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    tasks = min(MOST_TASKS, 1 + texts.select("id").join(marks, "id").count() // TEXTS_PER_TASK)
    dealt = texts.select("id", features("text").alias("features")).repartition(tasks, "id")
    return dealt.join(marks.repartition(tasks, "id"), "id").select("id", "label", "features").sortWithinPartitions("id")


def portions(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Features and labels of described texts, ``TEXTS_PER_TASK`` at a time."""
    features, labels = [], []
    for batch in batches:
        for f, label in zip(each(batch["features"]), batch["label"].to_pylist()):
            features.append(np.frombuffer(f, kind))
            labels.append(label)
            if len(labels) == TEXTS_PER_TASK:
                yield features, np.array(labels)
                features, labels = [], []
    if labels:
        yield features, np.array(labels)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(word, clean, toxic)``: the number of texts of either kind that each word occurs in."""
    def run(batches):
        for features, labels in portions(batches, np.uint32):
            present = [np.unique(f) for f in features]
            words, at = np.unique(np.concatenate(present), return_inverse=True)
            toxic = np.bincount(at, np.repeat(labels, [len(p) for p in present]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "clean": np.bincount(at, minlength=len(words)) - toxic, "toxic": toxic})

    counts = texts.mapInArrow(run, "word long, clean long, toxic long")
    return counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _round(texts: DataFrame, lookup, flat: np.ndarray, number: int) -> np.ndarray:
    """The mean of what the tasks make of ``flat``, weighted by their texts."""
    start = texts.sparkSession.sparkContext.broadcast(flat)

    def learn(batches):
        own, n, rng = start.value.copy(), 0, np.random.default_rng(number)
        for features, labels in portions(batches, np.uint32):
            _learn(own, [lookup.value.rows(f) for f in features], labels, RATE * 0.8 ** number, rng)
            n += len(labels)
        own -= start.value   # most words stay as they are, and zeros take no room on the way
        for k in range(0, len(own) if n else 0, BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [k], "n": [n], "learned": [own[k:k + BLOCK].tobytes()]})

    def mean(table: pa.Table) -> pa.Table:
        found = sorted(zip(table["n"].to_pylist(), table["learned"].to_pylist()))
        total = sum(n * np.frombuffer(b, np.float32).astype(float) for n, b in found) / sum(n for n, _ in found)
        return pa.table({"block": table["block"][:1], "learned": [total.astype(np.float32).tobytes()]})

    means = texts.mapInArrow(learn, "block long, n long, learned binary").groupBy("block").applyInArrow(mean, "block long, learned binary").collect()
    start.destroy()
    return flat + np.frombuffer(b"".join(bytes(b) for _, b in sorted(means)), np.float32)


def fitted(texts: DataFrame) -> Model:
    """Fit on four fifths of the labelled texts, given by their word hashes, and calibrate on the rest.

    With one class or too few texts every text gets that class's side of 0.5;
    without any nothing speaks against a text, and all count as clean.
    """
    spark = texts.sparkSession
    rows = cut(texts)
    rest = F.pmod(F.xxhash64("id"), F.lit(5)) == 4
    fit, kept = rows.where(~rest), rows.where(rest)
    numbers = {(r["rest"], r["label"]): r["count"] for r in rows.groupBy(rest.alias("rest"), "label").count().collect()}
    clean, toxic = (numbers.get((False, k), 0) for k in (0, 1))
    n, marked = sum(numbers.values()), toxic + numbers.get((True, 1), 0)
    base = float(np.log((marked + 0.5) / (n - marked + 0.5))) if n else -1.0
    if not clean or not toxic:
        return Model(Lookup(np.zeros(0, np.uint32)), _tables(np.zeros((1, DIMENSIONS), np.float32), np.zeros(_SHAPES[0], np.float32)), np.zeros(_OUT, np.float32),
                     np.zeros(_OUT, np.float32), base, np.zeros(len(FUNCTION_WORDS) + 1))
    least = max(SEEN_IN, (clean + toxic) * RAREST)
    words = _word_counts(fit).where(F.col("clean") + F.col("toxic") >= least).orderBy("word").toArrow()
    known = Lookup(words["word"].to_numpy().astype(np.uint32))
    lookup = spark.sparkContext.broadcast(known)
    flat = _first_layers(words["clean"].to_numpy(), words["toxic"].to_numpy(), (toxic + 0.5) / (clean + toxic + 1), base)
    for number in range(ROUNDS):
        flat = _round(fit, lookup, flat, number)
    filters, bias, weights, intercept, embedding = _layers(flat)
    model = Model(known, _tables(embedding, filters), bias, weights, float(intercept[0]), np.zeros(len(FUNCTION_WORDS) + 1))
    trained = spark.sparkContext.broadcast(model)

    def logits(batches):
        for features, labels in portions(batches, np.uint32):
            found = [round(trained.value.logit(f) * LOGIT_STEPS) for f in features]
            yield pa.RecordBatch.from_pydict({"lang": [language(f) for f in features], "logit": found, "label": labels})

    judged = (kept if numbers.keys() & {(True, 0), (True, 1)} else fit).mapInArrow(logits, "lang long, logit long, label long")
    counts = judged.groupBy("lang", "logit").agg(F.count_if(F.col("label") == 0).alias("clean"), F.sum("label").alias("toxic")).toArrow()
    langs, steps, *counted = (counts[c].to_numpy() for c in ("lang", "logit", "clean", "toxic"))
    model.cuts = _cuts(langs, steps / LOGIT_STEPS, *counted)
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Marks the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic", longest: int | None = None) -> Callable[[str], Column]:
    """Train on all labelled rows that are not held out; returns the column function that scores texts.

    Labels other than 0 and 1 are ignored, and with ``longest`` so are those of
    texts over so many bytes; texts of any length are scored. Null and empty texts are scored like
    a text without known words.
    """
    texts = labelled_texts(docs, labels.where(~held_out(id_col)), label_col, id_col, text_col, longest)
    model = docs.sparkSession.sparkContext.broadcast(fitted(texts))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.value.score, each(texts)), pa.float64())

    return lambda column: score(utf8(column))


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             longest: int | None = None) -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row of ``docs``; other columns are ignored.

    All labelled texts train the model, or those of up to ``longest`` bytes.
    """
    score = scorer(docs, labels, id_col, text_col, longest=longest)
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), score(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
