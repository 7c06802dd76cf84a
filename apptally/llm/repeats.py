"""Remove long passages that occur more than once, found with suffix arrays.

The suffix arrays come from the difference-cover algorithm: sort the triples at
positions 1 and 2 modulo 3, recurse on their names, sort the rest by what follows
them, and merge. Neighbours in suffix order that agree on ``length`` bytes are
repeats.

To spread this over a cluster, suffixes that can match must meet. Every window of
``length`` bytes has an anchor, its 100-byte (for 400) substring with the lowest
hash, and equal windows have equal anchors at equal places. Consecutive windows
mostly share their anchor, so a text becomes a short list of runs of windows.
Runs whose anchor occurs nowhere else are done; runs with equal text are counted
as one; the texts of the others are sorted in shards by anchor. An anchor with more
distinct texts than a shard may hold has its windows dealt out by their hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from apptally.llm.tables import cut, each, in_small_batches, row_hash, unused, utf8

SHARD_BYTES = 1 << 19         # text that one suffix array should hold
ANCHOR_TEXTS = 1_000          # distinct texts of an anchor that a shard takes
WINDOWS_PER_BUCKET = 1 << 19  # windows of larger anchors that are compared at once

_STEP = 1 << 17
_PLACE = np.uint64((1 << 19) - 1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full((1 << 19) + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Suffixes of ``s`` (integers from 1 on) in order, by the difference cover {1, 2} modulo 3."""
    n = len(s)
    if n < 8:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    t = np.concatenate([s, np.zeros(3, np.int64)]).astype(np.int64)
    # one position past the end keeps the two halves of the sample apart
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    top = int(t.max()) + 1
    triples = (t[sample] * top + t[sample + 1]) * top + t[sample + 2]
    order = np.argsort(triples, kind="stable")
    names = np.empty(len(sample), np.int64)
    names[order] = np.concatenate([[1], 1 + np.cumsum(np.diff(triples[order]) != 0)])
    if names.max() < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled, top_rank = sample[order], len(sample) + 1
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    after_one = lambda i: t[i] * top_rank + rank[i + 1]
    after_two = lambda i: (t[i] * top + t[i + 1]) * top_rank + rank[i + 2]
    rest = rest[np.argsort(after_one(rest), kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    at = np.arange(len(rest)) + np.searchsorted(after_one(ones), after_one(rest)) + np.searchsorted(after_two(twos), after_two(rest))
    out = np.empty(n, np.int64)
    free = np.ones(n, bool)
    free[at] = False
    out[at], out[free] = rest, sampled
    return out


def _prefix_sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((x + np.uint64(1)) * _POWERS[:len(x)])])


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from ``start`` to ``end``, wherever they stand."""
    h = (sums[end] - sums[start]) * _INVERSE[start]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, np.iinfo(values.dtype).max)]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def _portions(texts: Iterable[bytes | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """``(text, place, bytes)`` in portions of bounded size; long texts are cut so that no window is lost."""
    portion, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text or b"") - length + 1, _STEP):
            portion.append((k, at, text[at:at + _STEP + length - 1]))
            size += len(portion[-1][2])
            if size >= _STEP:
                yield portion
                portion, size = [], 0
    if portion:
        yield portion


def runs(texts: Iterable[bytes | None], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common anchor: text number, anchor, hash of the run, first window, number of windows."""
    gram = max(1, length // 4)
    for portion in _portions(texts, length):
        owner, place, parts = zip(*portion)
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        x = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        sums = _prefix_sums(x)
        starts = np.arange(len(x) - gram + 1)
        grams = _hashes(sums, starts, starts + gram)
        anchor = (_lowest(grams & ~_PLACE | starts.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
        starts = starts[:len(anchor)]
        windows = np.flatnonzero(starts + length <= np.repeat(ends, sizes)[:len(starts)])
        fresh = np.flatnonzero(np.diff(anchor[windows], prepend=-1) | (np.diff(windows, prepend=-2) != 1))
        first, count = windows[fresh], np.diff(np.append(fresh, len(windows)))
        at = anchor[first]
        whole = _hashes(sums, first, first + count + length - 1) + (at - first).astype(np.uint64) * np.uint64(_BASE)
        part = np.searchsorted(ends, first, side="right")
        yield (np.array(owner)[part], grams[at].view(np.int64), whole.view(np.int64),
               first - (ends - sizes)[part] + np.array(place)[part], count)


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from ``a`` and from ``b`` are equal, last ones first."""
    same = np.arange(len(a))
    for k in range(length - 1, -1, -1) if length < 8 else [*range(length - 8, 0, -8), 0]:
        words = text if length < 8 else np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        same = same[words[a[same] + k] == words[b[same] + k]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def _ranges(marks: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last index of each stretch of marked positions with one owner."""
    at = np.flatnonzero(marks)
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
    return at[new], np.append(at[new[1:] - 1], at[-1:]) + 1


def repeated_windows(texts: list[bytes], length: int) -> np.ndarray:
    """Rows ``(text, from, to)``: windows from ``from`` up to ``to`` occur at another place in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + length <= ends[owner[order]]]
    same = _equal(data, order[:-1], order[1:], length)
    marks = np.zeros(len(data), bool)
    marks[order[:-1][same]] = marks[order[1:][same]] = True
    first, last = _ranges(marks, owner)
    start = (ends - sizes)[owner[first]]
    return np.stack([owner[first], first - start, last - start], axis=1)


_FOUND = "anchor long, whole long, low int, high int"


def _found(anchor, whole, rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(whole, pa.int64()),
                                       pa.array(rows[:, 0], pa.int32()), pa.array(rows[:, 1], pa.int32())],
                                      ["anchor", "whole", "low", "high"])


def _sort_shards(length: int):
    def sort(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor").combine_chunks()
        texts, anchor, whole = shard["run"].to_pylist(), shard["anchor"].to_numpy(), shard["whole"].to_numpy()
        border = np.flatnonzero(np.diff(anchor, prepend=~anchor[0]))
        out, at, size = [], 0, 0
        # equal windows share an anchor, so a large shard is sorted in portions of whole anchors
        for start, end in zip(border, np.append(border[1:], len(anchor))):
            more = sum(map(len, texts[start:end]))
            if size and size + more > SHARD_BYTES:
                out.append(repeated_windows(texts[at:start], length) + [at, 0, 0])
                at, size = start, 0
            size += more
        rows = np.concatenate([*out, repeated_windows(texts[at:], length) + [at, 0, 0]])
        return pa.Table.from_batches([_found(anchor[rows[:, 0]], whole[rows[:, 0]], rows[:, 1:])])
    return sort


def _deal_windows(length: int, buckets: int):
    """Windows of each batch of runs as packed arrays, one row per bucket of hashes."""
    def deal(batches):
        for batch in batches:
            hashes, anchors, wholes, places = [], [], [], []
            for anchor, whole, text in zip(*(batch.column(n).to_pylist() for n in ("anchor", "whole", "run"))):
                start = np.arange(len(text) - length + 1)
                hashes.append(_hashes(_prefix_sums(np.frombuffer(text, np.uint8).astype(np.uint64)), start, start + length))
                anchors.append(np.full(len(start), anchor)), wholes.append(np.full(len(start), whole)), places.append(start)
            if not hashes:
                continue
            rows = np.stack([np.concatenate(hashes).view(np.int64), *map(np.concatenate, (anchors, wholes, places))], axis=1)
            bucket = rows[:, 0].view(np.uint64) % np.uint64(buckets) if buckets > 1 else np.zeros(len(rows), np.uint64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                yield pa.RecordBatch.from_arrays([pa.array([int(bucket[part[0]])], pa.int32()), pa.array([rows[part].tobytes()], pa.binary())],
                                                 ["bucket", "windows"])
    return deal


def _match_windows(bucket: pa.Table) -> pa.Table:
    rows = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 4) for x in bucket["windows"].to_pylist()])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    rows = rows[np.append(same, False) | np.append(False, same)]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1]))]
    if not len(rows):
        return pa.Table.from_batches([_found([], [], np.zeros((0, 2), np.int64))])
    new = np.flatnonzero(np.append(True, (np.diff(rows[:, 1:3], axis=0) != 0).any(axis=1) | (np.diff(rows[:, 3]) != 1)))
    last = np.append(new[1:], len(rows)) - 1
    return pa.Table.from_batches([_found(rows[new, 1], rows[new, 2], np.stack([rows[new, 3], rows[last, 3] + 1], axis=1))])


@arrow_udf(ArrayType(StructType([StructField("low", IntegerType()), StructField("high", IntegerType())])))
def _joined(column: pa.Array) -> pa.Array:
    """Ranges in order, those that touch or overlap made one."""
    out = []
    for ranges in each(column):
        row = []
        for low, high in sorted((r["low"], r["high"]) for r in ranges):
            if row and low <= row[-1]["high"]:
                row[-1]["high"] = max(high, row[-1]["high"])
            else:
                row.append({"low": low, "high": high})
        out.append(row)
    return pa.array(out, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, spans)`` for rows ``(doc, text)``: ``[from, to)`` of bytes that a repeated string of ``length`` covers."""
    def find(batches):
        for batch in batches:
            docs = batch.column(0)
            for owner, *columns in runs(each(batch.column(1)), length):
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(owner)), *map(pa.array, columns)], ["doc", "anchor", "whole", "first", "windows"])

    found = cut(texts.mapInArrow(find, "doc struct<a: long, b: long>, anchor long, whole long, first long, windows long"))
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = cut(found.join(shared, "anchor"))
    distinct = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "windows")).alias("place"))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    mixed = cut(distinct.join(sizes, "anchor").select("anchor", "whole", "texts", "place.*"))

    wanted = mixed.groupBy("doc").agg(F.collect_list(F.struct("anchor", "whole", "texts", "first", "windows")).alias("runs"))
    run = lambda r: F.struct(r["anchor"].alias("anchor"), r["whole"].alias("whole"), r["texts"].alias("texts"),
                             F.substring("text", r["first"].cast("int") + 1, r["windows"].cast("int") + length - 1).alias("run"))
    run_texts = cut(texts.join(wanted.hint("shuffle_hash"), "doc").select(F.explode(F.transform("runs", run)).alias("r")).select("r.*"))
    size = run_texts.agg(F.sum(F.octet_length("run")).alias("all"), F.sum(F.when(F.col("texts") > ANCHOR_TEXTS, F.octet_length("run") - length + 1)).alias("large")).first()
    shards = -(-(size["all"] or 0) // SHARD_BYTES) or 1
    buckets = -(-(size["large"] or 0) // WINDOWS_PER_BUCKET) or 1
    small = run_texts.where(F.col("texts") <= ANCHOR_TEXTS).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    large = run_texts.where(F.col("texts") > ANCHOR_TEXTS).select("anchor", "whole", "run")
    partly = small.groupBy("shard").applyInArrow(_sort_shards(length), _FOUND).union(
        large.mapInArrow(_deal_windows(length, buckets), "bucket int, windows binary").groupBy("bucket").applyInArrow(_match_windows, _FOUND))
    wholly = distinct.where("n > 1").select("anchor", "whole", F.lit(0).alias("low"), F.col("place.windows").cast("int").alias("high"))
    # one row per run text, its touching ranges joined, so that each place of a run is met once
    merged = partly.union(wholly).groupBy("anchor", "whole").agg(F.collect_list(F.struct("low", "high")).alias("ranges")) \
        .select("anchor", "whole", _joined("ranges").alias("ranges"))
    span = lambda r: F.struct((F.col("first") + r["low"]).alias("from"), (F.col("first") + r["high"] + length - 1).alias("to"))
    return found.join(merged, ["anchor", "whole"]).select("doc", F.transform("ranges", span).alias("spans")) \
        .groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


@arrow_udf(StructType([StructField("text", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(each(texts), each(spans)):
        kept, at, count, text = [], 0, 0, text or b""
        end = -1
        for low, high in sorted((c["from"], c["to"]) for c in cuts or ()):
            if low > end:
                kept.append(text[at:low])
                count += 1
            at = end = max(end, high)
        left = b"".join([*kept, text[at:]])
        rows.append({"text": left, "n_removed": len(text) - len(left), "n_spans": count})
    return pa.array(rows, pa.struct([("text", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


@arrow_udf(StringType())
def whole_characters(texts: pa.Array) -> pa.Array:
    """Bytes as text, without characters of which only a part is left."""
    return pa.array((t and t.decode("utf-8", "ignore") for t in each(texts)), pa.string())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    into: str = "kept") -> DataFrame:
    """``docs`` with a struct column ``into``: the remaining bytes ``text``, ``n_removed`` bytes and ``n_spans`` cuts.

    Each byte goes that lies in a string of ``length`` bytes that also starts
    anywhere else, in the same or another row; every copy goes, repeated rows
    included. Null texts count as empty and matches never cross rows. A column
    named ``into`` is replaced. Rows are told apart by a hash of id and text.
    """
    doc = row_hash(id_col, text_col)
    spans = repeated_spans(in_small_batches(docs).select(doc.alias("doc"), utf8(text_col).alias("text")), length)
    key, cuts = unused(docs, "_doc"), unused(docs, "_spans")
    joined = docs.withColumn(key, doc).join(spans.select(F.col("doc").alias(key), F.col("spans").alias(cuts)).hint("shuffle_hash"), key, "left")
    return joined.withColumn(into, _without(utf8(text_col), cuts)).drop(key, cuts)
