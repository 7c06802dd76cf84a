"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

A fingerprint is a point in Hamming space. A tree of vantage points cuts that
space into shards: each inner node has a point and a radius, and sends a
fingerprint to its near or its far side. Two fingerprints within ``bits`` of
each other can only be parted where the farther one lies within ``bits`` of the
border (triangle inequality), so that one also visits the near side. Every close
pair therefore meets in one shard, and shards search themselves the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.components import connected_components
from apptally.llm.tables import cut, each, in_small_batches, row_hash, unused, utf8

SEED = 42
SHARD_POINTS = 1 << 18    # fingerprints a shard should hold; few borders mean few copies
SAMPLE_PER_SHARD = 64     # sampled fingerprints that place each shard's borders
MAX_SHARDS = 1 << 16      # bounds that sample to 32 MB; enough for 17 billion fingerprints
PAIRS_AT_ONCE = 1 << 22   # distances computed in one step

_CHUNK = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMNS = np.arange(8) * 256


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the lower-cased (A-Z) text over shingles of ``width`` words, repeats included.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros((8, 8), np.int64)
    for k in range(0, n, _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED)
                           for s, e in zip(starts[k:k + _CHUNK], ends[k:k + _CHUNK])], dtype=">u8")
        octets = hashes.view(np.uint8).reshape(-1, 8) + _COLUMNS
        counts += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n).tobytes(), "big")


def _fingerprints(width: int):
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, width) for t in each(texts)], dtype=np.uint64)
        return pa.array(prints.view(np.int64))
    return of


def _distance(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to).astype(np.int16)


def _border(points: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """Of a few vantage points, the one whose median radius has the fewest points just outside."""
    best = None
    for v in rng.choice(points, min(8, len(points)), replace=False):
        d = _distance(points, v)
        radius = int(np.median(d))
        crowd = np.count_nonzero((d > radius) & (d <= radius + bits)) + len(d) * (d.max() <= radius)
        if best is None or crowd < best[0]:
            best = crowd, v, radius
    return best[1], best[2]


def _sides(points, visiting, vantage, radius, bits):
    """Indexes and visitor flags of the points that the near and the far side see."""
    d = _distance(points, vantage)
    near = np.flatnonzero(d <= radius + bits)
    far = np.flatnonzero(np.where(visiting, d > radius - bits, d > radius))
    return (near, visiting[near] | (d[near] > radius)), (far, visiting[far])


class VantageTree:
    """Shards of Hamming space, laid out from a sample of fingerprints."""

    def __init__(self, sample: np.ndarray, shards: int, bits: int):
        self.bits, self.shards = bits, 0
        self.root = self._grow(np.unique(sample), shards, np.random.default_rng(SEED))

    def _grow(self, points, shards, rng):
        if shards > 1 and len(points) > 1:
            v, radius = _border(points, self.bits, rng)
            inside = _distance(points, v) <= radius
            if not inside.all():
                return v, radius, self._grow(points[inside], shards // 2, rng), \
                    self._grow(points[~inside], shards - shards // 2, rng)
        self.shards += 1
        return self.shards - 1

    def place(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(shard, points, visiting)``: each point once at home, and as a visitor across borders."""
        stack = [(self.root, points, np.zeros(len(points), bool))]
        while stack:
            node, pts, visiting = stack.pop()
            if not len(pts):
                continue
            if isinstance(node, int):
                yield node, pts, visiting
                continue
            v, radius, *children = node
            for child, (i, guests) in zip(children, _sides(pts, visiting, v, radius, self.bits)):
                stack.append((child, pts[i], guests))


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each pair; ``root`` holds every point's lowest group member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def link(points: np.ndarray, visiting: np.ndarray, bits: int) -> np.ndarray:
    """Group the points of a shard that close pairs connect; pairs of visitors meet elsewhere.

    Returns each point's lowest group member as an index. Pairs are merged as
    they are found, so a dense group never exists as a list of pairs.
    """
    root, rng = np.arange(len(points)), np.random.default_rng(SEED)
    stack = [(np.arange(len(points)), visiting)]
    while stack:
        at, guests = stack.pop()
        home = at[~guests]
        if not len(home):
            continue
        work = len(home) * len(at)
        if work > PAIRS_AT_ONCE // 16:
            v, radius = _border(points[home], bits, rng)
            sides = [(at[i], g) for i, g in _sides(points[at], guests, v, radius, bits)]
            if sum(np.count_nonzero(~g) * len(i) for i, g in sides) < 0.9 * work:
                stack += sides
                continue
        rows = max(1, PAIRS_AT_ONCE // len(at))
        for k in range(0, len(home), rows):
            part = home[k:k + rows]
            close = np.bitwise_count(points[part][:, None] ^ points[at]) <= bits
            i, j = np.nonzero(close)
            _unite(root, part[i], at[j])
    return root


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints in ``prints`` as all close pairs do."""
    n = prints.count()
    shards = min(MAX_SHARDS, -(-n // SHARD_POINTS)) or 1
    wanted = shards * SAMPLE_PER_SHARD
    sample = prints.select("print").sample(min(1.0, 1.2 * wanted / max(n, 1)), SEED).limit(wanted).toPandas()
    tree = VantageTree(sample["print"].to_numpy(np.int64).view(np.uint64), shards, bits)

    def place(batches):
        for batch in batches:
            for shard, pts, visiting in tree.place(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pts), shard, np.int32)), pa.array(pts.view(np.int64)), pa.array(visiting)],
                    ["shard", "print", "visiting"])

    def search(shard: pa.Table) -> pa.Table:
        pts = shard.column("print").to_numpy().view(np.uint64)
        root = link(pts, shard.column("visiting").to_numpy(), bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pts[moved].view(np.int64), "b": pts[root[moved]].view(np.int64)})

    return (prints.select("print").mapInArrow(place, "shard int, print long, visiting boolean")
            .groupBy("shard").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    Texts are near-duplicates when their fingerprints differ in at most
    ``bits`` bits; ``component_id`` is the smallest id reachable over such
    links. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows each get a row; null ids stay null and never name a component
    that has other ids. Other columns of ``docs`` are ignored.
    """
    of = _fingerprints(width)
    docs = cut(in_small_batches(docs).select(F.col(id_col).alias("id"), of(utf8(text_col)).alias("print")))
    prints = cut(docs.groupBy("print").agg(F.min("id").alias("low")))
    roots = connected_components(_links(prints, bits), "a", "b")
    linked = prints.join(roots.withColumnRenamed("node", "print"), "print").select("print", "root", "low")
    lowest = linked.groupBy("root").agg(F.min("low").alias("component"))
    classes = linked.join(lowest, "root").select("print", "component")
    known = prints.join(classes, "print", "left").select("print", F.coalesce("component", "low").alias("component_id"))
    return docs.join(known, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Groups are those of ``near_duplicates``, but neither they nor their rows are
    told apart by id: ids may be null (such rows come last) or stand for several
    texts. Rows are told apart by a hash of id and text.
    """
    of, row = _fingerprints(width), row_hash(id_col, text_col)
    rows = cut(in_small_batches(docs).select(F.col(id_col).alias("id"), row.alias("row"), of(utf8(text_col)).alias("print")))
    prints = cut(rows.groupBy("print").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("low")))
    roots = connected_components(_links(prints, bits), "a", "b").withColumnRenamed("node", "print")
    first = prints.join(roots, "print", "left").groupBy(F.coalesce("root", "print").alias("group")).agg(F.min("low")["row"].alias("row"))
    copies = cut(rows.groupBy("row").agg(F.count("*").alias("n")).join(first, "row", "left_semi"))
    key = unused(docs, "_row")
    chosen = lambda which: docs.withColumn(key, row).join(copies.where(which).select(F.col("row").alias(key)), key, "left_semi")
    kept = chosen("n = 1")
    if not copies.where("n > 1").isEmpty():
        kept = kept.union(chosen("n > 1").dropDuplicates([key]))
    return kept.drop(key)
