"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are encoded once into pieces of at most ``capacity`` tokens. Pieces are
dealt at random into blocks of bounded size, and each block is a bin-packing
problem solved by a grouping genetic algorithm: an individual is a list of bins,
and crossover copies whole well-filled bins from one parent into the other,
drops the bins that now hold duplicates and best-fits the displaced pieces.
Every block evolves on several islands; between epochs each island receives its
neighbour's best packing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.bpe import byte_letters
from apptally.llm.tables import cut, each, in_small_batches, utf8

BLOCK = 8_192          # pieces a block should hold
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
GENERATIONS = 24
CACHED_WORDS = 1 << 17  # words a Python worker encodes before it forgets those unused since

_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class WordEncoder:
    """Token ids of texts, encoding each distinct word once while it is remembered.

    Right for tokenizers that drop white space and case and never join words
    across white space. A plain lower-case word, with or without a stop or comma,
    goes straight to the tokenizer's model; its normalizer and splitter, which
    cost several times as much, see only the rest.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.marks = {m: self._by_library(m) for m in ".,"}
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _by_library(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _ids(self, word: str) -> list[int]:
        mark = self.marks.get(word[-1], [])
        core = word[:-1] if mark else word
        if core.isalpha() and core == core.lower() and is_normalized("NFC", core):
            return [t.id for t in self.tokenizer.model.tokenize(core.encode().decode("latin-1").translate(self.letters))] + mark
        return self._by_library(word)

    def encode(self, texts: Iterable[bytes | None]) -> Iterable[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            text = text or b""
            # special tokens are case-sensitive
            words = (text if b"<|" in text else text.lower()).split()
            if len(self.recent) > CACHED_WORDS:
                self.recent, self.older = {}, self.recent
            for w in set(words).difference(self.recent):
                self.recent[w] = self.older.get(w) or np.array(self._ids(w.decode("utf-8", "replace")), "<u4").tobytes()
            yield b"".join(map(self.recent.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _pieces(tokenizer: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    @arrow_udf(_PIECES)
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for ids in _encoder(tokenizer).encode(each(texts)):
            ids += end
            n = len(ids) // 4
            out.append([{"piece": k, "start": s, "length": min(capacity, n - s),
                         "ids_crc32": zlib.crc32(ids[4 * s:4 * (s + capacity)])}
                        for k, s in enumerate(range(0, n, capacity))])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                 ("length", pa.int64()), ("ids_crc32", pa.int64())])))
    return of


def best_fit(order: Iterable[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put each item of ``order`` into the fullest bin that has room, or into a new one."""
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some bin has exactly g tokens left
    for b, members in enumerate(bins):
        gap = capacity - sum(lengths[i] for i in members)
        by_gap[gap].append(b)
        gaps |= 1 << gap
    for i in order:
        fitting = gaps >> lengths[i]
        if fitting:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        gap -= lengths[i]
        by_gap[gap].append(b)
        gaps |= 1 << gap
    return bins


def crossover(receiver: list[list[int]], donor: list[list[int]], lengths: list[int], capacity: int,
              rng: np.random.Generator) -> list[list[int]]:
    """The receiver with some of the donor's well-filled bins, and its displaced items best-fitted."""
    fills = np.array([sum(lengths[i] for i in b) for b in donor])
    good = np.flatnonzero(fills >= np.median(fills))
    injected = [list(donor[k]) for k in rng.choice(good, max(1, len(good) // 2), replace=False)]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in receiver:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, kept + injected, capacity)


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first; among equals, the more uneven one, whose loose bins are easier to empty."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def evolve(lengths: list[int], settled: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing found from the ``settled`` ones; ends early where no packing can be better."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    people = list(settled)
    sizes = np.array(lengths)
    while len(people) < POPULATION and not any(len(p) == least for p in people):
        blur = 0 if not people else rng.normal(0, 0.02 * capacity, len(sizes))
        people.append(best_fit(np.argsort(-(sizes + blur), kind="stable").tolist(), lengths, [], capacity))
    people.sort(key=lambda p: _fitness(p, lengths))
    for _ in range(GENERATIONS):
        if len(people[0]) == least:
            break
        a, b = sorted(rng.choice(len(people), 2, replace=False))
        people.append(crossover(people[a], people[b], lengths, capacity, rng))
        people = sorted(people, key=lambda p: _fitness(p, lengths))[:POPULATION]
    return people[0]


def _bins(numbers: np.ndarray) -> list[list[int]]:
    """Item positions grouped by their bin number."""
    order = np.argsort(numbers, kind="stable")
    return [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(slot, sequence_id, offset)`` for pieces ``(slot, length)`` below ``capacity``."""
    blocks = max(1, -(-pieces.count() // BLOCK))

    def epoch(part: pd.DataFrame) -> pd.DataFrame:
        block, island = int(part["block"].iloc[0]), int(part["island"].iloc[0])
        part = part.sort_values(["migrant", "slot"])
        own = part[~part["migrant"]]
        settled = [_bins(p["bin"].to_numpy()) for _, p in part.groupby("migrant") if p["bin"].iloc[0] >= 0]
        packing = evolve(own["length"].tolist(), settled, capacity, block * ISLANDS + island)
        bins = np.empty(len(own), np.int32)
        for k, members in enumerate(packing):
            bins[members] = k
        return pd.DataFrame({"block": block, "island": island, "slot": own["slot"], "length": own["length"],
                             "bin": bins, "bins": len(packing)})

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        best = part.sort_values(["bins", "island", "bin", "slot"])
        best = best[best["island"] == best["island"].iloc[0]]
        return pd.DataFrame({"slot": best["slot"], "sequence_id": best["block"].astype("int64") * BLOCK * 64 + best["bin"],
                             "offset": best.groupby("bin")["length"].cumsum() - best["length"]})

    packed = pieces.select(F.pmod(F.xxhash64("slot"), F.lit(blocks)).cast("int").alias("block"), "slot", "length",
                           F.lit(-1).alias("bin"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.lit(False).alias("migrant"))
    for k in range(EPOCHS):
        if k:
            packed = packed.withColumn("to", F.explode(F.array(
                F.struct("island", F.lit(False).alias("migrant")),
                F.struct(((F.col("island") + 1) % ISLANDS).alias("island"), F.lit(True).alias("migrant"))))) \
                .select("block", "slot", "length", "bin", "to.*")
        packed = packed.groupBy("block", "island").applyInPandas(
            epoch, "block int, island int, slot long, length long, bin int, bins int")
    return packed.groupBy("block").applyInPandas(settle, "slot long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: where it starts in its document and which place of which sequence it has.

    ``tokenizer`` is the path of a word-level tokenizer file. Each document's ids
    end with ``end_id``; only documents longer than ``capacity`` are cut, every
    ``capacity`` tokens. Null and empty texts are the end id alone. Repeated rows
    are packed once each, null ids stay null, and other columns are ignored.
    Columns: id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    of = _pieces(tokenizer, capacity, end_id)
    pieces = cut(in_small_batches(docs).select(F.col(id_col).alias("id"), F.explode(of(utf8(text_col))).alias("p"))
                 .select("id", "p.*", F.monotonically_increasing_id().alias("slot")))
    whole = F.col("length") == capacity
    placed = _pack(pieces.where(~whole).select("slot", "length"), capacity)
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = pieces.where(whole).select("*", (-1 - F.col("slot")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.select(columns).union(pieces.join(placed, "slot").select(columns))
