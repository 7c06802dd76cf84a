"""Byte-pair encoding with a queue of merges ordered by rank, for words of any length.

The tokens of all words of a batch stand in one linked list. A pair of
neighbours that can merge waits in the bucket of the merge's rank, and a
hierarchy of bitmaps marks the buckets in use, so that the lowest rank is found
by looking for the first set bit twice. A merge changes only the two pairs
beside it. Their old entries stay where they are and are skipped when they come
up. A word of n bytes therefore takes about n log n steps, where scanning it
after every merge takes n squared.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from apptally.llm.chunks import ChunkCoder, coder
from apptally.llm.tables import in_small_batches

WORD_BITS = 8     # ranks per bitmap word, as a power of 2
BORDER = 256      # stands between two words; no pair with it merges
_GONE = -1


class RankQueue:
    """Positions by rank; the lowest rank comes first, with all its positions in order."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * ((ranks >> WORD_BITS) + 1)
        self.top = 0

    def add(self, rank: int, at: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self._mark(rank)
        bucket.append(at)

    def _mark(self, rank: int) -> None:
        self.words[rank >> WORD_BITS] |= 1 << (rank & (1 << WORD_BITS) - 1)
        self.top |= 1 << (rank >> WORD_BITS)

    def fill(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add many positions, given in ascending order, to an empty queue."""
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, part in zip(ranks[starts].tolist(), np.split(places, starts[1:])):
            self.buckets[rank] = part.tolist()
            self._mark(rank)

    def lowest(self) -> int:
        """The lowest rank with a position; the queue must not be empty."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return (word << WORD_BITS) + (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """The rank's positions in ascending order, which leave the queue."""
        bucket, self.buckets[rank] = self.buckets[rank], []
        word = rank >> WORD_BITS
        self.words[word] &= ~(1 << (rank & (1 << WORD_BITS) - 1))
        if not self.words[word]:
            self.top &= ~(1 << word)
        bucket.sort()
        return bucket


class RankedBpe(ChunkCoder):
    """Encoder and decoder for a file of tokens (base64) and their ranks, which are also their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        octets = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            octets[rank] = token
        super().__init__(octets, {})
        self.ranks = ranks
        self.queue = RankQueue(len(octets))              # empty again after every use
        self.shift = len(octets).bit_length()
        # every pair of tokens that makes a token, as one number
        self.pairs = {ranks[token[:k]] << self.shift | ranks[token[k:]]: rank for token, rank in ranks.items()
                      for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.single = np.array([ranks[bytes([b])] for b in range(256)] + [len(octets)])
        self.first = np.full((257, 257), -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.first[token[0], token[1]] = rank

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The exact encoding of each word: always the lowest rank first, the leftmost of equals."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes + 1)                      # where each word's border stands
        symbols = np.full(int(ends[-1]) + 1, BORDER)
        inner = np.ones(len(symbols), bool)
        inner[0] = inner[ends] = False
        symbols[inner] = np.frombuffer(b"".join(words), np.uint8)
        pair_rank = np.append(self.first[symbols[:-1], symbols[1:]], -1)
        places = np.flatnonzero(pair_rank >= 0)
        queue = self.queue = RankQueue(len(self.octets)) if self.queue.top else self.queue
        queue.fill(pair_rank[places], places)

        ids, waiting = self.single[symbols].tolist(), pair_rank.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find, shift, add = self.pairs.get, self.shift, queue.add
        while queue.top:
            rank = queue.lowest()
            due, with_left = queue.take(rank), rank << shift
            for k, at in enumerate(due):
                if waiting[at] != rank:
                    continue                             # one of the two tokens has merged since
                gone, start = after[at], before[at]
                end = after[gone]
                ids[at], ids[gone], waiting[gone] = rank, _GONE, _GONE
                after[at], before[end] = end, at
                waiting[at] = right = find(with_left | ids[end], -1)
                if right >= 0:
                    add(right, at)
                waiting[start] = left = find(ids[start] << shift | rank, -1)
                if left >= 0:
                    add(left, start)
                if 0 <= right <= rank or 0 <= left <= rank:
                    for later in due[k + 1:]:            # the new pair comes before the rest
                        add(rank, later)
                    break
        left = np.array(ids)
        kept = np.flatnonzero((left >= 0) & (left < len(self.octets)))
        left, stops = left[kept].tolist(), np.searchsorted(kept, ends).tolist()
        return [left[i:k] for i, k in zip([0, *stops], stops)]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words that no token crosses; a word that is a token stays whole."""
        out = [[rank] if (rank := self.ranks.get(w)) is not None else None for w in words]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, ids in zip(rest, self.merge([words[k] for k in rest])):
            out[k] = ids
        return out


@lru_cache(maxsize=1)
def load(path: str) -> RankedBpe:
    return RankedBpe(path)


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, octets)``: each text's token ids (an array) and the bytes that they decode to.

    Null texts count as empty, strings of special tokens as ordinary text.
    Every row is encoded by itself, repeated ones too. Other columns of ``docs``
    are ignored.
    """
    coded = in_small_batches(docs).select(F.col(id_col), coder(load, ranks, lists=True)(F.col(text_col)).alias("coded"))
    return coded.select(id_col, "coded.ids", "coded.octets")
