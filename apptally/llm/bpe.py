"""Byte-pair encoding by speculation: propose tokens greedily, verify, and merge only where that fails.

Greedy longest match splits a word quickly but not always as the merge rules do.
Whether it did can be told from neighbouring tokens alone: a sequence of tokens is
the encoding of its bytes exactly if no merge across any border between two of
them would have happened while they were built. All borders of a batch of words
are checked at once, and only words with a failing border are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from apptally.llm.chunks import ChunkCoder, coder
from apptally.llm.tables import in_small_batches

SHORT_WORD = 48  # bytes up to which a plain scan finds the next merge faster than a heap

_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, mapped back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe(ChunkCoder):
    """Encoder and decoder for a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        super().__init__([b""] * size, special)
        self.size = size
        for token, i in vocab.items():
            if token not in special:
                self.octets[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.octets[i] = token.encode()
        # how each token is built: its halves, and the rank of the merge that makes it (-1: a byte)
        self.left, self.right = np.arange(size), np.arange(size)
        self.born = np.full(size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = rank, made
            if self.born[made] < 0:
                self.left[made], self.right[made], self.born[made] = x, y, rank
        pairs = np.array(list(self.merges), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] * size + pairs[:, 1]
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        built = np.flatnonzero(self.born >= 0)
        sound = ~self.clash(self.left[built], self.right[built], joined=True)
        bytes_ = [i for token, i in vocab.items() if len(token) == 1 and token in letters]
        self.single = {self.octets[i]: i for i in bytes_}
        self.tokens = self.single | {self.octets[i]: int(i) for i in built[sound]}
        # how long a token with given first bytes can be
        self.reach: dict[bytes, int] = {}
        for token in self.tokens:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or a number above all ranks."""
        if not len(self._keys):
            return np.full(len(a), _NEVER)
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], _NEVER)

    def clash(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether a merge would cross the border between tokens ``a`` and ``b`` while they are built.

        Walks back through the symbols that touched at the border. Two of them
        merge if that comes before either is used up inside its own token; of
        equal merges the left one comes first. ``joined`` leaves out the merge
        of the two whole tokens.
        """
        x, y = np.array(a), np.array(b)
        until_x, until_y = np.full(len(x), _NEVER), np.full(len(x), _NEVER)
        clash, open_, first = np.zeros(len(x), bool), np.arange(len(x)), joined
        if joined:
            until_x, until_y = self._rank(x, y), self._rank(x, y)
        while len(open_):
            i = open_
            if not first:
                rank = self._rank(x[i], y[i])
                clash[i] |= (rank < until_x[i]) & (rank <= until_y[i]) & (rank < _NEVER)
            first = False
            open_ = i = i[~clash[i] & (np.maximum(self.born[x[i]], self.born[y[i]]) >= 0)]
            undo = self.born[x[i]] > self.born[y[i]]
            p, q = i[undo], i[~undo]
            until_x[p], x[p] = self.born[x[p]], self.right[x[p]]
            until_y[q], y[q] = self.born[y[q]], self.left[y[q]]
        return clash

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        out, at, n = [], 0, len(word)
        while at < n:
            end = min(n, at + self.reach.get(word[at:at + 3], 2))
            while (token := self.tokens.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the lowest-ranked merge first, the leftmost of equals."""
        ids = [self.single[word[k:k + 1]] for k in range(len(word))]
        n = len(ids)
        if n <= SHORT_WORD:
            find, none = self.merges.get, (_NEVER, 0)
            found = [find(p, none) for p in zip(ids, ids[1:])]
            while found and (best := min(found)) is not none:
                k = found.index(best)
                ids[k:k + 2] = best[1:]
                del found[k]
                if k:
                    found[k - 1] = find((ids[k - 1], ids[k]), none)
                if k < len(found):
                    found[k] = find((ids[k], ids[k + 1]), none)
            return ids
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*self.merges[p], k, p) for k in range(n - 1) if (p := (ids[k], ids[k + 1])) in self.merges]
        heap = [(rank, k, made, p) for rank, made, k, p in heap]
        heapq.heapify(heap)
        while heap:
            _, k, made, pair = heapq.heappop(heap)
            nxt = after[k]
            if nxt >= n or (ids[k], ids[nxt]) != pair:
                continue
            ids[k], ids[nxt], after[k] = made, -1, after[nxt]
            if after[k] < n:
                before[after[k]] = k
            for i, j in ((before[k], k), (k, after[k])):
                if i >= 0 and j < n and (found := self.merges.get((ids[i], ids[j]))):
                    heapq.heappush(heap, (found[0], i, found[1], (ids[i], ids[j])))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words that no token crosses."""
        out = [self.propose(w) for w in words]
        counts = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for ids in out for t in ids), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(out)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        keys, back = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        failed = self.clash(keys // self.size, keys % self.size)[back]
        for k in np.unique(owner[inner[failed]]).tolist():
            out[k] = self.merge(words[k])
        return out


@lru_cache(maxsize=1)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of their decoded text.

    Null texts count as empty; every row is encoded by itself, repeated ones
    too. Other columns of ``docs`` are ignored.
    """
    coded = coder(load, tokenizer)(F.col(text_col))
    return in_small_batches(docs).select(F.col(id_col), coded.alias("coded")).select(
        id_col, (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.octets", 256).alias("decoded_sha256"))
