"""What byte-level BPE encoders share: splitting texts, encoding each distinct chunk once, decoding."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql.functions import arrow_udf

CACHED_WORDS = 1 << 18  # words a Python worker encodes before it forgets those unused since
TEXTS_AT_ONCE = 256

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r" \s|\s |\A | \Z")


class ChunkCoder:
    """Encodes texts through ``encode_words``, which a vocabulary's coder adds.

    ``octets`` are the bytes of each token id, ``special`` the ids of strings
    that are tokens wherever they stand.
    """

    def __init__(self, octets: list[bytes], special: dict[str, int]):
        self.octets, self.special = octets, special
        self.coded = [i.to_bytes(4, "little") for i in range(len(octets))]
        self.special_text = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # encoded chunks, by whether they follow a space: those used lately, and those used before
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words that no token crosses."""
        raise NotImplementedError

    def _learn(self, spaced: bool, chunks: set[str]) -> None:
        """Remember the ids of chunks that are not among those used lately."""
        known, older = self.known[spaced], self.older[spaced]
        new = []
        for c in chunks.difference(known):
            if c in older:
                known[c] = older[c]
            else:
                new.append(c)
        lead = " " if spaced else ""
        split = [[lead + c] if c.isalpha() else _SPLIT.findall(lead + c) for c in new]
        words = list({w for ws in split for w in ws})
        found = self.encode_words([w.encode("utf-8", "replace") for w in words])
        ids = {w: b"".join(map(self.coded.__getitem__, x)) for w, x in zip(words, found)}
        for c, ws in zip(new, split):
            known[c] = ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        No token spans a single space between two words, so texts are cut there
        and each distinct chunk is encoded once.
        """
        if sum(map(len, self.known)) > CACHED_WORDS:
            self.known, self.older = ({}, {}), self.known
        parts = []
        for text in texts:
            row = []
            for k, part in enumerate(self.special_text.split(text or "") if self.special_text else [text or ""]):
                if k % 2:
                    row.append(self.special[part])
                elif part:
                    row.append(_WORD_BORDER.split(part) if _ODD_SPACE.search(part) else part.split(" "))
            parts.append(row)
        chunks = [p for row in parts for p in row if isinstance(p, list)]
        self._learn(False, {p[0] for p in chunks})
        self._learn(True, set().union(*(p[1:] for p in chunks)))
        first, later = self.known
        return [b"".join(p.to_bytes(4, "little") if isinstance(p, int)
                         else first[p[0]] + b"".join(map(later.__getitem__, p[1:])) for p in row) for row in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of such ids."""
        return b"".join(map(self.octets.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _as_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


@lru_cache(maxsize=8)
def coder(load: Callable[[str], ChunkCoder], path: str, lists: bool = False):
    """Column function: a text's token ids (``ids``) and what they decode to (``octets``).

    Ids are little-endian unsigned 32-bit integers in one binary, or with
    ``lists`` an array. Both results come from one function, so that no text is
    encoded twice. Null encodes as empty.
    """
    def both(own: ChunkCoder, texts: pa.Array) -> Iterator[pa.StructArray]:
        for k in range(0, max(1, len(texts)), TEXTS_AT_ONCE):
            ids = own.encode(texts.slice(k, TEXTS_AT_ONCE).to_pylist())
            yield pa.StructArray.from_arrays([_as_lists(ids) if lists else pa.array(ids, pa.binary()),
                                              pa.array(map(own.decode, ids), pa.binary())], ["ids", "octets"])

    @arrow_udf(f"ids {'array<int>' if lists else 'binary'}, octets binary")
    def code(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(both(load(path), texts))
    return code
