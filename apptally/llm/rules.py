"""Quality rules as a short-circuit cascade.

Every text is measured and must pass two base rules. The rest are cheap to
expensive opinions about the text; a text is rejected once one of them objects,
so their order decides the cost but never the verdict. The order is planned on
a sample: each rule's running time and share of rejections are measured, and
rules run by rejections per second.
"""

from __future__ import annotations

import operator
import re
import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.tables import each, in_small_batches, utf8

SAMPLE = 2_000            # texts on which the order of the rules is planned
SYMBOLS = b"#*$%&|<>"

_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SMALL = _CAPITALS.lower()
_LINK = re.compile(rb"https?://|www\.")


class Text:
    """A text as UTF-8 bytes, split once however many rules look at it."""

    def __init__(self, raw: bytes | None):
        self.raw = raw or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [x for x in self.raw.split(b"\n") if x.strip()]

    def count(self, characters: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, characters))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside any window of ``width`` words that the text has more than once."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    starts = order[np.union1d(same, same + 1)]
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: Text) -> tuple[int, int, int, int, int]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    return (len(text.words), len(text.raw.translate(None, _SPACES + _CONTINUATION)), text.count(SYMBOLS),
            len(text.lines) - len(set(text.lines)), repeated_words(text.words))


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


# Each rule says whether it rejects a text. Limits leave room for ordinary prose
# with lists, headings, code or a few repeated lines.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols": lambda t: _share(t.count(SYMBOLS), len(t.words)) > 0.2,
    "exclamations": lambda t: _share(t.count(b"!"), len(t.words)) > 0.3,
    "capitals": lambda t: _share(t.count(_CAPITALS), t.count(_CAPITALS + _SMALL)) > 0.5,
    "stutter": lambda t: _share(sum(map(operator.eq, t.words, t.words[1:])), len(t.words)) > 0.2,
    "vocabulary": lambda t: len(set(t.words)) < 0.05 * len(t.words) ** 0.9,
    "word_length": lambda t: not 2 <= _share(sum(map(len, t.words)), len(t.words)) <= 20,
    "repeated_lines": lambda t: len(t.lines) - len(set(t.lines)) > 0.5 * len(t.lines),
    "links": lambda t: len(_LINK.findall(t.raw)) > 0.2 * len(t.words),
}


def plan(docs: DataFrame, text_col: str = "text", rules: dict[str, Callable[[Text], bool]] = RULES,
         sample: int = SAMPLE) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on about ``sample`` texts."""
    def trial(batches):
        for batch in batches:
            for name, rule in rules.items():
                texts = [Text(t) for t in each(batch.column(0))]
                began = time.perf_counter()
                rejected = sum(map(rule, texts))
                yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected],
                                                  "seconds": [time.perf_counter() - began]})

    texts = docs.select(utf8(text_col))
    found = texts.sample(min(1.0, sample / max(1, texts.count())), 0).mapInArrow(trial, "rule string, rejected long, seconds double") \
        .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    gain = {r["rule"]: (r["rejected"] + 0.5) / (r["seconds"] + 1e-6) for r in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0))


def judge(docs: DataFrame, text_col: str = "text", keep_cols: tuple[str, ...] = ("doc_id",),
          rules: dict[str, Callable[[Text], bool]] = RULES) -> DataFrame:
    """``keep_cols`` with each text's measures, ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than 50 words and texts in which over
    half of the words belong to repeated 3-word windows. Null and empty texts
    measure 0 and fail. Every row is judged by itself, repeated ones too.
    """
    cascade = [rules[name] for name in plan(in_small_batches(docs), text_col, rules)]

    @arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean")
    def verdict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in map(Text, each(texts)):
            measures = measure(text)
            n, repeats = measures[0], measures[4]
            failed = n < 50 or 100 * repeats > 50 * n
            rows.append((*measures, failed, not failed and not any(rule(text) for rule in cascade)))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        columns = list(zip(*rows)) or [()] * 7
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return docs.select(*keep_cols, verdict(utf8(text_col)).alias("_verdict")).select(*keep_cols, "_verdict.*")
