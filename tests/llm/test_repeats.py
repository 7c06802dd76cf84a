import random

import numpy as np
import pytest

from apptally.llm import repeats

SCHEMA = "doc_id long, text string, kept string, spans int"


def plain(texts, length):
    """Remaining bytes and cuts per text, from a table of every window."""
    seen = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            seen.setdefault(t[i:i + length], []).append((k, i))
    marks = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                marks[k][i:i + length] = b"\1" * length
    return [(bytes(c for c, m in zip(t, mark) if not m), sum(mark), len([x for x in bytes(mark).split(b"\0") if x]))
            for t, mark in zip(texts, marks)]


@pytest.mark.parametrize("kind", ["letters", "runs", "same"])
def test_suffix_array_is_sorted(kind):
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 7, 8, 9, 10, 11, 50, 331]:
        s = {"letters": rng.integers(1, 4, n), "runs": np.repeat(rng.integers(1, 3, n), 7)[:n], "same": np.ones(n, int)}[kind]
        assert repeats.suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def corpus(rng):
    """Texts (made up) with shared passages in different surroundings, copies and periodic text."""
    letters = "abcdeé \n"
    word = lambda n: "".join(rng.choices(letters, k=n))
    passages = [word(n) for n in (30, 45, 60, 200, 41)]
    texts = [word(rng.randint(0, 150)) + rng.choice(passages) + word(rng.randint(0, 90)) + rng.choice(passages)[:rng.randint(20, 200)]
             for _ in range(60)]
    return texts + [texts[0], texts[0], None, "", "ab" * 100, "x" * 90, passages[3] * 2, word(39), word(40)]


def run(spark, texts, length):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rng = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), length=length).select("doc_id", "kept.*").collect()
    return [(bytes(r.text), r.n_removed, r.n_spans) for r in sorted(rng, key=lambda r: r.doc_id)]


@pytest.mark.parametrize("limit", [1000, 2])
def test_removes_what_a_table_of_windows_removes(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "ANCHOR_TEXTS", limit)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeats, "WINDOWS_PER_BUCKET", 300)
    texts = corpus(random.Random(limit))
    assert run(spark, texts, 40) == plain([(t or "").encode() for t in texts], 40)


def test_long_texts_are_cut_without_losing_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_STEP", 64)
    texts = corpus(random.Random(9))
    encoded = [(t or "").encode() for t in texts]
    found = {}
    for owner, anchor, whole, first, windows in repeats.runs(encoded, 40):
        for o, f, w in zip(owner, first, windows):
            found.setdefault(int(o), []).extend(range(f, f + w))
    assert all(sorted(found.get(k, [])) == list(range(len(t) - 39)) for k, t in enumerate(encoded))


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "y" * 50 + "z", "", 0)] * 2 + [(None, "abc", "", 0)], SCHEMA)
    rows = repeats.without_repeats(df, length=20).select("doc_id", "kept.*").collect()
    assert sorted((str(r.doc_id), bytes(r.text)) for r in rows) == [("1", b""), ("1", b""), ("None", b"abc")]
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_whole_characters(spark):
    df = spark.createDataFrame([(bytearray("aé".encode()[:2]),), (None,)], "b binary")
    assert [r[0] for r in df.select(repeats.whole_characters("b")).collect()] == ["a", None]
