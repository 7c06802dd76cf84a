import os
import zlib

import numpy as np
import pytest

from apptally.llm import packing

SCHEMA = "doc_id long, text string, piece string, slot int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, path, capacity):
    """Every document's pieces hold its ids in order, and every sequence is gapless."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == list(enumerate(range(0, len(ids), capacity)))
        for r in own:
            part = ids[r.start:r.start + capacity]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for members in by_sequence.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [sum(m.length for m in members[:k]) for k in range(len(members))]
        assert sum(m.length for m in members) <= capacity
    return len(by_sequence)


def test_packs_all_tokens_tightly(spark, tokenizer_path, monkeypatch):
    rng = np.random.default_rng(1)
    words = ["Alpha", "été", "it's", "x1y2", "<|endoftext|>", "<|startoftext|>z", "a b", "\x1c", "éa", "…!?", "ΣΑΣ", "漢字"]
    texts = {i: " ".join(rng.choice(words, int(rng.integers(0, 60)))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: " \n\t\x0b\x0c\r ", 1003: "long " * 5000, 1004: "a " * 63, 1005: "b\n" * 64}
    df = spark.createDataFrame([(i, t, "p", 7) for i, t in texts.items()], SCHEMA)
    rows = packing.pack_documents(df, tokenizer_path, capacity=64).collect()
    sequences = check(rows, texts, tokenizer_path, 64)
    assert sequences <= -(-sum(r.length for r in rows) // 64) + 1


def test_repeated_rows_and_empty_table(spark, tokenizer_path):
    rows = packing.pack_documents(spark.createDataFrame([(1, "a b", "", 0)] * 3 + [(None, None, "", 0)], SCHEMA), tokenizer_path).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == [("1", 3)] * 3 + [("None", 1)]
    assert sorted(r.offset for r in rows if r.length == 3)[1:] != [0, 0]
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path).count() == 0


def test_crossover_keeps_every_item_once():
    rng = np.random.default_rng(2)
    lengths = rng.integers(20, 60, 200).tolist()
    a = packing.best_fit(range(200), lengths, [], 100)
    b = packing.best_fit(rng.permutation(200).tolist(), lengths, [], 100)
    for _ in range(20):
        a, b = b, packing.crossover(a, b, lengths, 100, rng)
        assert sorted(i for x in b for i in x) == list(range(200))
        assert all(sum(lengths[i] for i in x) <= 100 for x in b)


def test_evolution_beats_best_fit():
    """Triples that fill a bin exactly, which best fit decreasing alone does not find."""
    rng = np.random.default_rng(4)
    lengths = []
    for _ in range(40):
        x, y = (int(v) for v in rng.integers(260, 480, 2))
        lengths += [x, y, 1000 - x - y]
    start = packing.best_fit(sorted(range(120), key=lambda i: -lengths[i]), lengths, [], 1000)
    found = packing.evolve(lengths, [], 1000, 0)
    assert 40 <= len(found) <= len(start)
    assert packing._fitness(found, lengths) < packing._fitness(start, lengths)
