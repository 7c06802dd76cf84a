import hashlib
import os
import random

import numpy as np
import pytest

from apptally.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def odd_texts():
    rng = random.Random(7)
    pieces = ["tion", "he", "th", "an", "é", "ß", "漢", "😀", "'s", "'re", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "12", "½",
              "!!", "<|endoftext|>", "_", "-", "aaaa", "    ", "x" * 30, "Z", "́", "​", "\r\n", "|"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)]
    return texts + ["", " ", "  a", "a  ", " a b ", "a" * 3000, "ab" * 9000, "<|endoftext|>", "word " * 2000]


def test_encodes_as_the_library(path, library):
    texts = odd_texts()
    got = [np.frombuffer(x, "<u4").tolist() for x in bpe.load(path).encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_speculation_equals_merging(path):
    coder, rng = bpe.load(path), random.Random(1)
    words = ["".join(rng.choices(["er", "on", "th", "a", "in", "ing", "s", "ss", "sss", "é"], k=rng.randint(1, 9))).encode()
             for _ in range(3000)]
    assert coder.encode_words(words) == [coder.merge(w) for w in words]


def test_query_round_trip(spark, path, library):
    texts = odd_texts()[:200] + [None, None]
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = bpe.round_trip(df, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.round_trip(df.limit(0), path).count() == 0
