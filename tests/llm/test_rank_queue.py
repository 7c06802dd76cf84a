import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest

from apptally.llm import queries, rank_queue
from tests.llm.test_bpe import odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def plain_merge(ranks, word):
    """Scan all pairs for the lowest rank, merge it, and start again."""
    parts = [word[k:k + 1] for k in range(len(word))]
    while True:
        found = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        k = min(found)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


def test_encodes_as_the_library(path, library):
    texts = odd_texts() + ["ab" * 20_000, "\x1c a \x1d", "東京" * 500]
    coder = rank_queue.load(path)
    got = coder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [library.encode_ordinary(t) for t in texts]
    assert [coder.decode(x) for x in got] == [t.encode() for t in texts]


def test_small_vocabularies_with_any_order_of_ranks(tmp_path):
    """Ranks drawn at random: a merge can open the way to a pair of lower rank."""
    rng = random.Random(5)
    for turn in range(30):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(25)}
        tokens = [bytes([b]) for b in range(256)] + sorted(tokens, key=lambda t: rng.random())
        file = tmp_path / str(turn)
        file.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
        coder, ranks = rank_queue.RankedBpe(str(file)), {t: k for k, t in enumerate(tokens)}
        words = [bytes(rng.choices(b"abcd", k=rng.randint(1, 40))) for _ in range(60)]
        assert coder.merge(words) == [plain_merge(ranks, w) for w in words]


def test_time_grows_with_the_length_of_a_word(path):
    coder, rng = rank_queue.load(path), random.Random(2)
    word = bytes(rng.choices(b"etaoinshr", k=400_000))
    start = time.process_time()
    short = coder.merge([word[:40_000]])
    middle = time.process_time()
    ids = coder.merge([word])[0]
    assert time.process_time() - middle < 40 * (middle - start) + 1    # scanning anew after each merge takes 100 times as long
    assert b"".join(coder.octets[i] for i in ids) == word and short


def test_query_round_trip(spark, path, library, tmp_path):
    texts = odd_texts()[:200] + [None, None, "", "long" * 30_000]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(0, texts[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.ranked_token_round_trip(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert rank_queue.round_trip(docs.limit(0), path).count() == 0
