import numpy as np
import pytest
import xxhash

from apptally.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint int, component_id string"


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """Smallest reachable id per id, by growing each group until nothing joins."""
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits) for i in prints}
        if new == group:
            return group
        group = new


def test_documents_match_plain_reading(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [list(rng.choice(vocabulary, 400)) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(5):
            copy = list(b)
            copy[int(rng.integers(len(copy)))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "One word", "one\nWORD", "É é", "x" * 200_000]
    rows = [(100 - i, t, 1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 2)


@pytest.mark.parametrize("shards", [1, 7, 32])
def test_shards_keep_every_link(shards):
    rng = np.random.default_rng(shards)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.left_shift(np.uint64(1), rng.integers(0, 64, (40, 60, 3), dtype=np.uint64))
    points = np.unique(np.concatenate([(seeds[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel(), seeds,
                                       rng.integers(0, 2**63, 2000, dtype=np.uint64)]))
    tree = simhash.VantageTree(rng.choice(points, 500), shards, 2)
    root, home = np.arange(len(points)), 0
    for _, pts, visiting in tree.place(points):
        at = np.searchsorted(points, pts)
        home += np.count_nonzero(~visiting)
        simhash._unite(root, at, at[simhash.link(pts, visiting, 2)])
    expected = np.arange(len(points))
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2)
    simhash._unite(expected, i, j)
    assert home == len(points)
    assert np.array_equal(root, expected)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d", 0, "")] * 3 + [(None, "a b c d", 0, ""), (None, "zz yy xx ww", 0, "")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in got) == ["(1, 1)"] * 3 + ["(None, 1)", "(None, None)"]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
