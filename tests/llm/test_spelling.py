import random
import re
from collections import Counter

from apptally.llm import queries, spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes one of the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(counts):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit(w, v)]
        top = min(near, default=None)
        form = top[1] if top and -top[0] >= 10 * n else None
        out[w] = form, n, len(near), form and -top[0]
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), n, near, form_n) for w, (form, n, near, form_n) in out.items()}


def test_near_words_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(900)}
    counts = {w: rng.choice([1, 2, 9, 10, 30, 100, 999, 1000, 20_000]) for w in words}
    found = spelling.common_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == brute_force(counts) and len(found) == len(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = [("abcdefg", 2), ("abcdefgh", 20), ("abcdefghi", 200), ("abcdefghij", 2_000), ("abcdefghijk", 20_000), ("abcdefghijkl", 200_000)]
    found = spelling.common_forms(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {"abcdefghijkl"}


def test_query_reads_whole_texts(spark, tmp_path):
    rng = random.Random(4)
    base = ["Wonderful"] * 12 + ["wonderfull", "ÉCLAIRAGE", "éclairages", "straße×÷ab", "kitchen", "kitchens", "short", "Kitchén"]
    texts = [" ".join(rng.choices(base, k=60)) for _ in range(40)] + [None, "", "1234 !!", "x" * 50_000, "kitchen\tkitchen", "wonderfullx x" * 2]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:3], "doc_id long, text string, word string, n int").write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for _, t, *_ in rows + rows[:3] for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = brute_force({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    found = queries.spelling_variants(spark, str(tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected and any(x[0] for x in expected.values())


def test_no_words(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.spelling_variants(spark, str(tmp_path)).count() == 0
