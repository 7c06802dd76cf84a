import random
import re

from apptally.llm import rules

SCHEMA = "doc_id long, text string, kept string, n_words int"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_measures_match_plain_reading(spark):
    rng = random.Random(2)
    parts = ["the", "é€", "a#b", "\n", "\n\n", "|", "word,", " ", "\x0b", "same line\n", "😀"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(120)] + [None, "", " \n ", "one"]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r[0]: r for r in rules.judge(df).collect()}
    for i, t in enumerate(texts):
        n, repeats = plain(t)[0], plain(t)[4]
        assert tuple(got[i][1:6]) == plain(t)
        assert got[i].base_failed == (n < 50 or 100 * repeats > 50 * n)
        assert not (got[i].base_failed and got[i].kept)


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("man", "tor", "sel", "rin", "pel") for b in ("a", "er", "ing", "os", "um", "ly", "en", "ic")]
    prose = " ".join(rng.choices(vocabulary, k=300)).capitalize() + "."
    noise = [prose.upper(), " ".join(w + "$$$" for w in prose.split()), " ".join(w + "!!" for w in prose.split()),
             "".join(f"{w} " * 9 for w in vocabulary), prose.replace(" ", " | ")]
    df = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([prose, prose, *noise])], SCHEMA)
    assert [r.kept for r in rules.judge(df).orderBy("doc_id").collect()] == [True, True] + [False] * 5
    assert rules.judge(df.limit(0)).count() == 0


def test_order_follows_rejections_per_second(spark):
    def slow(text):
        sum(range(20_000))
        return True
    tried = {"never": lambda t: False, "slow": slow, "fast": lambda t: True}
    df = spark.createDataFrame([(i, "x", "", 0) for i in range(200)], SCHEMA)
    assert rules.plan(df, rules=tried)[0] == "fast"
