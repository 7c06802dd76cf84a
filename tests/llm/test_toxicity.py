import random
from zlib import crc32

from apptally.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, score string"
RUDE = ["blargh", "snorf", "grumpf"]  # made-up insults


def documents(n, seed=2):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(500)]
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(RUDE).capitalize() + ","
        yield i, " ".join(words)


def test_held_out_documents(spark):
    rows = [(i, t, None, "x") for i, t in documents(900)]
    extra = [(2000, None, "en", ""), (2001, "", "en", ""), (2002, "fine " * 100_000 + "snorf blargh grumpf snorf", "en", ""), (None, "snorf", "", "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(2000, None)], "doc_id long, toxic int")
    df = spark.createDataFrame(rows + extra, SCHEMA)
    got = {r.doc_id: r for r in toxicity.toxicity(df, labels).collect()}
    assert len(got) == len(rows) + len(extra)
    held = [r for i, r in got.items() if i is not None and i < 900 and r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(900) if crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert got[2000].score == got[2001].score < 0.5 <= got[2002].score
    assert toxicity.toxicity(df.limit(0), labels).count() == 0
    assert toxicity.toxicity(df, labels.limit(0)).count() == len(got)


def test_without_training_rows_all_texts_are_clean(spark):
    df = spark.createDataFrame([(i, t, None, "x") for i, t in documents(40)] + [(50, None, None, "x")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    elsewhere = labels.selectExpr("doc_id + 1000 AS doc_id", "toxic")
    for rows, longest in ((labels.limit(0), 10_000), (elsewhere, 10_000), (labels, 10)):
        got = toxicity.toxicity(df, rows, longest=longest).collect()
        assert len(got) == 41 and all(r.score < 0.5 and r.predicted == 0 for r in got)


def test_length_of_training_texts_is_a_parameter(spark):
    df = spark.createDataFrame([(1, "a" * 50_000), (2, "b"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    sample = lambda longest: toxicity.labelled_texts(df, labels, "toxic", "doc_id", "text", longest)
    assert sorted(r.label for r in sample(50_000).collect()) == [0, 0, 1]
    assert [r.label for r in sample(49_999).collect()] == [0, 0]


def test_whole_texts_are_not_shuffled(spark):
    df = spark.createDataFrame(documents(40), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")   # as with many labels
    try:
        texts = toxicity.labelled_texts(df, labels, "toxic", "doc_id", "text")
        plan = texts._jdf.queryExecution().executedPlan().toString().splitlines()
        assert texts.count() == 30
    finally:
        spark.conf.set(key, old)
    at = {name: [i for i, line in enumerate(plan) if name in line] for name in ("Join", "Exchange", "ArrowEvalPython")}
    assert len(at["ArrowEvalPython"]) == 1
    # the texts are described below the join and below their only exchange
    assert at["Join"][0] < at["Exchange"][0] < at["ArrowEvalPython"][0]
    assert sum(i < at["ArrowEvalPython"][0] for i in at["Exchange"]) == 1


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # many tasks share the training, and one word marks the toxic texts among the 30 longest only
    monkeypatch.setattr(toxicity, "TEXTS_PER_TASK", 200)
    rows = [*documents(900), *((1000 + i, "calm " * 20_000 + ("zworp" if i % 2 else "calm")) for i in range(30))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0 if i < 1000 else i % 2)) for i, _ in rows], "doc_id long, toxic int")
    known = toxicity.fitted(toxicity.labelled_texts(df, labels, "toxic", "doc_id", "text")).lookup.known
    assert crc32(b"zworp") in known
    got = toxicity.toxicity(df, labels).where("held_out AND doc_id < 1000").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in got) >= 0.97 * len(got)


def test_language_is_read_from_the_text():
    texts = {"en": "The house of the king", "de": "Das Haus und die Katze", "fr": "Les maisons et le chat", "es": "Los gatos que el rey"}
    names = [*toxicity.FUNCTION_WORDS, None]
    assert {k: names[toxicity.language(toxicity.word_hashes(t.encode()))] for k, t in texts.items()} == {k: k for k in texts}
    assert names[toxicity.language(toxicity.word_hashes(b""))] is None
