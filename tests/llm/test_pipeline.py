import random

import corpus_pipeline


def test_stages_pass_documents_on(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: ". ".join(" ".join(rng.choices(vocabulary, k=9)) for _ in range(n))
    passage = prose(12)
    good = {i: prose(20) for i in range(300)}
    good[300], good[301] = f"{good[0]} {passage}", f"{prose(15)} {passage}"
    bad = {i: " ".join(w + "$$$" for w in prose(15).split()) for i in range(400, 480)}
    toxic = {i: prose(8) + " snorf blargh snorf " + prose(8) for i in range(500, 580)}  # made-up insults
    copies = {600 + i: good[5] for i in range(20)}
    rows = [(i, t, "en", "s", len(t)) for i, t in (good | bad | toxic | copies).items()] + [(700, None, None, None, None), (701, "", "en", "s", 0)]
    rows += rows[:1]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i not in bad), int(i in toxic)) for i in good | bad | toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"out{k}"))
        docs = spark.read.parquet(str(tmp_path / f"out{k}"))
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert k == 4 or docs.columns == columns
        if k == 3:
            texts = {r.doc_id: r for r in docs.collect()}
    assert set(good) <= set(left[0]) and not set(bad) & set(left[0])
    assert set(good) <= set(left[1]) and not set(toxic) & set(left[1])
    assert len(left[2]) == len(set(left[2])) and not set(copies) & set(left[2]) and set(good) <= set(left[2])
    assert set(left[3]) == set(left[2]) == set(left[4])
    assert passage not in texts[301].text and texts[301].n_chars == len(texts[301].text)
    assert texts[7].text == good[7]


def test_short_passages_are_cut(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(4, 6))) for _ in range(n))
    passage, texts = prose(54), [prose(200), prose(200)]
    assert 250 < len(passage) < 400
    docs = spark.createDataFrame([(i, f"{t} {passage}", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, str(tmp_path)).collect()}
    assert {i: r.text.strip() for i, r in left.items()} == dict(enumerate(texts))
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_one_copy_stays_whatever_the_ids(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(80)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (None, c), (4, c),   # null ids: alone, repeated, copy of a named one
            (7, d), (7, e),                                       # one id, two texts that both lead
            (8, f), (9, f), (9, a)]                               # one id, two texts that are copies
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(9, a), (None, b), (4, c), (7, d), (7, e), (8, f)], key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
