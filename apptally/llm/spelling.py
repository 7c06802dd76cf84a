"""Spelling variants: words one edit apart, found through PartEnum signatures, and the common form of each.

An edit that replaces a letter changes a word's multiset of letters, seen as a
binary vector, in two places, one that inserts a letter in one. Deal the letters
into three parts: two changes leave one part as it was. The letters of that part
are a signature, and two words can only be near if they share one of them.

Most letters stand on one side of the edit, which settles more: cut the word in
the middle, and one half stays the same text. So a signature holds one whole half
and one part of the letters of the other half. Words that share a signature are
joined on it and verified by their edit distance.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame, functions as F

from apptally.llm.tables import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-z\u00C0-\u00FF"
SHORTEST = 7        # letters; shorter words have too many neighbours that are no variants
PARTS = 3           # two changed places leave at least one part unchanged
COMMON = 10         # how many times as frequent a word's form is


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case; other letters stay."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def signatures(words: DataFrame) -> DataFrame:
    """``(key, word, longer)`` for every signature of each ``word``.

    Words of length n meet words of length n and n + 1 in class n, so each word
    goes to the class of its own length and, as the longer one, to the class
    below.
    """
    w = F.col("word")
    classes = F.explode(F.array(F.struct(F.char_length(w).alias("n"), F.lit(False).alias("longer")),
                                F.struct((F.char_length(w) - 1).alias("n"), F.lit(True).alias("longer"))))
    d = words.select("word", classes.alias("c")).select("word", "c.*")
    head = F.floor(F.col("n") / 2).cast("int")
    tail = F.col("n") - head
    size = F.char_length(w)
    halves = F.array(F.struct(F.lit(0).alias("side"), F.substring(w, F.lit(1), head).alias("same"), F.substring(w, head + 1, size).alias("rest")),
                     F.struct(F.lit(1).alias("side"), F.substring(w, size - tail + 1, tail).alias("same"), F.substring(w, F.lit(1), size - tail).alias("rest")))
    d = d.select("word", "n", "longer", F.explode(halves).alias("h")).select("word", "n", "longer", "h.side", "h.same",
                                                                             F.array_sort(F.split("h.rest", "")).alias("letters"))
    part = lambda k: F.xxhash64("n", "side", "same", F.lit(k), F.concat_ws("", F.filter("letters", lambda c: F.ascii(c) % PARTS == k)))
    return d.select(F.explode(F.array(*map(part, range(PARTS)))).alias("key"), "word", "longer")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: every pair of distinct words exactly one inserted, deleted or replaced code point apart, both ways round."""
    keys = cut(signatures(words))
    a = keys.where(~F.col("longer")).select("key", F.col("word").alias("a"))
    b = keys.select("key", F.col("word").alias("b"), "longer")
    pairs = a.join(b, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))


def common_forms(counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct words and their counts ``(word, n)``.

    A word's form is its most frequent near word, if that is at least ``COMMON``
    times as frequent (of equals the first by code point). ``root`` is where
    following the forms ends: the word itself if it has none.
    """
    counts = cut(counts)
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("m")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "near")).alias("top"))
    form = (-F.col("top.less") >= COMMON * F.col("n"))
    found = cut(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("top.near")).alias("form"), F.when(form, -F.col("top.less")).alias("form_n")))
    # a form is COMMON times as frequent as its word, which bounds the steps to a root; each turn doubles those taken
    most = found.agg(F.max("form_n")).first()[0]
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(1 + log(most, COMMON))) if most else 0):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)``: every longest run of ``LETTERS`` in a text that has at least ``shortest``, with A to Z in lower case.

    Null texts have no words; repeated rows count again; other columns are ignored.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("word")).select("id", lower_ascii(F.col("word")).alias("word"))


def frequent(found: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """``(word, n)`` for words of at least ``shortest`` letters that occur ``least`` times or more."""
    return found.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
