"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
it kept; ``run`` writes every result as Parquet and rereads it for the next one.
Null and empty texts go through all stages as texts without words, repeated rows
count as copies, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apptally.llm import packing, quality, repeats, simhash, toxicity
from apptally.llm.queries import tokenizer_file
from apptally.llm.tables import read
from apptally.session import scratch_path

PASSAGE_BYTES = 250   # nearly every passage of over 50 words has as many


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their text and site make more likely good than bad."""
    scored = quality.with_quality(docs, read(spark, sf_dir, "labels"), into="_quality")
    return scored.where(F.col("_quality") >= quality.LIKELY_GOOD).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the border of toxicity."""
    score = toxicity.scorer(docs, read(spark, sf_dir, "labels"))
    return docs.where(score("text") < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; those without an id come last."""
    return simhash.one_of_each(docs, width=3, bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without its passages that occur again; ``n_chars`` follows the text."""
    kept = repeats.without_repeats(docs, length=PASSAGE_BYTES, into="_kept")
    return kept.withColumn("text", repeats.whole_characters("_kept.text")) \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near duplicates", keep_one_copy),
          ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what they write lies in the shared folder of the session."""
    docs, root = read(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
