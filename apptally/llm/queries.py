"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from apptally.llm import bpe, extraction, negatives, neighbors, packing, quality, rank_queue, repeats, rules, simhash, spelling, toxicity
from apptally.llm.tables import read

REPEATED_BYTES = 400


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group within 2 differing bits."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"), width=3, bits=2)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's article text."""
    return extraction.main_text(read(spark, sf_dir, "pages"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without its passages of 400 bytes or more that occur again."""
    kept = repeats.without_repeats(read(spark, sf_dir, "documents"), length=REPEATED_BYTES)
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "kept.n_removed", "kept.n_spans", F.sha2("kept.text", 256).alias("kept_sha256"),
                       repeats.whole_characters("kept.text").alias("kept_text"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return rules.judge(read(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of the text they decode to."""
    return bpe.round_trip(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score."""
    return toxicity.toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return neighbors.nearest(read(spark, sf_dir, "embeddings"), every=100, k=10)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality from its text and its site, and whether it is good enough to keep."""
    scored = quality.with_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return scored.select("doc_id", "source", "lang", "quality", (F.col("quality") >= quality.LIKELY_GOOD).alias("kept"))


def ranked_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's tokens in a multilingual byte-level vocabulary and of the bytes they decode to."""
    coded = rank_queue.round_trip(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("octets", 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of seven letters or more that occur twice, each with the common word that it is probably a variant of."""
    return spelling.common_forms(spelling.frequent(spelling.words(read(spark, sf_dir, "documents"))))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, the rows of other labels that come closest to its best five of the same label."""
    return negatives.hard_negatives(read(spark, sf_dir, "embeddings"))
