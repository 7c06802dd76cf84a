"""Shared pieces of the corpus operators: table access and lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from apptally.session import checkpoint_root


BATCH_ROWS = 1_000
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def in_small_batches(df: DataFrame) -> DataFrame:
    """Send texts to Python in batches of ``BATCH_ROWS`` rows and ``BATCH_BYTES`` bytes from now on in this session.

    Texts are large rows: Spark's default batch of 10,000 takes hundreds of MB
    in the JVM and in Python for each running task. A row above the limit is a
    batch of its own. A smaller setting of the rows stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it a new column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_hash(first: str, second: str) -> Column:
    """128 bits that tell rows with other values in the two columns apart, in tables of any size."""
    return F.struct(F.xxhash64(first, second).alias("a"), F.xxhash64(second, first).alias("b"))


def each(column: pa.Array) -> Iterator:
    """Values of an Arrow column, turned into Python objects a few at a time."""
    for k in range(0, len(column), 256):
        yield from column.slice(k, 256).to_pylist()


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    What follows reads the stored rows, so it neither repeats the work nor
    depends on an executor staying alive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
