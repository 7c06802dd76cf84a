"""Lookups against the country dimension."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def country_lookup(countries: DataFrame) -> DataFrame:
    """code -> (name, continent), codes exact, null codes removed, one row per code."""
    return (countries.where(F.col("code").isNotNull())
            .dropDuplicates(["code"])
            .select("code", "name", "continent"))


def _loose(text: Column) -> Column:
    """``text`` without white space at its ends and with A to Z in lower case."""
    return F.translate(F.btrim(text, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def country_repair(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Each event with the country ``code`` that its country stands for, and the rule that found it.

    ``matched_by`` is 'exact' when the country is a code, 'code' or 'name' when it
    is one apart from case and white space at its ends, and null when nothing
    matches. The rules share one lookup by the loose text, so events are joined once.
    """
    known = countries.where(F.col("code").isNotNull())
    texts = known.select(_loose(F.col("code")).alias("loose"), "code", F.lit(None).cast("string").alias("named")).unionByName(
        known.select(_loose(F.col("name")).alias("loose"), F.lit(None).cast("string").alias("code"), F.col("code").alias("named")))
    lookup = texts.groupBy("loose").agg(F.collect_set("code").alias("codes"), F.min("code").alias("by_code"),
                                        F.min("named").alias("by_name"))
    e = events.select("event_id", "ts", "appId", "country").distinct().withColumn("loose", _loose(F.col("country")))
    exact = F.array_contains("codes", F.col("country"))
    return e.join(lookup, "loose", "left").select(
        "event_id", "ts", "appId", "country",
        F.when(exact, F.col("country")).otherwise(F.coalesce("by_code", "by_name")).alias("code"),
        F.when(exact, "exact").when(F.col("by_code").isNotNull(), "code").when(F.col("by_name").isNotNull(), "name").alias("matched_by"))
