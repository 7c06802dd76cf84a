"""A job that starts over on a new checkpoint adds to its sinks and removes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from apptally.plans import stores as store_plans
from apptally.sources.tables import SCHEMAS
from tests.helpers import at

DOCS = "appId string, stats map<string,bigint>, window_end timestamp"


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_nothing_routable_gives_no_rows(spark, tmp):
    spark.createDataFrame([(1, at(0), "/ws", "{}")], SCHEMAS["stats_envelopes"]).write.parquet(f"{tmp}/stats_envelopes.parquet")
    assert store_plans.feed_route(spark, tmp).count() == 0


def test_only_whole_json_counts(spark):
    from apptally.functions.payload import is_json_non_object, whole_json

    texts = ['{"a": 1}', ' [1] ', '12', '{"a": 1} junk', '{"a": 1}{"b": 2}', '12 apples', '{"a": 1}} x', '{"a": 1}] x', '1, 2', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", whole_json("t").isNotNull().alias("whole"), F.coalesce(is_json_non_object("t"), F.lit(False)).alias("other"))
    assert {r.t for r in df.collect() if r.whole} == set(texts[:3])
    assert {r.t for r in df.collect() if r.other} == {" [1] ", "12"}
