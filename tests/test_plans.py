"""Physical plans: group limits before shuffles, pruned reads, no Python on event rows."""


import pytest

from apptally.operators import messages
from apptally.plans import catalog
from apptally.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


@pytest.fixture(scope="module", autouse=True)
def no_aqe(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize("name", ["top_countries", "top_devices", "top_countries_per_app",
                                  "stats_documents"])
def test_ranking_limits_before_shuffle(spark, base, name):
    plan = _plan(catalog.run(spark, name, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", [n for n in catalog.names()
                                  if n not in ("approx_top_countries", "approx_top_devices")])
def test_no_python_in_plan(spark, base, name):
    plan = _plan(catalog.run(spark, name, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_counts_read_only_needed_columns(spark, base):
    plan = _plan(catalog.run(spark, "installs_by_country", base))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp,appId:string,country:string>" in scan
    assert "isnotnull(appId" in scan


def test_events_aggregate_before_shuffle(spark, base):
    plan = _plan(catalog.run(spark, "stacked_window_counts", base))
    assert "partial_count" in plan


def test_country_lookup_is_broadcast(spark, base):
    assert "BroadcastHashJoin" in _plan(catalog.run(spark, "installs_by_continent", base))


@pytest.mark.parametrize("name", ["drop_malformed", "message_quarantine", "parse_outcome_report",
                                  "ingestion_time", "strict_event_schema", "parse_events"])
def test_payload_parsed_once(spark, base, name):
    """A quality filter stays above the parse instead of re-parsing in each of its branches."""
    records = read_table(spark, base, "install_messages")
    if name == "message_quarantine":
        df = messages.message_quarantine(records)
    else:
        df = catalog.run(spark, name, base)
    plan = _plan(df)
    assert plan.count("from_json(") == 1, plan
    for line in plan.splitlines():
        if "Filter" in line:
            assert "from_json(" not in line, line


@pytest.mark.parametrize("name", ["feed_import", "envelope_validation"])
def test_envelope_body_parsed_before_its_checks(spark, base, name):
    """Once as a field and once as an element, which together reject text after the object."""
    plan = _plan(catalog.run(spark, name, base))
    assert plan.count("parseJson(") == 2, plan


@pytest.mark.parametrize("name", ["installs_by_country", "total_installs", "stacked_window_counts", "count_reconciliation"])
def test_events_are_deduplicated_by_hashing(spark, base, name):
    assert "SortAggregate" not in _plan(catalog.run(spark, name, base))
