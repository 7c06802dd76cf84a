"""Payload parsing: every kind of unusual broker record."""

import datetime as dt

from apptally.operators import messages
from apptally.sources.tables import SCHEMAS

OK = '{"appId":"a","ip":"i","deviceType":"d","country":"US","city":"c"}'
# Made-up payloads covering malformed and unusual input.
CASES = [
    (OK, True, "a", None),
    ("not json", False, None, "invalid_json"),
    ('{"appId":"a","ip":', False, None, "invalid_json"),
    (OK.replace('"', "'"), False, None, "invalid_json"),
    (OK + " junk", True, "a", None),
    (OK[:-1] + ',"extra":1}', True, "a", None),
    ('{"appId":"a"}', True, "a", None),
    (OK.replace('"US"', "null"), True, "a", None),
    ('{"appId":7}', True, "7", None),
    ('{"appId":"a","city":{"n":1}}', True, "a", None),
    ('{"APPID":"a"}', True, None, "no_app"),
    ("{}", True, None, "no_app"),
    ("[" + OK + "]", False, None, "not_object"),
    ("42", False, None, "not_object"),
    ("null", False, None, "not_object"),
    ("", False, None, "empty"),
    ("  \n ", False, None, "empty"),
    (None, False, None, "null_value"),
    (' \n{"appId": " A "}\n', True, " A ", None),
]


def _records(spark, payloads):
    ts = dt.datetime(2024, 1, 1)
    rows = [(None, None if p is None else p.encode(), "installs", 0, i, ts, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["install_messages"])


def test_parse_cases(spark):
    df = _records(spark, [c[0] for c in CASES])
    got = {r.offset: r for r in messages.classify(df).collect()}
    for i, (payload, ok, app, reason) in enumerate(CASES):
        r = got[i]
        assert (r.ok, r.appId, r.reason) == (ok, app, reason), payload


def test_city_object_keeps_json_text(spark):
    r = messages.parse_events(_records(spark, ['{"appId":"a","city":{"n":1}}'])).first()
    assert r.city == '{"n":1}'


def test_values_keep_the_text_they_were_written_in(spark):
    """Numbers, objects and arrays exactly as sent; strings decoded; only the top level counts."""
    cases = {'{"appId": 1.50, "ip": 1e3, "city": {"n": 1}}': ("1.50", "1e3", '{"n": 1}'),
             '{"city":{"appId": 9, "x": ["}", {"ip": 2.0}]} , "appId" :\n-0.10 ,"ip":[1, 2.0 ]} {"appId": 5.0}': ("-0.10", "[1, 2.0 ]", '{"appId": 9, "x": ["}", {"ip": 2.0}]}'),
             '{"appId": "say \\"hi\\": 1.0", "ip": true, "city": 12345678901234567890.0}': ('say "hi": 1.0', "true", "12345678901234567890.0"),
             '{"x": {"appId": 1.0}, "appId": "a", "ip": null}': ("a", None, None),
             '{"appId": 1.0, "city": "' + "x" * 20_000 + '"}': ("1.0", None, "x" * 20_000)}
    got = messages.parse_events(_records(spark, list(cases))).orderBy("offset").collect()
    assert [(r.appId, r.ip, r.city) for r in got] == list(cases.values())


def test_strict_schema_rejects_unknown_and_missing(spark):
    df = _records(spark, [OK, OK[:-1] + ',"extra":1}', '{"appId":"a"}',
                          OK.replace('"US"', "null")])
    got = {r.offset: r.ok for r in messages.parse_events(df, strict=True).collect()}
    assert got == {0: True, 1: False, 2: False, 3: True}


def test_replays_once_retries_kept(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(None, OK.encode(), "installs", 0, 1, ts, 0), (None, OK.encode(), "installs", 0, 1, ts, 0),
            (None, OK.encode(), "installs", 0, 2, ts, 0)]
    df = spark.createDataFrame(rows, SCHEMAS["install_messages"])
    assert messages.drop_malformed(df).count() == 2
    r = messages.partition_offset_ranges(df).first()
    assert (r.records, r.rows, r.replays, r.gaps) == (2, 3, 1, 0)


def test_late_messages_across_offset_ranges(spark):
    base = dt.datetime(2024, 1, 1)
    secs = [0, 5, 30, 8, 31, 2, 40, 29]
    rows = [(None, b"x", "installs", 0, i, base + dt.timedelta(seconds=s), 0) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, SCHEMAS["install_messages"])
    want = sorted((r.offset, r.lag_ms) for r in messages.late_messages(df, 10.0, 1_000_000).collect())
    small = sorted((r.offset, r.lag_ms) for r in messages.late_messages(df, 10.0, 3).collect())
    assert want == small == [(3, 22000), (5, 29000), (7, 11000)]
