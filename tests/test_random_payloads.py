"""Randomly generated payloads and envelopes against a plain-Python reading of the rules."""

import datetime as dt
import json
import random

from apptally.functions.payload import EVENT_FIELDS
from apptally.operators import messages
from apptally.sources.tables import SCHEMAS

# All payloads here are generated for the test.
ALPHABET = ["a", "Z", " ", "é", "南", "\\", '"', "/", "\n", "\t", "0", "-", ",", ":", "{", "}"]


def _text(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def _value(rng):
    kind = rng.random()
    if kind < 0.55:
        return _text(rng)
    if kind < 0.7:
        return rng.randint(-10**6, 10**6)
    if kind < 0.8:
        return None
    if kind < 0.9:
        return {"n": rng.randint(0, 9)}
    return [rng.randint(0, 9), "x"]


def _payload(rng):
    obj = {}
    for f in EVENT_FIELDS:
        if rng.random() < 0.85:
            obj[f] = _value(rng)
    if rng.random() < 0.2:
        obj["extra"] = _value(rng)
    items = list(obj.items())
    rng.shuffle(items)
    body = json.dumps(dict(items), ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
    if rng.random() < 0.2:
        body = " \n" + body + "\n "
    r = rng.random()
    if r < 0.1:
        body = body + " junk"
    elif r < 0.2:
        body = body[: rng.randint(0, max(0, len(body) - 1))]
    elif r < 0.25:
        body = body.replace('"', "'")
    return body


def _expected(text):
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for f in EVENT_FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return True, out


def test_random_payloads_parse_as_specified(spark):
    rng = random.Random(11)
    bodies = [_payload(rng) for _ in range(600)]
    ts = dt.datetime(2024, 1, 1)
    rows = [(None, b.encode(), "installs", 0, i, ts, 0) for i, b in enumerate(bodies)]
    got = {r.offset: r for r in messages.parse_events(
        spark.createDataFrame(rows, SCHEMAS["install_messages"])).collect()}
    mismatches = []
    for i, b in enumerate(bodies):
        ok, fields = _expected(b)
        r = got[i]
        if r.ok != ok or (ok and any(r[f] != fields[f] for f in EVENT_FIELDS)):
            mismatches.append((b, r))
    assert not mismatches, mismatches[:3]


def _envelope(rng):
    r = rng.random()
    stats = {_text(rng) or "k": rng.choice([1, 7, -2, "3", 1.5, None]) if rng.random() < 0.2
             else rng.randint(0, 99) for _ in range(rng.randint(0, 3))}
    data = {"appId": rng.choice(["a", "b", 5, None])}
    if rng.random() < 0.85:
        data["stats"] = stats if rng.random() < 0.9 else [1]
    msg = {"type": rng.choice(["geo", "total", "devices", "Geo", "clicks", 3]), "data": data}
    if r < 0.1:
        del msg["data"]
    body = json.dumps(msg)
    if rng.random() < 0.1:
        body = body[: rng.randint(0, len(body) - 1)]
    return body


def _reason(body):
    if body.strip() == "":
        return "empty"
    try:
        obj = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "invalid_json"
    data = obj.get("data")
    if not isinstance(obj.get("type"), str) or not isinstance(data, dict) \
            or not isinstance(data.get("appId"), str):
        return "no_data"
    if obj["type"] not in ("geo", "total", "devices"):
        return "unknown_type"
    st = data.get("stats")
    if not isinstance(st, dict) or not all(type(v) is int for v in st.values()):
        return "bad_stats"
    return None
