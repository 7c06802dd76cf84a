"""Install payloads: UTF-8 JSON objects {appId, ip, deviceType, country, city}.

The schema is fixed and never inferred. Parsing never fails a job: a bad
payload yields ``ok = false`` and null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = ("appId", "ip", "deviceType", "country", "city")
_CORRUPT = "_corrupt"

# Each field is read as text; a missing field or JSON null gives null.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())])

# Strict JSON: single-quoted text is not JSON; the parse keeps the bad text
# in a corrupt-record field instead of failing.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
}


def payload_text(value: str | Column = "value") -> Column:
    """Broker value bytes as UTF-8 text, unchanged; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_payload(text: str | Column) -> Column:
    """Struct of the five fields plus the corrupt-record text, or null for empty input.

    A payload parses when it starts with one complete JSON object; white
    space around it and text after it are ignored.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, PAYLOAD_SCHEMA, PARSE_OPTIONS)


# JSON tokens: strings, brackets and separators, white space, numbers and literals.
_TOKENS = r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:,]|\s+|[^\s{}\[\]:,"]+'''
_MAY_CHANGE = '"(?:' + "|".join(EVENT_FIELDS) + r')"\s*:\s*[-0-9{\[]'
_CLOSED = -1 << 30


def written_values(text: str | Column) -> Column:
    """The object's values exactly as the text has them, as an array of ``(name, text)``.

    The parser gives a number, object or array in a form of its own (1.50 as 1.5).
    Null unless an event field may hold such a value, which few payloads do.
    """
    t = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("text"),
                     F.array().cast("array<struct<name:string,text:string>>").alias("found"))

    def step(s: Column, token: Column) -> Column:
        top, inside = s["depth"] == 1, s["text"].isNotNull()
        ends = top & inside & token.isin(",", "}")
        depth = (F.when(top & (token == "}"), F.lit(_CLOSED)).when(token.isin("{", "["), s["depth"] + 1)
                 .when(token.isin("}", "]"), s["depth"] - 1).otherwise(s["depth"]))
        name = F.when(top & ~inside & token.startswith('"'), token).otherwise(s["name"])
        value = F.when(top & ~inside & (token == ":"), F.lit("")).when(inside & ~ends, F.concat(s["text"], token))
        found = F.when(ends, F.concat(s["found"], F.array(F.struct(s["name"].alias("name"), F.btrim(s["text"], F.lit(" \t\r\n")).alias("text")))))
        return F.struct(depth.alias("depth"), name.alias("name"), value.alias("text"), found.otherwise(s["found"]).alias("found"))

    tokens = F.regexp_extract_all(t, F.lit(_TOKENS), F.lit(0))
    return F.when(t.rlike(_MAY_CHANGE), F.aggregate(tokens, start, step, lambda s: s["found"]))


def field_text(parsed: Column, written: Column, field: str) -> Column:
    """A field's text: a string's decoded value, a number, object or array as written."""
    last = F.try_element_at(F.filter(written, lambda v: v["name"] == f'"{field}"'), F.lit(-1))["text"]
    return F.when(last.rlike(r"^[-0-9{\[]"), last).otherwise(parsed[field])


def parsed_ok(text: str | Column, parsed: str | Column) -> Column:
    """True when the text is present and parsed into an object without corruption."""
    t = F.col(text) if isinstance(text, str) else text
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return t.isNotNull() & p.isNotNull() & p[_CORRUPT].isNull()


def exact_field_set(text: str | Column) -> Column:
    """True when the object's top-level names are exactly the five event fields."""
    t = F.col(text) if isinstance(text, str) else text
    keys = F.json_object_keys(t)
    five = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    return (F.size(F.array_except(keys, five)) == 0) & (F.size(F.array_except(five, keys)) == 0)


def whole_json(text: str | Column) -> Column:
    """The JSON value that the whole text is, or null.

    The parser stops after the first value, so text that follows it is found by
    parsing the text as an object's only field and as an array's only element:
    no rest fits into both.
    """
    t = F.col(text) if isinstance(text, str) else text
    field = F.try_parse_json(F.concat(F.lit('{"v": '), t, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(element.isNotNull(), F.variant_get(field, "$.v", "variant"))


def is_json_non_object(text: str | Column) -> Column:
    """True when the text is a valid JSON value that is not an object."""
    v = whole_json(text)
    return v.isNotNull() & ~F.schema_of_variant(v).startswith("OBJECT")


def is_blank(text: str | Column) -> Column:
    """True for empty or white-space-only text."""
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(r"^\s*$")
