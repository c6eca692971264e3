"""Column functions on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

from entitylog.functions.farmhash import fingerprint64
from entitylog.functions.hashing import bucket_of
from entitylog.functions.json import field_text, is_strict_json, key_count, lenient_keys, strict_object
from entitylog.functions.moments import parse_moment
from entitylog.functions.naming import column_names, view_name, view_name_of


def test_fingerprint_matches_published_vectors():
    # Published FARM_FINGERPRINT examples.
    assert fingerprint64("") == -7286425919675154353
    assert fingerprint64("1footrue") == -1541654101129638711
    assert fingerprint64("2applefalse") == 2794438866806483259
    assert fingerprint64("3true") == -4880158226897771312


def test_bucket_range_and_udf_agrees(spark):
    types = ["ad-stat", "ad_stat", "Ad_stat", "заказ", "odd type", "x" * 40, "y" * 300, ""]
    df = spark.createDataFrame([(t,) for t in types] + [(None,)], "t string")
    from entitylog.functions.hashing import type_bucket

    got = dict(df.select("t", type_bucket("t").alias("b")).collect())
    for t in types:
        assert 0 <= bucket_of(t) < 4000
        assert got[t] == bucket_of(t)
    assert got[None] is None


def test_strict_json_validity(spark):
    cases = {
        '{"a":1}': True, ' {"a": 1} ': True, "[1]": True, "null": True, '"s"': True, "{}": True,
        '{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":NaN}': False, '{"a":Infinity}': False,
        '{"a":1,"a":2}': False, '{"a":{"b":1,"b":2}}': False, "{bad": False, "": False, '{"a":1,}': False,
        '{"a":"x\ty"}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", is_strict_json("t").alias("ok")).collect())
    assert got == cases


def test_scalar_extraction(spark):
    payload = ('{"s": "x", "n": "null", "u": "\\u041f", "str_obj": "{\\"z\\":1}", "t": true, "f1": 1.50, '
               '"big": 12345678.9, "h": 100.0, "e": 1e-07, "nul": null, "o": {"y": 1}, "a": [1, 2], '
               '"sla.hours": 5, "q\'k": 7}')
    df = spark.createDataFrame([(payload,), ("[1]",), ("{bad",), ("null",)], "d string")
    keys = ["s", "n", "u", "str_obj", "t", "f1", "big", "h", "e", "nul", "o", "a", "missing", "sla.hours", "q'k"]
    rows = df.select(strict_object("d").alias("p")).select(*[field_text("p", k).alias(k) for k in keys]).collect()
    first = rows[0].asDict()
    assert first["s"] == "x" and first["n"] == "null" and first["u"] == "П" and first["str_obj"] == '{"z":1}'
    assert first["t"] == "true"
    assert float(first["f1"]) == 1.5 and float(first["big"]) == 12345678.9
    assert float(first["h"]) == 100 and float(first["e"]) == 1e-07
    assert first["nul"] is None and first["o"] is None and first["a"] is None and first["missing"] is None
    assert first["sla.hours"] == "5" and first["q'k"] == "7"
    for r in rows[1:]:
        assert all(v is None for v in r)


def test_key_count_and_lenient_keys(spark):
    df = spark.createDataFrame(
        [('{"a": 1, "b": {"c": [{"d": 2}]}}',), ('{"b":1,"a":NaN,"b":3}',), ("[1]",), ("",), (None,), ('"k": v',)],
        "d string",
    )
    rows = df.select(key_count("d").alias("n"), lenient_keys("d").alias("k")).collect()
    assert [r.n for r in rows] == [4, 3, 0, 0, 0, 1]
    assert rows[0].k == ["a", "b"] and rows[1].k == ["b", "a"] and rows[2].k is None


def test_parse_moment(spark):
    utc = lambda *a: dt.datetime(*a)
    cases = {
        "2024-03-05 10:12:33.123456": utc(2024, 3, 5, 10, 12, 33, 123456),
        "2024-03-05 10:12:33": utc(2024, 3, 5, 10, 12, 33),
        "2024-03-05 10:12:33+00:00": utc(2024, 3, 5, 10, 12, 33),
        "2024-03-05 10:12:33.5+00:00": utc(2024, 3, 5, 10, 12, 33, 500000),
        "2024-03-05T10:12Z": utc(2024, 3, 5, 10, 12),
        "2024-03-05": utc(2024, 3, 5),
        "None": None, "": None, "31/12/2024": None, "2024-13-01": None, " 2024-03-05": None,
        "2024-03-05 ": None, "2024-02-30": None, "2024-03-05 10:12:33+01:00": None, "2024-03-05\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = dict(df.select("t", parse_moment("t").alias("m")).collect())
    assert got.pop(None) is None
    assert got == cases


def test_view_names_and_column_names(spark):
    types = ["ticket", "ad-stat", "ad_stat", "Ad_stat", "заказ", "odd type", "a-b", "a_b", "A_b"]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    got = dict(df.select("t", view_name("t").alias("v")).collect())
    assert got["ticket"] == "brv_ticket" and got["ad_stat"] == "brv_ad_stat" and got["a_b"] == "brv_a_b"
    assert len(set(got.values())) == len(types)
    assert all(got[t] == view_name_of(t) for t in types)
    keys = spark.createDataFrame([(["entity_id", "event_moment", "a", "A", "a_2", "Entity_Href"],)], "k array<string>")
    cols = keys.select(column_names("k").alias("c")).first().c
    assert cols == ["entity_entity_id", "entity_event_moment", "a", "A_2", "a_2_2", "entity_Entity_Href"]
