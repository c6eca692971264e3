"""Key discovery from the newest sampled payloads."""

from __future__ import annotations

import datetime as dt

from entitylog.operators.schema import discover_keys, flatten, view_column_names
from tests.helpers import envelopes


def _keys(spark, rows):
    return [r.key_name for r in discover_keys(envelopes(spark, rows)).orderBy("position").collect()]


def test_nested_keys_raise_the_score(spark):
    rows = [("t", "a/1", "1", '{"a": 1, "b": 2, "c": 3}', "2024-01-01", None),
            ("t", "a/2", "2", '{"a": {"x": 1, "y": 2, "z": 3}}', "2024-01-02", None)]
    assert _keys(spark, rows) == ["a"]


def test_no_union_of_keys(spark):
    rows = [("t", "a/1", "1", '{"a": 1, "b": 2}', "2024-01-01", None),
            ("t", "a/2", "2", '{"c": 3}', "2024-01-02", None)]
    assert _keys(spark, rows) == ["a", "b"]


def _sample_edge(spark, newer: int):
    base = dt.datetime(2024, 1, 1)
    rows = [("t", "a/0", "0", '{"a": 1, "old": 2}', base, None)]
    rows += [("t", f"a/{i}", str(i), '{"a": 1}', base + dt.timedelta(minutes=i), None) for i in range(1, newer + 1)]
    return _keys(spark, rows)


def test_sample_cut_at_999_rows(spark):
    assert _sample_edge(spark, 998) == ["a", "old"]
    assert _sample_edge(spark, 999) == ["a"]


def test_column_names_and_flatten(spark):
    rows = [("t", "a/1", "1", '{"entity_id": "x", "event_moment": 1, "a": true, "A": null}', "2024-01-01", None)]
    df = envelopes(spark, rows)
    cols = [r.column_name for r in view_column_names(df).orderBy("position").collect()]
    assert cols == ["entity_entity_id", "entity_event_moment", "a", "A_2"]
    flat = flatten(df, ["entity_id", "a", "A"], ["entity_entity_id", "a", "A_2"]).first()
    assert flat.entity_entity_id == "x" and flat.a == "true" and flat.A_2 is None
