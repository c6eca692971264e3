"""Redaction value rules."""

from __future__ import annotations

import hashlib
import json

from entitylog.operators.privacy import redact_columns, redact_payloads
from tests.helpers import envelopes


def test_redaction_rules(spark):
    # Made-up personal data for the test.
    payload = '{"s": "abc", "e": "", "i": 0, "b": false, "o": {"x": 1}, "l": [1], "n": null, "keep": {"s": "abc"}}'
    rows = [("person", "p/1", "1", payload, "2024-01-01", None),
            ("person", "p/2", "2", "{bad", "2024-01-01", None),
            ("other", "x/1", "1", '{"s": "abc"}', "2024-01-01", None)]
    rules = spark.createDataFrame(
        [("person", f) for f in ["s", "e", "i", "b", "o", "l", "n", "absent", "s"]], "entity_type string, field_name string"
    )
    got = {r.entity_href: r for r in redact_payloads(envelopes(spark, rows), rules).collect()}
    p1 = json.loads(got["p/1"].entity_data)
    assert p1 == {
        "s": "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
        "e": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
        "i": "", "b": "", "o": "", "l": "", "n": None, "keep": {"s": "abc"},
    }
    assert got["p/1"].redaction == "redacted"
    assert got["p/2"].redaction == "rejected" and got["p/2"].entity_data is None
    assert got["x/1"].redaction == "unlisted" and got["x/1"].entity_data == '{"s": "abc"}'


def test_typed_column_redaction(spark):
    # Made-up customer rows for the test.
    df = spark.createDataFrame([(1, "Ann", 10.5), (2, None, None)], "k bigint, name string, bal double")
    got = redact_columns(df, ["name", "bal", "name"]).orderBy("k").collect()
    assert got[0].name == hashlib.sha256(b"Ann").hexdigest() and got[0].bal == ""
    assert got[1].name is None and got[1].bal is None
