"""Wrapping frames as envelopes, and reading landed response files."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from entitylog.sources.envelope import to_envelope
from entitylog.sources.feeds import read_response_files, split_responses


def test_to_envelope_serializes_structs_and_keeps_text(spark):
    df = spark.createDataFrame(
        [(1, "a", None, "2024-01-01 00:00:00", '{"x": 1}'), (2, None, 5, "2024-01-02 00:00:00", "[1]"),
         (None, "c", 1, "2024-01-03 00:00:00", "{}")],
        "id long, name string, score int, ts string, raw string",
    )
    env = to_envelope(df, href=F.concat(F.lit("p/"), F.col("id").cast("string")), entity_id="id",
                      entity_type=F.lit("person"), data=F.struct("name", "score"), moment="ts")
    rows = {r.entity_href: r for r in env.collect()}
    assert set(rows) == {"p/1", "p/2"}
    assert json.loads(rows["p/1"].entity_data) == {"name": "a", "score": None}
    assert rows["p/1"].event_type is None and rows["p/1"].entity_id == "1"
    raw = to_envelope(df, href="name", entity_id="id", entity_type=F.lit("t"), data="raw", moment="ts",
                      none_as_text=True)
    got = {r.entity_href: (r.entity_data, r.entity_id, r.event_type) for r in raw.collect()}
    assert got == {"a": ('{"x": 1}', "1", "None"), "c": ("{}", "None", "None")}


def test_read_response_files(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    # Made-up API responses for the test.
    bodies = ['[{"activity_id": "CME-001", "start_time": "2017-01-03T03:12Z"}]',
              '[{"activity_id": "CME-002", "start_time": "2017-01-04T00:00Z"}, {"activity_id": "x"}]']
    for i, body in enumerate(bodies):
        with open(os.path.join(folder, f"r{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    responses = read_response_files(spark, folder, "activity_list", "flare_event")
    records = {r.entity_href: r.event_moment for r in split_responses(responses).collect()}
    assert set(records) == {"CME-001", "CME-002"}
    assert str(records["CME-001"]) == "2017-01-03 03:12:00"


def test_response_bodies_must_be_strict_json(spark):
    from entitylog.sources import feeds

    # Made-up API responses, one valid of each shape, the others deliberately broken.
    day = '{"objects_by_date": {"2024-01-01": [%s]}}'
    bodies = [
        ("activity_list", '[{"activity_id": "A-1", "start_time": "2017-01-03T03:12Z"}]', True),
        ("activity_list", '[{"activity_id": NaN}]', False),
        ("activity_list", "[] trailing", False),
        ("activity_list", '[{"a": 1}]] x', False),
        ("activity_list", "[{'activity_id': 'A-1'}]", False),
        ("objects_by_date", day % '{"id": "1"}', True),
        ("objects_by_date", day % '{"id": "1", "id": "2"}', False),
        ("objects_by_date", (day % '{"id": "1"}')[:-1] + ', "objects_by_date": {}}', False),
        ("objects_by_date", (day % '{"id": "1"}').replace('"', "'"), False),
    ]
    responses = spark.createDataFrame([(i, f, 200, b) for i, (f, b, _) in enumerate(bodies)],
                                      "response_id long, feed string, status_code int, body string")
    flags = {r.response_id: r.shaped for r in feeds.flag_responses(responses).collect()}
    assert flags == {i: ok for i, (_, _, ok) in enumerate(bodies)}


def test_export_appends_and_never_overwrites(spark):
    from entitylog.plans.export import export_table
    from tests.helpers import HISTORY, envelopes

    target = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "log")
    batch = envelopes(spark, HISTORY)
    export_table(batch, target)
    export_table(batch, target)
    rows = sorted(tuple(str(x) for x in r) for r in spark.read.parquet(target).collect())
    once = [tuple(str(x) for x in r) for r in batch.collect()]
    assert rows == sorted(once + once)
