"""Reads of part of the store: time spans, single entities, and views at a moment."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from entitylog import jobs
from entitylog.plans import publish as publishing
from entitylog.plans import store as plans
from entitylog.plans.store import EntityStore
from entitylog.session import work_dir
from tests import brute
from tests.helpers import HISTORY, envelopes

ENVELOPE = ("entity_href", "entity_id", "entity_type", "entity_data", "event_type", "event_moment")


def rows_read(df) -> int:
    """Rows that the scan of ``df`` takes from its files, before any filter."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _counted(df) -> Counter:
    return Counter(tuple(str(r[c]) for c in ENVELOPE) for r in df.collect())


def _log(data_dir: str) -> list[dict]:
    return [r | {"event_moment": r["event_moment"].replace(tzinfo=None)} for r in brute.read(data_dir, "entity_log")]


@pytest.fixture(scope="module")
def busy_store(spark):
    """One type with 400,000 versions of 40,000 made-up entities, a version a minute, in two batches."""
    store = EntityStore(spark, work_dir(spark, "reads"), f"t_{uuid.uuid4().hex[:8]}")
    log = spark.range(400_000).select(
        F.concat(F.lit("m/"), F.col("id") % 40_000).alias("entity_href"), F.lit(None).cast("string").alias("entity_id"),
        F.lit("meter").alias("entity_type"), F.sha2(F.col("id").cast("string"), 256).alias("entity_data"),
        F.lit(None).cast("string").alias("event_type"), F.timestamp_seconds(F.col("id") * 60).alias("event_moment"))
    store.append(log.where("entity_href < 'm/3'"))
    store.append(log.where("entity_href >= 'm/3'"))
    return store


def test_a_time_span_skips_the_rest_of_the_log(busy_store):
    for _ in range(2):
        found = busy_store.scan_window("1970-03-01", "1970-03-02")
        assert found.count() == 24 * 60
        assert rows_read(found) < 100_000
        busy_store.rebuild_layout()
    days = [busy_store.scan_window(f"1970-03-0{d}", f"1970-03-0{d + 1}").count() for d in (1, 2, 3)]
    assert sum(days) == busy_store.scan_window("1970-03-01", "1970-03-04").count()


def test_a_lookup_skips_files_without_the_entity(spark, busy_store, monkeypatch):
    wanted = spark.createDataFrame([("meter", "m/77"), ("meter", "m/nowhere"), ("other", "m/78")], "entity_type string, entity_href string")
    found = busy_store.scan_entities(wanted)
    assert found.count() == 10
    missing = busy_store.scan_entities(wanted.where("entity_href = 'm/nowhere'"))
    assert rows_read(missing) == 0
    monkeypatch.setattr(plans, "MAX_NAMED_ENTITIES", 1)
    assert _counted(busy_store.scan_entities(wanted)) == _counted(found)
    assert busy_store.scan_entities(wanted.limit(0)).count() == 0


def test_scan_time_window_job(spark, odd_dir):
    start, end = jobs.WINDOW
    want = Counter(tuple(str(r[c]) for c in ENVELOPE) for r in _log(odd_dir) if start <= str(r["event_moment"])[:19] < end)
    assert want and _counted(jobs.scan_time_window(spark, odd_dir)) == want


def test_views_as_of_a_moment_in_sql(spark, odd_dir):
    def at(moment):
        newest = {}
        for r in _log(odd_dir):
            if r["entity_type"] == "ticket" and str(r["event_moment"]) <= f"{moment} 00:00:00":
                order = (r["event_moment"], r["entity_data"].encode(), r["entity_id"] is not None, (r["entity_id"] or "").encode())
                newest[r["entity_href"]] = max(newest.get(r["entity_href"], (order, "")), (order, r["entity_data"]))
        return {href: brute.scalar_text((brute.strict_object(data) or {}).get("status")) for href, (_, data) in newest.items()}

    then, now = map(at, jobs.COMPARED_MOMENTS)
    want = Counter((href in then, then.get(href), status) for href, status in now.items())
    assert {tuple(r[:3]): r.tickets for r in jobs.query_views_as_of(spark, odd_dir).collect()} == want


def test_reset_drops_the_functions(spark):
    store = EntityStore(spark, work_dir(spark, "functions"), f"t_{uuid.uuid4().hex[:8]}")
    store.append(envelopes(spark, HISTORY))
    store.create_entity_view("brv_order", "order", ["v"], ["v"])
    store.create_moment_functions()
    assert store.sql("SELECT v FROM brv_order_as_of('2024-01-02') WHERE entity_href = 'o/1'").first().v == "late"
    store.reset(full_delete=False)
    assert spark.sql(f"SHOW USER FUNCTIONS IN {store.namespace}").count() == 0


def test_a_snapshot_equals_its_view_and_reads_only_named_keys(spark, odd_dir):
    def rows(df):
        return sorted(tuple(map(str, r)) for r in df.collect())

    snapshot = jobs.ticket_snapshot(spark, odd_dir)
    assert rows(snapshot) == rows(jobs.ticket_view(spark, odd_dir))
    plan = snapshot.groupBy("status").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payload:struct<0:variant>>" in plan and "parse_json" not in plan


def test_snapshot_columns_with_odd_keys(spark):
    store = EntityStore(spark, work_dir(spark, "snapshot"), f"t_{uuid.uuid4().hex[:8]}")
    # A made-up payload whose keys hold dots, quotes and other marks.
    payload = """{"a.b": 1, "it's": "x", "back\\\\slash": true, "$['a']": null, "q\\"": 2.50, "both'\\"": "y", "o": {"a": 1}}"""
    store.append(envelopes(spark, [("odd", "o/1", "1", payload, "2024-01-01", None), ("odd", "o/2", "2", "[1]", "2024-01-01", None)]))
    publishing.publish(store)
    found = publishing.publish_snapshot(store, "brv_odd")
    assert found.columns == store.table("brv_odd").columns and len(found.columns) == 10
    assert sorted(map(str, found.collect())) == sorted(map(str, store.table("brv_odd").collect()))
