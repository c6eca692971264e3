"""Streaming jobs: restarts add no duplicates, and streams equal the batch result."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from entitylog.operators.versions import latest_entity_state
from entitylog.plans.store import EntityStore
from entitylog.session import work_dir
from entitylog.sources import incoming
from entitylog.sources.tables import read_table
from entitylog.streaming import ingest, loads, state
from tests.helpers import HISTORY, envelopes


def _records(spark, rows):
    """Incoming client records (load, seq, arrived day, href, type, moment text)."""
    out = []
    for load, seq, arrived, href, etype, text in rows:
        out.append((load, seq, dt.datetime(2024, 1, arrived), href, None, etype, '{"a": 1}', text, None))
    return spark.createDataFrame(out, ingest.INCOMING_SCHEMA)


# Made-up client records for the test.
RECORDS = [
    (1, 1, 1, "h/1", "t", "2024-01-01"),
    (1, 2, 2, "h/2", "t", "2024-01-02 10:00:00"),
    (1, 2, 2, "h/2", "t", "2024-01-02 10:00:00"),  # a retried delivery
    (1, 3, 3, None, "t", "2024-01-03"),  # no href: quarantined
    (2, 1, 4, "h/3", "u", "2024-13-01"),  # impossible date: quarantined
    (2, 2, 5, "h/3", "u", "2024-01-05T10:12Z"),
]


def _paths(spark, name):
    root = work_dir(spark, name)
    return ingest.StreamPaths(f"{root}/landing", f"{root}/log", f"{root}/rejects", f"{root}/ck")


def _sorted(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_record_stream_restart_equals_batch(spark):
    paths = _paths(spark, "t-stream")
    recs = _records(spark, RECORDS)
    first, second = recs.where(F.col("load_id") == 1), recs.where(F.col("load_id") == 2)
    first.coalesce(1).write.mode("append").parquet(paths.landing)
    ingest.drain(ingest.start_record_ingest(spark, paths, max_files_per_trigger=1))
    ingest.drain(ingest.start_record_ingest(spark, paths, max_files_per_trigger=1))  # restart, nothing new
    second.coalesce(1).write.mode("append").parquet(paths.landing)
    ingest.drain(ingest.start_record_ingest(spark, paths, max_files_per_trigger=1))
    got = ingest.read_log(spark, paths.log).drop("partition_entity_type")
    assert _sorted(got) == _sorted(incoming.valid_envelopes(recs))
    assert spark.read.parquet(paths.rejects).count() == 2


def test_latest_state_stream_ignores_late_older_versions(spark):
    paths = _paths(spark, "t-state")
    log = envelopes(spark, HISTORY)
    # Newest versions land first, older ones later.
    newest = latest_entity_state(log)
    newest.coalesce(1).write.mode("append").parquet(paths.landing)
    versions = ingest.read_landed(spark, paths.landing, log.schema, 1)
    ingest.drain([state.start_latest_state(versions, paths.log, paths.checkpoint)])
    log.coalesce(1).write.mode("append").parquet(paths.landing)
    versions = ingest.read_landed(spark, paths.landing, log.schema, 1)
    ingest.drain([state.start_latest_state(versions, paths.log, paths.checkpoint)])
    assert _sorted(state.read_latest_state(spark, paths.log)) == _sorted(latest_entity_state(log))


def test_upsert_stream_equals_batch_merge(spark):
    import uuid

    from entitylog.plans.store import EntityStore

    paths = _paths(spark, "t-upsert")
    store = EntityStore(spark, paths.log, f"t_{uuid.uuid4().hex[:8]}")
    store.create_state("state", latest_entity_state(envelopes(spark, HISTORY)))
    recs = _records(spark, RECORDS)
    recs.coalesce(1).write.mode("append").parquet(paths.landing)
    stream = incoming.valid_envelopes(ingest.read_landed(spark, paths.landing, ingest.INCOMING_SCHEMA, 1))
    ingest.drain([state.start_upsert(stream, store, "state", paths.checkpoint)])
    ingest.drain([state.start_upsert(stream, store, "state", paths.checkpoint)])
    want = latest_entity_state(envelopes(spark, HISTORY).unionByName(incoming.valid_envelopes(recs)))
    got = store.table("state").drop("partition_entity_type")
    assert _sorted(got) == _sorted(want)
    # Merging the same batch again changes nothing.
    store.merge_state("state", incoming.valid_envelopes(recs))
    assert _sorted(store.table("state").drop("partition_entity_type")) == _sorted(want)


def test_latest_state_compaction_keeps_the_state(spark):
    paths = _paths(spark, "t-compact")
    log = envelopes(spark, HISTORY)
    first, second = log.where(F.col("event_moment") < "2024-01-02"), log.where(F.col("event_moment") >= "2024-01-02")
    first.coalesce(1).write.mode("append").parquet(paths.landing)
    versions = ingest.read_landed(spark, paths.landing, log.schema, 1)
    ingest.drain([state.start_latest_state(versions, paths.log, paths.checkpoint)])
    assert state.compact_latest_state(spark, paths.log) is not None
    second.coalesce(1).write.mode("append").parquet(paths.landing)
    versions = ingest.read_landed(spark, paths.landing, log.schema, 1)
    ingest.drain([state.start_latest_state(versions, paths.log, paths.checkpoint)])
    assert _sorted(state.read_latest_state(spark, paths.log)) == _sorted(latest_entity_state(log))
    state.compact_latest_state(spark, paths.log)
    assert _sorted(state.read_latest_state(spark, paths.log)) == _sorted(latest_entity_state(log))


@pytest.mark.parametrize("forget_after", [None, "500 days"])
def test_records_delivered_again_are_stored_once(spark, odd_dir, forget_after):
    store = EntityStore(spark, work_dir(spark, "unique"), f"t_{uuid.uuid4().hex[:8]}")
    root, records = work_dir(spark, "unique-landing"), read_table(spark, odd_dir, "incoming_records")
    for part in (records.where("seq % 3 > 0"), records):  # most records are delivered again after the restart
        part.repartition(3).write.mode("append").parquet(f"{root}/landing")
        ingest.drain([ingest.start_unique_ingest(
            store, f"{root}/landing", f"{root}/rejects", f"{root}/checkpoint", max_files_per_trigger=2, forget_after=forget_after)])
    unique = records.dropDuplicates(["load_id", "seq"])
    assert _sorted(store.envelopes()) == _sorted(incoming.valid_envelopes(unique))
    assert _sorted(spark.read.parquet(f"{root}/rejects").drop("batch")) == _sorted(incoming.quarantine(unique))


def test_incomplete_loads_are_reported_once_when_due(spark):
    # Made-up loads that announce two records each; records of load 1 come in time, late, and before the load is known.
    paths = _paths(spark, "t-load-watch")
    run_schema = "load_id long, integration string, started_at timestamp, expected_rows long"
    day = dt.datetime(2024, 1, 1)

    def watch(records, runs):
        """Reports so far, as (load, received, late, number of the micro-batch)."""
        _records(spark, records).coalesce(1).write.mode("append").parquet(f"{paths.landing}/records")
        spark.createDataFrame(runs, run_schema).coalesce(1).write.mode("append").parquet(f"{paths.landing}/runs")
        for _ in range(2):  # the second start finds nothing new
            ingest.drain([loads.start_load_watch(
                ingest.read_landed(spark, f"{paths.landing}/records", ingest.INCOMING_SCHEMA),
                spark.readStream.schema(run_schema).parquet(f"{paths.landing}/runs"), paths.log, paths.checkpoint, shards=2, fold_every=2)])
        return sorted((r.load_id, r.received, r.late) for r in loads.read_reports(spark, paths.log).collect())

    def record(load, seq, arrived):
        return (load, seq, arrived, "h", "t", "2024-01-01")

    assert watch([record(1, 1, 2), record(1, 1, 2), record(2, 1, 3)], [(2, "b", day, 2), (3, "c", day, None)]) == []
    assert watch([record(2, 2, 4), record(9, 1, 9)], [(1, "a", day, 2), (4, "d", day, 1)]) == []  # no record of a known load is that late
    assert watch([record(1, 2, 10), record(1, 1, 2)], []) == [(1, 1, 1), (4, 0, 0)]
    assert watch([record(1, 3, 11), record(4, 1, 12)], []) == [(1, 1, 1), (4, 0, 0)]
    found = {(r.load_id, r.received, r.late) for r in loads.read_incomplete_loads(spark, paths.log).collect()}
    assert found == {(1, 1, 2), (4, 0, 1)}
