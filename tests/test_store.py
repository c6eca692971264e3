"""The store: appends, layout, scans, views, refresh and reset."""

from __future__ import annotations

import uuid

import pytest

from entitylog.functions.hashing import bucket_of
from entitylog.plans import publish as publishing
from entitylog.plans.store import EntityStore
from entitylog.session import work_dir
from tests.helpers import HISTORY, envelopes


def _store(spark):
    return EntityStore(spark, work_dir(spark, "test-store"), f"t_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_append_twice_and_empty_batch(spark):
    store = _store(spark)
    batch = envelopes(spark, HISTORY)
    assert store.append(batch) == len(HISTORY)
    store.append(batch)
    assert store.append(batch.limit(0)) == 0
    assert _rows(store.envelopes()) == sorted(_rows(batch) * 2)


def test_rebuild_keeps_rows(spark):
    store = _store(spark)
    store.append(envelopes(spark, HISTORY))
    before = _rows(store.log())
    store.rebuild_layout()
    store.rebuild_layout()
    assert _rows(store.log()) == before


def _colliding_types():
    seen = {}
    for i in range(100_000):
        t = f"t{i}"
        b = bucket_of(t)
        if b in seen:
            return seen[b], t
        seen[b] = t
    pytest.skip("no bucket collision found")


def test_scan_prunes_to_bucket_and_filters_collisions(spark):
    a, b = _colliding_types()
    store = _store(spark)
    store.append(envelopes(spark, [(a, "x/1", "1", "{}", "2024-01-01", None), (b, "x/1", "2", "{}", "2024-01-01", None)]))
    scan = store.scan_type(a)
    assert [r.entity_id for r in scan.collect()] == ["1"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and str(bucket_of(a)) in plan


def test_publish_keeps_frozen_columns_until_refresh(spark):
    store = _store(spark)
    rows = [("ticket", "t/1", "1", '{"subject": "s", "status": "open"}', "2024-01-01", None)]
    store.append(envelopes(spark, rows))
    empty = spark.createDataFrame([], "entity_type string, view_name string, column_names array<string>")
    listed = {r.entity_type: r for r in publishing.publish(store, empty).collect()}
    assert listed["ticket"].created and listed["ticket"].view_name == "brv_ticket"
    store.append(envelopes(spark, [("ticket", "t/2", "2", '{"subject": "n", "status": "new", "tag": "x"}',
                                    "2024-02-01", None)]))
    view = store.table("brv_ticket")
    assert view.columns == ["entity_href", "entity_id", "event_moment", "subject", "status"]
    assert view.count() == 2
    refreshed = {r.entity_type: r for r in publishing.refresh(store).collect()}
    assert "tag" in refreshed["ticket"].column_names
    assert "tag" in store.table("brv_ticket").columns


def test_distinct_views_for_similar_types(spark):
    store = _store(spark)
    rows = [(t, "x/1", "1", '{"a": 1}', "2024-01-01", None) for t in ("a-b", "a_b", "A_b")]
    store.append(envelopes(spark, rows))
    empty = spark.createDataFrame([], "entity_type string, view_name string, column_names array<string>")
    listed = publishing.publish(store, empty).collect()
    assert len({r.view_name for r in listed}) == 3
    for r in listed:
        assert store.table(r.view_name).count() == 1


def test_reset_drops_only_store_objects(spark):
    objects = spark.createDataFrame(
        [("brs_audit_partition", "table", None, None), ("brsx", "table", None, None),
         ("brv_ticket", "view", "ticket", ["entity_href", "entity_id", "event_moment", "subject"]),
         ("brvx_notes", "view", None, ["note"]), ("report_daily", "view", None, ["day", "n"])],
        "object_name string, kind string, entity_type string, column_names array<string>",
    )
    kept = {}
    for full in (False, True):
        store = _store(spark)
        store.restore_objects(objects)
        store.reset(full_delete=full)
        kept[full] = {r.object_name for r in store.objects().collect()}
    assert kept[False] == {"brs_audit_partition", "brsx", "report_daily"}
    assert kept[True] == {"report_daily"}


def test_attach_log_in_another_namespace(spark):
    store = _store(spark)
    store.append(envelopes(spark, HISTORY))
    other = _store(spark)
    other.attach_log(store.log_location())
    assert _rows(other.envelopes()) == _rows(store.envelopes())


def test_views_for_awkward_types_and_keys(spark):
    store = _store(spark)
    payload = '{"q\'k": 1, "sla.hours": 4, "a`b": "x", "клиент": "Иван", "entity_id": "inner"}'
    rows = [(t, "x/1", "1", payload, "2024-01-01", None) for t in ("odd type", "заказ", "it's")]
    store.append(envelopes(spark, rows))
    empty = spark.createDataFrame([], "entity_type string, view_name string, column_names array<string>")
    for r in publishing.publish(store, empty).collect():
        view = store.table(r.view_name)
        assert view.columns == list(r.column_names)
        got = view.first().asDict()
        assert got["q'k"] == "1" and got["sla.hours"] == "4" and got["a`b"] == "x"
        assert got["клиент"] == "Иван" and got["entity_entity_id"] == "inner" and got["entity_id"] == "1"


def test_layout_counts_rows_per_bucket_and_rebuild_compacts(spark):
    store = _store(spark)
    batch = envelopes(spark, HISTORY)
    for _ in range(3):
        store.append(batch.repartition(3))
    before = {r.partition_entity_type: r for r in store.layout().collect()}
    store.rebuild_layout()
    after = {r.partition_entity_type: r for r in store.layout().collect()}
    assert before.keys() == after.keys() == {bucket_of("order"), bucket_of("user")}
    assert all(before[b].rows == after[b].rows for b in before)
    assert sum(r.rows for r in after.values()) == 3 * len(HISTORY)
    assert sum(r.files for r in after.values()) <= sum(r.files for r in before.values())


def test_store_sql_resolves_in_its_namespace_and_restores_the_session(spark):
    store = _store(spark)
    store.append(envelopes(spark, HISTORY))
    before = spark.catalog.currentDatabase()
    got = store.sql("SELECT count(*) AS n FROM brs_audit_partition WHERE entity_type = :t", {"t": "order"}).first().n
    assert got == 10 and spark.catalog.currentDatabase() == before


def test_merge_keeps_types_that_share_a_bucket(spark):
    # t23 and t48 share a bucket, as do t4 and t49.
    store = _store(spark)
    rows = [(t, "x/1", "1", "{}", "2024-01-01", None) for t in ("t23", "t48", "t4", "t49")]
    store.create_state("state", envelopes(spark, rows))
    store.merge_state("state", envelopes(spark, [("t23", "x/1", "2", "{}", "2024-01-02", None)]))
    store.merge_state("state", envelopes(spark, [("t4", "x/1", "2", "{}", "2024-01-02", None), ("t5", "x/1", "1", "{}", "2024-01-02", None)]))
    found = {r.entity_type: r.entity_id for r in store.table("state").collect()}
    assert found == {"t23": "2", "t48": "1", "t4": "2", "t49": "1", "t5": "1"}


def test_merges_write_only_changes_until_folded(spark):
    store = _store(spark)
    store.create_state("state", envelopes(spark, [("t", f"x/{i}", "1", "{}", "2024-01-02", None) for i in range(50)]))
    batch = [("t", "x/1", "2", "{}", "2024-01-03", None), ("t", "x/1", "3", "{}", "2024-01-04", None), ("t", "x/2", "0", "{}", "2024-01-01", None)]
    for _ in range(2):
        store.merge_state("state", envelopes(spark, batch))
    assert store.table("state_versions").count() == 54
    before = _rows(store.table("state"))
    assert len(before) == 50 and {r.entity_id for r in store.table("state").where("entity_href = 'x/1'").collect()} == {"3"}
    store.fold_state("state")
    assert _rows(store.table("state")) == before == _rows(store.table("state_versions"))


def test_publish_reads_existing_views_from_the_catalog(spark):
    store = _store(spark)
    store.append(envelopes(spark, [("user", "u/1", "1", '{"phone": "1", "phone_2": "2"}', "2024-01-01", None)]))
    assert [r.created for r in publishing.publish(store).collect()] == [True]
    store.append(envelopes(spark, [("user", "u/1", "1", '{"phone": "1", "phone_2": "2", "b": 3}', "2024-01-02", None)]))
    again = publishing.publish(store).collect()[0]
    assert not again.created and again.column_names[-2:] == ["phone", "phone_2"]
    assert [tuple(r)[-2:] for r in store.table("brv_user").collect()] == [("1", "2")]


def test_reset_minds_case_and_lists_only_what_was_there(spark):
    store = _store(spark)
    listing = spark.createDataFrame([("BRV_Old", "view", None, ["a"]), ("brv_x", "view", "x", ["entity_href", "entity_id", "event_moment", "a"])],
                                    "object_name string, kind string, entity_type string, column_names array<string>")
    store.restore_objects(listing)
    store.reset(full_delete=False)
    assert [tuple(r) for r in store.objects().collect()] == [("BRV_Old", "view")]


def test_frozen_columns_give_their_own_keys():
    from entitylog.plans.store import keys_for_columns

    assert keys_for_columns(["phone", "phone_2", "Phone_3", "entity_entity_id"]) == ["phone", "phone_2", "Phone", "entity_id"]
