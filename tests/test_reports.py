"""Business reports, expiry, list views and republishing, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from entitylog import jobs
from entitylog.functions.naming import list_view_name_of, view_name_of
from entitylog.plans.publish import publish, publish_lists
from entitylog.plans.store import EntityStore
from entitylog.session import unique_namespace, work_dir
from tests import brute
from tests.helpers import HISTORY, envelopes

CUTOFF = dt.datetime(2024, 7, 1)
ENVELOPE = ("entity_href", "entity_id", "entity_type", "entity_data", "event_type", "event_moment")


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


@pytest.fixture(scope="module")
def log(odd_dir):
    return [{k: _naive(v) for k, v in r.items()} for r in brute.read(odd_dir, "entity_log")]


def _store(spark, name):
    return EntityStore(spark, work_dir(spark, name), unique_namespace(name))


def _number(v):
    if isinstance(v, bool):
        return 0.0
    if isinstance(v, (int, float)) or isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return float(v)
    return 0.0


def test_campaign_spend_report(spark, odd_dir, log):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for r in brute.latest([r for r in log if r["entity_type"] in jobs.AD_TYPES]):
        p = brute.strict_object(r["entity_data"]) or {}
        if isinstance(p.get("campaign"), str):
            row = want[r["entity_type"], p["campaign"], r["event_moment"].date().replace(day=1)]
            row[0] += 1
            row[1] += _number(p.get("clicks"))
            row[2] += _number(p.get("spend"))
    got = {(r.entity_type, r.campaign, r.month): [r.entities, r.clicks, r.spend] for r in jobs.campaign_spend_report(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_ticket_backlog_by_day(spark, odd_dir, log):
    tickets = sorted((r for r in log if r["entity_type"] == "ticket"), key=lambda r: brute._order_key(r, brute.VERSION))
    want, status, at = {}, {}, 0
    day, last = tickets[0]["event_moment"].date(), tickets[-1]["event_moment"].date()
    while day <= last:
        while at < len(tickets) and tickets[at]["event_moment"].date() <= day:
            found = (brute.strict_object(tickets[at]["entity_data"]) or {}).get("status")
            status[tickets[at]["entity_href"]] = found if isinstance(found, str) else None
            at += 1
        want |= {(day, s): n for s, n in Counter(status.values()).items()}
        day += dt.timedelta(days=1)
    assert {(r.day, r.status): r.tickets for r in jobs.ticket_backlog_by_day(spark, odd_dir).collect()} == want


def test_entity_lineage(spark, odd_dir, log):
    writers = defaultdict(set)
    for j in brute.read(odd_dir, "load_journal"):
        writers[j["entity_type"], j["entity_href"], _naive(j["event_moment"]), j["data_sha256"]].add(j["load_id"])
    moments = defaultdict(set)
    for r in log:
        version = (r["entity_type"], r["entity_href"], r["event_moment"])
        for load in writers.get((*version, brute.sha256(r["entity_data"])), {None}):
            moments[(*version[:2], load, None)].add(r["event_moment"])
    loads = {r["response_id"]: r["load_id"] for r in brute.read(odd_dir, "feed_responses")}
    for r in jobs.split_feed_responses(spark, odd_dir).collect():
        moments[r.entity_type, r.entity_href, loads[r.response_id], r.response_id].add(_naive(r.event_moment))
    newest = defaultdict(lambda: dt.datetime.min)
    for k, ms in moments.items():
        newest[k[:2]] = max(newest[k[:2]], *ms)
    names = {r["load_id"]: r["integration"] for r in brute.read(odd_dir, "load_runs")}
    want = {k: (names.get(k[2]), len(ms), min(ms), max(ms), max(ms) == newest[k[:2]]) for k, ms in moments.items()}
    got = jobs.entity_lineage(spark, odd_dir).collect()
    assert len(got) == len(want)
    assert {tuple(r[:4]): (r.integration, r.moments, _naive(r.first_moment), _naive(r.last_moment), r.has_newest) for r in got} == want


def test_expire_old_versions(spark, odd_dir, log):
    old = [r for r in log if r["event_moment"] <= CUTOFF]
    kept = {tuple(r[c] for c in ENVELOPE) for r in brute.latest(old)}
    rows = [tuple(r[c] for c in ENVELOPE) for r in log]
    want = Counter(r for r in rows if r[-1] > CUTOFF or r in kept)
    assert Counter(tuple(map(_naive, r)) for r in jobs.expire_old_versions(spark, odd_dir).collect()) == want


def test_log_takes_appends_after_expiry(spark):
    store = _store(spark, "expiry")
    store.append(envelopes(spark, HISTORY))
    store.expire("2024-01-02")
    once = store.envelopes().collect()
    store.expire("2024-01-02")
    assert Counter(store.envelopes().collect()) == Counter(once)
    store.append(envelopes(spark, HISTORY[:1]))
    store.append_once(envelopes(spark, HISTORY[:2]), "later")
    assert Counter(store.envelopes().collect()) == Counter(once + envelopes(spark, HISTORY[:1] + HISTORY[:2]).collect())


def test_a_batch_handed_over_again_adds_nothing(spark, monkeypatch):
    store, batch = _store(spark, "once"), envelopes(spark, HISTORY)
    # The first try fails after its files are written, but before they are in the log.
    with monkeypatch.context() as m:
        m.setattr(store, "_move_into_log", lambda folder: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            store.append_once(batch, "stream-0")
    assert store.envelopes().count() == 0
    for _ in range(2):
        store.append_once(batch, "stream-0")
        assert Counter(store.envelopes().collect()) == Counter(batch.collect())
    store.append_once(batch, "stream-1")
    assert store.envelopes().count() == 2 * len(HISTORY)


def test_publish_list_tables(spark, odd_dir, log):
    want = {}
    for r in brute.latest(log):
        for key, value in (brute.strict_object(r["entity_data"]) or {}).items():
            if isinstance(value, list):
                want |= {(r["entity_type"], r["entity_href"], key, i): e for i, e in enumerate(value, 1)}
    got = jobs.publish_list_tables(spark, odd_dir).collect()
    assert len(got) == len(want) > 0
    assert all(brute.same_json(brute.strict(r.element), want[r.entity_type, r.entity_href, r.list_key, r.position]) for r in got)


def test_list_views_show_current_elements(spark):
    store = _store(spark, "lists")
    # Made-up orders: list keys that differ in case only, a null element, nested lists and an empty one.
    store.append(envelopes(spark, [
        ("order", "o/1", "1", '{"lines": [1, null, "x", [2, 3]], "Lines": [{"a": 1}], "none": []}', "2024-01-01", None),
        ("order", "o/2", "2", '{"lines": "no list"}', "2024-01-01", None),
    ]))
    assert publish_lists(store).count() == 5
    view = list_view_name_of("order", "lines")
    assert [tuple(r) for r in store.table(view).orderBy("position").collect()] == [
        ("o/1", 1, "1"), ("o/1", 2, "null"), ("o/1", 3, '"x"'), ("o/1", 4, "[2,3]")]
    assert [tuple(r) for r in store.table(list_view_name_of("order", "Lines")).collect()] == [("o/1", 1, '{"a":1}')]
    store.append(envelopes(spark, [("order", "o/1", "1", '{"lines": [9]}', "2024-01-02", None)]))
    assert [tuple(r) for r in store.table(view).collect()] == [("o/1", 1, "9")]


def test_republish_grown_store(spark, odd_dir, log):
    incoming = [{c: _naive(r[c]) for c in ENVELOPE} for r in map(lambda r: r.asDict(), jobs.ingest_record_batch(spark, odd_dir).collect())]

    def columns(rows):
        return {t: ["entity_href", "entity_id", "event_moment", *brute.column_names(brute.lenient_keys(text) or [])]
                for t, text in brute.exemplars(rows).items()}

    before, after = columns(log), columns(log + incoming)
    want = {t: (view_name_of(t), t not in before, before.get(t, c)) for t, c in after.items()}
    got = jobs.republish_grown_store(spark, odd_dir).collect()
    assert {r.entity_type: (r.view_name, r.created, list(r.column_names)) for r in got} == want


def test_publishing_again_creates_nothing(spark):
    store = _store(spark, "again")
    store.append(envelopes(spark, HISTORY))
    first = publish(store).collect()
    assert all(r.created for r in first)
    again = publish(store).collect()
    assert not any(r.created for r in again)
    assert {(r.view_name, *r.column_names) for r in again} == {(r.view_name, *r.column_names) for r in first}
