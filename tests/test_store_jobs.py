"""Store jobs over the odd tables, checked against the catalog listing and plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from entitylog import jobs
from entitylog.functions.hashing import bucket_of
from entitylog.functions.naming import view_name_of
from tests import brute


@pytest.fixture(scope="module")
def tables(odd_dir):
    return {n: brute.read(odd_dir, n) for n in ("entity_log", "catalog_objects", "incoming_records", "personal_fields")}


def _fresh_columns(log):
    out = {}
    for t, text in brute.exemplars(log).items():
        keys = brute.lenient_keys(text) or []
        out[t] = ["entity_href", "entity_id", "event_moment", *brute.column_names(keys)]
    return out


def test_reset_store(spark, odd_dir, tables):
    got = Counter((r.full_delete, r.object_name, r.kind) for r in jobs.reset_store(spark, odd_dir).collect())
    want = Counter()
    for full in (False, True):
        for o in tables["catalog_objects"]:
            name = o["object_name"]
            if name.startswith("brv") or (full and name.startswith("brs")):
                continue
            want[(full, name, o["kind"])] += 1
    assert got == want


def test_publish_entity_views(spark, odd_dir, tables):
    got = {r.entity_type: (r.view_name, r.created, list(r.column_names))
           for r in jobs.publish_entity_views(spark, odd_dir).collect()}
    existing = {o["entity_type"]: o for o in tables["catalog_objects"] if o["kind"] == "view" and o["entity_type"]}
    fresh = _fresh_columns(tables["entity_log"])
    want = {}
    for t in {r["entity_type"] for r in tables["entity_log"]}:
        if t in existing:
            want[t] = (existing[t]["object_name"], False, list(existing[t]["column_names"]))
        else:
            want[t] = (view_name_of(t), True, fresh[t])
    assert got == want


def test_refresh_entity_views(spark, odd_dir, tables):
    got = {r.entity_type: (r.view_name, list(r.column_names)) for r in jobs.refresh_entity_views(spark, odd_dir).collect()}
    fresh = _fresh_columns(tables["entity_log"])
    assert got == {t: (view_name_of(t), cols) for t, cols in fresh.items()}


def test_partition_log_by_type(spark, odd_dir, tables):
    got = Counter((r.entity_type, r.entity_href, r.partition_entity_type)
                  for r in jobs.partition_log_by_type(spark, odd_dir).collect())
    want = Counter((r["entity_type"], r["entity_href"], bucket_of(r["entity_type"])) for r in tables["entity_log"])
    assert got == want


def test_redact_then_load(spark, odd_dir, tables):
    fields = {}
    for r in tables["personal_fields"]:
        fields.setdefault(r["entity_type"], set()).add(r["field_name"])
    valid = [
        r for r in jobs.ingest_record_batch(spark, odd_dir).collect()
    ]
    got = jobs.redact_then_load(spark, odd_dir).collect()
    want = []
    for r in valid:
        if r.entity_type in fields:
            p = brute.strict_object(r.entity_data)
            if p is None:
                continue
            for f in fields[r.entity_type]:
                if f in p and p[f] is not None:
                    p[f] = brute.sha256(p[f]) if isinstance(p[f], str) else ""
            want.append((r.entity_type, r.entity_href, r.event_moment, p))
        else:
            want.append((r.entity_type, r.entity_href, r.event_moment, r.entity_data))
    assert len(got) == len(want)
    keyed = Counter((g.entity_type, g.entity_href, g.event_moment) for g in got)
    assert keyed == Counter((w[0], w[1], w[2]) for w in want)
    by_key = {}
    for g in got:
        by_key.setdefault((g.entity_type, g.entity_href, g.event_moment), []).append(g.entity_data)
    for t, href, moment, payload in want:
        texts = by_key[(t, href, moment)]
        if isinstance(payload, dict):
            assert any(brute.same_json(brute.strict(x), payload) for x in texts)
        else:
            assert payload in texts


def test_approx_value_cardinality(spark, odd_dir, tables):
    log = tables["entity_log"]
    latest = brute.latest(log)
    got = {(r.entity_type, r.key_name): r.distinct_estimate for r in jobs.approx_value_cardinality(spark, odd_dir).collect()}
    for t, text in brute.exemplars(log).items():
        for k in brute.lenient_keys(text) or []:
            values = set()
            for r in latest:
                if r["entity_type"] == t:
                    p = brute.strict_object(r["entity_data"])
                    v = brute.scalar_text(p.get(k)) if p else None
                    if v is not None:
                        values.add(v)
            exact = len(values)
            est = got[(t, k)]
            assert (est == 0) if exact == 0 else abs(est - exact) <= 0.05 * exact, (t, k, est, exact)


def test_arrival_lag_quantiles(spark, odd_dir):
    valid = jobs.parse_event_moments(spark, odd_dir)
    recs = {(r.load_id, r.seq, str(r.event_moment_text)): r.event_moment for r in valid.collect()}
    lags = {}
    for r in brute.read(odd_dir, "incoming_records"):
        m = recs.get((r["load_id"], r["seq"], str(r["event_moment_text"])))
        if r["entity_href"] is None or r["entity_type"] is None or m is None:
            continue
        lags.setdefault(r["entity_type"], []).append((r["arrived_at"].replace(tzinfo=None) - m).total_seconds())
    for row in jobs.arrival_lag_quantiles(spark, odd_dir).collect():
        v = sorted(lags[row.entity_type])

        def rank(q):
            q = min(max(q, 0.0), 1.0)
            return v[max(0, min(len(v) - 1, int(-(-q * len(v) // 1)) - 1))]

        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank(q - 0.01) <= est <= rank(q + 0.01) or abs(est - rank(q)) <= 0.02 * abs(rank(q))


def test_view_schema_drift(spark, odd_dir, tables):
    fresh = _fresh_columns(tables["entity_log"])
    want = Counter()
    for o in tables["catalog_objects"]:
        if o["kind"] != "view" or o["entity_type"] is None:
            continue
        new = fresh.get(o["entity_type"], ["entity_href", "entity_id", "event_moment"])
        old = list(o["column_names"] or [])
        for c in new:
            if c not in old:
                want[(o["object_name"], o["entity_type"], c, "added")] += 1
        for c in old:
            if c not in new:
                want[(o["object_name"], o["entity_type"], c, "missing")] += 1
    got = Counter((r.object_name, r.entity_type, r.column_name, r.change)
                  for r in jobs.view_schema_drift(spark, odd_dir).collect())
    assert got == want


def test_view_usage_report(spark, odd_dir, tables):
    from entitylog.plans.store import keys_for_columns

    latest = brute.latest(tables["entity_log"])
    want = {}
    for o in tables["catalog_objects"]:
        if o["kind"] != "view" or o["entity_type"] is None:
            continue
        shown = set(keys_for_columns(list(o["column_names"])[3:]))
        rows = [r for r in latest if r["entity_type"] == o["entity_type"]]
        for r in rows:
            for k, v in (brute.strict_object(r["entity_data"]) or {}).items():
                if k in shown:
                    continue
                w, n, e = want.get((o["object_name"], k), (0, 0, len(rows)))
                want[(o["object_name"], k)] = (w + 1, n + (v is not None), e)
    got = {(r.object_name, r.key_name): (r.with_key, r.non_null, r.entities)
           for r in jobs.view_usage_report(spark, odd_dir).collect()}
    assert got == want


def test_run_store_sql(spark, odd_dir, tables):
    tickets = [r for r in tables["entity_log"] if r["entity_type"] == "ticket"]
    latest = brute.latest(tickets, order=("event_moment", "entity_data", "entity_id"))
    want = Counter(brute.scalar_text((brute.strict_object(r["entity_data"]) or {}).get("status")) for r in latest)
    got = jobs.run_store_sql(spark, odd_dir).collect()
    assert {r.status: r.tickets for r in got} == want
    assert {r.ticket_versions for r in got} == {len(tickets)}


def test_events_type_keys(spark, small_dir):
    keys = {t: brute.lenient_keys(text) or [] for t, text in brute.exemplars([r.asDict() for r in jobs.envelope_events(spark, small_dir).collect()]).items()}
    got = {(r.entity_type, r.position): r.key_name for r in jobs.events_type_keys(spark, small_dir).collect()}
    assert got == {(t, i): k for t, ks in keys.items() for i, k in enumerate(ks, 1)}
