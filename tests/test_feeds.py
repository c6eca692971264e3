"""Landed API responses split into records, checked against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from entitylog import jobs
from entitylog.sources import feeds
from tests import brute


def _records(responses):
    """(response_id, feed, type, href, moment, record) of every record; plus per-response flags."""
    rows, flags = [], {}
    for r in responses:
        ok = r["status_code"] == 200
        body = brute.strict(r["body"]) if ok else brute.INVALID
        if r["feed"] == "objects_by_date":
            days = body.get("objects_by_date") if isinstance(body, dict) else None
            shaped = isinstance(days, dict) and all(v is None or isinstance(v, list) for v in days.values())
            elements = [(d, e) for d, items in (days or {}).items() for e in (items or [])] if shaped else []
        else:
            shaped = isinstance(body, list)
            elements = [(None, e) for e in body] if shaped else []
        n = 0
        for day, e in elements:
            if not isinstance(e, dict):
                continue
            if r["feed"] == "objects_by_date":
                href = brute.scalar_text(e.get("id"))
                moment = dt.datetime.strptime(day, "%Y-%m-%d") if re.fullmatch(r"\d{4}-\d{2}-\d{2}", day) else None
            else:
                href = brute.scalar_text(e.get("activity_id"))
                st = e.get("start_time")
                moment = (dt.datetime.strptime(st, "%Y-%m-%dT%H:%MZ")
                          if isinstance(st, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z", st) else None)
            if href is None or moment is None:
                continue
            rows.append((r["response_id"], r["feed"], r["entity_type"], href, moment, e))
            n += 1
        flags[r["response_id"]] = (r["feed"], ok, ok and shaped, n)
    return rows, flags


@pytest.fixture(scope="module")
def feed(odd_dir):
    return _records(brute.read(odd_dir, "feed_responses"))


def _naive(v):
    return v.replace(tzinfo=None) if v is not None and v.tzinfo else v


def test_split_feed_responses(spark, odd_dir, feed):
    rows, _ = feed
    got = jobs.split_feed_responses(spark, odd_dir).collect()
    assert len(got) == len(rows)
    want = Counter((r[0], r[2], r[3], r[4]) for r in rows)
    assert Counter((g.response_id, g.entity_type, g.entity_href, _naive(g.event_moment)) for g in got) == want
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[3]), []).append(r[5])
    for g in got:
        assert any(brute.same_json(brute.strict(g.record), e) for e in by_key[(g.response_id, g.entity_href)])


def test_feed_response_health(spark, odd_dir, feed):
    _, flags = feed
    want = {}
    for feed_name, ok, shaped, n in flags.values():
        resp, failed, unreadable, empty, records = want.get(feed_name, (0, 0, 0, 0, 0))
        want[feed_name] = (resp + 1, failed + (not ok), unreadable + (ok and not shaped),
                           empty + (shaped and n == 0), records + n)
    got = {r.feed: (r.responses, r.failed, r.unreadable, r.empty, r.records)
           for r in jobs.feed_response_health(spark, odd_dir).collect()}
    assert got == want


def test_feed_record_revisions(spark, odd_dir, feed):
    rows, _ = feed
    groups = {}
    for rid, _, t, href, _, rec in rows:
        groups.setdefault((t, href), []).append((rid, rec))
    want = {}
    for k, items in groups.items():
        if len(items) < 2:
            continue
        distinct = []
        for _, rec in items:
            if not any(brute.same_json(rec, d) for d in distinct):
                distinct.append(rec)
        want[k] = (len(items), len(distinct), len({rid for rid, _ in items}))
    got = {(r.entity_type, r.entity_href): (r.fetches, r.versions, r.responses)
           for r in jobs.feed_record_revisions(spark, odd_dir).collect()}
    assert got == want


def test_load_feed_responses_appends_every_record(spark, odd_dir, feed):
    rows, _ = feed
    got = jobs.load_feed_responses(spark, odd_dir).collect()
    assert Counter((g.entity_type, g.entity_href, g.entity_id, _naive(g.event_moment), g.event_type) for g in got) == \
        Counter((r[2], r[3], r[3], r[4], None) for r in rows)


def test_orders_and_customers_as_entities(spark, small_dir):
    orders = brute.read(small_dir, "orders")
    env = jobs.envelope_orders(spark, small_dir).collect()
    assert len(env) == sum(1 for o in orders if o["o_custkey"] is not None and o["o_orderdate"] is not None)
    for e in env[:50]:
        p = brute.strict_object(e.entity_data)
        assert set(p) == {"o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"}
        assert e.entity_href == f"customer/{p['o_custkey']}" and e.entity_id == str(p["o_orderkey"])
    latest = {}
    for o in orders:
        if o["o_custkey"] is None or o["o_orderdate"] is None:
            continue
        k = f"customer/{o['o_custkey']}"
        cur = latest.get(k)
        if cur is None or (o["o_orderdate"], str(o["o_orderkey"])) > (cur["o_orderdate"], str(cur["o_orderkey"])):
            latest[k] = o
    got = {r.entity_href: r for r in jobs.orders_latest_per_customer(spark, small_dir).collect()}
    assert set(got) == set(latest)
    for k, o in latest.items():
        assert got[k].o_orderkey == str(o["o_orderkey"])
        assert brute.same_text(got[k].o_totalprice, repr(o["o_totalprice"]) if o["o_totalprice"] is not None else None)
    joined = {r.entity_href: r for r in jobs.customer_last_order_join(spark, small_dir).collect()}
    customers = brute.read(small_dir, "customer")
    assert len(joined) == len(customers)
    for c in customers:
        row = joined[f"customer/{c['c_custkey']}"]
        assert row.c_name == c["c_name"]
        o = latest.get(f"customer/{c['c_custkey']}")
        assert row.o_orderkey == (str(o["o_orderkey"]) if o else None)


def test_described_feed_accepts_strict_bodies_only(spark):
    feed = feeds.Feed("jobs", ("result", "items"), "no", "at", "yyyy-MM-dd'T'HH:mm'Z'", entity_type="job")
    item = '{"no": 7, "at": "2024-03-05T10:12Z"}'
    # Made-up bodies, most of them broken on purpose.
    bodies = {
        f'{{"result": {{"items": [{item}, {{"no": 8}}, {{"no": 9, "at": "2024-3-5T10:12Z"}}, 5], "total": {{"n": 4}}}}, "page": 1}}': True,
        '{"result": {"items": []}}': True,
        '{"note": "[draft] x", "result": {"items": [], "text": "{name}"}}': True,
        '{"note": "{\\"n\\": 4, \\"n\\": 5}", "result": {"items": []}}': True,
        f'{{"result": {{"items": [{item}], "items": []}}}}': False,
        f'{{"result": {{"items": [{item}]}}, "page": 1, "page": 2}}': False,
        f'{{"result": {{"items": [{item}], "total": {{"n": 4, "n": 5}}}}}}': False,
        f'{{"result": {{"items": [{item}]}}}} x': False,
        f"{{'result': {{\"items\": [{item}]}}}}": False,
        f'[{{"result": {{"items": [{item}]}}}}]': False,
        '{"result": {}}': False,
        '{"other": 1}': False,
        "": False,
    }
    rows = [(i, None, "jobs", None, 200, body) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, load_id long, feed string, entity_type string, status_code int, body string")
    flagged = {r.body: r.shaped for r in feeds.flag_responses(responses, [feed]).collect()}
    assert flagged == bodies
    got = [tuple(r) for r in feeds.feed_envelopes(responses, [feed]).select("entity_type", "entity_href", "event_moment").collect()]
    assert got == [("job", "7", dt.datetime(2024, 3, 5, 10, 12))]
