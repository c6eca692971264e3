"""JSON-dependent jobs checked against plain-Python versions over the odd tables."""

from __future__ import annotations

from collections import Counter

import pytest

from entitylog import jobs
from tests import brute


@pytest.fixture(scope="module")
def log(odd_dir):
    return brute.read(odd_dir, "entity_log")


def _as_utc_naive(v):
    return v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v


def test_flatten_payloads(spark, odd_dir, log):
    got = [r.asDict() for r in jobs.flatten_payloads(spark, odd_dir).collect()]
    want = []
    for r in log:
        if r["entity_type"] != "contact":
            continue
        p = brute.strict_object(r["entity_data"]) or {}
        want.append({"entity_href": r["entity_href"], "name": brute.scalar_text(p.get("name")),
                     "email": brute.scalar_text(p.get("email")), "phone": brute.scalar_text(p.get("phone"))})
    key = lambda d: (d["entity_href"], str(d["name"]), str(d["email"]), str(d["phone"]))
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for c in ("entity_href", "name", "email", "phone"):
            assert brute.same_text(g[c], w[c]), (c, g, w)


def test_extract_payload_scalars(spark, odd_dir, log):
    got = Counter(
        (r.entity_type, r.entity_href, r.key_name, r.value_kind,
         None if r.value_text is None else (float(r.value_text) if r.value_kind == "number" else r.value_text))
        for r in jobs.extract_payload_scalars(spark, odd_dir).collect()
    )
    want = Counter()
    for r in log:
        p = brute.strict_object(r["entity_data"])
        for k, v in (p or {}).items():
            text = brute.scalar_text(v)
            if text is not None and brute.kind(v) == "number":
                text = float(text)
            want[(r["entity_type"], r["entity_href"], k, brute.kind(v), text)] += 1
    assert got == want


def test_union_key_discovery(spark, odd_dir, log):
    got = {(r.entity_type, r.key_name): r.rows for r in jobs.union_key_discovery(spark, odd_dir).collect()}
    want = Counter()
    for r in log:
        for k in brute.strict_object(r["entity_data"]) or {}:
            want[(r["entity_type"], k)] += 1
    assert got == dict(want)


def test_payload_validation_report(spark, odd_dir, log):
    got = {r.entity_type: (r.rows, r.invalid, r.non_object, r.empty_object)
           for r in jobs.payload_validation_report(spark, odd_dir).collect()}
    want = {}
    for r in log:
        v = brute.strict(r["entity_data"])
        rows, inv, non, empty = want.get(r["entity_type"], (0, 0, 0, 0))
        want[r["entity_type"]] = (
            rows + 1,
            inv + (v is brute.INVALID),
            non + (v is not brute.INVALID and not isinstance(v, dict)),
            empty + (isinstance(v, dict) and not v),
        )
    assert got == want


def test_key_presence_profile(spark, odd_dir, log):
    got = {(r.entity_type, r.key_name): (r.entities, r.with_key, r.non_null)
           for r in jobs.key_presence_profile(spark, odd_dir).collect()}
    latest = brute.latest(log)
    entities = Counter(r["entity_type"] for r in latest)
    want = {}
    for r in latest:
        for k, v in (brute.strict_object(r["entity_data"]) or {}).items():
            e, w, n = want.get((r["entity_type"], k), (entities[r["entity_type"]], 0, 0))
            want[(r["entity_type"], k)] = (e, w + 1, n + (v is not None))
    assert got == want


def test_redact_personal_fields(spark, odd_dir, log):
    rules = brute.read(odd_dir, "personal_fields")
    fields = {}
    for r in rules:
        fields.setdefault(r["entity_type"], set()).add(r["field_name"])
    got = jobs.redact_personal_fields(spark, odd_dir).collect()
    assert len(got) == len(log)

    def expected(r):
        if r["entity_type"] not in fields:
            return "unlisted", r["entity_data"]
        p = brute.strict_object(r["entity_data"])
        if p is None:
            return "rejected", None
        for f in fields[r["entity_type"]]:
            if f in p and p[f] is not None:
                p[f] = brute.sha256(p[f]) if isinstance(p[f], str) else ""
        return "redacted", p

    key = lambda r: (r["entity_type"], r["entity_href"], str(r["event_moment"]), r["entity_id"] or "", r["event_type"] or "")
    want = sorted(log, key=key)
    # Rows are matched on everything but the payload; payloads of one key group are compared as multisets.
    groups_got, groups_want = {}, {}
    for r in got:
        d = r.asDict()
        d["event_moment"] = _as_utc_naive(d["event_moment"])
        groups_got.setdefault(key(d), []).append((d["redaction"], d["entity_data"]))
    for r in want:
        d = dict(r)
        d["event_moment"] = _as_utc_naive(d["event_moment"])
        groups_want.setdefault(key(d), []).append(expected(r))
    assert groups_got.keys() == groups_want.keys()
    for k, g in groups_got.items():
        w = groups_want[k]
        assert sorted(s for s, _ in g) == sorted(s for s, _ in w), k
        for status, payload in w:
            if status == "redacted":
                assert any(s == status and brute.same_json(brute.strict(t), payload) for s, t in g), (k, payload)
            elif status == "unlisted":
                assert any(s == status and t == payload for s, t in g), k
            else:
                assert any(s == status and t is None for s, t in g), k


def test_discover_view_keys_and_column_names(spark, odd_dir, log):
    got = {}
    for r in jobs.view_column_names(spark, odd_dir).collect():
        got.setdefault(r.entity_type, []).append((r.position, r.key_name, r.column_name))
    want = {}
    for t, text in brute.exemplars(log).items():
        keys = brute.lenient_keys(text)
        if keys:
            want[t] = list(zip(range(1, len(keys) + 1), keys, brute.column_names(keys)))
    assert {t: sorted(v) for t, v in got.items()} == want


def test_infer_view_column_types(spark, odd_dir, log):
    got = {(r.entity_type, r.key_name): (r.spark_type, r.values)
           for r in jobs.infer_view_column_types(spark, odd_dir).collect()}
    latest = brute.latest(log)
    want = {}
    for t, text in brute.exemplars(log).items():
        for k in brute.lenient_keys(text) or []:
            vals = [p[k] for r in latest if r["entity_type"] == t
                    for p in [brute.strict_object(r["entity_data"])] if p and p.get(k) is not None]
            if vals and all(isinstance(v, bool) for v in vals):
                ty = "BOOLEAN"
            elif vals and all(isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 for v in vals):
                ty = "BIGINT"
            elif vals and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
                ty = "DOUBLE"
            else:
                ty = "STRING"
            want[(t, k)] = (ty, len(vals))
    assert got == want


def test_view_name_mapping(spark, odd_dir, log):
    import re

    got = {r.entity_type: r.view_name for r in jobs.view_name_mapping(spark, odd_dir).collect()}
    assert set(got) == {r["entity_type"] for r in log}
    assert len(set(got.values())) == len(got)
    for t, name in got.items():
        assert re.fullmatch(r"brv_[a-z0-9_]+", name)
        if re.fullmatch(r"[a-z0-9_]+", t):
            assert name == "brv_" + t
    again = {r.entity_type: r.view_name for r in jobs.view_name_mapping(spark, odd_dir).collect()}
    assert again == got


def test_ticket_view(spark, odd_dir, log):
    got = {r.entity_href: r.asDict() for r in jobs.ticket_view(spark, odd_dir).collect()}
    tickets = [r for r in log if r["entity_type"] == "ticket"]
    want = brute.latest(tickets, key=("entity_href",), order=("event_moment", "entity_data", "entity_id"))
    assert set(got) == {r["entity_href"] for r in want}
    cols = ["subject", "status", "priority", "requester_email", "assignee_id", "description"]
    for r in want:
        g = got[r["entity_href"]]
        assert g["entity_id"] == r["entity_id"]
        p = brute.strict_object(r["entity_data"]) or {}
        for c in cols:
            assert brute.same_text(g[c], brute.scalar_text(p.get(c))), (c, g[c], p.get(c))


def test_approximate_estimates(spark, odd_dir, log):
    exact = {}
    for r in log:
        exact.setdefault(r["entity_type"], set()).add(r["entity_href"])
    for r in jobs.approx_distinct_entities(spark, odd_dir).collect():
        n = len(exact[r.entity_type])
        assert abs(r.entities_estimate - n) <= 0.05 * n
    counts = Counter((r["entity_type"], r["entity_href"]) for r in log)
    for r in jobs.approx_versions_quantiles(spark, odd_dir).collect():
        vals = sorted(v for (t, _), v in counts.items() if t == r.entity_type)
        assert r.max_versions == vals[-1]

        def rank(q):
            return vals[max(0, min(len(vals) - 1, int(-(-q * len(vals) // 1)) - 1))]

        for q, est in ((0.5, r.p50), (0.99, r.p99)):
            assert rank(q - 0.01) <= est <= rank(min(q + 0.01, 1.0)) or abs(est - rank(q)) <= 0.02 * rank(q)


def test_version_interval_quantiles(spark, odd_dir, log):
    got = {r.entity_type: r for r in jobs.version_interval_quantiles(spark, odd_dir).collect()}
    distinct = {tuple(sorted((k, repr(v)) for k, v in r.items())): r for r in log}.values()
    per_entity = {}
    for r in distinct:
        per_entity.setdefault((r["entity_type"], r["entity_href"]), []).append(r["event_moment"])
    gaps = {}
    for (t, _), moments in per_entity.items():
        moments.sort()
        gaps.setdefault(t, []).extend((b - a).total_seconds() for a, b in zip(moments, moments[1:]))
    assert {t for t, g in gaps.items() if g} == set(got)
    for t, g in gaps.items():
        if not g:
            continue
        g.sort()
        r = got[t]
        assert r.intervals == len(g)
        for q, est in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            lo = g[max(0, int(-(-(q - 0.01) * len(g) // 1)) - 1)]
            hi = g[min(len(g) - 1, int(-(-(q + 0.01) * len(g) // 1)) - 1)]
            assert lo <= est <= hi


def test_entity_key_changes(spark, odd_dir, log):
    distinct = {tuple(sorted((k, repr(v)) for k, v in r.items())): r for r in log}.values()
    per_entity = {}
    for r in distinct:
        per_entity.setdefault((r["entity_type"], r["entity_href"]), []).append(r)
    want = {}
    for (t, h), rows in per_entity.items():
        rows = sorted(rows, key=lambda r: brute._order_key(r, brute.VERSION))
        for n in range(1, len(rows)):
            new, old = brute.strict_object(rows[n]["entity_data"]), brute.strict_object(rows[n - 1]["entity_data"])
            if new is None or old is None:
                want[(t, h, n + 1)] = (None, None, None)
                continue
            changed = sorted(k for k in new.keys() & old.keys() if not brute.same_json(new[k], old[k]))
            want[(t, h, n + 1)] = (sorted(new.keys() - old.keys()), sorted(old.keys() - new.keys()), changed)
    got = {(r.entity_type, r.entity_href, r.version_no): (r.added_keys, r.removed_keys, r.changed_keys)
           for r in jobs.entity_key_changes(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert {k: got[k] for k in want if got[k] != want[k]} == {}


def test_payload_size_quantiles(spark, odd_dir, log):
    sizes = {}
    for r in log:
        sizes.setdefault(r["entity_type"], []).append(len(r["entity_data"].encode("utf-8")))
    for r in jobs.payload_size_quantiles(spark, odd_dir).collect():
        v = sorted(sizes[r.entity_type])
        assert r.max_bytes == v[-1]

        def rank(q):
            q = min(max(q, 0.0), 1.0)
            return v[max(0, min(len(v) - 1, int(-(-q * len(v) // 1)) - 1))]

        for q, est in ((0.5, r.p50_bytes), (0.99, r.p99_bytes)):
            assert rank(q - 0.01) <= est <= rank(q + 0.01) or abs(est - rank(q)) <= 0.02 * rank(q)
