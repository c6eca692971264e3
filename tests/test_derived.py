"""Typed tables, activity, lost writes, persons and key joins over the odd tables, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from entitylog import jobs
from entitylog.operators import components, people
from entitylog.operators.schema import typed_table
from entitylog.plans.store import EntityStore
from entitylog.session import work_dir
from tests import brute
from tests.helpers import envelopes


@pytest.fixture(scope="module")
def log(odd_dir):
    return [r | {"event_moment": r["event_moment"].replace(tzinfo=None)} for r in brute.read(odd_dir, "entity_log")]


@pytest.fixture(scope="module")
def latest(log):
    def order(r):
        return (r["event_moment"], r["entity_data"].encode(), *[(r[c] is not None, (r[c] or "").encode()) for c in ("entity_id", "event_type")])

    out = {}
    for r in log:
        key = r["entity_type"], r["entity_href"]
        if key not in out or order(r) > order(out[key]):
            out[key] = r
    return out


def _typed(value, kind):
    """(value, fits) of one JSON value as a declared type."""
    if kind == "STRING" and isinstance(value, str):
        return value, True
    if kind == "BOOLEAN" and isinstance(value, bool):
        return value, True
    if kind == "DOUBLE" and not isinstance(value, bool):
        if isinstance(value, (int, float)) or (isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)):
            return float(value), True
    if kind == "DATE" and isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            return dt.date.fromisoformat(value), True
        except ValueError:
            pass
    return None, value is None


def test_publish_typed_table(spark, odd_dir, latest):
    want = {}
    for (entity_type, href), r in latest.items():
        if entity_type == "invoice":
            payload = brute.strict_object(r["entity_data"])
            cells = [_typed((payload or {}).get(k), t) for k, t in jobs.INVOICE_COLUMNS.items()]
            misfits = [k for k, (_, fits) in zip(jobs.INVOICE_COLUMNS, cells, strict=True) if not fits]
            want[href] = (r["entity_id"], r["event_moment"], *[c for c, _ in cells], misfits if payload is not None else None)
    table = jobs.publish_typed_table(spark, odd_dir)
    assert {r[0]: tuple(r[1:]) for r in table.collect()} == want
    plan = table.groupBy("currency").sum("amount")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<amount:double,currency:string>" in plan


def test_typed_values_and_misfits(spark):
    # Made-up payloads with values that do not fit their columns.
    payloads = ['{"n": 7, "d": "1.50", "b": true, "t": "2024-02-29", "s": ""}', '{"n": "-7", "d": "1e3", "b": "true", "t": "2024-02-30", "s": 5}',
                '{"n": 1.5, "d": null, "b": 1, "t": "24-1-1"}', "[1]", '{"n": 1, "n": 2}']
    frame = envelopes(spark, [("x", str(i), None, p, "2024-01-01", None) for i, p in enumerate(payloads)])
    found = typed_table(frame, {"n": "BIGINT", "d": "DOUBLE", "b": "BOOLEAN", "t": "DATE", "s": "STRING"}).orderBy("entity_href").collect()
    assert [tuple(r[3:]) for r in found] == [
        (7, 1.5, True, dt.date(2024, 2, 29), "", []), (-7, None, None, None, None, ["d", "b", "t", "s"]),
        (None, None, None, None, None, ["n", "b", "t"]), (None,) * 6, (None,) * 6]
    with pytest.raises(ValueError, match="entity_id"):
        typed_table(frame, {"Entity_ID": "STRING"})


def test_rolling_active_entities(spark, odd_dir, log):
    days = defaultdict(lambda: defaultdict(set))
    for r in log:
        days[r["entity_type"]][r["event_moment"].date()].add(r["entity_href"])
    want = {}
    for entity_type, by_day in days.items():
        for i in range((max(by_day) - min(by_day)).days + 1):
            day = min(by_day) + dt.timedelta(i)
            active = set().union(*[by_day.get(day - dt.timedelta(k), set()) for k in range(30)])
            if active:
                want[entity_type, day] = len(active)
    found = {(r[0], r[1]): r[2] for r in jobs.rolling_active_entities(spark, odd_dir).collect()}
    assert set(found) == set(want)
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_late_lineage_audit(spark, odd_dir, log):
    def version(r, digest):
        return r["entity_type"], r["entity_href"], r["event_moment"].replace(tzinfo=None), digest

    stored = {version(r, hashlib.sha256(r["entity_data"].encode()).hexdigest()) for r in log}
    noted = defaultdict(set)
    for r in brute.read(odd_dir, "load_journal"):
        noted[r["load_id"]].add(version(r, r["data_sha256"]))
    names = {r["load_id"]: r["integration"] for r in brute.read(odd_dir, "load_runs")}
    want = {(i, names.get(i), len(v), len(v - stored), len({x[:2] for x in v - stored})) for i, v in noted.items() if v - stored}
    assert want and {tuple(r) for r in jobs.late_lineage_audit(spark, odd_dir).collect()} == want


@pytest.fixture(scope="module")
def persons(latest):
    """Every entity with an address and its person's entities, by joining sets one after the other."""
    owners = defaultdict(set)
    for (entity_type, href), r in latest.items():
        payload = brute.strict_object(r["entity_data"]) or {}
        for path in people.ADDRESS_PATHS.get(entity_type, ()):
            value = payload
            for key in path:
                value = value.get(key) if isinstance(value, dict) else None
            if isinstance(value, str) and value:
                owners[re.sub("[A-Z]", lambda m: m[0].lower(), value)].add((entity_type, href))
    person = {}
    for members in owners.values():
        joined = members.union(*[person[m] for m in members if m in person])
        person |= dict.fromkeys(joined, joined)
    return person


def test_link_people(spark, odd_dir, persons):
    want = {(*entity, *min(members, key=lambda m: [x.encode() for x in m]), len(members)) for entity, members in persons.items()}
    assert {tuple(r) for r in jobs.link_people(spark, odd_dir).collect()} == want


def test_export_person_data(spark, odd_dir, log, persons):
    want = Counter()
    for href in jobs.REQUESTED_CONTACTS:
        covered = persons.get(("contact", href), set()) | {("contact", href)}
        want.update({(href, *(r[c] for c in jobs.versions.ENVELOPE_COLUMNS)) for r in log if (r["entity_type"], r["entity_href"]) in covered})
    assert want and Counter(tuple(r) for r in jobs.export_person_data(spark, odd_dir).collect()) == want


def test_erase_withdrawn_contacts(spark, odd_dir, log, latest):
    gone = {key for key, r in latest.items() if key[0] == "contact" and (brute.strict_object(r["entity_data"]) or {}).get("consent") is False}
    fields = {r["field_name"] for r in brute.read(odd_dir, "personal_fields") if r["entity_type"] == "contact"}

    def redacted(value):
        return hashlib.sha256(value.encode()).hexdigest() if isinstance(value, str) else value if value is None else ""

    def row(r, data):
        return tuple(data if c == "entity_data" else r[c] for c in jobs.versions.ENVELOPE_COLUMNS)

    want, found = Counter(), Counter()
    for r in log:
        data = r["entity_data"]
        if (r["entity_type"], r["entity_href"]) in gone:
            payload = brute.strict_object(data)
            data = None if payload is None else json.dumps({k: redacted(v) if k in fields else v for k, v in payload.items()}, sort_keys=True)
        want[row(r, data)] += 1
    for r in jobs.erase_withdrawn_contacts(spark, odd_dir).collect():
        changed = (r.entity_type, r.entity_href) in gone and r.entity_data is not None
        found[row(r, json.dumps(json.loads(r.entity_data), sort_keys=True) if changed else r.entity_data)] += 1
    assert gone and found == want


def test_erased_values_leave_the_store(spark):
    # Made-up contacts; the secret name must not stay in any file of the store.
    rows = [("contact", "c/1", "1", '{"name": "Erika", "consent": false}', "2024-01-01", None), ("contact", "c/2", "2", '{"name": "Max"}', "2024-01-01", None)]
    root = work_dir(spark, "erased")
    store = EntityStore(spark, root, f"t_{uuid.uuid4().hex[:8]}")
    store.append(envelopes(spark, rows))
    later = EntityStore(spark, root, store.namespace)

    def hide(contacts):
        return contacts.withColumn("entity_data", F.regexp_replace("entity_data", "Erika", "x"))

    assert store.replace_type("contact", hide) == [] == store.replace_type("nothing", hide)
    files = spark.read.parquet(*[str(p) for p in Path(root.removeprefix("file:")).rglob("*.parquet")])
    assert files.where("entity_data LIKE '%Erika%'").count() == 0 and files.count() == 2
    old = later.replace_type("contact", hide)  # written by the other object, so kept and named
    assert len(old) == 1 and Path(old[0].removeprefix("file:")).exists() and store.envelopes().count() == 2


def test_chains_of_any_length_are_connected(spark):
    chain = [(f"n{(i * 37) % 101:03}", f"n{((i + 1) * 37) % 101:03}") for i in range(60)]
    links = spark.createDataFrame([*chain, ("x", "x"), ("y", "z"), ("y", "z")], "a string, b string")
    found = dict(components.connected(links).collect())
    assert found == {n: min(a for a, _ in [*chain, chain[-1][::-1]]) for pair in chain for n in pair} | {"x": "x", "y": "y", "z": "y"}
    assert components.connected(links.limit(0)).count() == 0


def test_discover_view_joins(spark, odd_dir, latest):
    values, ids = defaultdict(set), defaultdict(set)
    for (entity_type, href), r in latest.items():
        ids[entity_type, "entity_href"].add(href)
        ids[entity_type, "entity_id"] |= {r["entity_id"]} - {None, "None"}
        for key, value in (brute.strict_object(r["entity_data"]) or {}).items():
            if (isinstance(value, str) and value) or (isinstance(value, int) and not isinstance(value, bool)):
                values[entity_type, key].add(str(value))
    want = {(*key, *target, len(v), len(v & i)) for key, v in values.items() for target, i in ids.items() if v & i}
    assert want and {tuple(r) for r in jobs.discover_view_joins(spark, odd_dir).collect()} == want
