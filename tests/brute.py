"""Plain-Python statements of what the JSON-dependent jobs return.

Python's ``json`` module is strict enough to serve as the reference: NaN and
Infinity are rejected through ``parse_constant``, repeated keys through
``object_pairs_hook``, and trailing text and raw control characters by the
parser itself.
"""

from __future__ import annotations

import hashlib
import json
import math
import re

import pyarrow.parquet as pq

INVALID = object()


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _pairs(ps):
    keys = [k for k, _ in ps]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(ps)


def _no_constant(name):
    raise ValueError(name)


def strict(text):
    """The parsed value of strict JSON text, or INVALID."""
    if text is None:
        return INVALID
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return INVALID


def strict_object(text):
    v = strict(text)
    return v if isinstance(v, dict) else None


def scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return v


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def same_text(a, b) -> bool:
    """Equal as text, or as numbers when both read as numbers."""
    if a == b:
        return True
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return False
    return math.isclose(fa, fb, rel_tol=1e-12) or (math.isinf(fa) and fa == fb)


def same_json(a, b) -> bool:
    """Equal as JSON values (numbers compared numerically)."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b or a == b and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    return a == b


def lenient_keys(text):
    """Top-level keys of a JSON object, NaN and repeats accepted, each listed once."""
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=lambda ps: ("__obj__", ps))
    except (ValueError, RecursionError):
        return None
    if not (isinstance(v, tuple) and v[0] == "__obj__"):
        return None
    return list(dict.fromkeys(k for k, _ in v[1]))


def key_count(text) -> int:
    return len(re.findall(r'"([^"]*)":', text or ""))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _order_key(row, cols):
    # Greatest first with NULL lowest: sort descending on (is-not-null, value).
    out = []
    for c in cols:
        v = row[c]
        out.append((v is not None, v.encode("utf-8") if isinstance(v, str) else v if v is not None else 0))
    return tuple(out)


VERSION = ("event_moment", "entity_data", "entity_id", "event_type")


def latest(rows, key=("entity_type", "entity_href"), order=VERSION):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in best or _order_key(r, order) > _order_key(best[k], order):
            best[k] = r
    return list(best.values())


def sample(rows, n=999):
    by_type = {}
    for r in rows:
        by_type.setdefault(r["entity_type"], []).append(r)
    out = {}
    for t, rs in by_type.items():
        rs = sorted(rs, key=lambda r: _order_key(r, VERSION + ("entity_href",)), reverse=True)
        out[t] = rs[:n]
    return out


def exemplars(rows, n=999):
    out = {}
    for t, rs in sample(rows, n).items():
        best = max(range(len(rs)), key=lambda i: (key_count(rs[i]["entity_data"]), -i))
        out[t] = rs[best]["entity_data"]
    return out


def column_names(keys):
    fixed = ["entity_href", "entity_id", "event_moment"]
    taken = [c.lower() for c in fixed]
    out = []
    for k in keys:
        base = "entity_" + k if k.lower() in fixed else k
        n = 1
        while True:
            cand = base if n == 1 else f"{base}_{n}"
            if cand.lower() not in taken:
                break
            n += 1
        out.append(cand)
        taken.append(cand.lower())
    return out
