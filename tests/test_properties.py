"""Properties over generated JSON payloads: extraction and redaction agree with Python."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from entitylog.operators.privacy import redact_payloads
from entitylog.operators.schema import extract_scalars
from tests import brute
from tests.helpers import envelopes

keys = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=6)
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=8),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(keys, inner, max_size=3)), max_leaves=6)
objects = st.dictionaries(keys, values, max_size=5)
styles = st.sampled_from([{}, {"separators": (",", ":")}, {"ensure_ascii": False}, {"indent": 1}])


def _frame(spark, payloads):
    rows = [("doc", f"d/{i}", str(i), text, "2024-01-01", None) for i, text in enumerate(payloads)]
    return envelopes(spark, rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(objects, styles), min_size=1, max_size=12))
def test_extraction_matches_python(spark, docs):
    payloads = [json.dumps(o, **style) for o, style in docs]
    got = {}
    for r in extract_scalars(_frame(spark, payloads)).collect():
        got.setdefault(r.entity_href, {})[r.key_name] = (r.value_kind, r.value_text)
    for i, (o, _) in enumerate(docs):
        want = {k: (brute.kind(v), brute.scalar_text(v)) for k, v in o.items()}
        have = got.get(f"d/{i}", {})
        assert have.keys() == want.keys()
        for k, (kind, text) in want.items():
            assert have[k][0] == kind
            assert brute.same_text(have[k][1], text), (k, have[k], text)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(objects, min_size=1, max_size=10), st.lists(keys, max_size=4))
def test_redaction_changes_only_listed_keys(spark, docs, fields):
    payloads = [json.dumps(o) for o in docs]
    rules = spark.createDataFrame([("doc", f) for f in fields] or [("other", "x")], "entity_type string, field_name string")
    got = {r.entity_href: r for r in redact_payloads(_frame(spark, payloads), rules).collect()}
    for i, o in enumerate(docs):
        r = got[f"d/{i}"]
        if not fields:
            assert r.redaction == "unlisted" and r.entity_data == payloads[i]
            continue
        assert r.redaction == "redacted"
        out = json.loads(r.entity_data)
        assert out.keys() == o.keys()
        for k, v in o.items():
            if k in fields and v is not None:
                assert out[k] == (brute.sha256(v) if isinstance(v, str) else "")
            else:
                assert brute.same_json(out[k], v)
