"""Small envelope frames built inside tests."""

from __future__ import annotations

import datetime as dt

from entitylog.plans.store import ENVELOPE_SCHEMA


def envelopes(spark, rows):
    """Rows of (type, href, id, data, moment 'YYYY-MM-DD', event_type) as envelope rows."""
    out = []
    for t, href, eid, data, moment, etype in rows:
        when = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
        out.append((href, eid, t, data, etype, when))
    return spark.createDataFrame(out, ENVELOPE_SCHEMA)


# Made-up version history of two types; the comments name what each row checks.
HISTORY = [
    ("order", "o/1", "1", '{"v": "new"}', "2024-01-01", None),
    ("order", "o/1", "1b", '{"v": "paid"}', "2024-01-03", "update"),  # newest; the id changed
    ("order", "o/1", "1", '{"v": "late"}', "2024-01-02", "update"),
    ("order", "o/2", "2", '{"v": "a"}', "2024-01-01", None),
    ("order", "o/2", "2", '{"v": "b"}', "2024-01-01", None),  # tie broken by payload
    ("order", "o/3", "3", '{"v": "x"}', "2024-01-01", None),
    ("order", "o/3", "3", '{"v": "x"}', "2024-01-01", None),  # exact replay
    ("order", "o/4", "4", '{"v": "live"}', "2024-01-01", "create"),
    ("order", "o/4", "4", "{}", "2024-01-02", "delete"),  # a delete still wins
    ("order", "o/5", "1b", '{"v": "same id"}', "2024-01-01", None),  # the href is the key
    ("user", "o/1", "9", '{"v": "other"}', "2024-01-09", None),  # types are independent
]
