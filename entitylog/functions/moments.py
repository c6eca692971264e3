"""Event-time text to UTC timestamps.

Accepted forms, read as UTC (the session time zone is pinned to UTC):

* ``yyyy-MM-dd HH:mm:ss``, optionally with 1 to 6 fraction digits and an
  optional ``+00:00`` offset (as written by ``str(datetime)``),
* ``yyyy-MM-ddTHH:mmZ`` (activity feeds),
* ``yyyy-MM-dd`` as midnight (daily feeds).

Anything else, impossible dates included, gives NULL. Nothing is trimmed.
The shape is checked with an anchored regex first, so a lenient date parser
can never accept a form outside the list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitylog.functions.json import sql_ident

DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?\z"
MINUTE_Z_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_moment_sql(text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE {_lit(DATETIME_SHAPE)} "
        f"THEN try_to_timestamp(regexp_replace({text}, '\\\\+00:00$', ''), 'yyyy-MM-dd HH:mm:ss[.SSSSSS]') "
        f"WHEN {text} RLIKE {_lit(MINUTE_Z_SHAPE)} "
        f"THEN try_to_timestamp({text}, \"yyyy-MM-dd'T'HH:mm'Z'\") "
        f"WHEN {text} RLIKE {_lit(DATE_SHAPE)} "
        f"THEN try_to_timestamp({text}, 'yyyy-MM-dd') END"
    )


def parse_moment(col: str) -> Column:
    """UTC timestamp of an event-time text column, NULL when not in an accepted form."""
    return F.expr(parse_moment_sql(sql_ident(col)))
