"""Wrapping any DataFrame as entity versions.

``to_envelope`` is the general form of what the client of a loader does with
each record: the identity and metadata columns become text, the payload
becomes JSON text, and the event time a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from entitylog.operators.versions import ENVELOPE_COLUMNS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_json(c: str | Column, data_type=None) -> Column:
    """JSON text of a payload column: text passes through, anything else is serialized.

    Struct, map and array values keep their NULL fields as JSON null.
    """
    if isinstance(data_type, StringType):
        return _col(c)
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def to_envelope(
    df: DataFrame,
    href: str | Column,
    entity_id: str | Column,
    entity_type: str | Column,
    data: str | Column,
    moment: str | Column,
    event_type: str | Column | None = None,
    none_as_text: bool = False,
) -> DataFrame:
    """Envelope rows from any frame.

    ``data`` may be a text column holding JSON (kept as is) or a struct, map or
    array column (serialized). ``none_as_text`` writes the text ``None`` for
    missing ids and labels instead of NULL, as some older writers did.
    Rows without href, type or time are dropped: they cannot be versions.
    """
    data_type = df.schema[data].dataType if isinstance(data, str) else None
    label = _col(event_type).cast("string") if event_type is not None else F.lit(None).cast("string")
    eid = _col(entity_id).cast("string")
    if none_as_text:
        label, eid = F.coalesce(label, F.lit("None")), F.coalesce(eid, F.lit("None"))
    out = df.select(
        _col(href).cast("string").alias("entity_href"),
        eid.alias("entity_id"),
        _col(entity_type).cast("string").alias("entity_type"),
        payload_json(data, data_type).alias("entity_data"),
        label.alias("event_type"),
        _col(moment).cast("timestamp").alias("event_moment"),
    )
    return out.where(
        F.col("entity_href").isNotNull() & F.col("entity_type").isNotNull() & F.col("event_moment").isNotNull()
    ).select(*ENVELOPE_COLUMNS)
