"""Wrap relational tables as entity versions.

* ``events`` — each event is a version of its user: type = the event type,
  href ``user/<user_id>``, id = the event id, payload = ``props``.
* ``orders`` — each order is a version of its customer's ``last_order``
  entity, with the whole order row as a JSON object payload.
* ``customer`` — each customer is its own single-version ``customer`` entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.sources.envelope import to_envelope

ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority")
CUSTOMER_COLUMNS = ("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")
# Moment given to customer versions, which carry no time of their own.
CUSTOMER_MOMENT = "2024-01-01 00:00:00"


def events_envelopes(events: DataFrame, null_payload: str | None = "null") -> DataFrame:
    """One envelope per event with a user, a type and a time; other events are refused.

    A NULL ``props`` becomes ``null_payload`` (the JSON text ``null`` by default;
    pass None to keep it NULL, lowest in version order).
    """
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull())
    return kept.select(
        F.concat(F.lit("user/"), F.col("user_id").cast("string")).alias("entity_href"),
        F.col("event_id").cast("string").alias("entity_id"),
        F.col("event_type").alias("entity_type"),
        F.coalesce(F.col("props"), F.lit(null_payload).cast("string")).alias("entity_data"),
        F.lit(None).cast("string").alias("event_type"),
        F.col("ts").cast("timestamp").alias("event_moment"),
    )


def orders_envelopes(orders: DataFrame) -> DataFrame:
    """One ``last_order`` version per order with a customer and a date."""
    payload = orders.withColumn("o_orderdate_text", F.date_format("o_orderdate", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    record = F.struct(*[F.col("o_orderdate_text").alias(c) if c == "o_orderdate" else F.col(c) for c in ORDER_COLUMNS])
    return to_envelope(
        payload.where(F.col("o_custkey").isNotNull()),
        href=F.concat(F.lit("customer/"), F.col("o_custkey").cast("string")),
        entity_id="o_orderkey",
        entity_type=F.lit("last_order"),
        data=record,
        moment="o_orderdate",
    )


def customer_envelopes(customer: DataFrame) -> DataFrame:
    """One ``customer`` version per customer row, the row as a JSON object payload."""
    return to_envelope(
        customer,
        href=F.concat(F.lit("customer/"), F.col("c_custkey").cast("string")),
        entity_id="c_custkey",
        entity_type=F.lit("customer"),
        data=F.struct(*CUSTOMER_COLUMNS),
        moment=F.lit(CUSTOMER_MOMENT),
    )
