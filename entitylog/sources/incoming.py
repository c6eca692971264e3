"""Client records: validation, envelopes, quarantine and load accounting.

A client record becomes a log row when it has an href, a type and an event
time text in one of the accepted forms. Everything else is quarantined with
the first failing check as its reason, so every input row is accounted for
exactly once. Values are copied as they are: no trimming or case change, a
NULL stays NULL and the text ``None`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylog.functions.moments import parse_moment
from entitylog.operators import skew
from entitylog.operators.versions import envelope

INCOMING_COLUMNS = (
    "load_id",
    "seq",
    "arrived_at",
    "entity_href",
    "entity_id",
    "entity_type",
    "entity_data",
    "event_moment_text",
    "event_type",
)


def with_moment(records: DataFrame) -> DataFrame:
    """Records plus ``event_moment``, the parsed event time (NULL when unreadable)."""
    return records.withColumn("event_moment", parse_moment("event_moment_text"))


def refusal_reason(df: DataFrame):
    """First failing check of a record with a parsed ``event_moment``, NULL when valid."""
    return (
        F.when(F.col("entity_href").isNull(), "missing_href")
        .when(F.col("entity_type").isNull(), "missing_type")
        .when(F.col("event_moment").isNull(), "bad_moment")
    )


def classify(records: DataFrame) -> DataFrame:
    """Records with ``event_moment`` and ``reason`` (NULL for valid records)."""
    parsed = with_moment(records)
    return parsed.withColumn("reason", refusal_reason(parsed))


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records with all their columns and the parsed ``event_moment``."""
    return classify(records).where(F.col("reason").isNull()).drop("reason")


def valid_envelopes(records: DataFrame) -> DataFrame:
    """One envelope per valid record; repeated records stay repeated."""
    return envelope(valid_records(records))


def quarantine(records: DataFrame) -> DataFrame:
    """Refused records with their reason: ``(load_id, seq, arrived_at, reason)``."""
    return classify(records).where(F.col("reason").isNotNull()).select("load_id", "seq", "arrived_at", "reason")


def load_status(records: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per load run: newest event time loaded, rows loaded, percent of announced rows, type count."""
    per_load = valid_records(records).groupBy("load_id").agg(
        F.max("event_moment").alias("load_date"),
        F.count(F.lit(1)).alias("load_rows"),
        F.countDistinct("entity_type").alias("tables_qty"),
    )
    joined = load_runs.select("load_id", "expected_rows").join(per_load, "load_id", "left")
    rows = F.coalesce(F.col("load_rows"), F.lit(0))
    percent = F.when(F.col("expected_rows") > 0, F.floor(F.lit(100) * rows / F.col("expected_rows")))
    return joined.select(
        "load_id",
        "load_date",
        rows.cast("bigint").alias("load_rows"),
        percent.cast("int").alias("load_percent"),
        F.coalesce(F.col("tables_qty"), F.lit(0)).cast("int").alias("tables_qty"),
    )


def reconciliation(records: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per load run: received, repeated deliveries, quarantined and loaded rows, announced rows."""
    per_load = classify(records).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.countDistinct("seq").alias("distinct_seq"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("quarantined"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("loaded"),
    )
    joined = load_runs.select("load_id", "expected_rows").join(per_load, "load_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "load_id",
        F.coalesce("received", zero).alias("received"),
        (F.coalesce("received", zero) - F.coalesce("distinct_seq", zero)).alias("copies"),
        F.coalesce("quarantined", zero).alias("quarantined"),
        F.coalesce("loaded", zero).alias("loaded"),
        "expected_rows",
    )


def out_of_order(records: DataFrame, hot_rows: int = skew.HOT_ROWS, slice_rows: int = skew.SLICE_ROWS) -> DataFrame:
    """Valid records that arrived after a newer version of the same entity had arrived.

    ``newer_moment`` is the greatest event time among the entity's records
    that arrived strictly earlier: a running maximum by arrival time. Hot
    entities are cut into arrival-time slices; each slice runs its own
    window and adds the maximum carried from earlier slices.
    """
    key = ["entity_type", "entity_href"]
    valid, order = valid_records(records), [F.col("arrived_at")]
    hot = skew.hot_entities(valid, key, order, hot_rows, slice_rows)
    sliced = skew.add_slices(valid, key, order, hot)
    w = (
        skew.slice_window(key)
        .orderBy(F.unix_micros("arrived_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = sliced.withColumn("newer_moment", F.max("event_moment").over(w))
    if hot is not None:
        summary = skew.slice_summary(sliced, key, [F.max("event_moment").alias("_smax")])
        earlier = Window.partitionBy(*key).orderBy(skew.SLICE).rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(*key, skew.SLICE, F.max("_smax").over(earlier).alias("_carry"))
        seen = skew.attach(seen, carry, key).withColumn("newer_moment", F.greatest("newer_moment", "_carry"))
    return seen.where(F.col("newer_moment") > F.col("event_moment")).select(
        "load_id", "seq", "entity_type", "entity_href", "event_moment", "newer_moment"
    )


def arrival_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type, approximate p50/p90/p99 of arrival lag in seconds (may be negative)."""
    lag = (F.unix_micros("arrived_at") - F.unix_micros("event_moment")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = valid_records(records).groupBy("entity_type").agg(q.alias("q"))
    return out.select(
        "entity_type",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
