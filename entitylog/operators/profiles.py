"""Reports over the version log: volumes, hot keys, replays, payload health.

All reports are grouped aggregates with map-side partial aggregation, so a
hot entity or type is pre-aggregated in every input partition before the
shuffle. Estimates use Spark's HyperLogLog++ and quantile sketches, which
merge partial sketches instead of moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylog.functions.hashing import sha256_hex, with_type_bucket
from entitylog.functions.json import scalar_text_sql, strict_object, strict_variant
from entitylog.operators.versions import ENTITY_KEY, collapse_replays, envelope


def distinct_types(log: DataFrame) -> DataFrame:
    return log.select("entity_type").distinct()


def type_buckets(log: DataFrame) -> DataFrame:
    """Each distinct type with its storage bucket (hashed once per type)."""
    return with_type_bucket(distinct_types(log), "bucket")


def href_digests(log: DataFrame) -> DataFrame:
    """Each distinct href with its SHA-256."""
    return log.select("entity_href").distinct().select("entity_href", sha256_hex("entity_href").alias("href_sha256"))


def entity_versions(log: DataFrame) -> DataFrame:
    """``(entity_type, entity_href, versions)``: log rows per entity, replays included."""
    return log.groupBy(*ENTITY_KEY).agg(F.count(F.lit(1)).alias("versions"))


def busiest_entities(log: DataFrame, k: int = 5) -> DataFrame:
    """Per type, the ``k`` entities with the most log rows; ties by href ascending.

    The per-entity counts are one row per entity; the rank runs per type with
    Spark's partial group limit, so each partition keeps only ``k`` rows per
    type before the shuffle to the final rank.
    """
    w = Window.partitionBy("entity_type").orderBy(F.col("versions").desc(), F.col("entity_href").asc())
    ranked = entity_versions(log).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("entity_type", "rank", "entity_href", "versions")


def versions_histogram(log: DataFrame) -> DataFrame:
    """Per type, how many entities have 1, 2, 3, ... distinct versions."""
    per_entity = collapse_replays(log).groupBy(*ENTITY_KEY).agg(F.count(F.lit(1)).alias("versions"))
    return per_entity.groupBy("entity_type", "versions").agg(F.count(F.lit(1)).alias("entities"))


def daily_volume(log: DataFrame) -> DataFrame:
    """Per type and UTC day: log rows and distinct entities touched."""
    daily = log.withColumn("day", F.to_date("event_moment"))
    return daily.groupBy("entity_type", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("entity_href").alias("entities")
    )


def type_profile(log: DataFrame) -> DataFrame:
    """Per type: rows, distinct entities, first and last version moment."""
    return log.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("entity_href").alias("entities"),
        F.min("event_moment").alias("first_moment"),
        F.max("event_moment").alias("last_moment"),
    )


def replay_report(log: DataFrame) -> DataFrame:
    """Per type: rows, distinct rows over all six columns, and replayed rows."""
    rows = envelope(log).groupBy("entity_type").agg(F.count(F.lit(1)).alias("rows"))
    distinct = collapse_replays(log).groupBy("entity_type").agg(F.count(F.lit(1)).alias("distinct_rows"))
    joined = rows.join(distinct, "entity_type")
    replayed = (F.col("rows") - F.col("distinct_rows")).alias("replayed")
    return joined.select("entity_type", "rows", "distinct_rows", replayed)


def payload_validation(log: DataFrame) -> DataFrame:
    """Per type: rows, and payloads that are invalid, valid non-objects, or empty objects."""
    # Once the text is known to be strict JSON, its first and only token decides its kind.
    valid = strict_variant("entity_data").isNotNull()
    kind = (
        F.when(~valid, "invalid")
        .when(F.col("entity_data").rlike(r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"), "empty")
        .when(F.col("entity_data").rlike(r"^[ \t\n\r]*\{"), "object")
        .otherwise("non_object")
    )
    k = log.select("entity_type", kind.alias("k"))
    return k.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("k") == "invalid", True)).alias("invalid"),
        F.count(F.when(F.col("k") == "non_object", True)).alias("non_object"),
        F.count(F.when(F.col("k") == "empty", True)).alias("empty_object"),
    )


def latest_label_counts(latest: DataFrame) -> DataFrame:
    """Current entities per type and label of their latest version (NULL is its own label)."""
    return latest.groupBy("entity_type", "event_type").agg(F.count(F.lit(1)).alias("entities"))


def approx_distinct_entities(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per type, an HyperLogLog++ estimate of distinct hrefs (replays do not change it)."""
    return log.groupBy("entity_type").agg(
        F.approx_count_distinct("entity_href", rsd).cast("double").alias("entities_estimate")
    )


def approx_versions_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: approximate median and p99 of versions per entity, exact maximum."""
    q = F.percentile_approx("versions", [0.5, 0.99], accuracy)
    out = entity_versions(log).groupBy("entity_type").agg(q.alias("q"), F.max("versions").alias("max_versions"))
    return out.select(
        "entity_type",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p99"),
        "max_versions",
    )


def approx_value_cardinality(latest: DataFrame, keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per discovered key, estimated distinct non-NULL value texts over current entities.

    Payloads are exploded to their present keys and matched with the
    discovered keys, so no entity is paired with keys it does not carry.
    """
    fields = latest.select("entity_type", F.explode(strict_object("entity_data")).alias("key_name", "_v"))
    text = F.expr(scalar_text_sql("_v"))
    est = fields.groupBy("entity_type", "key_name").agg(F.approx_count_distinct(text, rsd).alias("n"))
    joined = keys.select("entity_type", "key_name").join(est, ["entity_type", "key_name"], "left")
    return joined.select(
        "entity_type", "key_name", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("distinct_estimate")
    )


def version_interval_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: approximate median and p90 seconds between consecutive distinct versions.

    ``history`` is a version history (``valid_from``/``valid_to`` per version);
    the newest version of each entity has no interval and is left out.
    """
    gap = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(1_000_000.0)
    q = F.percentile_approx(gap, [0.5, 0.9], accuracy)
    out = history.where(F.col("valid_to").isNotNull()).groupBy("entity_type").agg(
        q.alias("q"), F.count(F.lit(1)).alias("intervals")
    )
    return out.select(
        "entity_type",
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p90_seconds"),
        "intervals",
    )


def stale_entities(latest: DataFrame, newest, max_age_days: int) -> DataFrame:
    """Current entities whose newest version is more than ``max_age_days`` older than ``newest``.

    ``age_days`` counts whole days from the entity's newest version to ``newest``.
    """
    ref = F.lit(newest).cast("timestamp")
    cutoff = ref - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    stale = latest.where(F.col("event_moment") < cutoff)
    return stale.select(
        "entity_type",
        "entity_href",
        "event_moment",
        F.floor((F.unix_micros(ref) - F.unix_micros("event_moment")) / F.lit(86_400_000_000)).cast("int").alias(
            "age_days"
        ),
    )


def payload_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: approximate median and p99 payload size in UTF-8 bytes, and the exact maximum."""
    size = F.octet_length("entity_data")
    out = log.groupBy("entity_type").agg(
        F.percentile_approx(size, [0.5, 0.99], accuracy).alias("q"), F.max(size).cast("bigint").alias("max_bytes")
    )
    return out.select(
        "entity_type",
        F.col("q")[0].cast("double").alias("p50_bytes"),
        F.col("q")[1].cast("double").alias("p99_bytes"),
        "max_bytes",
    )


def shared_business_ids(log: DataFrame) -> DataFrame:
    """Business ids carried by more than one entity of the same type.

    NULL ids and the text ``None`` (written by older clients for a missing
    id) are not ids and are left out.
    """
    ids = log.where(F.col("entity_id").isNotNull() & (F.col("entity_id") != "None"))
    per_id = ids.groupBy("entity_type", "entity_id").agg(F.countDistinct("entity_href").alias("entities"))
    return per_id.where(F.col("entities") > 1)


def tied_versions(log: DataFrame) -> DataFrame:
    """Entities with more than one distinct payload at the same event time.

    Such ties are settled only by comparing payload text, so they point at
    sources whose timestamps are too coarse. Grouping by entity and time
    spreads a hot entity's rows over many groups.
    """
    grouped = log.groupBy("entity_type", "entity_href", "event_moment").agg(
        F.countDistinct("entity_data").alias("payloads"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.col("payloads") > 1)
