"""Payload schema: key discovery, view columns, flattening and key profiles.

A type's view columns come from one exemplar payload: among the type's 999
newest log rows, the payload with the most ``"key":`` occurrences at any
depth. Its top-level keys, in document order, become text columns.
Everything here runs as Spark jobs; only the per-type key lists (metadata)
are ever collected, when views are registered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.constants import SAMPLE_SIZE
from entitylog.functions.json import (
    field_text,
    has_value,
    key_count,
    lenient_keys,
    strict_object,
    typed_field,
)
from entitylog.functions.naming import FIXED_COLUMNS, column_names
from entitylog.operators.topk import top_n_per_group
from entitylog.operators.versions import VERSION_ORDER, envelope, version_desc


def recent_sample(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Each type's ``n`` newest log rows, ranked from 1 (the sample counts versions)."""
    order = version_desc(VERSION_ORDER) + [F.col("entity_href").desc_nulls_last()]
    return top_n_per_group(envelope(log), ["entity_type"], order, n, rank_col="rank")


def richest_payload(sample: DataFrame) -> DataFrame:
    """Per type, the sampled payload with the highest key count; ties go to the smallest rank."""
    scored = sample.withColumn("key_count", key_count("entity_data"))
    best = scored.groupBy("entity_type").agg(
        F.max(F.struct(F.col("key_count"), (-F.col("rank")).alias("neg_rank"), F.col("entity_data"))).alias("b")
    )
    return best.select(
        "entity_type", F.col("b.entity_data").alias("entity_data"), F.col("b.key_count").alias("key_count")
    )


def exemplar_keys(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """``(entity_type, keys)``: the exemplar's top-level keys in document order.

    ``keys`` is NULL when the exemplar is not a JSON object. NaN, Infinity and
    repeated keys are tolerated here; a repeated key is listed once.
    """
    return richest_payload(recent_sample(log, n)).select("entity_type", lenient_keys("entity_data").alias("keys"))


def discover_keys(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """One row per exemplar key: ``(entity_type, position, key_name)``, position from 1."""
    return exemplar_keys(log, n).select(
        "entity_type", F.posexplode("keys").alias("pos", "key_name")
    ).select("entity_type", (F.col("pos") + 1).cast("int").alias("position"), "key_name")


def view_columns(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """``(entity_type, keys, columns)``: keys and their clash-free view column names."""
    return exemplar_keys(log, n).select(
        "entity_type",
        F.coalesce(F.col("keys"), F.array().cast("array<string>")).alias("keys"),
    ).withColumn("columns", column_names("keys"))


def view_column_names(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """One row per discovered key with its view column name."""
    cols = view_columns(log, n)
    return cols.select(
        "entity_type", F.posexplode(F.arrays_zip("keys", "columns")).alias("pos", "kc")
    ).select(
        "entity_type",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("kc.keys").alias("key_name"),
        F.col("kc.columns").alias("column_name"),
    )


def fresh_view_columns(log: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """``(entity_type, column_names)``: the full column list a publish would create now."""
    fixed = F.array(*[F.lit(c) for c in FIXED_COLUMNS])
    return view_columns(log, n).select("entity_type", F.concat(fixed, F.col("columns")).alias("column_names"))


def flatten(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Fixed columns plus one text column per payload key.

    The payload is parsed once per row into a ``map<string, variant>``; every
    key column is a lookup in that map. A payload that is not a strict JSON
    object gives NULL in every key column.
    """
    columns = columns or keys
    parsed = df.select("entity_href", "entity_id", "event_moment", strict_object("entity_data").alias("_p"))
    return parsed.select(
        "entity_href", "entity_id", "event_moment", *[field_text("_p", k).alias(c) for k, c in zip(keys, columns)]
    )


def typed_table(latest: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """The three fixed columns, then one typed column per declared top-level key, and ``misfits``.

    ``columns`` maps keys to STRING, BIGINT, DOUBLE, BOOLEAN or DATE. ``misfits`` lists the columns whose value is there but
    does not fit its type; it and all declared columns are NULL if the payload is not a strict JSON object.
    """
    names = Counter(name.lower() for name in (*FIXED_COLUMNS, *columns, "misfits"))
    if repeated := [name for name, times in names.items() if times > 1]:
        raise ValueError(f"column names must differ, also from the fixed ones: {repeated}")
    parsed = latest.select(*FIXED_COLUMNS, strict_object("entity_data").alias("_p"))
    typed = parsed.select("*", *[typed_field("_p", key, kind).alias(key) for key, kind in columns.items()])
    misfits = F.array_compact(F.array(*[F.when(has_value("_p", key) & typed[key].isNull(), F.lit(key)) for key in columns]))
    return typed.select(*FIXED_COLUMNS, *columns, F.when(F.col("_p").isNotNull(), misfits).alias("misfits"))


def payload_fields(df: DataFrame, *carry: str) -> DataFrame:
    """One row per top-level key of each strict-JSON-object payload.

    Columns: ``carry``, ``key_name``, ``value`` (VARIANT), ``value_kind`` and
    ``value_text``. Other payloads give no rows.
    """
    exploded = df.select(*carry, F.explode(strict_object("entity_data")).alias("key_name", "value"))
    # The variant's type name is computed once per value; kind and text derive from it.
    typed = exploded.withColumn("_t", F.expr("schema_of_variant(value)"))
    kind = (
        F.when(F.col("_t") == "VOID", "null")
        .when(F.col("_t") == "STRING", "string")
        .when(F.col("_t") == "BOOLEAN", "boolean")
        .when(F.col("_t").startswith("OBJECT"), "object")
        .when(F.col("_t").startswith("ARRAY"), "array")
        .otherwise("number")
    )
    text = F.when(F.col("_t").isin("VOID") | F.col("_t").startswith("OBJECT") | F.col("_t").startswith("ARRAY"),
                  F.lit(None)).otherwise(F.expr("try_cast(value AS string)"))
    return typed.select(*carry, "key_name", "value", kind.alias("value_kind"), text.cast("string").alias("value_text"))


def payload_lists(latest: DataFrame) -> DataFrame:
    """One row per element of every top-level list: ``(entity_type, entity_href, list_key, position, element)``.

    ``element`` is JSON text; lists inside an element stay within it. Empty lists give no rows.
    """
    fields = latest.select("entity_type", "entity_href", F.explode(strict_object("entity_data")).alias("list_key", "value"))
    lists = fields.where(F.expr("schema_of_variant(value) LIKE 'ARRAY%'"))
    return lists.select(
        "entity_type", "entity_href", "list_key", F.posexplode(F.expr("try_cast(value AS array<variant>)")).alias("pos", "item")
    ).select(
        "entity_type", "entity_href", "list_key", (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.to_json("item"), F.lit("null")).alias("element"))


def extract_scalars(log: DataFrame) -> DataFrame:
    """Every payload exploded to one row per top-level key, with kind and text."""
    return payload_fields(log, "entity_type", "entity_href", "event_moment").drop("value")


def payload_key_counts(log: DataFrame) -> DataFrame:
    return log.select("entity_type", "entity_href", "event_moment", key_count("entity_data").alias("key_count"))


def union_keys(log: DataFrame) -> DataFrame:
    """Every top-level key ever seen per type, with how many log rows carry it."""
    keys = log.select("entity_type", F.explode(F.map_keys(strict_object("entity_data"))).alias("key_name"))
    return keys.groupBy("entity_type", "key_name").agg(F.count(F.lit(1)).alias("rows"))


def key_presence(latest: DataFrame) -> DataFrame:
    """Per type and key over current entities: how many carry the key, and non-null."""
    entities = latest.groupBy("entity_type").agg(F.count(F.lit(1)).alias("entities"))
    fields = latest.select(
        "entity_type", F.explode(strict_object("entity_data")).alias("key_name", "value")
    ).groupBy("entity_type", "key_name").agg(
        F.count(F.lit(1)).alias("with_key"),
        F.count(F.when(~F.expr("is_variant_null(value)"), True)).alias("non_null"),
    )
    return fields.join(entities, "entity_type").select("entity_type", "key_name", "entities", "with_key", "non_null")


def infer_column_types(latest: DataFrame, keys: DataFrame) -> DataFrame:
    """Suggest a Spark type for each discovered key from current values.

    BOOLEAN when every value is true/false, BIGINT when every value is an
    integer literal within 64 bits, DOUBLE when every value is a number,
    STRING otherwise (also when no non-null value remains).
    """
    fields = latest.select(
        "entity_type", F.explode(strict_object("entity_data")).alias("key_name", "value")
    ).where(~F.expr("is_variant_null(value)"))
    kinds = fields.select(
        "entity_type",
        "key_name",
        F.expr(
            "CASE schema_of_variant(value) WHEN 'BOOLEAN' THEN 'b' "
            "WHEN 'BIGINT' THEN 'i' WHEN 'INT' THEN 'i' WHEN 'SMALLINT' THEN 'i' WHEN 'TINYINT' THEN 'i' "
            "WHEN 'DOUBLE' THEN 'n' WHEN 'FLOAT' THEN 'n' "
            "ELSE CASE WHEN schema_of_variant(value) LIKE 'DECIMAL%' THEN 'n' ELSE 's' END END"
        ).alias("k"),
    )
    stats = kinds.groupBy("entity_type", "key_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count(F.when(F.col("k") == "b", True)).alias("nb"),
        F.count(F.when(F.col("k") == "i", True)).alias("ni"),
        F.count(F.when(F.col("k").isin("i", "n"), True)).alias("nn"),
    )
    joined = keys.select("entity_type", "key_name").join(stats, ["entity_type", "key_name"], "left")
    values = F.coalesce(F.col("values"), F.lit(0))
    spark_type = (
        F.when(values == 0, "STRING")
        .when(F.col("nb") == values, "BOOLEAN")
        .when(F.col("ni") == values, "BIGINT")
        .when(F.col("nn") == values, "DOUBLE")
        .otherwise("STRING")
    )
    return joined.select(
        "entity_type", "key_name", spark_type.alias("spark_type"), values.cast("bigint").alias("values")
    )


def schema_drift(views: DataFrame, fresh: DataFrame) -> DataFrame:
    """Columns a fresh publish would add to, or no longer produce in, each view.

    ``views`` has ``object_name``, ``entity_type``, ``column_names``; ``fresh``
    has ``entity_type``, ``column_names`` for the types in the log. A view of
    a type absent from the log is compared with the three fixed columns.
    """
    fixed = F.array(*[F.lit(c) for c in FIXED_COLUMNS])
    pairs = views.alias("v").join(fresh.alias("f"), "entity_type", "left").select(
        F.col("v.object_name").alias("object_name"),
        "entity_type",
        F.coalesce(F.col("v.column_names"), F.array().cast("array<string>")).alias("old"),
        F.coalesce(F.col("f.column_names"), fixed).alias("new"),
    )
    added = pairs.select(
        "object_name", "entity_type", F.explode(F.array_except("new", "old")).alias("column_name")
    ).withColumn("change", F.lit("added"))
    missing = pairs.select(
        "object_name", "entity_type", F.explode(F.array_except("old", "new")).alias("column_name")
    ).withColumn("change", F.lit("missing"))
    return added.unionByName(missing)


def hidden_keys(presence: DataFrame, shown: DataFrame) -> DataFrame:
    """Keys current entities carry that a view's frozen columns do not show.

    ``presence`` is :func:`key_presence` output; ``shown`` has ``object_name``,
    ``entity_type`` and ``key_name`` for every key a view shows. One row per
    view and hidden key, with how many current entities carry it (and with a
    non-null value) out of the type's entities.
    """
    views = shown.select("object_name", "entity_type").distinct()
    candidates = presence.join(views, "entity_type")
    hidden = candidates.join(shown, ["object_name", "entity_type", "key_name"], "left_anti")
    return hidden.select("object_name", "entity_type", "key_name", "with_key", "non_null", "entities")
