"""Redaction of personal fields.

For each listed top-level key of a payload: a JSON string becomes the
lowercase hex SHA-256 of its UTF-8 text (the empty string too), any other
non-null value becomes the empty string, and JSON null or an absent key is
left alone (nothing is added). Nested keys and unlisted keys keep their
values. The unsalted hash pseudonymizes; it does not anonymize.

The rewrite is one ``transform_values`` over the parsed payload, so it runs
inside the JVM. Rules (``entity_type``, ``field_name``) are a small
configuration table joined by type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.functions.json import strict_object_sql
from entitylog.plans.sizing import broadcast_if_small

REDACT_VALUE = (
    "CASE WHEN array_contains(_fields, k) AND NOT is_variant_null(v) THEN "
    "CASE WHEN schema_of_variant(v) = 'STRING' THEN CAST(sha2(CAST(v AS string), 256) AS variant) "
    "ELSE CAST('' AS variant) END ELSE v END"
)


def field_lists(rules: DataFrame) -> DataFrame:
    """``(entity_type, _fields)``: the distinct listed fields of each type."""
    return rules.groupBy("entity_type").agg(F.array_distinct(F.collect_list("field_name")).alias("_fields"))


def redact_payloads(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Redact payloads of listed types and mark each row.

    Adds ``redaction``: ``unlisted`` (type has no rule, payload unchanged),
    ``redacted``, or ``rejected`` when a listed type's payload is not a strict
    JSON object; a rejected payload becomes NULL so it neither leaks nor
    vanishes silently.
    """
    lists = broadcast_if_small(field_lists(rules), max_rows=100_000)
    joined = df.join(lists, "entity_type", "left")
    parsed = joined.withColumn("_m", F.expr(f"CASE WHEN _fields IS NOT NULL THEN {strict_object_sql('entity_data')} END"))
    redacted = F.to_json(F.expr(f"transform_values(_m, (k, v) -> {REDACT_VALUE})"))
    status = (
        F.when(F.col("_fields").isNull(), "unlisted").when(F.col("_m").isNull(), "rejected").otherwise("redacted")
    )
    out = parsed.withColumn("redaction", status).withColumn(
        "entity_data",
        F.when(F.col("redaction") == "unlisted", F.col("entity_data"))
        .when(F.col("redaction") == "redacted", redacted),
    )
    return out.drop("_m", "_fields").select(*df.columns, "redaction")


def redact_columns(df: DataFrame, fields: list[str]) -> DataFrame:
    """Redact typed columns: strings are hashed, other non-null values become ``''``."""
    out = df
    for name in dict.fromkeys(fields):
        if name not in df.columns:
            continue
        if dict(df.dtypes)[name] == "string":
            out = out.withColumn(name, F.sha2(F.col(name), 256))
        else:
            out = out.withColumn(name, F.when(F.col(name).isNotNull(), F.lit("")))
    return out


def without_consent(latest: DataFrame) -> DataFrame:
    """Key of every entity whose current payload is an object with the value false under ``consent``."""
    parsed = latest.select("entity_type", "entity_href", F.expr(f"element_at({strict_object_sql('entity_data')}, 'consent')").alias("_c"))
    return parsed.where("schema_of_variant(_c) = 'BOOLEAN' AND NOT try_cast(_c AS boolean)").select("entity_type", "entity_href")


def redact_entities(log: DataFrame, entities: DataFrame, rules: DataFrame) -> DataFrame:
    """The log with the listed fields of some entities redacted in all their versions; other rows stay as they are."""
    key = ["entity_type", "entity_href"]
    some = broadcast_if_small(entities.select(*key).distinct(), max_rows=1_000_000)
    redacted = redact_payloads(log.join(some, key, "left_semi").select(*log.columns), rules).drop("redaction")
    return log.join(some, key, "left_anti").select(*log.columns).unionByName(redacted)
