"""Hashes: SHA-256 for pseudonymization and the storage bucket of a type.

The bucket uses FarmHash Fingerprint64 (:mod:`entitylog.functions.farmhash`),
run as an Arrow-batched pandas UDF that hashes each distinct type of a batch
once. Type names are few and short, so the Python step moves one small
column; a bucket of a literal type is computed on the driver and folds into
the plan as a constant, which is what lets a scan prune partitions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from entitylog.functions import farmhash
from entitylog.functions.farmhash import BUCKETS, fingerprint64

_bucket_udf = None


@lru_cache(maxsize=65536)
def bucket_of(entity_type: str) -> int:
    """Storage bucket, 0 to 3999, of one type name."""
    return farmhash.bucket_of(entity_type)


def type_bucket(col: str | Column) -> Column:
    """Storage bucket of a type column (NULL for a NULL type)."""
    global _bucket_udf
    if _bucket_udf is None:
        _bucket_udf = F.pandas_udf(farmhash.bucket_series, LongType())
    return _bucket_udf(F.col(col) if isinstance(col, str) else col)


# Batches with at most this many distinct types get their buckets from a
# broadcast (type, bucket) table; beyond it the UDF hashes row by row.
MAX_MAPPED_TYPES = 100_000


def bucket_mapping(df: DataFrame, type_col: str = "entity_type") -> dict[str, int] | None:
    """``{type: bucket}`` for the distinct types of ``df``, or None beyond ``MAX_MAPPED_TYPES``.

    One partial aggregate over one column (Parquet scans read only that
    column); the hashing runs on the driver, once per type.
    """
    types = [t for (t,) in df.select(type_col).distinct().limit(MAX_MAPPED_TYPES + 1).collect()]
    if len(types) > MAX_MAPPED_TYPES:
        return None
    return {t: bucket_of(t) for t in types if t is not None}


def apply_bucket(
    df: DataFrame, mapping: dict[str, int] | None, out_col: str, type_col: str = "entity_type"
) -> DataFrame:
    """``df`` plus ``out_col`` from a type-to-bucket mapping (a broadcast join), or the UDF without one."""
    if mapping is None or df.isStreaming:
        return df.withColumn(out_col, type_bucket(type_col))
    table = df.sparkSession.createDataFrame(list(mapping.items()), f"_bt string, {out_col} bigint")
    return df.join(F.broadcast(table), df[type_col].eqNullSafe(table["_bt"]), "left").drop("_bt")


def with_type_bucket(df: DataFrame, out_col: str, type_col: str = "entity_type") -> DataFrame:
    """``df`` plus the bucket of ``type_col`` in ``out_col``, computed in the JVM where possible.

    The distinct types of the frame are listed first (:func:`bucket_mapping`)
    and joined back as a broadcast table, so no row leaves the JVM. A frame
    with more than ``MAX_MAPPED_TYPES`` types, or a streaming frame, uses the
    Arrow-batched UDF instead.
    """
    if df.isStreaming:
        return df.withColumn(out_col, type_bucket(type_col))
    return apply_bucket(df, bucket_mapping(df, type_col), out_col, type_col)


def sha256_hex(col: str | Column) -> Column:
    """Unsalted lowercase hex SHA-256 of the UTF-8 text."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


__all__ = [
    "BUCKETS",
    "apply_bucket",
    "bucket_mapping",
    "bucket_of",
    "fingerprint64",
    "sha256_hex",
    "type_bucket",
    "with_type_bucket",
]
