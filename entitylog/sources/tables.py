"""Reading input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are UTC: parsing event-time text, calendar days and hours all
    depend on the session time zone, so every job runs with it set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet`` (session pinned to UTC)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
