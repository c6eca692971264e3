"""Shared steps of the text operators: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.session import shared_root
from entitylog.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads survive the loss of executors, and Spark's cleaner removes
    the files when the frame is no longer used.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def hash_bound(share: float) -> int:
    """The signed 64-bit number that about ``share`` of all hashes lie below, however small the share."""
    return min(int(share * 2**64), 2**64 - 1) - 2**63


def drawn(key: Column, share: float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all keys, chosen by their hash; all do from 1 on."""
    return F.lit(True) if share >= 1 else F.xxhash64(key) < F.lit(hash_bound(share)).cast("long")


def whole_text(column: Column) -> Column:
    """The text itself; NULL counts as empty."""
    return F.coalesce(column, F.lit(""))


def keyed(docs: DataFrame) -> DataFrame:
    """Each row whole, as the struct ``doc``, beside a hash of its text, ``text_key``."""
    return docs.select(F.md5(whole_text(F.col("text"))).alias("text_key"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
