"""Bulk export of a table to an external warehouse.

Rows are written by the executors in parallel, appending; the target is
created on first use and never overwritten. Two kinds of target are
supported: a JDBC table (rows sent in batches of ``batch_size``, one
connection per task, ``num_partitions`` bounding concurrent connections) and
a file-format table at a path any warehouse can load (Parquet, ORC, JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 3000


def export_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append ``df`` to a file-format table at ``target``, creating it on first use."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(target)


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to a JDBC table in batches, creating the table on first use."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
