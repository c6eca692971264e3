"""Top-n rows per group that survives a hot group.

A plain ``row_number() over (partition by g order by ...) <= n`` sends every
row of a group to one task. Spark's partial ``WindowGroupLimit`` trims each
input partition to ``n`` rows per group first, but a group spread over a
hundred thousand input partitions still lands ``n * 100000`` rows on a single
task.

This helper adds one combining level: rows are first ranked within
``(group, fan-in slot)``, where the slot is the input partition number
modulo ``slots``. Every input partition lies in one slot, so the partial
group limit still trims each partition to ``n`` rows per group before the
first shuffle; each slot then keeps at most ``n`` rows, and the final rank
runs over at most ``n * slots`` rows per group. The result is exact: the top
``n`` of a group are always within the top ``n`` of their own slot. Input
partition numbers are stable across task retries, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Near the square root of the most input partitions to expect, so that neither level ranks many more rows
# than the other. Smaller inputs use only as many slots as they have partitions.
SLOTS = 1024


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
    slots: int = SLOTS,
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Rows that tie on every sort key are ranked in a deterministic but
    unspecified order, as ``row_number`` does.
    """
    slot = F.spark_partition_id() % slots
    first = Window.partitionBy(*group, "_slot").orderBy(*order)
    trimmed = (
        df.withColumn("_slot", slot)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= n)
        .drop("_r", "_slot")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return trimmed.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= n)
