"""Size checks before broadcasting.

A side is broadcast only when it is proven small: its row count is checked
with one cheap aggregate first. Beyond the limit the plan keeps a shuffle
join, so the job still works when a "small" table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
