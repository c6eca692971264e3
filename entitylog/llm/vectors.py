"""Shared steps of the vector operators: whole-number vectors and rows joined with their group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components from this size on could overflow exact sums of squares; such vectors are left out.
LARGEST = float(2**20)
# Groups with more than one row in this many are joined without a shuffle; there are at most this many of them.
COMMON = 10_000


def whole_vectors(df: DataFrame, key: str, vector: str, whole: Callable[[Column], Column], size: int) -> DataFrame:
    """``key`` beside ``x``, each component turned into a whole number by ``whole``.

    Only vectors of ``size`` finite components stay. NaN is greater than any number in Spark.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    kept = df.where((F.size(vector) == size) & finite)
    return kept.select(key, F.transform(vector, lambda c: whole(c.cast("double")).cast("int")).alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per ``key`` and its number of rows, ``copies``.

    Groups that hold a large share of all ``total`` rows are broadcast, so none of them fills a task.
    """
    common = groups.where(F.col("copies") > max(100, total // COMMON))
    rare = groups.where(F.col("copies") <= max(100, total // COMMON))
    near = rows.join(F.broadcast(common), key)
    far = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(rare, key)
    return near.unionByName(far)
