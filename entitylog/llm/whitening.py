"""Whitening of vectors of which many are equal.

Equal vectors are grouped first. The covariance is fitted on the distinct vectors, each weighted by
its number of rows (or by one, so that copies do not pull the fit), and each distinct vector is whitened once
and joined back to its rows. Sums are exact whole numbers and vectors are centred before they are multiplied, so
a large common offset costs no precision.

Odd rows: vectors that are NULL, have NULL, infinite or NaN components, or components from 2**20 on, are left out, and
so are those of another length than most (of equally common lengths, the longest). Repeated rows each
get a result. Directions in which the vectors do not differ cannot be scaled and have no component, so without any vector,
or with equal ones only, the result is empty. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut
from entitylog.llm.vectors import join_groups, matrix, whole_vectors
from entitylog.sources.tables import read_table

COMPONENTS, SCALE, OFFSET = 8, 1024, 100_000
# Directions with less than this share of the total variance count as constant.
LEAST_VARIANCE = 1e-12


def products(groups: DataFrame, vector: str, mean: np.ndarray) -> np.ndarray:
    """The weighted sum of outer products of centred vectors: one matrix product a batch, one matrix a task."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in filter(len, batches):
            centred = matrix(batch[vector]) - mean
            total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = groups.select(vector, "weight").mapInArrow(compute, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros((len(mean), len(mean)))
    for cell, total in cells.collect():
        out.flat[cell] = total
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``count`` rows with the exact component ``sums``, and the directions kept."""

    count: int
    sums: list[int]
    axes: np.ndarray  # one column per component
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.sums) / self.count) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times the squared count, exactly; None beyond 64 bits."""
        apart = x.astype(np.int64) * self.count - np.array(self.sums)
        rough = np.einsum("ij,ij->i", apart.astype(float), apart.astype(float))
        exact = np.einsum("ij,ij->i", apart, apart)
        return [int(d) if r < 9.2e18 else None for d, r in zip(exact, rough, strict=True)]


def fit(groups: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors ``x`` with their ``weight``; None without a vector."""
    sums = groups.select("weight", F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("weight") * F.col("col")).alias("total"), F.sum("weight").alias("count")).orderBy("pos").collect()
    if not sums:
        return None
    count, totals = sums[0]["count"], [r.total for r in sums]
    variance = products(groups, "x", np.array(totals) / count) / count
    values, axes = np.linalg.eigh((variance + variance.T) / 2)
    trace = float(np.trace(variance))
    kept = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_VARIANCE * trace]
    return Whitening(count, totals, axes[:, kept], values[kept], trace)


def whiten(vectors: DataFrame, key: str, components: int = COMPONENTS, by_rows: bool = True) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten the whole-number vectors ``x``.

    Returns ``(key, deviation, whitened)`` of every row, the transform, and the largest distance of an entry of the whitened
    vectors' covariance from the identity. ``by_rows`` weighs a vector by its rows, else every distinct vector counts once.
    """
    groups = cut(vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    groups = groups.withColumn("weight", F.col("copies") if by_rows else F.lit(1).cast("long"))
    total = groups.agg(F.sum("copies")).first()[0] or 0
    model = fit(groups, components)
    if model is None or not len(model.variances):
        kind = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, deviation long, whitened array<double>"), None, 0.0

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = matrix(batch["x"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.deviations(x), pa.int64()), pa.array(list(model.apply(x)), pa.list_(pa.float64()))],
                [*batch.schema.names, "deviation", "whitened"])

    done = cut(groups.mapInArrow(compute, "x array<int>, copies long, weight long, deviation long, whitened array<double>"))
    found = products(done, "whitened", np.zeros(len(model.variances))) / model.count
    error = float(np.abs(found - np.eye(len(found))).max())
    return join_groups(vectors, done.drop("weight"), "x", total).select(key, "deviation", "whitened"), model, error


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component: the whitened value, and how well the fit explains and whitens."""
    table = read_table(spark, data_dir, "embeddings")
    sizes = table.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    vectors = whole_vectors(table, "vec_id", "embedding", lambda c: F.floor(c * SCALE) + OFFSET, usual["size"] if usual else 0)
    rows, model, error = whiten(vectors, "vec_id")
    explained = [float(v) / model.trace for v in model.variances] if model else [0.0]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))
