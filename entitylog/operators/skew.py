"""Splitting hot entities before per-entity window functions.

A window partitioned by entity sends all of an entity's rows to one task.
When one entity holds a large share of the log, that task is the whole job.
An entity can be cut into consecutive slices of the window's order: every row of an earlier slice precedes
every row of a later one, so each slice can be windowed on its own and the
few values that cross slice borders (row offsets, the next slice's first
time, a running maximum) come from a small per-slice summary.

Slices are cut where a sample of the entity's rows says, by as many columns of the order as
the caller names. So also rows that share one time spread over several tasks.

Only entities with more than ``hot_rows`` rows are sliced; everything else
has a NULL slice and is windowed exactly as before. There are at most
``total_rows / hot_rows`` hot entities with at most ``total_rows / slice_rows`` slices
together, and their list is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylog.plans.sizing import broadcast_if_small
from entitylog.session import checkpointed

SLICE = "_slice"
# Entities above this many rows are sliced; slices aim at this many rows each.
HOT_ROWS = 2_000_000
SLICE_ROWS = 500_000
# The most slices of one entity, and the sampled rows for each.
MAX_SLICES = 256
SAMPLED_PER_SLICE = 20
MAX_BROADCAST_ROWS = 100_000


def hot_entities(df: DataFrame, key: list[str], order: Sequence[Column], hot_rows: int, slice_rows: int) -> DataFrame | None:
    """Entities estimated to have more than ``hot_rows`` rows, with the places to cut them; None without any.

    Counts come from a Bernoulli sample that keeps about a thousand rows of an
    entity at the threshold, so finding hot entities costs a scan, not a
    shuffle of the data. The estimates only decide which entities are
    sliced and where; results are the same either way. Cuts are kept in the
    shared checkpoint folder, so a task that runs again cuts at the same places.
    """
    fraction = min(1.0, 1000.0 / hot_rows)
    sampled = df.sample(fraction=fraction, seed=17) if fraction < 1.0 else df
    counts = sampled.groupBy(*key).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("_n")).where(F.col("_n") > hot_rows)
    hot = checkpointed(counts.withColumn("_slices", F.least(F.ceil(F.col("_n") / slice_rows), F.lit(MAX_SLICES)).cast("int")))
    if hot.isEmpty():
        return None
    drawn = df.join(broadcast_if_small(hot, MAX_BROADCAST_ROWS), key).where(
        F.rand(23) < SAMPLED_PER_SLICE * F.col("_slices") / F.col("_n"))
    places = drawn.groupBy(*key, "_slices").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_rows"))
    cuts = F.expr("transform(sequence(1, greatest(_slices - 1, 1)), i -> _rows[cast(floor(i * size(_rows) / greatest(_slices, 2)) AS int)])")
    return checkpointed(places.select(*key, cuts.alias("_cuts")))


def add_slices(df: DataFrame, key: list[str], order: Sequence[Column], hot: DataFrame | None) -> DataFrame:
    """Add ``_slice``: NULL for ordinary entities, a slice number for those in ``hot`` (:func:`hot_entities`).

    ``order`` gives the leading columns of the window's order, or values that never fall along it.
    Rows equal in them share a slice.
    """
    if hot is None:
        return df.withColumn(SLICE, F.lit(None).cast("long"))
    joined = df.join(broadcast_if_small(hot, MAX_BROADCAST_ROWS), key, "left").withColumn("_at", F.struct(*order))
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_at"))).cast("long")
    return joined.withColumn(SLICE, F.when(F.col("_cuts").isNotNull(), passed)).drop("_cuts", "_at")


def slice_summary(df: DataFrame, key: list[str], aggs: list[Column]) -> DataFrame:
    """Per-slice aggregates of the sliced (hot) entities only."""
    return df.where(F.col(SLICE).isNotNull()).groupBy(*key, SLICE).agg(*aggs)


def attach(df: DataFrame, summary: DataFrame, key: list[str]) -> DataFrame:
    """Join per-slice carry values back to the rows (left join on entity and slice, by which the rows are already dealt)."""
    return df.join(summary, [*key, SLICE], "left")


def slice_window(key: list[str]) -> Window:
    return Window.partitionBy(*key, SLICE)
